"""Register entries that belong to one person.

Two entries match if their names differ by one letter at most and neither birth
year nor nationality contradicts. Names that do so share a key: the name with
one letter blanked out, or the shorter name and the longer one without a letter.
Within a key, a set of entries that all match a second set is linked through
the smallest id of either, so even a name borne by very many entries gives few
links, never all pairs.
"""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.session import new_work_dir


@F.pandas_udf(StringType())
def compared_name(names: pd.Series) -> pd.Series:
    """Names without accents, in small letters, with single spaces between words."""
    def plain(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).lower().split())
    return names.map(plain)


def name_keys() -> Column:
    """Keys of a name, each with the sides it stands on: names on the left match all on the right."""
    places = F.when(F.char_length("name") > 0, F.sequence(F.lit(1), F.char_length("name"))).otherwise(F.array().cast("array<int>"))
    without = lambda place, instead: F.concat(F.substring("name", F.lit(1), place - 1), F.lit(instead),
                                              F.substring(F.col("name"), place + 1, F.char_length("name")))
    key = lambda text, left, right: F.struct(text.alias("key"), F.lit(left).alias("left"), F.lit(right).alias("right"))
    return F.concat(F.array(key(F.col("name"), True, True)), F.transform(places, lambda p: key(without(p, "\0"), True, True)),
                    F.transform(places, lambda p: key(without(p, ""), False, True)))


def agreeing(value: str, is_left: bool) -> Column:
    """Groups of a value in which every left entry agrees with every right one: both have the same
    value, the left one has none, or the right one has none."""
    own, other = ("left", "right") if is_left else ("right", "left")
    known = F.concat(F.lit("="), F.col(value).cast("string"))
    return F.array(F.coalesce(known, F.lit(own)), F.lit(other))


def matches(entries: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all matching ``entries`` (id, name, birth_year, nationality)."""
    keyed = entries.select("id", "birth_year", "nationality", F.inline(name_keys())).repartition("key")
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    sides = []
    for side in ("left", "right"):
        sides.append(shared.where(side).select("key", "id", F.lit(side).alias("side"), F.explode(agreeing("birth_year", side == "left")).alias("year"),
                                               "nationality")
                     .withColumn("nation", F.explode(agreeing("nationality", side == "left"))))
    group = Window.partitionBy("key", "year", "nation")
    least = {side: F.min(F.when(F.col("side") == side, F.col("id"))).over(group) for side in ("left", "right")}
    return (sides[0].unionByName(sides[1])
            .withColumn("other", F.when(F.col("side") == "left", least["right"]).otherwise(least["left"]))
            .where("other != id").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct())


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id, smallest`` for every id in ``links`` (a, b): the smallest id reachable from it.

    Ids take the smallest label next to them, then the label of their label,
    which shortens long chains by half each round. Rounds are written to shared storage.
    """
    spark, folder, rounds = links.sparkSession, new_work_dir(links.sparkSession, "links"), 0

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    both = keep(links.select("a", "b").unionAll(links.select("b", "a")), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("smallest"))
    changed = True
    while changed:
        labels = keep(labels, f"labels-{rounds}")
        rounds += 1
        near = (both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near")))
        nearer = labels.join(near, "id").select("id", F.col("smallest").alias("before"), F.least("smallest", "near").alias("label"))
        further = labels.toDF("label", "further")
        moved = keep(nearer.join(further, "label", "left").select(
            "id", "before", F.least("label", F.coalesce("further", "label")).alias("smallest")), f"moved-{rounds}")
        changed = not moved.where("smallest != before").isEmpty()
        labels = moved.select("id", "smallest")
    return labels


def driver_identities(drivers: DataFrame) -> DataFrame:
    """``driver_id, person_id, entries`` for every row of the register: the person's smallest id
    and the number of their entries.

    Entries with the same compared name, birth year and nationality are one from the start.
    """
    details = ["name", "birth_year", "nationality"]
    named = drivers.select("driver_id", compared_name(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
                           "birth_year", "nationality")
    distinct = named.groupBy(*details).agg(F.min("driver_id").alias("id"), F.count("*").alias("copies"))
    persons = (distinct.join(smallest_linked(matches(distinct)), "id", "left")
               .withColumn("person_id", F.coalesce("smallest", "id"))
               .withColumn("entries", F.sum("copies").over(Window.partitionBy("person_id"))))
    same = [F.col(f"d.{name}").eqNullSafe(F.col(f"p.{name}")) for name in details]
    return named.alias("d").join(persons.alias("p"), same).select("driver_id", "person_id", "entries")
