"""Credentials in texts, and who in the corpus owns them.

Assigned secrets, access keys and long hexadecimal strings are found by their
form. Whether one is worth revoking shows only in the whole corpus: an example
from a manual is copied by many owners, a live credential stays with its own.
So every value is counted by the distinct documents and owners that hold it.
Values with few owners also bring in long random-looking strings that no other
form covers. All work is done by built-in functions; a match becomes a row of
its own, so that one document with very many of them is no heavier than many
documents with one each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

# Kind, pattern, group that holds the value, least length of that value.
FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Long strings of capitals, small letters and digits mixed.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{24,}+",
          0, 24)
KINDS = tuple(form[0] for form in FORMS)

MAX_OWNERS = 2  # a value that more owners hold is a copied example
MIN_LIVE_LENGTH = 8
PARTS = 64  # a value's documents are counted and joined in this many parts

SECRET = "array<struct<start: long, rank: int, kind: string, end: long, docs: long, owners: long, live: boolean>>"


def matches(form: tuple[str, str, int, int], rank: int) -> Column:
    """The text before each match (since the last one), the match and its value; null if there is none."""
    kind, pattern, group, _ = form
    found = F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("value"))
    rows = F.transform(F.filter(found, lambda m: m["match"].isNotNull()), lambda m: F.struct(
        F.lit(rank).alias("rank"), F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("length"),
        m["value"].alias("value")))
    return F.when(F.rlike("text", F.lit(pattern)), rows)


def row_key() -> Column:
    """Rows with the same key are copies of one row and hold the same secrets."""
    return F.xxhash64("doc_id", "text")


def locate(docs: DataFrame, owner: str) -> DataFrame:
    """``row_key, owner, rank, start, end, value`` for every match that is long enough."""
    forms = [*FORMS, OPAQUE]
    every = F.flatten(F.array_compact(F.array(*[matches(form, rank) for rank, form in enumerate(forms)])))
    rows = (docs.select(row_key().alias("row_key"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text")
            .select("row_key", "owner", F.posexplode(every).alias("number", "m")).select("row_key", "owner", "number", "m.*")
            .repartition("row_key").dropDuplicates(["row_key", "number"]))
    so_far = Window.partitionBy("row_key", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
              .withColumn("start", F.col("end") - F.col("length"))
              .where(F.char_length("value") >= F.element_at(F.array(*[F.lit(form[3]) for form in forms]), F.col("rank") + 1)))
    # What no other form covers: nothing that began earlier reaches into it, nothing begins inside it.
    base, by_start = F.col("rank") < len(FORMS), Window.partitionBy("row_key").orderBy("start")
    reached = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    covered = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return (placed.withColumn("covered", covered).where(base | ~F.col("covered"))
            .select("row_key", "owner", "rank", "start", "end", "value"))


def ownership(found: DataFrame) -> DataFrame:
    """``value, part, docs, owners``: in how many documents and with how many owners each value occurs.

    Values come back once for each part of their documents, so that a join with
    the matches spreads a value found everywhere over several tasks.
    """
    parts = found.groupBy("value", "part", "owner").agg(F.count_distinct("row_key").alias("docs"))
    total = parts.groupBy("value").agg(F.sum("docs").alias("docs"), F.count_distinct("owner").alias("owners"))
    return parts.select("value", "part").distinct().join(total, "value")


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``, secrets by start, then kind.

    Takes ``doc_id, text`` and the column that names the owner; other columns
    are ignored. Each secret has its ``kind``, ``start`` and ``end`` in code
    points, the number of ``docs`` and ``owners`` that hold its value, and
    whether it looks ``live``: letters and digits mixed, held by few owners.
    Kinds ``assign``, ``access`` and ``hex`` are always listed, ``opaque`` only
    if live. Null and empty texts hold none. Rows without an owner share one.
    Repeated rows get the same result and count once.
    """
    found = stored(locate(docs, owner).withColumns({"value": F.xxhash64("value"), "mixed": (
        F.rlike("value", F.lit("[0-9]")) & F.rlike("value", F.lit("[A-Za-z]"))
        & (F.char_length("value") >= MIN_LIVE_LENGTH)), "part": F.pmod("row_key", F.lit(PARTS))}))
    kind = F.element_at(F.array(*[F.lit(name) for name in (*KINDS, OPAQUE[0])]), F.col("rank") + 1)
    judged = (found.join(ownership(found), ["value", "part"])
              .withColumn("live", F.col("mixed") & (F.col("owners") <= MAX_OWNERS))
              .where(F.col("live") | (F.col("rank") < len(FORMS)))
              .groupBy("row_key").agg(F.sort_array(F.collect_list(
                  F.struct("start", "rank", kind.alias("kind"), "end", "docs", "owners", "live"))).alias("secrets")))
    return (docs.select("doc_id", row_key().alias("row_key")).join(judged, "row_key", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(SECRET)).alias("secrets")))


def written(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                       s["end"].cast("string"))))
