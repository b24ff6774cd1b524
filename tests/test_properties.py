"""Properties: results ignore input order and file layout; the fused training rows equal the
separate per-race rollups joined; scalar helpers on edge values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import diff
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import coerce_numeric, duration_seconds, race_key
from pitwall.operators import features as feat
from pitwall.plans import reports
from pitwall.plans.race_data import RaceData


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stints_ignore_row_order_and_file_layout(spark, root, tmp_path):
    copy = str(tmp_path)
    for name, schema in schemas.TABLES.items():
        table = spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))
        (table.orderBy(F.rand(11)).repartition(5).write.mode("overwrite")
         .parquet(os.path.join(copy, f"{name}.parquet")))
    assert diff(reports.stint_summary(spark, copy).collect(), reports.stint_summary(spark, root).collect()) == ""
    assert diff(reports.training_table(spark, copy).collect(), reports.training_table(spark, root).collect()) == ""


def test_fused_training_rows_equal_the_joined_rollups(spark, root):
    data = RaceData(spark, root)
    schema = data.feature_schema
    fused = data.training_frame()
    usage = (feat.compound_usage(data.stint_features, schema)
             .groupBy("event_id", "driver_id").pivot("feature", schema.compound_features).agg(F.first("stints")))
    flags = feat.driver_flags(data.stint_features, schema)
    joined = (feat.race_features(data.stint_features)
              .join(feat.race_results(data.stint_features).select("event_id", "driver_id", "end_position"),
                    ["event_id", "driver_id"])
              .join(usage, ["event_id", "driver_id"], "left")
              .join(flags, ["event_id", "driver_id"], "left")
              .fillna(0.0))
    columns = ["event_id", "driver_id", *feat.NUMERIC_FEATURES, *schema.compound_features,
               feat.DRIVER_CODE_FEATURE, feat.LABEL]
    expected = joined.select(*[F.col(f"`{c}`").cast("double") if c not in ("event_id", "driver_id") else c
                               for c in columns])
    names = schema.feature_names
    wide = fused.select("event_id", "driver_id", feat.LABEL, *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    assert diff(wide.select(*[F.col(f"`{c}`") for c in columns]).collect(), expected.collect()) == ""
    flag_of = {(r.event_id, r.driver_id): r.flag for r in flags.collect()}
    for r in fused.collect():
        named = dict(zip(names, r.features))
        assert [f for f in schema.driver_features if named[f] == 1.0] == [flag_of[(r.event_id, r.driver_id)]]


def test_numbers_from_text(spark):
    rows = spark.createDataFrame([("44",), ("OTHER",), ("nan",), (None,)], "v string")
    assert [r.n for r in rows.select(coerce_numeric(F.col("v")).alias("n")).collect()] == [44.0, 0.0, 0.0, 0.0]


def test_lap_time_units(spark):
    rows = spark.createDataFrame([(dt.timedelta(minutes=1, seconds=30.75), 90750, 90_750_000_000),
                                  (None, None, None)],
                                 "i interval day to second, ms bigint, ns bigint")
    got = rows.select(duration_seconds(F.col("i"), "interval").alias("i"), duration_seconds(F.col("ms")).alias("ms"),
                      duration_seconds(F.col("ns"), "ns").alias("ns")).collect()
    assert (got[0].i, got[0].ms, got[0].ns) == (90.75, 90.75, 90.75)
    assert (got[1].i, got[1].ms, got[1].ns) == (None, None, None)


def test_race_key_keeps_every_space(spark):
    rows = spark.createDataFrame([(2023, 1, "Alpha Grand Prix"), (2024, 12, " Beta  GP ")],
                                 "year int, round int, name string")
    keys = [r.k for r in rows.select(race_key(F.col("year"), F.col("round"), F.col("name")).alias("k")).collect()]
    assert keys == ["2023_round_01_Alpha_Grand_Prix", "2024_round_12__Beta__GP_"]
