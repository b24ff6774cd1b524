"""Cross-validated comparison of models: folds, simple rules, the choice and what is saved."""

from __future__ import annotations

import pytest
from conftest import ts, write_tables
from pyspark.sql import functions as F

from pitwall.operators import model as m
from pitwall.operators.features import FeatureSchema
from pitwall.operators.model_choice import compare_models, cross_predictions, race_folds
from pitwall.plans import model_jobs

SMALL = m.ForestSettings(num_trees=3, max_depth=4)


def made_up(spark, races: int, label):
    schema = FeatureSchema(max_stint_length=10, min_year=2020, max_year=2024, compounds=["SOFT"], driver_values=["OTHER"])
    rows = spark.range(races * 12).select(
        (F.floor(F.col("id") / 12) * 7 + 3).alias("event_id"), F.col("id").alias("driver_id"), F.rand(1).alias("stint_avg_lap_time_seconds"),
        F.rand(2).alias("stint_length_normalized"), (F.col("id") % 12 + 1.0).alias("start_position"), F.lit(1.0).alias("year_normalized"),
        F.lit(1.0).alias("compound_SOFT"), F.lit(0.0).alias("driver_encoded"), F.lit(1.0).alias("driver_OTHER"))
    rows = rows.withColumn("features", F.array(*schema.feature_names).cast("array<double>")).withColumn("end_position", label)
    return rows.select("event_id", "driver_id", "features", "end_position").checkpoint(), schema


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from pitwall.session import shared_root
    shared_root(spark)


def test_races_are_numbered_by_id(spark):
    ids = [(k * k * 31 % 100_003,) for k in range(300)]
    folds = race_folds(spark.createDataFrame(ids + ids, "event_id long").repartition(7)).collect()
    assert sorted(map(tuple, folds)) == [(event, number % 5) for number, (event,) in enumerate(sorted(set(ids)))]


def test_simple_rules_are_exact_and_the_best_model_is_kept(spark):
    # A label that follows a straight line suits the linear model.
    rows, schema = made_up(spark, 13, 20 * F.col("stint_length_normalized") + F.col("start_position"))
    report, best = compare_models(rows, schema, SMALL)
    found = {row.model: row for row in report.collect()}
    labels = {(r.event_id, r.driver_id): (r.end_position, r.features[schema.feature_names.index("start_position")]) for r in rows.collect()}
    fold = {event: number % 5 for number, event in enumerate(sorted({event for event, _ in labels}))}
    mean = {k: [label for (event, _), (label, _) in labels.items() if fold[event] != k] for k in range(5)}
    errors = [abs(label - sum(mean[fold[event]]) / len(mean[fold[event]])) for (event, _), (label, _) in labels.items()]
    assert found["mean"].mae == pytest.approx(sum(errors) / len(errors))
    assert found["start"].mae == pytest.approx(sum(abs(label - start) for label, start in labels.values()) / len(labels))
    assert {name for name, row in found.items() if row.chosen} == {"linear"} and {row.rows for row in found.values()} == {156}
    assert best.predict(rows).where(F.abs(F.col("prediction") - F.col("end_position")) > 0.5).count() == 0


def test_no_model_sees_the_race_it_predicts(spark):
    # Each race has a label of its own, which only a model fitted on that race could know.
    rows, schema = made_up(spark, 5, F.when(F.col("event_id") == 17, 1000.0).otherwise(1.0))
    scored = cross_predictions(rows, schema, SMALL).where("event_id = 17").collect()
    assert len(scored) == 12 and all(max(r.forest, r.boosted, r.linear, r["mean"]) < 500 for r in scored)


def test_the_chosen_model_is_saved_and_one_race_is_too_few(spark, scratch):
    def land(folder: str, events: range) -> str:
        laps = [(e, "R", d, "7", "AAA", float(lap), 1.0, "SOFT", 1.0, 90_000 + d, float(d), False, False, "1", False, ts(2023, 5, 1))
                for e in events for d in range(1, 9) for lap in (1, 2)]
        return write_tables(spark, folder, laps=laps, entrants=[(e, "R", d, "7", "AAA", "T") for e in events for d in range(1, 9)],
                            calendar=[(e, "S", 2023, e, "A GP", "conventional", "X", ts(2023, 5, e), "feed") for e in events])
    path = f"{scratch}/model"
    report = model_jobs.compare_models(spark, land(f"{scratch}/three", range(1, 4)), path, SMALL)
    assert report.where("chosen").count() == 1
    assert "start_position" in m.load_model(spark, path).feature_names
    with pytest.raises(ValueError, match="two races"):
        model_jobs.compare_models(spark, land(f"{scratch}/one", range(1, 2)), path, SMALL)
