"""Checks of the finishing-position model that SQL cannot state: ranges, accuracy against a
baseline, importances, determinism, persistence and the guards."""

from __future__ import annotations

import os

import pytest
from conftest import ts, write_tables
from pyspark.sql import functions as F

from pitwall.operators import model as m
from pitwall.operators.features import FeatureSchema
from pitwall.plans import model_jobs, reports


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return model_jobs.train(spark, os.path.join(data_dir, "sf0.01"))


def test_predictions_lie_within_train_labels_and_beat_the_mean(spark, trained):
    scored = m.score_holdout(trained.model, trained.training)
    bounds = scored.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    outside = scored.where((F.col("prediction") < bounds[0] - 1e-9) | (F.col("prediction") > bounds[1] + 1e-9))
    assert outside.count() == 0
    errors = {r.split: r for r in m.mean_abs_error(scored).collect()}
    assert errors["test"].mae < errors["test"].baseline_mae
    assert errors["train"].rows + errors["test"].rows == trained.training.count()


def test_equal_features_get_equal_predictions(spark, trained):
    rows = trained.training.limit(1)
    twice = rows.unionByName(rows.withColumn("driver_id", F.col("driver_id") + 1))
    assert len({r.prediction for r in trained.model.predict(twice).collect()}) == 1


def test_importances_sum_to_one_and_rank_every_feature(spark, trained):
    rows = m.feature_importance(spark, trained.model).collect()
    assert [r.feature for r in sorted(rows, key=lambda r: r.rank)][:1] == ["start_position"]
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert {r.feature for r in rows} == set(trained.schema.feature_names)
    train = m.holdout_split(trained.training).where("split = 'train'")
    names = trained.schema.feature_names
    spread = train.agg(*[F.countDistinct(F.col("features")[i]) for i in range(len(names))]).first()
    constant = [name for name, values in zip(names, spread) if values <= 1]
    by_name = {r.feature: r.importance for r in rows}
    assert all(by_name[f] == 0.0 for f in constant)
    top = m.top_features(m.feature_importance(spark, trained.model), 3).collect()
    assert sorted(r.rank for r in top) == [1, 2, 3]


def test_saved_model_scores_identically(spark, trained, scratch):
    path = os.path.join(scratch, "model")
    m.save_model(trained.model, path)
    m.save_model(trained.model, path)
    loaded = m.load_model(spark, path)
    assert loaded.feature_names == trained.schema.feature_names
    assert loaded.schema == trained.schema
    before = trained.model.predict(trained.training).select("event_id", "driver_id", "prediction")
    after = loaded.predict(trained.training).select("event_id", "driver_id", F.col("prediction").alias("p2"))
    assert before.join(after, ["event_id", "driver_id"]).where("prediction != p2").count() == 0


def test_loading_without_a_saved_model_says_to_train_first(spark, scratch):
    with pytest.raises(FileNotFoundError, match="train"):
        m.load_model(spark, os.path.join(scratch, "nothing-here"))


def test_training_without_stints_fails_clearly(spark, scratch):
    root = write_tables(spark, scratch)
    with pytest.raises(ValueError, match="no stints"):
        model_jobs.train(spark, root)


def test_same_model_on_any_input_partitioning(spark, trained):
    settings = m.ForestSettings(num_trees=10)
    one = m.fit_position_model(trained.training.repartition(3), trained.schema, settings)
    two = m.fit_position_model(trained.training.repartition(11, "year").orderBy(F.rand(7)), trained.schema, settings)
    a = one.predict(trained.training).select("event_id", "driver_id", "prediction")
    b = two.predict(trained.training).select("event_id", "driver_id", F.col("prediction").alias("p2"))
    assert a.join(b, ["event_id", "driver_id"]).where("prediction != p2").count() == 0


def test_a_planted_signal_ranks_first(spark):
    schema = FeatureSchema(max_stint_length=10, min_year=2020, max_year=2024, compounds=["SOFT"],
                           driver_values=["OTHER"])
    rows = (spark.range(600).select(
        (F.col("id") % 30).alias("event_id"), F.col("id").alias("driver_id"),
        F.rand(1).alias("stint_avg_lap_time_seconds"), F.rand(2).alias("stint_length_normalized"),
        F.floor(F.rand(3) * 20 + 1).alias("start_position"), F.lit(1.0).alias("year_normalized"),
        F.lit(1.0).alias("compound_SOFT"), F.lit(0.0).alias("driver_encoded"), F.lit(1.0).alias("driver_OTHER"))
        .withColumn("end_position", F.col("start_position") + F.rand(4))
        .withColumn("features", F.array(*schema.feature_names).cast("array<double>")))
    model = m.fit_position_model(rows, schema, m.ForestSettings(num_trees=20, max_depth=6))
    ranked = sorted(m.feature_importance(spark, model).collect(), key=lambda r: r.rank)
    assert ranked[0].feature == "start_position"
    assert ranked[0].importance > 0.8


def test_mean_absolute_error_example(spark):
    scored = spark.createDataFrame([("train", 1.0, 1.5), ("train", 2.0, 2.0), ("train", 3.0, 5.0)],
                                   "split string, label double, prediction double")
    row = m.mean_abs_error(scored).first()
    assert row.mae == pytest.approx(0.833333, abs=1e-6)
    assert row.baseline_mae == pytest.approx(2 / 3)


def test_split_ignores_partitioning_and_keeps_about_a_fifth(spark):
    rows = spark.range(5000).select(F.lit(5000000007).alias("event_id"), F.col("id").alias("driver_id"))
    a = m.holdout_split(rows.repartition(7)).collect()
    b = m.holdout_split(rows.coalesce(1).orderBy(F.desc("driver_id"))).collect()
    assert sorted(a) == sorted(b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.17 < share < 0.23


def test_split_of_the_documented_key(spark):
    row = spark.createDataFrame([(5000000007, 2003192548294043)], "event_id bigint, driver_id bigint")
    bucket = int("2597698666") % 100
    assert m.holdout_split(row).first().split == ("test" if bucket < 20 else "train")


def test_compounds_in_any_spelling_are_features_of_their_own(spark, scratch):
    laps = [(1, "R", driver, "7", "AAA", float(lap), 1.0, ["SOFT", "Soft", "C3.5"][lap % 3], 1.0, 90_000 + driver, float(driver),
             False, False, "1", False, ts(2023, 5, 1)) for driver in range(1, 12) for lap in range(1, 7)]
    root = write_tables(spark, scratch, laps=laps, entrants=[(1, "R", d, "7", "AAA", "T") for d in range(1, 12)],
                        calendar=[(1, "S", 2023, 1, "A GP", "conventional", "X", ts(2023, 5, 1), "feed")])
    run = model_jobs.train(spark, root, settings=m.ForestSettings(num_trees=2))
    assert run.schema.compounds == ["C3.5", "SOFT", "Soft"]
    assert {tuple(r.features[4:7]) for r in run.training.collect()} == {(1.0, 1.0, 1.0)}
    table = reports.training_table(spark, root).first()
    assert table.compounds == {"compound_C3.5": 1.0, "compound_SOFT": 1.0, "compound_Soft": 1.0}


def test_new_laps_train_a_new_model(spark, scratch):
    def land(folder, drivers):
        laps = [(1, "R", d, "7", "AAA", float(lap), 1.0, "SOFT", 1.0, 90_000, float(d), False, False, "1", False, ts(2023, 5, 1))
                for d in drivers for lap in (1, 2)]
        return write_tables(spark, folder, laps=laps, entrants=[(1, "R", d, "7", "AAA", "T") for d in drivers],
                            calendar=[(1, "S", 2023, 1, "A GP", "conventional", "X", ts(2023, 5, 1), "feed")])
    settings = m.ForestSettings(num_trees=2)
    first = model_jobs.train(spark, land(scratch, range(10)), settings=settings)
    assert model_jobs.train(spark, scratch, settings=settings) is first
    assert first.training.count() == 10
    assert model_jobs.train(spark, land(scratch, range(15)), settings=settings).training.count() == 15


def test_more_rows_give_more_partitions():
    settings = m.ForestSettings(rows_per_partition=100)
    assert [m.fit_partitions(rows, settings) for rows in (1, 100, 101, 1000)] == [1, 1, 2, 10]


def test_training_saves_its_importances(spark, trained):
    saved = {tuple(r) for r in m.saved_importance(spark, trained.model_path).collect()}
    assert saved == {tuple(r) for r in m.feature_importance(spark, trained.model).collect()}
