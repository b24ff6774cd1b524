"""Training and scoring jobs over one root folder of timing tables.

``train_position_model`` is the whole training job: stints, features, the
training table (written once to the shared folder to cut its lineage, since
the forest reads it many times), the seeded split, the fit, evaluation and
the save. Scoring jobs load the saved model.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import entry_lists as el
from pitwall.operators import model as m
from pitwall.operators import live_forecast, model_choice
from pitwall.operators.features import FeatureSchema
from pitwall.plans import reports
from pitwall.plans.race_data import RaceData
from pitwall.session import new_work_dir, shared_root
from pitwall.sources.tables import table_state

log = logging.getLogger(__name__)


@dataclass
class TrainingRun:
    """A fitted model, where it was saved, and the training rows it was fitted on."""

    model: m.PositionModel
    model_path: str
    training: DataFrame

    @property
    def schema(self) -> FeatureSchema:
        return self.model.schema


_RUNS: dict[tuple, TrainingRun] = {}


def train(spark: SparkSession, root: str, model_path: str | None = None,
          settings: m.ForestSettings | None = None) -> TrainingRun:
    """Build the training rows, fit the forest on the train split and save it.

    The feature importances are saved with the model and logged. Within one
    application the run for the same inputs is reused, so the reports that need
    the model do not refit it; any change of an input file trains again.
    """
    settings = settings or m.ForestSettings()
    key = (spark.sparkContext.applicationId, root, model_path, tuple(vars(settings).items()),
           *[table_state(spark, root, name) for name in ("calendar", "entrants", "laps")])
    if key in _RUNS:
        return _RUNS[key]
    shared_root(spark)
    data = RaceData(spark, root)
    training = data.training_frame().checkpoint(eager=True)
    model = m.fit_position_model(training, data.feature_schema, settings)
    path = model_path or new_work_dir(spark, "position-model")
    m.save_model(model, path)
    for row in m.top_features(m.feature_importance(spark, model)).orderBy("rank").collect():
        log.info("feature %d: %s, importance %.4f", row["rank"], row["feature"], row["importance"])
    run = TrainingRun(model, path, training)
    _RUNS[key] = run
    return run


def train_position_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train and save; report rows and mean absolute error per split."""
    run = train(spark, root, model_path)
    scored = m.score_holdout(run.model, run.training)
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae")))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return m.holdout_split(RaceData(spark, root).stints.select("event_id", "driver_id").distinct())


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    run = train(spark, root)
    return m.score_holdout(run.model, run.training)


def mean_abs_error(spark: SparkSession, root: str) -> DataFrame:
    return m.mean_abs_error(score_holdout(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return m.feature_importance(spark, train(spark, root).model)


def top_features(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return m.top_features(feature_importance(spark, root), n)


def holdout_race_ranking(spark: SparkSession, root: str) -> DataFrame:
    return m.holdout_race_ranking(score_holdout(spark, root))


def model_roundtrip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Save the model, load it back, and score the training rows with both."""
    run = train(spark, root)
    path = model_path or new_work_dir(spark, "model-roundtrip")
    m.save_model(run.model, path)
    loaded = m.load_model(spark, path)
    if loaded.feature_names != run.model.feature_names:
        raise AssertionError("loaded feature names differ from the trained order")
    before = run.model.predict(run.training).select("event_id", "driver_id",
                                                    F.col("prediction").alias("prediction_saved"))
    after = loaded.predict(run.training).select("event_id", "driver_id",
                                                F.col("prediction").alias("prediction_loaded"))
    return before.join(after, ["event_id", "driver_id"])


def scenario_features(spark: SparkSession, root: str, seed: int = m.SPLIT_SEED,
                      default_drivers: Sequence[int] = ()) -> DataFrame:
    data = RaceData(spark, root)
    lists = el.latest_entry_lists(data.tables.entry_lists, default_drivers)
    return m.scenario_features(el.grid_positions(lists), data.feature_schema, seed)


def scoring_feature_alignment(spark: SparkSession, root: str) -> DataFrame:
    schema = RaceData(spark, root).feature_schema
    return m.feature_alignment(spark, schema, schema.feature_names)


def predict_races(spark: SparkSession, root: str, model_path: str | None = None,
                  default_drivers: Sequence[int] = (), seed: int = m.SPLIT_SEED) -> DataFrame:
    """Whole scoring job: latest entry lists to ranked, tiered predicted finishing orders.

    Loads the saved model; without ``model_path`` the model is trained on the
    same tables first. Trained features that the lists cannot supply are 0 and
    logged.
    """
    path = model_path or train(spark, root).model_path
    model = m.load_model(spark, path)
    if missing := m.zero_filled_features(model.schema):
        log.warning("features filled with 0: %s", ", ".join(missing))
    lists = el.latest_entry_lists(RaceData(spark, root).tables.entry_lists, default_drivers)
    return m.predict_races(model, lists, el.grid_positions(lists), seed)


def tyre_plan_comparison(spark: SparkSession, root: str, model_path: str | None = None,
                         default_drivers: Sequence[int] = (), seed: int = m.SPLIT_SEED) -> DataFrame:
    """Which tyre plan the saved model expects to serve each entrant of the coming races best."""
    model = m.load_model(spark, model_path or train(spark, root).model_path)
    lists = el.latest_entry_lists(RaceData(spark, root).tables.entry_lists, default_drivers)
    return m.tyre_plan_comparison(model, el.grid_positions(lists), seed)


def backtest_races(spark: SparkSession, root: str, settings: m.ForestSettings | None = None) -> DataFrame:
    """How well each past season could have been predicted from the seasons before it.

    The mean absolute error of every season is logged beside that of the qualifying order.
    """
    shared_root(spark)
    finishes = reports.race_results_lap_order(spark, root).select("event_id", "driver_id", F.col("end_position").alias("finish"))
    known = (reports.pre_race_features(spark, root).join(finishes, ["event_id", "driver_id"], "left")
             .join(RaceData(spark, root).calendar.select("event_id", "year"), "event_id").checkpoint())
    scored = m.backtest(known, settings).checkpoint()
    for row in m.backtest_errors(scored).orderBy("year").collect():
        log.info("season %d: error %s, qualifying order %s", row["year"], row["mae"], row["qualifying_mae"])
    return scored.drop("qualifying_position")


def in_race_forecast(spark: SparkSession, root: str, settings: m.ForestSettings | None = None) -> DataFrame:
    """The finishing order as it could have been predicted after each lap of every race.

    Errors by season and quarter of the race are logged beside those of the running order.
    """
    data, path = RaceData(spark, root), os.path.join(new_work_dir(spark, "in-race-forecast"), "laps")
    rows = live_forecast.forecast_rows(data.clean_laps, data.calendar, reports.pre_race_features(spark, root))
    rows.write.partitionBy("year").parquet(path)  # so that each fit reads its own seasons only
    forecast = live_forecast.in_race_forecast(spark.read.schema(rows.schema).parquet(path), settings).checkpoint()
    for row in live_forecast.forecast_errors(forecast).orderBy("year", "quarter").collect():
        log.info("season %d, quarter %d of the race: error %s, running order %s", row["year"], row["quarter"], row["mae"],
                 row["running_order_mae"])
    return forecast.drop("year", "running_place")


def compare_models(spark: SparkSession, root: str, model_path: str | None = None,
                   settings: m.ForestSettings | None = None) -> DataFrame:
    """Judge several kinds of model on races they were not fitted on; fit the best on all rows and save it."""
    shared_root(spark)
    data = RaceData(spark, root)
    report, best = model_choice.compare_models(data.training_frame().checkpoint(), data.feature_schema, settings)
    m.save_model(best, model_path or new_work_dir(spark, "chosen-model"))
    return report


def missing_input_guard(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Check the two inputs training and scoring need, with the message each failure gives.

    One row per check: stints to train on in the tables, and a saved model at
    ``model_path`` (a fresh, empty location when not given).
    """
    data = RaceData(spark, root)
    checks = []
    try:
        m.require_rows(data.stints)
        checks.append(("stints_to_train_on", True, None))
    except ValueError as err:
        checks.append(("stints_to_train_on", False, str(err)))
    path = model_path or os.path.join(new_work_dir(spark, "no-model"), "model")
    try:
        m.load_model(spark, path)
        checks.append(("saved_model", True, None))
    except FileNotFoundError as err:
        checks.append(("saved_model", False, str(err)))
    return spark.createDataFrame(checks, "check string, passed boolean, message string")
