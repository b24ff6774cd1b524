"""Finishing-position model: split, fit, score, evaluate, explain, save and load.

The model is an MLlib pipeline of a vector assembler over the trained feature
order and a random regression forest. It is saved together with the fitted
feature schema (vocabularies and scaling statistics), so scoring rebuilds the
trained columns exactly.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import result_tier, seeded_bucket, seeded_normal_pair
from pitwall.sources import versions
from pitwall.operators.features import (DRIVER_CODE_FEATURE, LABEL, NUMERIC_FEATURES, OTHER_DRIVER,
                                        FeatureSchema)

ROW_KEY = ("event_id", "driver_id")
SPLIT_SEED = 42
TEST_PERCENT = 20


@dataclass
class ForestSettings:
    """Forest settings: 100 trees, seed 42, every split considering all features.

    Depth and threshold resolution are capped because MLlib grows trees level
    by level and bins continuous features.
    """

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64
    rows_per_partition: int = 20_000


@dataclass
class PositionModel:
    pipeline: PipelineModel
    schema: FeatureSchema

    @property
    def feature_names(self) -> list[str]:
        return self.schema.feature_names

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``; ``features`` holds the trained features in trained order."""
        return self.pipeline.transform(with_vector(rows)).drop("_vector")


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_vector", array_to_vector("features"))


def holdout_split(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Label each (event_id, driver_id) row 'test' or 'train' from a seeded hash of its key.

    About ``TEST_PERCENT`` percent are test rows; the assignment ignores
    partitioning and row order.
    """
    bucket = seeded_bucket(seed, F.col("event_id"), F.col("driver_id"))
    return rows.withColumn("split", F.when(bucket < TEST_PERCENT, F.lit("test")).otherwise(F.lit("train")))


def fit_partitions(rows: int, settings: ForestSettings) -> int:
    return -(-rows // settings.rows_per_partition)


def require_rows(rows: DataFrame) -> None:
    """Fail clearly when there is nothing to train on."""
    if rows.isEmpty():
        raise ValueError("no training rows: there are no stints to train on; ingest stints first")


def fit_position_model(training: DataFrame, schema: FeatureSchema,
                       settings: ForestSettings | None = None) -> PositionModel:
    """Fit the forest on the train split of the training rows.

    Rows are hash-partitioned by key and sorted, so the forest's per-partition
    sampling sees the same rows in the same order on any input partitioning.
    The number of partitions follows from the number of rows alone.
    """
    settings = settings or ForestSettings()
    train = holdout_split(training, settings.seed).where(F.col("split") == "train")
    return PositionModel(fit_forest(train, settings), schema)


def fit_forest(train: DataFrame, settings: ForestSettings, key: Sequence[str] = ROW_KEY) -> PipelineModel:
    """Fit a forest of ``end_position`` on the ``features`` arrays of all given rows."""
    forest = RandomForestRegressor(
        featuresCol="_vector", labelCol=LABEL, predictionCol="prediction",
        numTrees=settings.num_trees, seed=settings.seed, featureSubsetStrategy="all",
        maxDepth=settings.max_depth, maxBins=settings.max_bins)
    return fit_in_order(train, forest, settings, key)


def fit_in_order(train: DataFrame, estimator: Estimator, settings: ForestSettings,
                 key: Sequence[str] = ROW_KEY) -> PipelineModel:
    """Fit an estimator on rows dealt out and sorted by key, so that the input's partitioning changes nothing."""
    require_rows(train)
    train = train.repartition(fit_partitions(train.count(), settings), *key).sortWithinPartitions(*key)
    return Pipeline(stages=[estimator]).fit(with_vector(train))


def score_holdout(model: PositionModel, training: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Prediction for every training row beside its label and split."""
    return (model.predict(holdout_split(training, seed))
            .select("event_id", "driver_id", "split", F.col(LABEL).alias("label"), "prediction"))


def mean_abs_error(scored: DataFrame) -> DataFrame:
    """Per split: rows, mean absolute error, and the error of predicting the mean train label."""
    mean_train = scored.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    baseline = F.abs(F.col("label") - F.lit(mean_train)) if mean_train is not None else F.lit(None)
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("mae"),
                 F.avg(baseline.cast("double")).alias("baseline_mae")))


def feature_importance(spark: SparkSession, model: PositionModel) -> DataFrame:
    """Impurity importance of every trained feature, ranked, ties by feature name."""
    weights = model.pipeline.stages[-1].featureImportances.toArray()
    rows = [(name, float(weights[i])) for i, name in enumerate(model.feature_names)]
    ranked = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(order))


def top_features(importance: DataFrame, n: int = 10) -> DataFrame:
    return importance.where(F.col("rank") <= n)


def holdout_race_ranking(scored: DataFrame) -> DataFrame:
    """Per test race, the predicted order of its test rows beside the order of their labels."""
    test = scored.where(F.col("split") == "test")
    by_prediction = Window.partitionBy("event_id").orderBy("prediction", "driver_id")
    by_label = Window.partitionBy("event_id").orderBy("label", "driver_id")
    return test.select("event_id", "driver_id",
                       F.row_number().over(by_prediction).alias("predicted_rank"),
                       F.row_number().over(by_label).alias("label_rank"))


# Saving and loading


def save_model(model: PositionModel, path: str) -> None:
    """Save the pipeline, the fitted feature schema and, for trees, the feature importances as the newest model under ``path``.

    Each save is a new version folder; the newest logged save is the one
    that loads, and nothing earlier is deleted.
    """
    spark = SparkSession.getActiveSession()
    version = versions.new_version_id()
    folder = versions.version_folder(path, version)
    model.pipeline.write().save(os.path.join(folder, "pipeline"))
    (spark.createDataFrame([(model.schema.to_json(),)], "feature_schema string")
     .coalesce(1).write.json(os.path.join(folder, "feature_schema")))
    if hasattr(model.pipeline.stages[-1], "featureImportances"):
        feature_importance(spark, model).coalesce(1).write.json(os.path.join(folder, "feature_importance"))
    versions.log_version(spark, path, version)


def saved_importance(spark: SparkSession, path: str) -> DataFrame:
    """The feature importances saved with the newest model under ``path``."""
    folder = versions.version_folder(path, versions.current_version(spark, path))
    return spark.read.schema("feature string, importance double, rank int").json(os.path.join(folder, "feature_importance"))


def load_model(spark: SparkSession, path: str) -> PositionModel:
    """Load the newest saved model; a location without one is an error telling to train first."""
    version = versions.current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model at {path}: train the position model first")
    folder = versions.version_folder(path, version)
    pipeline = PipelineModel.load(os.path.join(folder, "pipeline"))
    text = spark.read.schema("feature_schema string").json(os.path.join(folder, "feature_schema")).first()
    return PositionModel(pipeline, FeatureSchema.from_json(text[0]))


# Scoring coming races

# Assumed race plan of every entrant of a coming race: typical pace and stint
# length with noise, the current season, and a two-stop MEDIUM and SOFT plan.
SCENARIO_LAP_TIME = 90.0
SCENARIO_LAP_TIME_SD = 2.0
SCENARIO_STINT_LENGTH = 0.5
SCENARIO_STINT_LENGTH_SD = 0.1
SCENARIO_YEAR = 1.0
SCENARIO_COMPOUNDS = {"compound_HARD": 0.0, "compound_MEDIUM": 1.0, "compound_SOFT": 1.0}


def scenario_features(grid: DataFrame, schema: FeatureSchema, seed: int = SPLIT_SEED) -> DataFrame:
    """Assumed feature rows for each entrant of a coming race, with its grid position."""
    z1, z2 = seeded_normal_pair(seed, F.col("event_id"), F.col("driver_id"))
    known = [v for v in schema.driver_values if v != OTHER_DRIVER]
    in_vocab = F.col("driver_id").cast("string").isin(known) if known else F.lit(False)
    return grid.select(
        "event_id", "driver_id",
        F.col("start_position").cast("double").alias("start_position"),
        (F.lit(SCENARIO_LAP_TIME) + F.lit(SCENARIO_LAP_TIME_SD) * z1).alias("stint_avg_lap_time_seconds"),
        (F.lit(SCENARIO_STINT_LENGTH) + F.lit(SCENARIO_STINT_LENGTH_SD) * z2).alias("stint_length_normalized"),
        F.lit(SCENARIO_YEAR).alias("year_normalized"),
        *[F.lit(v).alias(k) for k, v in SCENARIO_COMPOUNDS.items()],
        F.when(in_vocab, F.col("driver_id").cast("double")).otherwise(F.lit(0.0)).alias(DRIVER_CODE_FEATURE),
        F.when(in_vocab, F.concat(F.lit("driver_"), F.col("driver_id").cast("string")))
        .otherwise(F.lit(f"driver_{OTHER_DRIVER}")).alias("driver_bucket"),
    )


def scenario_columns(schema: FeatureSchema) -> list[str]:
    """Feature columns that scoring rows supply, before alignment."""
    flags = [f"driver_{v}" for v in schema.driver_values if v != OTHER_DRIVER] + [f"driver_{OTHER_DRIVER}"]
    return NUMERIC_FEATURES + list(SCENARIO_COMPOUNDS) + [DRIVER_CODE_FEATURE] + flags


def feature_alignment(spark: SparkSession, schema: FeatureSchema, trained: list[str]) -> DataFrame:
    """How scoring columns map onto the trained features: provided, zero-filled or dropped."""
    supplied = scenario_columns(schema)
    rows = [(f, i + 1, "provided" if f in supplied else "zero_filled") for i, f in enumerate(trained)]
    rows += [(f, None, "dropped") for f in supplied if f not in trained]
    return spark.createDataFrame(rows, "feature string, ordinal int, status string")


def aligned_scoring_rows(scenario: DataFrame, schema: FeatureSchema, trained: list[str], *kept: str) -> DataFrame:
    """Scoring rows whose ``features`` are the trained ones in trained order; missing ones are 0.

    Columns named in ``kept`` stay."""
    supplied = set(scenario_columns(schema))
    columns = []
    for name in trained:
        if name.startswith("driver_") and name != DRIVER_CODE_FEATURE and name in supplied:
            columns.append(F.when(F.col("driver_bucket") == F.lit(name), 1.0).otherwise(0.0))
        elif name in supplied:
            columns.append(F.col(name).cast("double"))
        else:
            columns.append(F.lit(0.0))
    return scenario.select("event_id", "driver_id", F.col("start_position").cast("int").alias("_grid"), *kept,
                           F.array(*columns).alias("features"))


def zero_filled_features(schema: FeatureSchema) -> list[str]:
    """Trained features that scoring rows do not supply, so that they are filled with 0."""
    supplied = set(scenario_columns(schema))
    return [name for name in schema.feature_names if name not in supplied]


def tyre_plans() -> dict[str, list[str]]:
    """Every non-empty set of the scenario's compounds, by its name such as ``HARD+SOFT``."""
    features = list(SCENARIO_COMPOUNDS)
    chosen = [c for n in range(1, len(features) + 1) for c in combinations(features, n)]
    return {"+".join(name.removeprefix("compound_") for name in plan): list(plan) for plan in chosen}


def tyre_plan_comparison(model: PositionModel, grid: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """The predicted position of every entrant under each tyre plan, with the plans ranked per driver."""
    plans = F.array(*[F.struct(F.lit(name).alias("plan"), *[F.lit(float(c in chosen)).alias(c) for c in SCENARIO_COMPOUNDS])
                      for name, chosen in tyre_plans().items()])
    planned = (scenario_features(grid, model.schema, seed).drop(*SCENARIO_COMPOUNDS).select("*", F.inline(plans)))
    order = Window.partitionBy("event_id", "driver_id").orderBy("prediction", "plan")
    return (model.predict(aligned_scoring_rows(planned, model.schema, model.feature_names, "plan"))
            .select("event_id", "driver_id", "plan", F.col("prediction").alias("predicted_position"),
                    F.row_number().over(order).alias("plan_rank")))


# Backtest


KNOWN_BEFORE = ["qualifying_position", "races_before", "mean_finish", "recent_finish", "circuit_finish"]


def backtest(known: DataFrame, settings: ForestSettings | None = None) -> DataFrame:
    """Predict each season's finishes with a forest trained on earlier seasons only.

    ``known`` has ``event_id, driver_id, year, finish`` and the features known
    before each race, nulls counting as 0. Seasons without an earlier known
    finish are left out. There is one fit per season.
    """
    rows = known.withColumns({"features": F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in KNOWN_BEFORE]),
                              LABEL: F.col("finish")})
    scored = predict_seasons(rows, settings or ForestSettings())
    order = Window.partitionBy("event_id").orderBy("prediction", F.asc_nulls_last("qualifying_position"), "driver_id")
    return scored.select("event_id", "driver_id", "year", "finish", F.col("prediction").alias("predicted_finish"),
                         F.row_number().over(order).alias("predicted_rank"), "qualifying_position")


def predict_seasons(rows: DataFrame, settings: ForestSettings, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """``rows`` with the ``prediction`` of a forest fitted on the labelled rows of earlier seasons.

    Seasons without an earlier labelled row are left out. ``key`` identifies a row.
    """
    labelled = F.col(LABEL).isNotNull()
    years = sorted(r[0] for r in rows.select("year").distinct().collect())
    first = rows.where(labelled).agg(F.min("year")).first()[0]
    parts = []
    for year in years:
        if first is None or year <= first:
            continue
        forest = fit_forest(rows.where((F.col("year") < year) & labelled), settings, key)
        parts.append(forest.transform(with_vector(rows.where(F.col("year") == year))))
    return reduce(DataFrame.unionByName, parts) if parts else rows.limit(0).withColumn("prediction", F.lit(0.0))


def backtest_errors(scored: DataFrame) -> DataFrame:
    """Per season, the mean absolute error of the predictions and that of taking the qualifying order."""
    return (scored.where("finish is not null").groupBy("year")
            .agg(F.avg(F.abs(F.col("finish") - F.col("predicted_finish"))).alias("mae"),
                 F.avg(F.abs(F.col("finish") - F.col("qualifying_position"))).alias("qualifying_mae")))


def rank_predictions(scored: DataFrame) -> DataFrame:
    """Positions 1 to n per race by prediction; equal predictions keep grid order."""
    order = Window.partitionBy("event_id").orderBy("predicted_position", "start_position")
    return (scored.withColumn("position", F.row_number().over(order))
            .withColumn("indicator", result_tier(F.col("position"))))


def predict_races(model: PositionModel, lists: DataFrame, grid: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Ranked, tiered predicted finishing order of every coming race with an entry list."""
    trained = model.feature_names
    rows = aligned_scoring_rows(scenario_features(grid, model.schema, seed), model.schema, trained)
    scored = (model.predict(rows)
              .select("event_id", "driver_id", F.col("_grid").alias("start_position"),
                      F.col("prediction").alias("predicted_position")))
    named = scored.join(lists.select("event_id", "race_name"), "event_id")
    return rank_predictions(named).select("event_id", "race_name", "driver_id", "start_position",
                                          "predicted_position", "position", "indicator")
