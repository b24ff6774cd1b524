"""Comparison of several kinds of model on races that they were not fitted on."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.features import LABEL, FeatureSchema
from pitwall.operators.model import ForestSettings, PositionModel, fit_forest, fit_in_order, with_vector

FOLDS = 5
INPUT = {"featuresCol": "_vector", "labelCol": LABEL, "predictionCol": "prediction"}


def fit_boosted(rows: DataFrame, settings: ForestSettings) -> PipelineModel:
    """Trees fitted one after the other, each to what the ones before it got wrong."""
    return fit_in_order(rows, GBTRegressor(**INPUT, maxIter=20, maxDepth=5, seed=settings.seed), settings)


def fit_linear(rows: DataFrame, settings: ForestSettings) -> PipelineModel:
    """Linear regression; a slight penalty settles features that follow from each other."""
    return fit_in_order(rows, LinearRegression(**INPUT, regParam=0.01), settings)


MODELS: dict[str, Callable[[DataFrame, ForestSettings], PipelineModel]] = {
    "boosted": fit_boosted, "forest": fit_forest, "linear": fit_linear}


def race_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``event_id, fold``: races numbered from 0 by id, modulo ``folds``.

    Races are sorted in parts; a part's first number follows from the sizes of
    the parts before it.
    """
    place = F.monotonically_increasing_id()  # the part in the upper bits, the row within it in the lower 33
    races = (rows.select("event_id").distinct().orderBy("event_id").withColumn("place", place).checkpoint()
             .withColumns({"part": F.shiftright("place", 33), "row": F.col("place").bitwiseAND((1 << 33) - 1)}))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = races.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return races.join(first, "part").select("event_id", ((F.col("first") + F.col("row")) % folds).alias("fold"))


def cross_predictions(training: DataFrame, schema: FeatureSchema, settings: ForestSettings) -> DataFrame:
    """The label of every row and what each model says that was fitted on the rows of other folds."""
    rows = training.join(race_folds(training), "event_id").checkpoint()
    folds = sorted(row[0] for row in rows.select("fold").distinct().collect())
    if len(folds) < 2:
        raise ValueError("models cannot be compared: it takes rows of at least two races; ingest more races first")
    start = F.col("features")[schema.feature_names.index("start_position")]
    parts = []
    for fold in folds:
        fitted = rows.where(F.col("fold") != fold)
        part = with_vector(rows.where(F.col("fold") == fold)).withColumns({"mean": F.lit(fitted.agg(F.avg(LABEL)).first()[0]), "start": start})
        for name, fit in MODELS.items():
            part = fit(fitted, settings).transform(part).withColumnRenamed("prediction", name)
        parts.append(part.select("event_id", "driver_id", LABEL, "mean", "start", *MODELS))
    return reduce(DataFrame.unionAll, parts)


def compare_models(training: DataFrame, schema: FeatureSchema, settings: ForestSettings | None = None) -> tuple[DataFrame, PositionModel]:
    """``model, rows, mae, chosen`` for each kind of model, and the best kind fitted on all rows.

    Two simple rules, the mean label and the start position, are judged too but
    never chosen. Equal errors go to the first model by name.
    """
    settings, names = settings or ForestSettings(), [*MODELS, "mean", "start"]
    scored = cross_predictions(training, schema, settings)
    # Added up as decimals, so that the order of the rows never shows.
    mae = {name: F.avg(F.abs(F.col(LABEL) - F.col(name)).cast("decimal(24,10)")).cast("double") for name in names}
    errors = scored.agg(F.count("*").alias("rows"), *[error.alias(name) for name, error in mae.items()]).first()
    best = min(MODELS, key=lambda name: (errors[name], name))
    report = training.sparkSession.createDataFrame([(name, errors["rows"], errors[name], name == best) for name in names],
                                                   "model string, rows long, mae double, chosen boolean")
    return report, PositionModel(MODELS[best](training, settings), schema)
