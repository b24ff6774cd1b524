"""Stint features, the fitted feature schema, and the one-row-per-driver-per-race training table.

Fitting brings only bounded values to the Spark driver: three scaling
statistics, the top-n driver ids and the compound vocabulary. They are saved
with the model so that scoring rebuilds exactly the trained columns.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import coerce_numeric

# The model's numeric features, in trained order, before the one-hot families.
NUMERIC_FEATURES = ["stint_avg_lap_time_seconds", "stint_length_normalized", "start_position",
                    "year_normalized"]
DRIVER_CODE_FEATURE = "driver_encoded"
LABEL = "end_position"
OTHER_DRIVER = "OTHER"
DEFAULT_TOP_DRIVERS = 20


def driver_frequency(stints: DataFrame) -> DataFrame:
    """Stint rows per driver over all races (not races per driver)."""
    return stints.groupBy("driver_id").agg(F.count(F.lit(1)).alias("stints"))


def top_drivers(frequency: DataFrame, n: int = DEFAULT_TOP_DRIVERS) -> DataFrame:
    """The n drivers with most stint rows, ties by driver id, ranked 1 to n.

    The ranking window runs over at most n rows after the top-n cut.
    """
    top = frequency.orderBy(F.col("stints").desc(), F.col("driver_id").asc()).limit(n)
    rank = Window.orderBy(F.col("stints").desc(), F.col("driver_id").asc())
    return top.withColumn("rank", F.row_number().over(rank))


def scaling_stats(stints: DataFrame) -> DataFrame:
    """Largest stint length and the year range, over all stints; nulls if there are none."""
    return stints.agg(F.max("stint_length").alias("max_stint_length"),
                      F.min("year").alias("min_year"), F.max("year").alias("max_year"))


@dataclass
class FeatureSchema:
    """Everything fitted on the stints that fixes the model's columns and scaling."""

    max_stint_length: int | None
    min_year: int | None
    max_year: int | None
    top_driver_ids: list[int] = field(default_factory=list)
    compounds: list[str] = field(default_factory=list)
    driver_values: list[str] = field(default_factory=list)

    @property
    def compound_features(self) -> list[str]:
        return [f"compound_{c}" for c in self.compounds]

    @property
    def driver_features(self) -> list[str]:
        return [f"driver_{v}" for v in self.driver_values]

    @property
    def feature_names(self) -> list[str]:
        """Trained feature order: numeric, sorted compounds, driver code, sorted driver flags."""
        return NUMERIC_FEATURES + self.compound_features + [DRIVER_CODE_FEATURE] + self.driver_features

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> FeatureSchema:
        return cls(**json.loads(text))


def fit_feature_schema(stints: DataFrame, n_top: int = DEFAULT_TOP_DRIVERS) -> FeatureSchema:
    """Fit scaling statistics and vocabularies on all stints, in three small jobs.

    What comes back is what the model is made of: three statistics, the count
    of distinct drivers, the top ``n_top`` ids and one name per compound.
    """
    stats = stints.agg(
        F.max("stint_length").alias("max_len"), F.min("year").alias("min_year"),
        F.max("year").alias("max_year"), F.count_distinct("driver_id").alias("drivers"),
    ).first()
    compounds = [r["compound"] for r in stints.select("compound").distinct().collect()]
    top = [int(r["driver_id"]) for r in top_drivers(driver_frequency(stints), n_top).select("driver_id").collect()]
    has_other = stats["drivers"] > len(top)
    driver_values = sorted([str(d) for d in top] + ([OTHER_DRIVER] if has_other else []))
    return FeatureSchema(
        max_stint_length=stats["max_len"], min_year=stats["min_year"], max_year=stats["max_year"],
        top_driver_ids=top, compounds=sorted(compounds), driver_values=driver_values,
    )


def stint_features(stints: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Stint-level features: lap time, scaled length, position change, bucketed driver, scaled year.

    Keeps the stint columns needed by the race-level rollups.
    """
    return stints.select(
        "event_id", "driver_id", "compound", "year", "round", "stint_length", "start_position", "end_position",
        F.col("avg_lap_time").alias("stint_avg_lap_time_seconds"),
        F.try_divide(F.col("stint_length").cast("double"), F.lit(schema.max_stint_length).cast("double"))
        .alias("stint_length_normalized"),
        (F.col("end_position") - F.col("start_position")).alias("position_change"),
        driver_code_text(schema).alias("driver_encoded"),
        F.try_divide((F.col("year") - F.lit(schema.min_year)).cast("double"),
                     F.lit(schema.max_year).cast("double") - F.lit(schema.min_year).cast("double"))
        .alias("year_normalized"),
    )


def _is_top(schema: FeatureSchema) -> F.Column:
    top = [int(i) for i in schema.top_driver_ids]
    return F.col("driver_id").isin(top) if top else F.lit(False)


def driver_code_text(schema: FeatureSchema) -> F.Column:
    """The bucketed driver: its id as text for top drivers, else OTHER."""
    return F.when(_is_top(schema), F.col("driver_id").cast("string")).otherwise(F.lit(OTHER_DRIVER))


def driver_code_number(schema: FeatureSchema) -> F.Column:
    """The bucketed driver read as a number: the id for top drivers, 0 for OTHER."""
    return coerce_numeric(driver_code_text(schema))


def fitted_vocabulary(spark: SparkSession, schema: FeatureSchema) -> DataFrame:
    """The fitted category lists with 1-based ordinals in binary text order."""
    rows = [("compound", v, i + 1) for i, v in enumerate(schema.compounds)]
    rows += [("driver", v, i + 1) for i, v in enumerate(schema.driver_values)]
    return spark.createDataFrame(rows, "kind string, value string, ordinal int")


def feature_order(spark: SparkSession, schema: FeatureSchema) -> DataFrame:
    """The ordered feature names of the model, with 1-based ordinals."""
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(schema.feature_names)],
                                 "feature string, ordinal int")


def spells() -> F.Column:
    """Aggregates a driver's stints of one race into a list in compound order (binary text order).

    A driver has one stint per compound in a race, so the list is short.
    """
    return F.array_sort(F.collect_list(F.struct("compound", "start_position", "end_position")))


def first_start(spells: F.Column) -> F.Column:
    """The first known start position of a list of spells."""
    return F.try_element_at(F.filter(spells, lambda s: s["start_position"].isNotNull()), F.lit(1))["start_position"]


def last_end(spells: F.Column) -> F.Column:
    """The last known end position of a list of spells."""
    return F.try_element_at(F.filter(spells, lambda s: s["end_position"].isNotNull()), F.lit(-1))["end_position"]


def race_results(stints: DataFrame) -> DataFrame:
    """Per race and driver: last known position in compound order (the label), laps, position change."""
    change = F.sum(F.col("end_position") - F.col("start_position"))
    return (stints.groupBy("event_id", "driver_id")
            .agg(spells().alias("_spells"), F.sum("stint_length").alias("total_laps"),
                 F.coalesce(change, F.lit(0.0)).alias("total_position_change"))
            .select("event_id", "driver_id", last_end(F.col("_spells")).alias("end_position"),
                    "total_laps", "total_position_change"))


def race_features(features: DataFrame) -> DataFrame:
    """Per race and driver: mean stint lap time, summed scaled length, first known start, scaled year."""
    return (features.groupBy("event_id", "driver_id")
            .agg(F.avg("stint_avg_lap_time_seconds").alias("stint_avg_lap_time_seconds"),
                 F.sum("stint_length_normalized").alias("stint_length_normalized"),
                 spells().alias("_spells"), F.max("year_normalized").alias("year_normalized"))
            .select("event_id", "driver_id", "stint_avg_lap_time_seconds", "stint_length_normalized",
                    first_start(F.col("_spells")).alias("start_position"), "year_normalized"))


def _texts(values: list[str]) -> F.Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def compound_counts(schema: FeatureSchema, spells: F.Column) -> F.Column:
    """How many spells were run on each compound of the vocabulary, as an array in its order."""
    return F.transform(_texts(schema.compounds),
                       lambda c: F.size(F.filter(spells, lambda s: s["compound"] == c)).cast("bigint"))


def compound_usage(features: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Per race and driver, the stint rows on each vocabulary compound, zeros included (long form)."""
    pairs = F.arrays_zip(_texts(schema.compound_features).alias("feature"),
                         compound_counts(schema, F.col("_spells")).alias("stints"))
    return (features.groupBy("event_id", "driver_id").agg(spells().alias("_spells"))
            .select("event_id", "driver_id", F.inline(pairs)))


def driver_flags(features: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Per race and driver: the bucketed driver flag name and the numeric driver code."""
    return (features.select("event_id", "driver_id").distinct()
            .select("event_id", "driver_id",
                    F.concat(F.lit("driver_"), driver_code_text(schema)).alias("flag"),
                    driver_code_number(schema).alias("driver_encoded")))


def training_frame(features: DataFrame, schema: FeatureSchema, drop_unlabelled: bool = False) -> DataFrame:
    """One row per driver per race: its numeric features, all ``features`` as one array, and the label.

    The array follows ``schema.feature_names``; no column is named after a
    value of the data, so compounds may be spelt in any way. All per-race
    rollups share the (event_id, driver_id) key, so they are one aggregation
    rather than one per feature joined back together. Every null becomes 0, the
    label included, unless ``drop_unlabelled`` removes rows without a known
    label.
    """
    rows = (features.groupBy("event_id", "driver_id")
            .agg(F.max("year").alias("year"), F.max("round").alias("round"),
                 F.avg("stint_avg_lap_time_seconds").alias("stint_avg_lap_time_seconds"),
                 F.sum("stint_length_normalized").alias("stint_length_normalized"),
                 F.max("year_normalized").alias("year_normalized"), spells().alias("_spells"))
            .withColumns({"start_position": first_start(F.col("_spells")), LABEL: last_end(F.col("_spells")),
                          DRIVER_CODE_FEATURE: driver_code_number(schema)}))
    if drop_unlabelled:
        rows = rows.where(F.col(LABEL).isNotNull())
    flags = F.transform(_texts(schema.driver_values), lambda v: (v == driver_code_text(schema)).cast("double"))
    rows = rows.fillna(0.0, subset=[*NUMERIC_FEATURES, LABEL])
    numbers = [F.col(name).cast("double") for name in NUMERIC_FEATURES]
    return rows.select(
        "event_id", "driver_id", "year", "round",
        *[number.alias(name) for number, name in zip(numbers, NUMERIC_FEATURES)], DRIVER_CODE_FEATURE,
        F.concat(F.array(*numbers), compound_counts(schema, F.col("_spells")).cast("array<double>"),
                 F.array(DRIVER_CODE_FEATURE), flags).alias("features"),
        F.col(LABEL).cast("double").alias(LABEL))


def training_table(rows: DataFrame, schema: FeatureSchema) -> DataFrame:
    """The training rows with the one-hot families as two maps instead of the array."""
    def as_map(names: list[str]) -> F.Column:
        first = schema.feature_names.index(names[0]) + 1 if names else 1
        return F.map_from_arrays(_texts(names), F.slice("features", first, len(names)))
    return rows.select(
        "event_id", "driver_id", "year", "round", *NUMERIC_FEATURES, DRIVER_CODE_FEATURE, LABEL,
        as_map(schema.compound_features).alias("compounds"),
        as_map(schema.driver_features).alias("driver_flags"),
    )
