"""Lazily built, shared intermediate tables of one analysis over a landed root folder.

Each property is a DataFrame plan, built once per ``RaceData`` and reused by
the jobs that need it; nothing runs until a job asks for rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import features as feat
from pitwall.operators import laps as lap_ops
from pitwall.operators import stints as stint_ops
from pitwall.operators.calendar import RACE_SESSION, race_calendar
from pitwall.session import shared_root
from pitwall.sources.tables import RaceTables


class RaceData:
    """Shared plans over one root folder of timing tables."""

    def __init__(self, spark: SparkSession, root: str, n_top_drivers: int = feat.DEFAULT_TOP_DRIVERS):
        self.spark = spark
        self.root = root
        self.tables = RaceTables(spark, root)
        self.n_top_drivers = n_top_drivers

    @cached_property
    def calendar(self) -> DataFrame:
        return self.tables.calendar

    @cached_property
    def races(self) -> DataFrame:
        return race_calendar(self.calendar)

    def session_laps(self, session: str = RACE_SESSION) -> DataFrame:
        """Clean laps of one session with all columns."""
        return lap_ops.session_laps(self.tables.laps, self.calendar, self.tables.entrants, session)

    @cached_property
    def clean_laps(self) -> DataFrame:
        return lap_ops.race_laps(self.tables.laps, self.calendar, self.tables.entrants)

    @cached_property
    def stints(self) -> DataFrame:
        return stint_ops.stint_summary(self.clean_laps, self.calendar)

    @cached_property
    def runs(self) -> DataFrame:
        return stint_ops.compound_runs(self.clean_laps)

    @cached_property
    def fitted_stints(self) -> DataFrame:
        """The stints written once to the shared checkpoint folder: fitting reads them
        several times, and the write cuts the lineage back to the lap shuffle."""
        shared_root(self.spark)
        return self.stints.checkpoint(eager=True)

    @cached_property
    def feature_schema(self) -> feat.FeatureSchema:
        return feat.fit_feature_schema(self.fitted_stints, self.n_top_drivers)

    @cached_property
    def stint_features(self) -> DataFrame:
        return feat.stint_features(self.fitted_stints, self.feature_schema)

    def training_frame(self, drop_unlabelled: bool = False) -> DataFrame:
        return feat.training_frame(self.stint_features, self.feature_schema, drop_unlabelled)
