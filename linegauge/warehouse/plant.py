"""Source tables for reports, read from a folder of either raw or cleaned data."""

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linegauge.schemas import LOG
from linegauge.sources.raw import RawTables
from linegauge.sources.tables import Table
from linegauge.warehouse.cleansing import SILVER_COLUMNS, clean_log, clean_measurements
from linegauge.warehouse.star import fact_inspections


class Plant(RawTables):
    """Raw tables together with cleaned views of the log, which are derived on the fly."""

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Plant":
        """Open the plant's tables from a folder of raw Parquet tables, CSV exports or silver tables."""
        if Table(spark, posixpath.join(data_dir, LOG)).exists:
            return SilverPlant(
                lambda name: Table(spark, posixpath.join(data_dir, name)).read()
            )
        return super().open(spark, data_dir)

    @cached_property
    def cleaned_log(self) -> DataFrame:
        """The log after all cleansing steps."""
        return clean_log(self.log, self.defects)

    @cached_property
    def timed_log(self) -> DataFrame:
        """The log with cleaned timestamps and durations, for reports that don't use defect codes."""
        return clean_measurements(self.log)

    @cached_property
    def fact(self) -> DataFrame:
        """The inspection fact table."""
        return fact_inspections(self.cleaned_log)


class SilverPlant(Plant):
    """The stored silver tables, including corrections and backfills, read without reparsing."""

    @property
    def log(self) -> DataFrame:
        """Raise ``ValueError``, since the silver layer doesn't contain the raw log."""
        raise ValueError(
            "this job needs the raw log, and a silver layer holds only the cleaned one"
        )

    @cached_property
    def cleaned_log(self) -> DataFrame:
        """The stored silver log."""
        return self.table(LOG).select(*SILVER_COLUMNS)

    @cached_property
    def timed_log(self) -> DataFrame:
        """The stored silver log."""
        return self.cleaned_log
