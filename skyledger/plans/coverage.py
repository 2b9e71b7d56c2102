"""Persist compact yearly coverage sketches, so that coverage can be reported without rescanning the log."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.sketches import (
    COVERAGE_SCHEMA,
    merge_coverage_sketches,
    estimate_coverage,
    build_coverage_sketches,
)
from skyledger.sinks.keyed import KeyedTable


class CoverageStore:
    """A table of yearly coverage sketches stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, COVERAGE_SCHEMA, ["year"])

    def extend(self, log: DataFrame) -> None:
        """Merge the rows of a load into the stored sketches. Idempotent: re-adding rows has no effect."""
        self.table.replace(
            merge_coverage_sketches(
                self.table.read().unionByName(build_coverage_sketches(log))
            )
        )

    def estimates(self) -> DataFrame:
        """Return the estimated distinct stations and station-days per year and per decade."""
        return estimate_coverage(self.table.read())
