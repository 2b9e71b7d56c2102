"""Approximate network-wide statistics computed from bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from skyledger.functions.dates import decade, decade_of_year

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error is at most 1 / accuracy.
_QUANTILE_SKETCH_ACCURACY = 10_000
# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Tracking this many stations limits the error of each count to 0.04 percent of the total row count.
_MAX_TRACKED_STATIONS = 10_000
_NUM_MERGE_GROUPS = 256

COVERAGE_SCHEMA = "year int, stations binary, station_days binary"


def estimate_decade_quantiles(values: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per datatype and decade. Every estimate is an observed value."""
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_SKETCH_ACCURACY
    )
    return values.groupBy("datatype", decade("date").alias("decade")).agg(
        count("*").alias("value_count"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def build_coverage_sketches(log: DataFrame) -> DataFrame:
    """Build yearly HyperLogLog sketches of the stations and station-days that have a non-null value."""
    valid_readings = log.dropna(subset=["date", "value"])
    return valid_readings.groupBy(year("date").alias("year")).agg(
        hll_sketch_agg(xxhash64("station_id"), _HLL_LG_CONFIG_K).alias("stations"),
        hll_sketch_agg(xxhash64("station_id", "date"), _HLL_LG_CONFIG_K).alias(
            "station_days"
        ),
    )


def merge_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into one row per year. Items present in several sketches are counted once."""
    union_aggs = [
        hll_union_agg(name).alias(name) for name in ("stations", "station_days")
    ]
    return sketches.groupBy("year").agg(*union_aggs)


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-days per year and per decade, using only the yearly sketches."""

    def estimate_counts(grain: str, period_sketches: DataFrame) -> DataFrame:
        return period_sketches.select(
            lit(grain).alias("grain"),
            col("year").alias("period"),
            hll_sketch_estimate("stations").alias("station_count"),
            hll_sketch_estimate("station_days").alias("station_days"),
        )

    decade_sketches = merge_coverage_sketches(
        sketches.withColumn("year", decade_of_year(col("year")))
    )
    return estimate_counts("year", sketches).unionByName(
        estimate_counts("decade", decade_sketches)
    )


def find_frequent_stations(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the stations that account for at least ``min_share`` of the log's rows, and possibly some just below it.

    Each task builds a frequent-items sketch of its rows. The sketches are merged in two stages, so that the
    final task receives a bounded number of them.
    """
    cutoff = 0.9 * min_share
    max_tracked = lit(_MAX_TRACKED_STATIONS)
    with_merge_group = log.select(
        "station_id", (spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")
    )
    partial_sketches = with_merge_group.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", col("station_id"), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that an empty log yields no rows; Spark would fail on an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / cutoff))
    )
    station_counts = merged.select(
        inline(top_k).alias("station_id", "estimated_rows"), "total_rows"
    )
    return station_counts.filter(col("estimated_rows") >= col("total_rows") * cutoff)
