"""Estimate 10- and 100-year return levels from a Gumbel fit to annual maxima."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    exp,
    lit,
    log,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from skyledger.functions.numbers import exact_mean, six_decimals

RETURN_PERIODS = (10, 100)
MIN_MAXIMA = 3
# Each iteration halves the search interval, so this is enough to reach double precision.
_BISECTION_ITERATIONS = 55


def fit_gumbel_return_levels(annual_stats: DataFrame) -> DataFrame:
    """Fit each station's annual ``maximum`` of one datatype by maximum likelihood and derive return levels.

    A station has one maximum per year, so the collected array stays small. The parameters and return levels
    are null if there are fewer than three maxima or all of them are equal.
    """
    station_maxima = annual_stats.groupBy("station_id").agg(
        sort_array(collect_list("maximum")).alias("maxima"),
        F.min("maximum").alias("lowest"),
        (exact_mean(col("maximum")) - F.min("maximum")).alias("mean_excess"),
    )
    # Subtract the lowest maximum so that every exponential stays between 0 and 1.
    shifted = station_maxima.withColumn(
        "excesses", transform("maxima", lambda maximum: maximum - col("lowest"))
    )
    excesses = col("excesses")
    scale = col("scale")
    location = col("location")
    can_fit = (size(excesses) >= MIN_MAXIMA) & (array_max(excesses) > 0)
    with_scale = shifted.withColumn(
        "scale", when(can_fit, _estimate_gumbel_scale(excesses, col("mean_excess")))
    )
    mean_weight = _array_mean(transform(excesses, lambda excess: exp(-excess / scale)))
    fitted = with_scale.withColumn("location", col("lowest") - scale * log(mean_weight))
    return fitted.select(
        "station_id",
        size(excesses).alias("year_count"),
        six_decimals(location).alias("gumbel_location"),
        six_decimals(scale).alias("gumbel_scale"),
        *[
            six_decimals(location - scale * math.log(-math.log(1 - 1 / period))).alias(
                f"level_{period}y"
            )
            for period in RETURN_PERIODS
        ],
    )


def _estimate_gumbel_scale(excesses: Column, mean: Column) -> Column:
    """Solve ``scale = mean(x) - weighted mean(x)``, with weights ``exp(-x / scale)``, by bisection.

    The weighted mean increases with the scale, so there is exactly one solution between 0 and the mean.
    """

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + mean / F.pow(lit(2.0), iteration)
        weight = _array_mean(
            transform(excesses, lambda excess: exp(-excess / midpoint))
        )
        moment = _array_mean(
            transform(excesses, lambda excess: excess * exp(-excess / midpoint))
        )
        return when(midpoint + moment / weight < mean, midpoint).otherwise(lower_bound)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisect_step
    )


def _array_mean(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x) / size(array_col)
