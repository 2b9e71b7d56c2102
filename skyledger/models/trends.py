"""Least-squares fits of each series' long-term trend and seasonal cycle, each in a single aggregation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    dayofyear,
    greatest,
    lit,
    regr_slope,
    sin,
    sqrt,
    try_divide,
)

from skyledger.functions.numbers import six_decimals
from skyledger.schemas import SERIES_KEY

DAYS_PER_YEAR = 365.25


def fit_linear_trends(annual_stats: DataFrame) -> DataFrame:
    """Fit the change per decade in each series' annual ``mean``. The trend is null if there is only one year."""
    return annual_stats.groupBy(*SERIES_KEY).agg(
        count("*").cast("int").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        six_decimals(regr_slope("mean", "year") * 10).alias("trend_per_decade"),
    )


def fit_seasonal_cycles(readings: DataFrame) -> DataFrame:
    """Fit ``mean_level + cos_term * cos(x) + sin_term * sin(x)``, where x is the day of year in radians.

    A series needs values in all twelve months, which also keeps the two normal equations well conditioned.
    """
    angle = dayofyear("date") * (2 * math.pi / DAYS_PER_YEAR)
    terms = readings.withColumns({"c": cos(angle), "s": sin(angle), "v": col("value")})
    moments = terms.groupBy(*SERIES_KEY).agg(
        count("*").alias("value_count"),
        bit_count(bit_or(F.expr("shiftleft(1, month(date))"))).alias("months"),
        *[avg(term).alias(term) for term in "csv"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("cc", "cs", "ss", "cv", "sv", "vv")
        ],
    )
    cc, cs, ss, cv, sv, vv = (
        col(name) for name in ("cc", "cs", "ss", "cv", "sv", "vv")
    )
    determinant = cc * ss - cs * cs
    cos_term = try_divide(cv * ss - sv * cs, determinant)
    sin_term = try_divide(sv * cc - cv * cs, determinant)
    fit_columns = {
        "mean_level": col("v") - cos_term * col("c") - sin_term * col("s"),
        "cos_term": cos_term,
        "sin_term": sin_term,
        "rmse": sqrt(greatest(vv - cos_term * cv - sin_term * sv, lit(0.0))),
    }
    return moments.filter(col("months") == 12).select(
        *SERIES_KEY,
        "value_count",
        *[six_decimals(expr).alias(name) for name, expr in fit_columns.items()],
    )
