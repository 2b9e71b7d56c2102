"""One-day-ahead forecast models, trained on dates before a cutoff and scored on dates from the cutoff onward.

Features use a fixed lookback in calendar days, so training and scoring each read only their own date range.
Training is deterministic and runs as a single aggregation whose result size does not depend on the data volume.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    greatest,
    least,
    lit,
    log2,
    month,
    signum,
    sin,
    unix_date,
)

from skyledger.functions.numbers import six_decimals
from skyledger.functions.thresholds import bound, has_rule, is_extreme
from skyledger.models.trends import DAYS_PER_YEAR
from skyledger.operators.dedup import drop_null_values
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import READING_KEY, SERIES_KEY
from skyledger.session import durable

LOOKBACK_DAYS = 30

_DRIFT_FEATURES = [
    "constant",
    "to_short_mean",
    "to_week_mean",
    "to_month_mean",
    "cos",
    "sin",
]

# Features that the probability of an extreme is conditioned on, ordered from coarsest to finest.
_EXTREME_FEATURES = ["datatype", "was_extreme", "margin_band", "recent_band", "month"]
_MAX_BAND = 24
# Smoothing strength: a group's observed rate outweighs its parent group's estimate beyond this many examples.
_PRIOR_EXAMPLES = 30


def forecast_values(values: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each value from ``cutoff`` onward that has a value on the previous day.

    A linear model predicts the day-over-day change from seasonal terms and from the previous value's deviation
    from its trailing means, since weather tends to revert to the mean.
    """
    training = _build_drift_examples(values.filter(col("date") < cutoff))
    weights = fit_least_squares(
        training, _DRIFT_FEATURES, col("value") - col("previous")
    )
    predicted = sum(
        (col(name) * weight for name, weight in zip(_DRIFT_FEATURES, weights)),
        col("previous"),
    )
    scored = _build_drift_examples(_filter_with_lookback(values, cutoff)).filter(
        col("date") >= cutoff
    )
    return scored.select(
        *READING_KEY,
        col("value").alias("actual"),
        "previous",
        six_decimals(predicted).alias("predicted")
    )


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: Column
) -> list[float]:
    """Fit one weight per feature by solving the normal equations. All weights are zero if there are no examples."""
    terms = [*map(col, features), target]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = examples.agg(
        *[F.sum(terms[row] * terms[column]) for row, column in index_pairs]
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    for (row, column), total in zip(index_pairs, sums):
        moments[row, column] = moments[column, row] = total or 0.0
    weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)[0]
    # Round for reproducibility: the last digits depend on the order in which partitions are summed.
    return weights.round(6).tolist()


def forecast_extremes(
    values: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability of an extreme for each value from ``cutoff`` onward with a rule and a previous-day value.

    The probability is the rate of extremes among training examples with the same features: the datatype, the
    previous value's side of and distance from the threshold, the number of recent extremes, and the month. Rare or
    unseen feature combinations back off to coarser groups.
    """
    training = _build_extreme_examples(values.filter(col("date") < cutoff), rules)
    counts = durable(
        training.groupBy(*_EXTREME_FEATURES).agg(
            count("*").alias("seen"), count_if("is_extreme").alias("extreme")
        )
    )
    scored = _build_extreme_examples(
        _filter_with_lookback(values, cutoff), rules
    ).filter(col("date") >= cutoff)
    scored = scored.withColumn("probability", lit(0.0))
    for depth in range(1, len(_EXTREME_FEATURES) + 1):
        group_keys = _EXTREME_FEATURES[:depth]
        group_counts = counts.groupBy(*group_keys).agg(
            F.sum("seen").alias("seen"), F.sum("extreme").alias("extreme")
        )
        smoothed = (col("extreme") + col("probability") * _PRIOR_EXAMPLES) / (
            col("seen") + _PRIOR_EXAMPLES
        )
        # Safe to broadcast: each rule has at most 49 margin bands, 6 recent bands and 12 months.
        scored = scored.join(broadcast(group_counts), group_keys, "left")
        scored = scored.withColumn(
            "probability", coalesce(smoothed, "probability")
        ).drop("seen", "extreme")
    return scored.select(
        *READING_KEY,
        "is_extreme",
        six_decimals(col("probability")).alias("probability")
    )


def _build_drift_examples(values: DataFrame) -> DataFrame:
    angle = dayofyear("date") * (2 * math.pi / DAYS_PER_YEAR)
    window_days = {
        "to_short_mean": 2,
        "to_week_mean": 7,
        "to_month_mean": LOOKBACK_DAYS,
    }
    deviations = {
        name: avg("value").over(_trailing_window(days)) - col("previous")
        for name, days in window_days.items()
    }
    features = {
        **deviations,
        "constant": lit(1.0),
        "cos": cos(angle),
        "sin": sin(angle),
    }
    return _with_previous_value(values).withColumns(features).dropna(subset="previous")


def _build_extreme_examples(values: DataFrame, rules: Rules) -> DataFrame:
    flagged = _with_previous_value(
        values.filter(has_rule(rules)).withColumn("is_extreme", is_extreme(rules))
    )
    margin = greatest(
        col("previous") - bound(rules, "above"), bound(rules, "below") - col("previous")
    )
    # Bin the distance from the threshold on a log scale so that the same bands suit both degrees and millimetres.
    band = least(ceil(log2(F.abs(margin) + 1) * 2), lit(_MAX_BAND))
    recent_extremes = count_if("is_extreme").over(_trailing_window(LOOKBACK_DAYS))
    features = {
        "was_extreme": margin > 0,
        "margin_band": (signum(margin) * band).cast("int"),
        "recent_band": ceil(log2(recent_extremes + 1)),
        "month": month("date"),
    }
    return flagged.withColumns(features).dropna(subset="previous")


def _filter_with_lookback(values: DataFrame, cutoff: date) -> DataFrame:
    return values.filter(col("date") >= cutoff - timedelta(days=LOOKBACK_DAYS))


def _with_previous_value(values: DataFrame) -> DataFrame:
    indexed = drop_null_values(values).withColumn("day_no", unix_date("date"))
    return indexed.withColumn("previous", F.max("value").over(_trailing_window(1)))


def _trailing_window(days: int) -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("day_no").rangeBetween(-days, -1)
