"""Threshold rules as expressions over the ``datatype`` and ``value`` columns, which avoids a join."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from skyledger.rules import Rules


def bound(rules: Rules, side: str) -> Column:
    """Return the row's threshold for ``side`` (``"above"`` or ``"below"``), or null if its datatype has none."""
    cases = [
        when(col("datatype") == datatype, float(threshold))
        for datatype, rule in rules.items()
        if (threshold := getattr(rule, side)) is not None
    ]
    return coalesce(*cases, lit(None).cast("double"))


def has_rule(rules: Rules) -> Column:
    """Return true for datatypes in ``rules``. Unlike ``is_extreme``, this filter is pushed down to the Parquet scan."""
    return col("datatype").isin(list(rules))


def breaches(value: Column, upper: Column, lower: Column) -> Column:
    """Return true if the value is strictly outside its bounds. Comparisons with null yield false, never null."""
    return coalesce((value > upper) | (value < lower), lit(False))


def is_extreme(rules: Rules, value_col: str = "value") -> Column:
    """Return true if ``value_col`` breaches the rule for the row's datatype."""
    return breaches(col(value_col), bound(rules, "above"), bound(rules, "below"))


def severity(
    value: Column, upper: Column, lower: Column, series_max: Column, series_min: Column
) -> Column:
    """Scale a value from the threshold it breaches (0) to the most extreme value of its series on that side (1)."""
    return (
        when(value > upper, (value - upper) / (series_max - upper))
        .when(value < lower, (value - lower) / (series_min - lower))
        .otherwise(0.0)
    )


def low_is_worse() -> Column:
    """Return true for minimum temperature, the only datatype where lower is more severe unless a rule overrides it."""
    return col("datatype") == "TMIN"


def signed_severity(value: Column) -> Column:
    """Negate the value where lower is worse, so that larger always means more severe."""
    return when(low_is_worse(), -value).otherwise(value)
