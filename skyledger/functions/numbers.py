"""Deterministic arithmetic whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, signum, try_divide, when

_MILLION = 1e6
# A mean of tenths can be an exact rounding tie, so add an epsilon to absorb floating-point error.
_ROUNDING_OFFSET = 0.5 + 2e-8
# At or above this magnitude, a double has no precision beyond the sixth decimal place.
_ROUNDING_LIMIT = 2.0**52 / _MILLION


def six_decimals(number: Column) -> Column:
    """Round to six decimal places, with ties away from zero. Never returns ``-0.0``.

    Avoids ``F.round``, which converts every value through a string and a ``BigDecimal``. The argument is
    referenced several times, so alias a window expression in a ``select`` before passing it.
    """
    scaled = number * _MILLION
    rounded = (scaled + signum(scaled) * _ROUNDING_OFFSET).cast("bigint")
    return when(F.abs(number) < _ROUNDING_LIMIT, rounded / _MILLION).otherwise(number)


def exact_sum(value: Column) -> Column:
    """Sum readings as whole tenths, so that floating-point addition is exact in any order."""
    return F.sum(value * 10) / 10


def exact_mean(value: Column) -> Column:
    """Average readings as whole tenths. Returns null if there are none."""
    return try_divide(F.sum(value * 10), count(value) * 10)
