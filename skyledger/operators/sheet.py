"""Convert the manually maintained sheet of imperial thresholds into rules, and compare them with the active rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, row_number, when

from skyledger.functions.thresholds import bound, breaches, is_extreme, low_is_worse
from skyledger.rules import DEFAULT_RULES, Rules

# Exact conversion factors to millimetres and to metres per second.
MM_PER_INCH = 25.4
MPS_PER_MPH = 0.44704


def validate_sheet_lines(sheet: DataFrame) -> DataFrame:
    """Add each line's ``bound`` in standard units and its ``verdict``: used, overridden or unusable.

    A line is unusable if it lacks a datatype, a threshold or a known unit. If a datatype has several valid lines,
    the last one is used.
    """
    converted = sheet.withColumn(
        "bound", _to_standard_units(col("threshold"), col("unit"))
    )
    is_valid = col("datatype").isNotNull() & col("bound").isNotNull()
    precedence_window = Window.partitionBy("datatype").orderBy(
        is_valid.desc(), desc("line_no"), desc("bound")
    )
    verdict = when(~is_valid, "unusable").when(
        row_number().over(precedence_window) == 1, "used"
    )
    return converted.withColumn("verdict", verdict.otherwise("overridden"))


def sheet_to_rule_table(sheet: DataFrame) -> DataFrame:
    """Convert the sheet to ``datatype, above, below``. The sheet has no direction, so only TMIN gets a lower bound."""
    used_lines = validate_sheet_lines(sheet).filter(col("verdict") == "used")
    return used_lines.select(
        "datatype",
        when(~low_is_worse(), col("bound")).alias("above"),
        when(low_is_worse(), col("bound")).alias("below"),
    )


def compare_rules(
    values: DataFrame, rule_table: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the thresholds and flagged-value counts of ``rules`` and the sheet's ``rule_table``, per datatype.

    Covers every datatype in either source. Values are pre-aggregated so that a common datatype does not skew the join.
    """
    datatypes = lit(list(rules)).cast("array<string>")
    default_datatypes = values.sparkSession.range(1).select(
        explode(datatypes).alias("datatype")
    )
    histogram = values.groupBy("datatype", "value").count()
    joined = default_datatypes.join(rule_table, "datatype", "full").join(
        histogram, "datatype", "left"
    )
    flagged_by_default = is_extreme(rules)
    flagged_by_sheet = breaches(col("value"), col("above"), col("below"))

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return joined.groupBy(
        "datatype",
        coalesce(bound(rules, "above"), bound(rules, "below")).alias("default_bound"),
        coalesce("above", "below").alias("sheet_bound"),
    ).agg(
        count_where(col("value").isNotNull()).alias("value_count"),
        count_where(flagged_by_default & flagged_by_sheet).alias("flagged_both"),
        count_where(flagged_by_default & ~flagged_by_sheet).alias("only_default"),
        count_where(flagged_by_sheet & ~flagged_by_default).alias("only_sheet"),
    )


def _to_standard_units(threshold: Column, unit: Column) -> Column:
    converted = (
        when(unit == "F", (threshold - 32) * 5 / 9)
        .when(unit == "inches", threshold * MM_PER_INCH)
        .when(unit == "mph", threshold * MPS_PER_MPH)
    )
    # Round off floating-point error: 3 inches converts to just under 76.2 mm, so a 76.2 mm reading would breach it.
    return F.round(converted, 6)
