"""Non-blocking data quality checks. Each reports the number of rows checked and the number of failures."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from skyledger.functions.parsing import location_code
from skyledger.functions.thresholds import bound
from skyledger.operators.star import StationNetwork
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import NON_NEGATIVE_DATATYPES, TEMPERATURE_DATATYPES


@dataclass(frozen=True)
class ColumnTest:
    """A declarative column test: ``not_null``, or ``unique`` within each group of the ``within`` columns."""

    column: str
    test: str
    severity: str = "error"
    within: tuple[str, ...] = ()

    def __post_init__(self):
        if self.test not in ("not_null", "unique") or self.severity not in (
            "error",
            "warn",
        ):
            raise ValueError(f"unknown test or severity in {self}")


def not_null(*columns: str) -> list[ColumnTest]:
    """Return a ``not_null`` test for each of ``columns``."""
    return [ColumnTest(column, "not_null") for column in columns]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def run_column_tests(
    model_name: str, model: DataFrame, tests: Sequence[ColumnTest]
) -> DataFrame:
    """Run a model's column tests and return one result row per test.

    The not-null tests are computed in the same pass as the first uniqueness test, or in a single pass if there is
    none. A uniqueness test counts one failure per duplicated value.
    """

    def aggregate_results(
        df: DataFrame, rows_checked: Column, failure_counts: Mapping[ColumnTest, Column]
    ) -> DataFrame:
        result_structs = [
            struct(
                lit(model_name).alias("model"),
                lit(test.column).alias("column_name"),
                lit(test.test).alias("test"),
                lit(test.severity).alias("severity"),
                rows_checked.alias("rows_checked"),
                count.alias("failures"),
                when(count == 0, "pass").otherwise(test.severity).alias("status"),
            )
            for test, count in failure_counts.items()
        ]
        return df.agg(array(*result_structs).alias("outcomes")).select(
            inline("outcomes")
        )

    null_counts = {
        test: count_if(isnull(test.column)) for test in tests if test.test == "not_null"
    }
    results = []
    for test in (test for test in tests if test.test == "unique"):
        partial_null_counts = [
            count.alias(f"nulls_{index}")
            for index, count in enumerate(null_counts.values())
        ]
        value_counts = model.groupBy(*test.within, test.column).agg(
            F.count("*").alias("count"), *partial_null_counts
        )
        failure_counts = {
            null_test: _sum_or_zero(col(f"nulls_{index}"))
            for index, null_test in enumerate(null_counts)
        }
        failure_counts[test] = count_if(isnotnull(test.column) & (col("count") > 1))
        results.append(
            aggregate_results(value_counts, _sum_or_zero(col("count")), failure_counts)
        )
        null_counts = {}
    return (
        union_all(results)
        if results
        else aggregate_results(model, F.count("*"), null_counts)
    )


def check_constraints(
    df: DataFrame, constraints: Mapping[str, Column], weight_column: str | None = None
) -> DataFrame:
    """Evaluate named constraints in a single pass. A constraint that evaluates to null counts as a failure.

    For pre-aggregated input, ``weight_column`` holds the number of source rows that each row represents.
    """
    weight = col(weight_column) if weight_column else lit(1)
    result_structs = [
        struct(
            lit(name).alias("check_name"),
            _sum_or_zero(weight).alias("rows_checked"),
            _sum_or_zero(when(condition, 0).otherwise(weight)).alias("failures"),
        )
        for name, condition in constraints.items()
    ]
    return df.agg(array(*result_structs).alias("outcomes")).select(inline("outcomes"))


def check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Check that every ``key`` in ``child_df`` exists in ``parent_df``. Pre-aggregating by key avoids join skew."""
    parent_keys = parent_df.select(key, lit(True).alias("resolves")).distinct()
    return check_constraints(
        child_df.groupBy(key).count().join(parent_keys, key, "left"),
        {check_name: col("resolves")},
        "count",
    )


def check_input_foreign_keys(
    log: DataFrame,
    network: StationNetwork,
    rule_sets: DataFrame,
    pages: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Check the referential integrity of readings, stations and pages against dates, locations, rules and requests."""
    stations = network.stations
    station_counts = log.groupBy(
        "station_id", isnotnull("date").alias("is_dated")
    ).count()
    reading_constraints = {
        "reading_date": col("is_dated"),
        "reading_station": col("is_known"),
        "reading_location": isnotnull("location_id"),
    }
    known_stations = stations.select(
        "station_id", "location_id", lit(True).alias("is_known")
    )
    fips_codes = stations.select(location_code(col("location_ref")).alias("fips_code"))
    return union_all(
        [
            check_constraints(
                station_counts.join(known_stations, "station_id", "left"),
                reading_constraints,
                "count",
            ),
            check_foreign_key("station_state", fips_codes, network.lookup, "fips_code"),
            check_foreign_key(
                "station_rule_set",
                stations.dropna(subset="rule_set"),
                rule_sets,
                "rule_set",
            ),
            check_foreign_key("page_request", pages, requests, "request_id"),
        ]
    )


def check_row_invariants(
    values: DataFrame,
    signals: DataFrame,
    events: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Check the invariants of derived signals and events, and the physical plausibility of readings."""
    value = col("value")
    threshold = col("threshold")
    condition = col("condition")
    signal_constraints = {
        "severity_in_range": col("severity_score").between(0, 1),
        "streak_not_negative": col("consecutive_days") >= 0,
    }
    breaches_upper = (
        (condition == "above")
        & (threshold == bound(rules, "above"))
        & (value > threshold)
    )
    breaches_lower = (
        (condition == "below")
        & (threshold == bound(rules, "below"))
        & (value < threshold)
    )
    daily_temps = values.filter(col("datatype").isin(*TEMPERATURE_DATATYPES)).groupBy(
        "station_id", "date"
    )
    daily_temps = daily_temps.agg(
        *[
            F.max(when(col("datatype") == name, value)).alias(name)
            for name in TEMPERATURE_DATATYPES
        ]
    )
    return union_all(
        [
            check_constraints(signals, signal_constraints),
            check_constraints(
                events, {"event_breaches_rule": breaches_upper | breaches_lower}
            ),
            check_constraints(
                values.filter(col("datatype").isin(*NON_NEGATIVE_DATATYPES)),
                {"amount_not_negative": value >= 0},
            ),
            check_constraints(
                daily_temps.dropna(),
                {"tmin_not_above_tmax": col("TMIN") <= col("TMAX")},
            ),
        ]
    )


def _sum_or_zero(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))
