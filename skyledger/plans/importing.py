"""Import historical CSV files from single-station installations into a lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from skyledger.functions.numbers import exact_sum
from skyledger.operators.dedup import current_readings
from skyledger.operators.star import StationNetwork
from skyledger.plans.loading import merge_readings
from skyledger.plans.merging import quarantine_undated_rows
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.session import durable, run_concurrently
from skyledger.sinks.lake import EVENTS, FACTS, SIGNALS, Lake
from skyledger.sources.station_files import read_station_lines


def import_csv_files(
    lake: Lake, folder: str, network: StationNetwork, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the files read by ``read_station_lines`` into all six tables and return a per-station summary.

    Reruns leave duplicate rows in these files, so the last line per date and datatype is kept, even if its value is
    null. Lines without a date are quarantined. The source files are not modified, and the import is idempotent.
    """
    lines = durable(read_station_lines(lake.spark, folder))
    run_concurrently(
        lake.spark,
        [
            lambda: merge_readings(
                lake, current_readings(lines, "line_no"), network, rules
            ),
            lambda: quarantine_undated_rows(lake.undated_lines, lines),
        ],
    )
    report = lines.groupBy("station_id").agg(
        count("*").alias("line_count"), count_if(isnull("date")).alias("undated_lines")
    )
    aggs_by_table = {
        FACTS: [
            count("*").alias("fact_rows"),
            F.round(exact_sum(col("value")), 1).alias("value_total"),
        ],
        SIGNALS: [count("*").alias("signal_rows")],
        EVENTS: [count("*").alias("event_rows")],
    }
    for spec, aggs in aggs_by_table.items():
        report = report.join(
            lake.read(spec).groupBy("station_id").agg(*aggs), "station_id", "left"
        )
    count_columns = [
        "line_count",
        "undated_lines",
        "fact_rows",
        "signal_rows",
        "event_rows",
    ]
    return report.select("station_id", *count_columns, "value_total").fillna(
        0, count_columns
    )
