"""Command-line interface. A command exits with status 1 if any of its checks or fetches fail."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators.paging import PagedFetches
from skyledger.operators.refetch import find_refetch_windows
from skyledger.plans import daily, loading, sql_layer
from skyledger.plans.audit import audit
from skyledger.plans.dashboard import dashboard
from skyledger.plans.feeds import Feed, RecordFeed, ServiceFeed
from skyledger.plans.importing import import_csv_files
from skyledger.queries import all_queries
from skyledger.queries.inputs import LakeInputs, read_network, read_current_readings
from skyledger.rules import DEFAULT_RULES, Rules, rules_from_json
from skyledger.session import build_session, durable
from skyledger.sinks.lake import RAW, TABLES, Lake
from skyledger.sources import service
from skyledger.sources.landed import read_landed_pages, stream_landed_pages
from skyledger.sources.service_format import TOKEN_ENV_VAR
from skyledger.sources.station_files import read_station_files
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.boards import (
    DashboardCountsJob,
    SignalTableJob,
    ExtremeStreakJob,
)
from skyledger.streaming.loads import CorrectionMerger, LakeLoader, PageLoader
from skyledger.streaming.monitors import (
    AlertLogJob,
    IngestionMonitor,
    RequestTimeoutMonitor,
)

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_STREAMING_JOBS = {
    "pages": (PageLoader, "api_pages"),
    "corrections": (CorrectionMerger, "reading_updates"),
    "signals": (SignalTableJob, "readings"),
    "alerts": (AlertLogJob, "readings"),
    "dashboard": (DashboardCountsJob, "readings"),
    "streaks": (ExtremeStreakJob, "readings"),
    "arrivals": (IngestionMonitor, "readings"),
    "requests": (RequestTimeoutMonitor, "api_pages"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    failed = options.run(SparkSession.getActiveSession() or build_session(), options)
    return 1 if failed else 0


def _run_fetch(spark: SparkSession, options: Options) -> bool:
    """Send the input folder's fetch requests to the web service and land the responses."""
    requests = read_table(spark, options.inputs, "fetch_requests")
    if options.page_size:
        requests = requests.withColumn("page_limit", lit(options.page_size))
    pages = service.land_pages(
        requests, _service(options), options.into, _pacing(options)
    )
    status_counts = durable(
        PagedFetches(requests, pages).outcomes().groupBy("status").count()
    )
    status_counts.show()
    return not status_counts.filter(col("status") != "complete").isEmpty()


def _run_replan(spark: SparkSession, options: Options) -> None:
    """Write retry requests for the data missing from failed fetches, as a new input folder for "fetch"."""
    requests, pages = (
        read_table(spark, options.inputs, name)
        for name in ("fetch_requests", "api_pages")
    )
    refetch_windows = find_refetch_windows(
        requests, PagedFetches(requests, pages).outcomes()
    )
    retries = service.build_requests(
        refetch_windows, col("data_types"), options.page_size or service.PAGE_SIZE
    )
    retries.write.parquet(f"{options.into}/fetch_requests.parquet")


def _run_import(spark: SparkSession, options: Options) -> None:
    """Merge historical readings into the lake and import cursors for stations that have none yet."""
    lake = Lake(spark, options.lake)
    network = read_network(spark, options.inputs)
    if options.csv_files:
        import_csv_files(lake, options.csv_files, network, options.rules).drop(
            "value_total"
        ).groupBy().sum().show()
    else:
        files_dir = options.station_files
        history = (
            read_station_files(spark, files_dir)
            if files_dir
            else read_current_readings(spark, options.inputs)
        )
        print(
            f"imported {loading.merge_readings(lake, history, network, options.rules)} readings"
        )
    lake.cursors.insert_new(read_table(spark, options.inputs, "cursor_files"))


def _run_load(spark: SparkSession, options: Options) -> None:
    """Load landed pages into the six lake tables."""
    if options.landed:
        pages = read_landed_pages(spark, options.landed)
    else:
        pages = read_table(spark, options.inputs, "api_pages")
    lake = Lake(spark, options.lake)
    network = read_network(spark, options.inputs)
    report = loading.load_pages(
        lake, pages, network, options.rules, options.start, options.end
    )
    print(
        f"loaded {report.loaded_rows} readings and set aside {report.rejected_rows} pages or records"
    )


def _run_follow(spark: SparkSession, options: Options) -> None:
    """Stream the pages that have landed since the last run into the lake."""
    if options.landed:
        pages = stream_landed_pages(spark, options.landed)
    else:
        pages = stream_table(spark, options.inputs, "api_pages")
    job = LakeLoader(
        Lake(spark, options.lake, options.keep_changes),
        read_network(spark, options.inputs),
        options.rules,
    )
    job.start(pages, options.every).awaitTermination()


def _run_daily(spark: SparkSession, options: Options) -> bool:
    """Load each station's next window, then advance its cursor."""
    lake = Lake(spark, options.lake)
    network = read_network(spark, options.inputs)
    return _print_run_reports(
        [
            daily.run_daily(
                lake,
                _create_feed(spark, options),
                network,
                options.today,
                options.rules,
            )
        ]
    )


def _run_backfill(spark: SparkSession, options: Options) -> bool:
    """Repeat the daily run until every station is up to date."""
    lake = Lake(spark, options.lake, options.keep_changes)
    network = read_network(spark, options.inputs)
    feed = _create_feed(spark, options, many_runs=True)
    return _print_run_reports(
        daily.backfill(lake, feed, network, options.today, options.rules)
    )


def _run_rederive(spark: SparkSession, options: Options) -> None:
    """Rebuild the derived tables from the raw table after a change to the rules or stations."""
    loading.rederive(
        _open_loaded_lake(spark, options),
        read_network(spark, options.inputs),
        options.rules,
    )


def _run_publish(spark: SparkSession, options: Options) -> None:
    """Export the six tables to CSV and register their Parquet folders in the catalog."""
    lake = _open_loaded_lake(spark, options)
    loading.publish(lake)
    loading.published_counts(lake).show(truncate=False)


def _run_build(spark: SparkSession, options: Options) -> None:
    """Build the staging views, the marts and the threshold sheet's table."""
    sql_layer.build_models(_open_loaded_lake(spark, options), options.sheet)
    sql_layer.count_model_rows(spark).show(truncate=False)
    if options.dictionary:
        sql_layer.build_data_dictionary(spark).write.parquet(options.dictionary)


def _run_check(spark: SparkSession, options: Options) -> bool:
    """Run the staging tests and check consistency across the lake's tables."""
    lake = _open_staged_lake(spark, options)
    staging_report = sql_layer.run_staging_tests(spark)
    findings = durable(audit(lake, options.rules))
    staging_report.results.show(_MAX_DISPLAY_ROWS, truncate=False)
    findings.show(_MAX_DISPLAY_ROWS, truncate=False)
    return (
        staging_report.failed
        or not findings.filter(
            (col("severity") == "error") & (col("failures") > 0)
        ).isEmpty()
    )


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files written by daily loads into larger ones."""
    lake = _open_loaded_lake(spark, options)
    for spec in TABLES:
        lake.table(spec).compact()


def _run_expired(spark: SparkSession, options: Options) -> None:
    """List the folders of replaced files that are past the retention period, for an external tool to delete."""
    cutoff = datetime.now(timezone.utc) - timedelta(days=options.days)
    for folder in _open_loaded_lake(spark, options).changes_before(cutoff):
        print(folder)


def _run_report(spark: SparkSession, options: Options) -> None:
    """Compute the dashboard's charts and reports from the lake's stored tables."""
    _write_or_show(dashboard(_open_loaded_lake(spark, options)), options)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run one SQL statement over the lake's tables and staging views."""
    lake = _open_staged_lake(spark, options)
    for spec in TABLES:
        lake.register(spec)
    _write_or_show(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on the input folder. Reports and analyses can read from a lake instead."""
    query = all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if not (options.inputs or options.lake):
        raise SystemExit("give --inputs or --lake")
    if options.lake and "inputs" not in query_params:
        raise SystemExit(
            f"{options.name} needs the input tables themselves, not a lake"
        )
    if options.rules is not None and "rules" not in query_params:
        raise SystemExit(f"{options.name} takes no rules")
    inputs = (
        LakeInputs(_open_loaded_lake(spark, options), options.inputs)
        if options.lake
        else options.inputs
    )
    overrides = {"rules": options.rules, "today": options.today}
    kwargs = {
        name: value
        for name, value in overrides.items()
        if name in query_params and value is not None
    }
    _write_or_show(query(spark, inputs, **kwargs), options)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job, resuming from its folder. The corrections job is first seeded with historical readings."""
    job_class, table = _STREAMING_JOBS[options.job]
    job = job_class(spark, options.into, options.rules, options.keep_changes)
    stream = stream_table(spark, options.inputs, table)
    if job_class is RequestTimeoutMonitor:
        stream = RequestTimeoutMonitor.traffic(
            stream_table(spark, options.inputs, "fetch_requests"), stream
        )
    if job_class is CorrectionMerger and not job.observations.exists():
        job.seed(read_current_readings(spark, options.inputs))
    job.start(stream, options.every).awaitTermination()


def _open_loaded_lake(spark: SparkSession, options: Options) -> Lake:
    lake = Lake(spark, options.lake)
    if not lake.table(RAW).exists():
        raise SystemExit(f"nothing has been loaded into {options.lake}")
    return lake


def _open_staged_lake(spark: SparkSession, options: Options) -> Lake:
    lake = _open_loaded_lake(spark, options)
    sql_layer.register_lake_staging(lake)
    return lake


def _service(options: Options) -> service.Service:
    if not options.url or TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(
            f"give --url, and the access token in the environment variable {TOKEN_ENV_VAR}"
        )
    return service.HttpService(
        options.url, os.environ[TOKEN_ENV_VAR], dict(options.parameter), options.timeout
    )


def _pacing(options: Options) -> service.RateLimitConfig:
    return service.RateLimitConfig(options.pause, options.lanes)


def _create_feed(
    spark: SparkSession, options: Options, many_runs: bool = False
) -> Feed:
    if not options.url:
        return RecordFeed(read_table(spark, options.inputs, "daily_records"), many_runs)
    return ServiceFeed(
        _service(options),
        _pacing(options),
        options.data_types,
        options.page_size or service.PAGE_SIZE,
    )


def _print_run_reports(reports: Sequence[daily.RunReport]) -> bool:
    for report in reports:
        print(
            f"loaded {report.loaded_rows} readings, set aside {report.rejected_rows} records, "
            f"advanced {report.advanced_stations} stations and failed to fetch {report.failed_stations}"
        )
    if reports and (n_unreadable := reports[-1].unreadable_cursors.count()):
        print(
            f"{n_unreadable} stations have an unreadable cursor; the lake lists them in metadata/unreadable_cursors"
        )
    return bool(reports and reports[-1].failed_stations)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_rules_file(path: str) -> Rules:
    try:
        return rules_from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    arg_specs = {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": list(_STREAMING_JOBS)},
        "statement": {"help": "a statement in Spark SQL"},
        "--inputs": {"required": True, "help": "folder of the input tables"},
        "--lake": {"required": True, "help": "root of the lake"},
        "--into": {"required": True, "help": "folder that the job adds to"},
        "--sheet": {
            "help": "CSV file of thresholds in imperial units; the standard sheet by default"
        },
        "--dictionary": {
            "help": "new Parquet folder for the description of every model and column"
        },
        "--output": {
            "help": "new Parquet folder for the whole result, instead of showing its first rows"
        },
        "--landed": {
            "help": "folder of JSON files to load instead of the table api_pages"
        },
        "--station-files": {
            "help": "folder of one Parquet file per station, instead of the table readings"
        },
        "--csv-files": {
            "help": "folder of one CSV file per station, instead of the table readings"
        },
        "--keep-changes": {
            "type": int,
            "help": "delete files that this job wrote once they are this many changes old",
        },
        "--days": {
            "type": float,
            "required": True,
            "help": "how long replaced files are to be kept",
        },
        "--parameter": {
            "type": _parse_parameter,
            "action": "append",
            "default": [],
            "help": "NAME=VALUE for each request",
        },
        "--rules": {
            "type": _load_rules_file,
            "default": DEFAULT_RULES,
            "help": "JSON file of thresholds",
        },
        "--start": date_spec,
        "--end": date_spec,
        "--today": {**date_spec, "default": datetime.now(timezone.utc).date()},
        "--every": {
            "help": "interval such as '1 minute'; without it the job stops once it has caught up"
        },
        "--url": {
            "help": f"address of the web service; its token is read from {TOKEN_ENV_VAR}"
        },
        "--data-types": {
            "help": "comma-separated datatypes to ask for; all by default"
        },
        "--page-size": {
            "type": int,
            "help": f"records in a page; the request's own, or {service.PAGE_SIZE}",
        },
        "--timeout": {
            "type": float,
            "default": service.TIMEOUT_SECONDS,
            "help": "seconds to wait for a page",
        },
        "--pause": {
            "type": float,
            "default": service.PAUSE_SECONDS,
            "help": "seconds between two requests",
        },
        "--lanes": {
            "type": int,
            "default": service.RateLimitConfig.lanes,
            "help": "tasks that fetch at once",
        },
    }
    http_args = [
        "--url",
        "--parameter",
        "--page-size",
        "--timeout",
        "--pause",
        "--lanes",
    ]
    commands = {
        "fetch": (_run_fetch, "--inputs", "--into", *http_args),
        "replan": (_run_replan, "--inputs", "--into", "--page-size"),
        "import": (
            _run_import,
            "--inputs",
            "--lake",
            "--station-files",
            "--csv-files",
            "--rules",
        ),
        "load": (
            _run_load,
            "--inputs",
            "--lake",
            "--landed",
            "--rules",
            "--start",
            "--end",
        ),
        "follow": (
            _run_follow,
            "--inputs",
            "--lake",
            "--landed",
            "--rules",
            "--every",
            "--keep-changes",
        ),
        "daily": (
            _run_daily,
            "--inputs",
            "--lake",
            "--rules",
            "--today",
            "--data-types",
            *http_args,
        ),
        "backfill": (
            _run_backfill,
            "--inputs",
            "--lake",
            "--rules",
            "--keep-changes",
            "--today",
            "--data-types",
            *http_args,
        ),
        "rederive": (_run_rederive, "--inputs", "--lake", "--rules"),
        "publish": (_run_publish, "--lake"),
        "build": (_run_build, "--lake", "--sheet", "--dictionary"),
        "check": (_run_check, "--lake", "--rules"),
        "compact": (_run_compact, "--lake"),
        "expired": (_run_expired, "--lake", "--days"),
        "report": (_run_report, "--lake", "--output"),
        "sql": (_sql, "statement", "--lake", "--output"),
        "query": (
            _run_query,
            "name",
            "--inputs",
            "--lake",
            "--rules",
            "--today",
            "--output",
        ),
        "stream": (
            _run_stream,
            "job",
            "--inputs",
            "--into",
            "--rules",
            "--every",
            "--keep-changes",
        ),
    }
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            is_optional = name == "query" and arg_name in (
                "--inputs",
                "--lake",
                "--rules",
            )
            overrides = {"required": False, "default": None} if is_optional else {}
            subparser.add_argument(arg_name, **{**arg_specs[arg_name], **overrides})
    return parser
