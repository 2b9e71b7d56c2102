"""The data lake: six tables in five zones, stored at ``<root>/<zone>/<format>/<table>``, plus metadata tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.schemas import READING_KEY
from skyledger.session import create_empty_dataframe
from skyledger.sinks.catalog import is_registered, register_table
from skyledger.sinks.exports import read_csv, write_csv_partition
from skyledger.sinks.folders import TableFolder
from skyledger.sinks.keyed import KeyedTable

# The zones of the lake, from raw readings to the star schema.
ZONES = ("raw", "extreme", "features", "dimensions", "facts")


@dataclass(frozen=True)
class TableSpec:
    """The location, schema and keys of a lake table. An unknown zone is rejected before anything is written."""

    zone: str
    name: str
    schema: str
    keys: tuple[str, ...] = tuple(READING_KEY)
    date_column: str | None = "date"
    aliases: tuple[str, ...] = ()

    def __post_init__(self):
        if self.zone not in ZONES:
            raise ValueError(
                f"unknown zone {self.zone!r}; the zones are {', '.join(ZONES)}"
            )

    @property
    def csv_schema(self) -> str:
        """The CSV export schema. Dimensions gain a ``station_id`` for the station a row was written for, if any."""
        return (
            self.schema
            if "station_id" in self.keys
            else f"{self.schema}, station_id string"
        )


RAW = TableSpec("raw", "weather_data", schemas.READING_SCHEMA)
EVENTS = TableSpec("extreme", "extreme_weather", schemas.EVENT_SCHEMA)
SIGNALS = TableSpec(
    "features",
    "weather_signals",
    schemas.SIGNAL_SCHEMA,
    aliases=("feat_weather_signals",),
)
DATES = TableSpec("dimensions", "dim_date", schemas.DIM_DATE_SCHEMA, ("date",), None)
LOCATIONS = TableSpec(
    "dimensions", "dim_location", schemas.DIM_LOCATION_SCHEMA, ("location_id",), None
)
FACTS = TableSpec("facts", "fact_weather_observations", schemas.FACT_SCHEMA)
DERIVED_TABLES = (SIGNALS, FACTS, EVENTS, DATES, LOCATIONS)
TABLES = (RAW, *DERIVED_TABLES)


class Lake:
    """A data lake under ``root``, which may be any Hadoop URI. Parquet is the source of truth and CSV is an export.

    ``keep_changes`` limits how many replaced versions of its own files this instance retains; see ``TableFolder``.
    """

    def __init__(self, spark: SparkSession, root: str, keep_changes: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.keep_changes = keep_changes
        self._tables: dict[TableSpec, KeyedTable] = {}

    def path(self, spec: TableSpec, file_format: str) -> str:
        """Return the directory of a table in the given format."""
        return f"{self.root}/{spec.zone}/{file_format}/{spec.name}"

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the Parquet table for ``spec``."""
        if spec not in self._tables:
            path = self.path(spec, "parquet")
            options = {
                "keep_changes": self.keep_changes,
                "on_change": partial(self._refresh_names, spec),
            }
            self._tables[spec] = KeyedTable(
                self.spark, path, spec.schema, spec.keys, spec.date_column, **options
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a Parquet table with its declared schema."""
        return self.table(spec).read()

    def write_csv(
        self, spec: TableSpec, df: DataFrame, load_id: str, overwrite_all: bool = False
    ) -> None:
        """Add the rows of one load to a table's CSV export, with each series in date order.

        Each load has its own partition, overwritten only by a load with the same ``load_id`` or ``overwrite_all``.
        """
        empty_df = create_empty_dataframe(self.spark, spec.csv_schema)
        csv_df = empty_df.unionByName(df, allowMissingColumns=True).select(
            *empty_df.columns
        )
        write_csv_partition(
            csv_df.sortWithinPartitions(*self.table(spec).keys),
            self.path(spec, "csv"),
            load_id,
            overwrite_all,
        )

    def read_csv(self, spec: TableSpec) -> DataFrame:
        """Read all loads in a table's CSV export with the declared column types."""
        return read_csv(self.spark, self.path(spec, "csv"), spec.csv_schema)

    def register(self, spec: TableSpec) -> None:
        """Register a Parquet table in the SQL catalog under its name and aliases. Later loads refresh the entries."""
        table = self.table(spec)
        for name in (spec.name, *spec.aliases):
            register_table(
                self.spark,
                name,
                table.folder.path,
                table.empty.schema,
                table.partitions,
            )

    def changes_before(self, cutoff: datetime) -> list[str]:
        """List the directories of files replaced before ``cutoff``, for a retention policy to delete."""
        metadata_tables = (
            self.cursors,
            self.unreadable_cursors,
            self.totals,
            self.run_log,
            self.backlog,
        )
        quarantine_tables = (
            self.rejected_pages,
            self.rejected_records,
            self.undated_lines,
        )
        folders = [
            table.folder
            for table in (
                *map(self.table, TABLES),
                *metadata_tables,
                *quarantine_tables,
            )
        ]
        folders += [TableFolder(self.spark, self.path(spec, "csv")) for spec in TABLES]
        return [
            change for folder in folders for change in folder.changes_before(cutoff)
        ]

    @cached_property
    def cursors(self) -> KeyedTable:
        """Each station's high-water mark, as a JSON document."""
        return self._bookkeeping(
            "cursors", schemas.INPUT_SCHEMAS["cursor_files"], "station_id"
        )

    @cached_property
    def unreadable_cursors(self) -> KeyedTable:
        """The stations that the latest run skipped because their cursor could not be read."""
        return self._bookkeeping(
            "unreadable_cursors", "station_id string", "station_id"
        )

    @cached_property
    def totals(self) -> KeyedTable:
        """Per-station counts of raw readings and days before ``counted_until``, with a lower bound on their dates.

        Loads keep these up to date. Any code that writes directly to the raw table must clear them.
        """
        schema = "station_id string, none_before date, counted_until date, settled_rows bigint, settled_days bigint"
        return self._bookkeeping("totals", schema, "station_id")

    @cached_property
    def run_log(self) -> KeyedTable:
        """The log of what each run loaded for each station."""
        return self._bookkeeping(
            "run_log", schemas.RUN_LOG_SCHEMA, "end_date", "start_date", "station_id"
        )

    @cached_property
    def backlog(self) -> KeyedTable:
        """The stations whose readings from ``start_date`` onward still need backfilling into the derived tables."""
        return self._bookkeeping(
            "backlog", "station_id string, start_date date", "station_id", "start_date"
        )

    @cached_property
    def rejected_pages(self) -> KeyedTable:
        """The quarantine table for invalid pages and for bad records in valid pages."""
        return self._bookkeeping(
            "rejected_pages", schemas.REJECTED_PAGE_SCHEMA, "page_id", "position"
        )

    @cached_property
    def rejected_records(self) -> KeyedTable:
        """The quarantine table for wide-format feed records without a station or a valid date."""
        return self._bookkeeping(
            "rejected_records", schemas.REJECTED_RECORD_SCHEMA, "record_seq"
        )

    @cached_property
    def undated_lines(self) -> KeyedTable:
        """The quarantine table for imported CSV lines without a valid date."""
        return self._bookkeeping(
            "undated_lines",
            f"{schemas.READING_SCHEMA}, line_no bigint",
            "station_id",
            "line_no",
        )

    def _bookkeeping(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/metadata/{name}",
            schema,
            keys,
            keep_changes=self.keep_changes,
        )

    def _refresh_names(self, spec: TableSpec) -> None:
        if is_registered(self.spark, spec.name, self.table(spec).folder.path):
            self.register(spec)
