"""Plain Parquet tables that store one row per key and support upserts."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial, reduce
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    first,
    isnotnull,
    isnull,
    lit,
    posexplode,
    raise_error,
    split,
    struct,
    when,
)

from skyledger.batch import ONE_TASK_ROWS, Batch
from skyledger.operators.dedup import upsert_rows
from skyledger.operators.gathering import PartitionStrategy
from skyledger.operators.sieve import split_by_key_bitmap, prefilter_by_start_date
from skyledger.schemas import SERIES_KEY
from skyledger.session import broadcast_if_small, create_empty_dataframe, small_splits
from skyledger.sinks.folders import TableFolder

PARTITION = "reading_year"
ROWS_PER_FILE = 5_000_000
# Above this many keys, lookups are prefiltered before the join and changed rows are written to separate files.
FEW_KEYS = 100_000
# Years requested by less than this fraction of a batch are scanned separately, using only those rows' bounds.
_STRAY_SHARE = 0.01
_FILE = "stored_in"


class KeyedTable:
    """A Parquet table with one row per combination of ``keys``, none of which may be null.

    A table with a ``date_column``, which must be one of the keys, is partitioned by year, and each file covers a
    range of the first key, such as the station. A merge reads only the years and key ranges in its batch. It
    appends new rows and rewrites only the files in which a row actually changes, so a daily load leaves older
    history untouched and a replay writes nothing.

    Only the columns in ``schema`` are stored, unless ``evolving`` enables schema evolution: a batch may then add
    or omit columns, and missing values are null.

    ``on_change`` is called after each write. For ``keep_changes``, see ``TableFolder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        date_column: str | None = None,
        evolving: bool = False,
        keep_changes: int | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        if date_column is not None and date_column not in keys:
            raise ValueError(f"the date column {date_column} must be one of the keys")
        self.spark = spark
        self.folder = TableFolder(spark, path, keep_changes, on_change)
        self.schema = schema
        # Files are sorted by key. Putting the date last keeps each series contiguous and in date order.
        self.keys = sorted(keys, key=lambda key: key == date_column)
        self.date_column = date_column
        self.evolving = evolving
        self.partitions = [PARTITION] if date_column else []
        self.layout = get_file_layout(self.keys, date_column) if date_column else None
        self.empty = create_empty_dataframe(spark, schema)

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return self.folder.has_files()

    def was_built(self) -> bool:
        """Return whether the table has data, or was written empty and has never contained any rows."""
        return self.exists() or (
            bool(self.partitions)
            and self.folder.exists()
            and not self.folder.partitions()
        )

    def read(self) -> DataFrame:
        """Return the stored rows, valid until the next write. A missing table is empty; other errors are raised."""
        return (
            self._conform(self._scan(self.folder.path)) if self.exists() else self.empty
        )

    def snapshot(self) -> Batch:
        """Return the stored rows as a batch marked as already following the file layout."""
        return Batch.of(self.read()).as_laid_out()

    def derive_in_place(
        self, transform: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Like ``Batch.derive_in_place``, but on ``columns`` of the stored files. Valid until the next write."""
        # Files written by the same task have the same name across year partitions.
        file_names = sorted({basename(file) for file in self.folder.files()})
        if not file_names:
            return transform(self.empty.select(*columns))
        ids_df = self.spark.range(1).select(
            posexplode(split(lit("/".join(file_names)), "/")).alias("home", _FILE)
        )
        stored_df = self._scan(self.folder.path).withColumn(
            _FILE, col("_metadata.file_name")
        )
        with_partition_id_df = stored_df.join(broadcast(ids_df), _FILE, "left").select(
            *columns, "home"
        )
        return (
            transform(with_partition_id_df)
            .repartitionById(len(file_names), "home")
            .drop("home")
        )

    def matching(self, wanted: DataFrame | Batch) -> DataFrame:
        """Return the stored rows that match ``wanted`` on whichever key columns it contains."""
        return self._conform(self._find(Batch.of(wanted)).drop(_FILE))

    def since(self, start_dates: Batch) -> DataFrame:
        """Return the stored rows for each key in ``start_dates``, on or after its ``since`` date.

        A null ``since`` selects all rows for that key. The other columns of ``start_dates`` are included.
        """
        join_keys = [key for key in self.keys if key in start_dates.rows.columns]
        stored_df = self._within_reach(start_dates, "since", onwards=True).drop(_FILE)
        if start_dates.count > FEW_KEYS:
            stored_df = prefilter_by_start_date(
                stored_df, start_dates.rows, join_keys[0], self.date_column
            )
        joined_df = stored_df.join(start_dates.lookup("*"), join_keys)
        return joined_df.filter(
            isnull("since") | (col(self.date_column) >= col("since"))
        )

    def replace(
        self, rows: DataFrame, max_rows: int | None = None, is_laid_out: bool = False
    ) -> None:
        """Overwrite the table with ``rows``, which must be unique by key.

        A known upper bound ``max_rows`` saves work. Rows that already follow the table's ``layout`` are not shuffled.
        """
        self._write(rows, self.folder.files(), max_rows, is_laid_out)

    def upsert(self, rows: DataFrame | Batch) -> None:
        """Upsert ``rows``, which must be unique by key. Matching rows are fully replaced; nothing is deleted."""
        batch = Batch.of(rows)
        self.replace_keys(batch, batch.rows)

    def upsert_newest(self, rows: DataFrame | Batch, *order_by: str) -> None:
        """Upsert ``rows``, unique by key, keeping the row with the higher ``order_by`` regardless of arrival order.

        Nulls rank lowest. On a tie, the stored row is kept.
        """
        batch = Batch.of(rows)
        new, old = (
            struct(*[col(side)[name].alias(name) for name in order_by])
            for side in ("new", "old")
        )
        self._merge(batch, batch.rows, isnull("old") | (new > old))

    def replace_keys(self, keys: DataFrame | Batch, rows: DataFrame) -> None:
        """Delete the stored rows matching ``keys`` and insert ``rows``, whose keys must be a subset of ``keys``."""
        self._merge(Batch.of(keys), rows, ~col("new").eqNullSafe(col("old")))

    def insert_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not stored yet. Rows that share a key must be exact duplicates."""
        batch = Batch.of(self._conform(rows).distinct())
        self._merge(batch, batch.rows, isnull("old"))

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.folder.clear()

    def compact(self) -> None:
        """Compact the files left by repeated merges into evenly sized files that follow the table's layout."""
        self.replace(
            self.read()
            if self.date_column
            else self.read().repartitionByRange(*self.keys)
        )

    def _merge(self, keys: Batch, rows: DataFrame, change_condition: Column) -> None:
        """Merge ``rows`` into the table, writing only what changes.

        The stored rows matching ``keys`` are paired with ``rows`` as the structs ``old`` and ``new``, either of which
        may be null. ``change_condition`` selects the pairs where ``new`` replaces ``old``, and must be true when
        ``old`` is null.
        """
        if not keys.count:
            return
        if not self.exists():
            self._write(rows, [], keys.count, keys.is_laid_out and rows is keys.rows)
            return
        pairs_df = self._pair(self._find(keys), self._conform(rows))
        changes = Batch.of(
            pairs_df.filter(change_condition).drop("old"), stale=isnotnull(_FILE)
        )
        upserts_df = changes.rows.filter(isnotnull("new")).select(*self.keys, "new.*")
        if changes.tallies["stale"]:
            stale_df = changes.rows.filter(isnotnull(_FILE))
            # Safe to collect: this is no larger than the file listing Spark already holds to plan the scan.
            files = [
                unquote(file) for (file,) in stale_df.select(_FILE).distinct().collect()
            ]
            affected_df = self._scan(*[f"{self.folder.path}/{file}" for file in files])
            stale_keys_df = broadcast_if_small(
                stale_df.select(*self.keys), changes.tallies["stale"]
            )
            if self.layout and changes.count > FEW_KEYS:
                # Rows known to be unchanged skip the shuffle and are written back by the task that reads them.
                candidate_df, unchanged_df = split_by_key_bitmap(
                    affected_df, stale_df, self.keys, self.date_column
                )
                merged_batch = Batch.of(
                    upsert_rows(candidate_df, upserts_df, self.keys, stale_keys_df)
                )
                merged_df = self.layout.spread(merged_batch.rows, merged_batch.count)
                self._write(
                    unchanged_df.unionByName(merged_df, allowMissingColumns=True),
                    files,
                    is_laid_out=True,
                )
            else:
                self._write(
                    upsert_rows(affected_df, upserts_df, self.keys, stale_keys_df),
                    files,
                )
        elif changes.count:
            self._write(upserts_df, [], changes.count)

    def _pair(self, stored_df: DataFrame, rows: DataFrame) -> DataFrame:
        combined_df = stored_df.unionByName(rows, allowMissingColumns=True)
        payload = struct(*combined_df.drop(_FILE, *self.keys).columns)
        is_stored = isnotnull(_FILE)
        agg_inputs = {
            _FILE: col(_FILE),
            "old": when(is_stored, payload),
            "new": when(~is_stored, payload),
        }
        # Each key has at most one row per side, so partial aggregation before the shuffle would gain nothing.
        grouped = combined_df.repartition(*self.keys).groupBy(*self.keys)
        return grouped.agg(
            *[
                first(column, ignorenulls=True).alias(name)
                for name, column in agg_inputs.items()
            ]
        )

    def _find(self, wanted: Batch) -> DataFrame:
        """Return the stored rows that match ``wanted``, each with its source file."""
        join_keys = [key for key in self.keys if key in wanted.rows.columns]
        stored_df = self._within_reach(
            wanted, self.date_column if self.date_column in join_keys else None
        )
        if wanted.count > FEW_KEYS:
            stored_df, _ = split_by_key_bitmap(
                stored_df, wanted.rows, join_keys, self.date_column
            )
        return stored_df.join(wanted.lookup(*join_keys), join_keys, "left_semi")

    def _within_reach(
        self, wanted: Batch, date_column: str | None, onwards: bool = False
    ) -> DataFrame:
        """Scan the table pruned to the years, dates and first-key values in ``wanted``, adding each row's file."""
        scans = [self.empty.withColumn(_FILE, lit(None).cast("string"))]
        if wanted.count and self.exists():
            year_stats = wanted.reach(
                self.keys[0] if self.keys[0] in wanted.rows.columns else None,
                date_column,
            )
            scan_groups = (
                self._folders_for(year_stats, onwards)
                if date_column
                else [([""], year_stats)]
            )
            for folders, group_stats in scan_groups:
                stored_df = self._scan(
                    *[f"{self.folder.path}/{folder}" for folder in folders]
                )
                filtered_df = stored_df.filter(
                    self._bounds(group_stats, wanted.lists_keys(), onwards)
                )
                scans.append(
                    filtered_df.withColumn(_FILE, self._file_name()).drop(
                        *self.partitions
                    )
                )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)

    def _folders_for(
        self, year_stats: Sequence[Row], onwards: bool
    ) -> Iterator[tuple[list[str], list[Row]]]:
        """Yield the year partitions to scan in up to two groups, each with its matching ``year_stats`` rows."""
        folder_stats = {}
        for folder in self.folder.partitions():
            name, year = folder.split("=")
            if name == PARTITION:
                folder_stats[folder] = [
                    stat
                    for stat in year_stats
                    if _matches_year(stat, int(year), onwards)
                ]
            elif self.folder.has_files([folder]):
                raise ValueError(
                    f"{self.folder.path} is not laid out by year; compact it first"
                )
        sparse_threshold = _STRAY_SHARE * sum(stat.rows for stat in year_stats)
        row_counts = {
            folder: sum(stat.rows for stat in stats)
            for folder, stats in folder_stats.items()
            if stats
        }
        for is_sparse in (False, True):
            folders = [
                folder
                for folder in row_counts
                if (row_counts[folder] < sparse_threshold) == is_sparse
            ]
            if self.folder.has_files(folders):
                yield folders, list(
                    {
                        stat.year: stat
                        for folder in folders
                        for stat in folder_stats[folder]
                    }.values()
                )

    def _bounds(
        self, year_stats: Sequence[Row], has_key_list: bool, onwards: bool
    ) -> Column:
        """Build a pushdown predicate that lets Parquet skip row groups outside the bounds in ``year_stats``."""
        predicate = lit(True)
        first_key = col(self.keys[0])
        # Python dates before the year 1000 cannot be passed to Spark directly, so pass dates as strings.
        if keys := sorted(
            {
                str(key) if type(key) is date else key
                for stat in year_stats
                for key in stat.keys
            }
        ):
            predicate &= (
                first_key.isin(keys)
                if has_key_list
                else first_key.between(keys[0], keys[-1])
            )
        if None not in (days := [day for stat in year_stats for day in stat.days]):
            start, end = (
                date_from_unix_date(lit(day)) for day in (min(days), max(days))
            )
            predicate &= (
                col(self.date_column) >= start
                if onwards
                else col(self.date_column).between(start, end)
            )
        return predicate

    def _file_name(self) -> Column:
        folder = (
            concat(lit(f"{PARTITION}="), F.year(self.date_column))
            if self.date_column
            else lit(None)
        )
        return concat_ws("/", folder, "_metadata.file_name")

    def _scan(self, *paths: str) -> DataFrame:
        # Override the session config: a file skipped here would lose its rows when it is replaced.
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return (
            reader.option("mergeSchema", True)
            if self.evolving
            else reader.schema(self.schema)
        ).parquet(*paths)

    def _conform(self, rows: DataFrame) -> DataFrame:
        if self.evolving:
            return self.empty.unionByName(
                rows.drop(*self.partitions), allowMissingColumns=True
            )
        return rows.select(*self.empty.columns).to(self.empty.schema)

    def _write(
        self,
        rows: DataFrame,
        replaced: Sequence[str],
        max_rows: int | None = None,
        is_laid_out: bool = False,
    ) -> None:
        rows = self._conform(rows).withColumns(
            {key: _require_non_null(key) for key in self.keys}
        )
        if self.layout and is_laid_out:
            rows = rows.withColumn(PARTITION, F.year(self.date_column))
        elif self.layout:
            rows = self.layout.spread(rows, max_rows)
        writer = rows.sortWithinPartitions(
            *self.partitions, *self.keys
        ).write.partitionBy(*self.partitions)
        with small_splits(self.spark):
            self.folder.swap(
                writer.options(
                    compression="snappy", maxRecordsPerFile=ROWS_PER_FILE
                ).parquet,
                replaced,
            )


def get_file_layout(
    keys: Sequence[str] = (*SERIES_KEY, "date"), date_column: str = "date"
) -> PartitionStrategy:
    """Return a strategy that partitions rows by year and range of ``keys``, which default to the reading key."""

    def repartition(rows: DataFrame, max_rows: int | None) -> DataFrame:
        rows = rows.withColumn(PARTITION, F.year(date_column))
        if max_rows is None:
            return rows.repartitionByRange(PARTITION, *keys)
        if max_rows <= ONE_TASK_ROWS:
            return rows.coalesce(1)
        # A task can sort about a quarter of a maximum-size file in memory.
        num_tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(4 * max_rows / ROWS_PER_FILE),
        )
        # If every year fits in one file, hash partitioning is enough and avoids sampling for range boundaries.
        if max_rows <= ROWS_PER_FILE:
            return rows.repartition(num_tasks, PARTITION)
        return rows.repartitionByRange(num_tasks, PARTITION, *keys)

    return PartitionStrategy(keys, [PARTITION, *keys], repartition)


def repartition_for_write(readings: DataFrame | Batch) -> Batch:
    """Repartition readings to match the file layout, so several tables can be written after a single shuffle."""
    batch = Batch.of(readings)
    layout = get_file_layout()
    if not batch.is_laid_out and batch.count > ONE_TASK_ROWS:
        batch = Batch.of(
            layout.spread(batch.rows, batch.count)
            .sortWithinPartitions(*layout.order)
            .drop(PARTITION)
        )
    return batch.as_laid_out()


def _matches_year(stat: Row, year: int, onwards: bool) -> bool:
    return stat.year == year or (onwards and (stat.year is None or stat.year < year))


def _require_non_null(key: str) -> Column:
    return coalesce(
        col(key), raise_error(lit(f"the key column {key} must not be null"))
    )
