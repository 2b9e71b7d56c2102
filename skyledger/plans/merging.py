"""Merge logs and batches into keyed tables, handling duplicate keys and null dates."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from skyledger.batch import Batch
from skyledger.operators.dedup import drop_null_dates, keep_last
from skyledger.session import run_concurrently
from skyledger.sinks.keyed import KeyedTable

logger = logging.getLogger(__name__)


def quarantine_rejects(quarantine: KeyedTable, rejected_df: DataFrame) -> int:
    """Upsert ``rejected_df`` (one row per key) into a quarantine table and return its row count. Idempotent."""
    batch = Batch.of(rejected_df)
    if batch.count:
        quarantine.upsert(batch)
        logger.warning("set aside %d rows in %s", batch.count, quarantine.folder.path)
    return batch.count


def quarantine_undated_rows(quarantine: KeyedTable, df: DataFrame) -> int:
    """Deduplicate and quarantine the rows with a null date, and return their count."""
    return quarantine_rejects(
        quarantine, df.filter(isnull("date")).dropDuplicates(quarantine.keys)
    )


def compact_log(
    log: DataFrame,
    table: KeyedTable,
    quarantine: KeyedTable,
    sequence_col: str = "ingest_seq",
) -> int:
    """Overwrite ``table`` with the latest row per key and return the number of undated rows quarantined."""
    latest_df = keep_last(
        drop_null_dates(log), table.keys, sequence_col, gathering=table.layout
    )
    _, undated_count = run_concurrently(
        table.spark,
        [
            lambda: table.replace(latest_df, is_laid_out=True),
            lambda: quarantine_undated_rows(quarantine, log),
        ],
    )
    return undated_count


def merge_batch(table: KeyedTable, batch: DataFrame, sequence_col: str) -> int:
    """Upsert a batch on the table's keys and return the number of keys merged.

    The batch is deduplicated by keeping the row with the highest ``sequence_col`` per key, and always overwrites
    matching rows in the table. Rows with a null in any key column are dropped.
    """
    latest_batch = Batch.of(
        keep_last(batch.dropna(subset=table.keys), table.keys, sequence_col).drop(
            sequence_col
        )
    )
    table.upsert(latest_batch)
    logger.info("merged %d keys into %s", latest_batch.count, table.folder.path)
    return latest_batch.count
