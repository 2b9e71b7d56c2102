"""Read API responses landed as JSON files, one page per file, into rows of ``page_id, http_status, body``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
)

from skyledger.operators.pages import HTTP_OK
from skyledger.operators.ranking import with_global_rank

_PAGE_FILENAME_PATTERN = r"/page-([0-9]+)\.json\z"
_JSON_WHOLETEXT_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}


def read_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory whose file names reflect arrival order.

    If every file is named like ``page-000123.json``, those numbers are the page IDs. Otherwise the files are
    numbered from 1 in natural sort order, which compares the numbers in their names by value.
    """
    files_df = _select_path_and_body(
        spark.read.text(landing_dir, **_JSON_WHOLETEXT_OPTIONS)
    )
    if files_df.filter(_extract_page_number().isNull()).isEmpty():
        return _to_pages(files_df, _extract_page_number())
    padded_path = regexp_replace(
        regexp_replace("path", "[0-9]+", "0" * 20 + "$0"), "0+([0-9]{20})", "$1"
    )
    ranks_df = with_global_rank(
        files_df.select("path", padded_path.alias("padded")), "rank", "padded", "path"
    )
    return _to_pages(files_df.join(ranks_df, "path"), col("rank"))


def stream_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream a landing directory. Files cannot be ranked up front, so each must be named like ``page-000123.json``."""
    files_df = _select_path_and_body(
        spark.readStream.text(landing_dir, **_JSON_WHOLETEXT_OPTIONS)
    )
    missing_number_error = raise_error(
        concat(lit("no page number in the name of "), "path")
    )
    return _to_pages(files_df, coalesce(_extract_page_number(), missing_number_error))


def _select_path_and_body(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        col("_metadata.file_path").alias("path"), col("value").alias("body")
    )


def _extract_page_number() -> Column:
    return regexp_extract("path", _PAGE_FILENAME_PATTERN, 1).try_cast("bigint")


def _to_pages(files_df: DataFrame, page_id: Column) -> DataFrame:
    return files_df.select(
        page_id.alias("page_id"), lit(HTTP_OK).alias("http_status"), "body"
    )
