"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.schema import ATTRIBUTES, COLUMNS
from rollcall.sources.storage import create_file_stream_reader

# Column holding the source file path of each streamed row.
DELIVERY = "delivery"

_PERIOD_DDL = "period_year SMALLINT, period_month SMALLINT"
_PERIOD_COLUMN_RENAMES = {"period_year": "year", "period_month": "month"}


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} STRING" for column in columns)


SCHEMAS = {
    "listings": f"file_id BIGINT, row_pos BIGINT, {_PERIOD_DDL}, landed_at TIMESTAMP, {_string_columns_ddl(COLUMNS)}",
    "stored_taxpayers": (
        f"niu_id BIGINT, niu STRING, {_string_columns_ddl(ATTRIBUTES)}, "
        "last_seen_year SMALLINT, last_seen_month SMALLINT, is_active BOOLEAN"
    ),
    "stored_presence": f"niu_id BIGINT, {_PERIOD_DDL}",
    "feeds": "feed_id BIGINT, base_uri STRING, marker STRING",
    "workbooks": "feed_id BIGINT, file_name STRING, landed_at TIMESTAMP, file_bytes BINARY",
    "portal_responses": "uri STRING, attempt INT, http_status INT, body_bytes BINARY",
    "load_ledger": f"feed_id BIGINT, {_PERIOD_DDL}, build_no BIGINT",
    "sheets": "sheet_id BIGINT, file_name STRING, headers ARRAY<STRING>",
    "sheet_rows": "sheet_id BIGINT, row_pos BIGINT, cells ARRAY<STRING>",
    "lookups": "lookup_id BIGINT, asked_at TIMESTAMP, niu STRING, on_date DATE",
    "name_searches": "search_id BIGINT, search_text STRING",
    "saved_filters": (
        "filter_id BIGINT, regimes ARRAY<STRING>, cris ARRAY<STRING>, from_month DATE, to_month DATE"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, renaming the period columns to ``year`` and ``month``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.withColumnsRenamed(_PERIOD_COLUMN_RENAMES)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema that ``read_table`` returns for this table."""
    return (
        spark.createDataFrame([], SCHEMAS[name])
        .limit(0)
        .withColumnsRenamed(_PERIOD_COLUMN_RENAMES)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` with the schema of table ``name``, adding each row's source file path."""
    stream_df = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(source_dir)
    )
    return stream_df.selectExpr(
        "*", f"_metadata.file_path AS {DELIVERY}"
    ).withColumnsRenamed(_PERIOD_COLUMN_RENAMES)
