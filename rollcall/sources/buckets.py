"""Hash-bucketed storage, so that a few keys can be looked up without a full table scan.

::

    <table>/key_bucket=0/part-*.parquet
    <table>/key_bucket=1/part-*.parquet

The bucket count scales with table size and is a power of two. A key's bucket id for a smaller count can therefore
be derived from its id for a larger one, so one set of bucket ids can prune tables of very different sizes.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.storage import Folder
from rollcall.sources.versions import Version

ROWS_PER_BUCKET = 250_000
# This also bounds the number of bucket ids collected to the driver for a set of keys.
MAX_BUCKETS = 1 << 16

_BUCKET_COLUMN = "key_bucket"


def bucket_count(rows: int) -> int:
    """Return the number of buckets for a table with the given row count."""
    min_buckets = max(math.ceil(rows / ROWS_PER_BUCKET), 1)
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def _bucket_expr(key: Sequence[str], buckets: int) -> str:
    """Build the bucket id expression. Keys are hashed as strings so that integer width does not affect the bucket."""
    return f"int(pmod(xxhash64({', '.join(f'string({column})' for column in key)}), {buckets})) AS {_BUCKET_COLUMN}"


def write_buckets(
    draft: Version, rows: DataFrame, table: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Write a table partitioned by bucket to a draft version and return a DataFrame that reads it."""
    bucketed_rows = rows.selectExpr("*", _bucket_expr(key, buckets)).hint(
        "rebalance", _BUCKET_COLUMN
    )
    return draft.write(
        table,
        bucketed_rows.sortWithinPartitions(_BUCKET_COLUMN, *key),
        folder_by=_BUCKET_COLUMN,
    )


def get_bucket_ids(keys_df: DataFrame, key: Sequence[str], buckets: int) -> set[int]:
    """Collect the distinct bucket ids that the keys hash to for the given bucket count."""
    return {
        row[_BUCKET_COLUMN]
        for row in keys_df.selectExpr(_bucket_expr(key, buckets)).distinct().collect()
    }


def get_bucket_paths(
    spark: SparkSession, path: str, buckets: int, wanted: Iterable[int]
) -> list[str]:
    """Return the table's directories for the ``wanted`` bucket ids, which may come from a larger bucket count."""
    if buckets == 1:
        return [path]
    partition_names = {f"{_BUCKET_COLUMN}={bucket % buckets}" for bucket in wanted}
    return [
        f"{path}/{name}"
        for name in filter(Folder(spark, path).exists, sorted(partition_names))
    ]
