"""Storage layout of the presence table, which is written once and read by every analysis."""

from pyspark.sql import DataFrame

from rollcall.schema import PRESENCE
from rollcall.sources.versions import Version

# Delta encoding stores sorted IDs in a few bits per row instead of several bytes.
_PARQUET_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#niu_id": "false",
}

# A range of 2^26 IDs for one month produces a reasonably sized file.
_ID_RANGE_BITS = 26


def _cluster_presence(presence: DataFrame) -> DataFrame:
    """Cluster rows by month and ID range, and sort them within each partition.

    This lets readers skip months and count IDs in sets. Rebalancing coalesces small partitions and
    splits skewed ones, such as the partition holding a catch-all ID.
    """
    with_id_range_df = presence.selectExpr(
        "*", f"shiftright(niu_id, {_ID_RANGE_BITS}) AS id_range"
    )
    rebalanced_df = with_id_range_df.hint(
        "rebalance", "year", "month", "id_range"
    ).drop("id_range")
    return rebalanced_df.sortWithinPartitions("year", "month", "niu_id")


def write_presence(
    draft: Version, presence: DataFrame, name: str = PRESENCE
) -> DataFrame:
    """Write the presence table to a draft version and return a DataFrame over the written data."""
    return draft.write(name, _cluster_presence(presence), _PARQUET_ENCODING_OPTIONS)


def replace_months(presence: DataFrame, path: str) -> None:
    """Write presence partitioned by year and month, overwriting only the partitions present in the input."""
    writer = _cluster_presence(presence).write.options(
        **_PARQUET_ENCODING_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=["year", "month"], compression="snappy"
    )
