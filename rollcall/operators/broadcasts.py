"""Size-checked broadcast join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_KEY = 16


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast. Triggers a Spark job to measure its size."""
    return (
        frame.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, and a sort-merge join otherwise.

    Intended for joins on exploded rows, whose size Spark cannot estimate.
    """
    return F.broadcast(frame) if is_broadcastable(frame) else never_broadcast(frame)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, at_most: int
) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join against ``keys_df`` on ``key``, an integer expression.

    ``at_most`` is an upper bound on the number of keys. If they are too large to broadcast, ``rows`` is
    returned unfiltered, so this is only an optimisation ahead of a join and cannot replace one.
    """
    if at_most * _BYTES_PER_KEY > MAX_BROADCAST_BYTES:
        return rows
    keys = keys_df.selectExpr(f"{key} AS _wanted")
    return rows.join(F.broadcast(keys), F.expr(f"{key} = _wanted"), "left_semi")


def never_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join to stop Spark from broadcasting a DataFrame whose size it underestimates.

    Spark estimates from file sizes, which do not account for exploded rows or for the presence table
    compressing to several rows per byte.
    """
    return frame.hint("merge")
