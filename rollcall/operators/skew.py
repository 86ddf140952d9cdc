"""Salted joins for skewed data, where a few keys (such as a catch-all taxpayer number) hold many of the rows.

The rows of a hot key are distributed across many salts, and its few matching rows on the other side are
replicated to each salt. Other keys join as usual. The choice of hot keys affects performance, never the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs

# Keys with fewer rows than this cannot cause a straggler task. At most MAX_HOT_KEYS keys are salted, which
# bounds the list collected to the driver; less frequent keys are left to adaptive query execution.
HOT_ROWS = 100_000
MAX_HOT_KEYS = 1000

# Salts per shuffle partition, allocated to hot keys in proportion to their row counts. This bounds row
# replication while leaving enough salts for hash partitioning to fill the partitions evenly.
SALTS_PER_PARTITION = 16

# Maps each hot key's hash to its row count, in descending order of count.
HotKeys = dict[int, int]


def _key_hash_expr(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'string({column})' for column in on)})"


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Find hot keys in a single pass with a frequent-items sketch, without shuffling rows.

    ``min_rows`` overrides ``HOT_ROWS``.
    """
    sketch = f"approx_top_k({_key_hash_expr(on)}, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
    return dict(
        rows.selectExpr(
            f"filter({sketch}, key -> key.count >= {min_rows or HOT_ROWS})"
        ).first()[0]
    )


def is_hot_key_expr(on: Sequence[str], hot_keys: HotKeys) -> str:
    """Return a SQL predicate that matches rows with a hot key."""
    return (
        f"({_key_hash_expr(on)} IN ({', '.join(f'{key}L' for key in hot_keys)}))"
        if hot_keys
        else "false"
    )


def find_hot_keys_from_counts(
    counts_df: DataFrame, on: Sequence[str], count: str, min_rows: int | None = None
) -> HotKeys:
    """Find hot keys from precomputed row counts per key. ``min_rows`` overrides ``HOT_ROWS``."""
    top_keys_df = (
        counts_df.filter(f"{count} >= {min_rows or HOT_ROWS}")
        .orderBy(count, ascending=False)
        .limit(MAX_HOT_KEYS)
    )
    return dict(top_keys_df.selectExpr(_key_hash_expr(on), count).collect())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup_df``, which has few rows per key.

    ``spread_by`` lists columns that distinguish rows with the same key. The salt is derived from their
    hash, so it is deterministic across task retries. No broadcast is forced, but Spark may still
    broadcast ``lookup_df`` if it is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, on)
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = sum(hot_keys.values()) / (SALTS_PER_PARTITION * num_partitions)
    salt_map_entries = ", ".join(
        f"{key}L, {math.ceil(count / rows_per_salt)}" for key, count in hot_keys.items()
    )
    is_hot = f"{_key_hash_expr(on)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    num_salts = f"IF({is_hot}, map({salt_map_entries})[{_key_hash_expr(on)}], 1)"
    row_salt, exploded_salts = exprs(
        f"int(pmod(xxhash64({', '.join(spread_by)}), {num_salts}))",
        f"explode(sequence(0, {num_salts} - 1))",
    )
    salted_df = rows.withColumn("_salt", row_salt)
    return salted_df.join(
        lookup_df.withColumn("_salt", exploded_salts), [*on, "_salt"], how
    ).drop("_salt")
