"""DataFrame helpers shared by several operators. All use only built-in expressions."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.sql import numbers
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.session import stage

# Minimum row count for salting a key. Only the hottest keys are ever salted, so a low threshold is cheap.
CROWDED_ROWS = 100


def utf8_bytes(column: str | Column = "text") -> Column:
    """Return the text as UTF-8 bytes, or empty bytes if it is null."""
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("binary"),
        F.lit(b""),
    )


def text_digest(column: str | Column = "text") -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes, which is still second-preimage resistant."""
    return F.substring(F.unhex(F.sha2(utf8_bytes(column), 256)), 1, 16)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_columns(
    rows: DataFrame,
    facts: DataFrame,
    on: dict[str, Column],
    how: str = "inner",
    *,
    keep_key_as: str | None = None,
) -> DataFrame:
    """Join the columns of ``facts`` onto ``rows``, replacing any with the same name.

    ``on`` maps each key column of ``facts`` to an expression over ``rows``. The join is null-safe. Set
    ``keep_key_as`` to keep the join key as a struct column; a window partitioned by it needs no extra shuffle.
    """
    value_cols = [name for name in facts.columns if name not in on]
    key_col = keep_key_as or unique_column_name(rows, "_key")
    payload_col = unique_column_name(rows, "_facts")
    # Cast both keys to the same type, or the join would partition by a cast of the key instead of the key itself.
    key_type = facts.select(*on).schema.toNullable()
    keyed_rows = rows.withColumn(key_col, F.struct(*on.values()).cast(key_type))
    keyed_facts = facts.select(
        F.struct(*on).cast(key_type).alias(key_col),
        F.struct(*value_cols).alias(payload_col),
    )
    joined = keyed_rows.join(keyed_facts, key_col, how)
    result = joined.withColumns(
        {name: F.col(payload_col)[name] for name in value_cols}
    ).drop(payload_col)
    return result if keep_key_as else result.drop(key_col)


def join_counted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    counted_by: str,
    spread_by: list[str],
) -> DataFrame:
    """Run a salted join against the staged ``lookup`` table, whose ``counted_by`` column holds row counts per key."""
    hot_keys = find_hot_keys_from_counts(
        lookup, [on], counted_by, min_rows=CROWDED_ROWS
    )
    return salted_join(rows, lookup, [on], spread_by=spread_by, hot_keys=hot_keys)


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    doc_ids = broadcast_if_small(ids.select("doc_id"))
    return docs.alias("docs").join(
        doc_ids.alias("listed"), F.expr("docs.doc_id <=> listed.doc_id"), how
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in the staged table ``ids``. No text is shuffled if ``ids`` is small."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the staged table ``ids``."""
    return _join_on_doc_id(docs, ids, "left_anti")


def with_prefix_sums(
    rows: DataFrame, order: Sequence[str | Column], **sum_exprs: str
) -> DataFrame:
    """Add one column per keyword argument with the exclusive prefix sum of its integer expression in ``order``.

    Avoids a global window. The rows are range-partitioned, so even a value that makes up a third of the
    leading sort column is spread over many tasks. Each partition is summed independently and staged, and only
    one total per partition is collected. Staging ensures that executor loss cannot change the sums.
    """
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    local_sums = stage(
        partitioned.withColumns(
            {
                name: F.sum(F.expr(expr)).over(running_window) - F.expr(expr)
                for name, expr in sum_exprs.items()
            }
        ),
        "sums",
    )
    totals = local_sums.groupBy("_range").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items())
    )
    totals_by_range = {row["_range"]: row for row in totals.collect()}

    def add_partition_offset(name: str) -> Column:
        range_totals = (
            totals_by_range[index][name] if index in totals_by_range else 0
            for index in range(max(totals_by_range, default=0))
        )
        return F.expr(
            f"{name} + get({numbers(itertools.accumulate(range_totals, initial=0), 'BIGINT')}, _range)"
        )

    return local_sums.withColumns(
        {name: add_partition_offset(name) for name in sum_exprs}
    ).drop("_range")
