"""Bin-pack documents into fixed-capacity shards, keeping each group in a single shard.

Spark computes the group sizes and ranks all rows by group size, descending. Best-fit-decreasing runs on the
histogram of those sizes and assigns each shard a few runs of consecutive ranks. Only that histogram is collected
to the driver, and it stays small: a corpus of ``n`` bytes has fewer than ``sqrt(2n)`` distinct sizes.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.frames import (
    join_columns,
    join_counted,
    with_prefix_sums,
    text_digest,
    unique_column_name,
    utf8_bytes,
)
from rollcall.llm.packing import best_fit_decreasing, pack_evenly
from rollcall.session import stage


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: str = "text",
    order_by: str | Column | None = None,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (contiguous from 0 within each shard).

    Pass either ``capacity`` in bytes, to heuristically minimize the shard count, or a number of ``shards``,
    to get shard sizes that differ by at most the largest group. Rows with the same value in the string
    column ``group_by`` (null is treated as empty) get consecutive slots in one shard; a group that exceeds
    the capacity gets its own shard. Groups of equal size are ordered by digest and rows by ``doc_id``, so
    the result is deterministic. Every row gets a unique slot, even if its id is null or duplicated.

    With ``order_by``, such as a training position, shard assignment is unchanged but the slots in each shard
    are ordered by that value, with nulls first and ties broken by ``doc_id``.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give a positive capacity or a positive number of shards, but not both"
        )
    size = F.octet_length(utf8_bytes()).cast("long") + 1
    join_key = {
        "doc_id": F.col("doc_id"),
        "group": text_digest(group_by),
        "bytes": size,
    }
    if order_by is not None:
        join_key["turn"] = F.col(order_by) if isinstance(order_by, str) else order_by
    members = docs.select(
        *(column.alias(name) for name, column in join_key.items())
    ).groupBy(*join_key)
    members = stage(members.agg(*exprs("count(*) AS repeats")), "members")
    group_aggs = exprs(
        "sum(bytes * repeats) AS group_bytes", "sum(repeats) AS group_rows"
    )
    groups = stage(members.groupBy("group").agg(*group_aggs), "groups")

    largest_first = [F.desc("group_bytes"), F.desc("group_rows")]
    histogram = (
        groups.groupBy("group_bytes", "group_rows")
        .count()
        .orderBy(*largest_first)
        .collect()
    )
    with_group_sizes = join_counted(
        members, groups, "group", counted_by="group_rows", spread_by=["doc_id"]
    )
    ranked = with_prefix_sums(
        with_group_sizes, [*largest_first, "group", "doc_id", "bytes"], rank="repeats"
    )
    runs, shard_rows = _plan_shard_runs(histogram, capacity, shards)
    if order_by is not None:
        # Re-rank by shard and the order_by value, so that each shard is a single run of ranks.
        sharded = ranked.select(
            *join_key, "repeats", _shard_and_slot(docs, runs)["shard"].alias("shard")
        )
        ranked = with_prefix_sums(
            sharded, ["shard", "turn", "doc_id", "group", "bytes"], rank="repeats"
        )
        runs = np.column_stack(
            [
                shard_rows.cumsum() - shard_rows,
                np.arange(len(shard_rows)),
                0 * shard_rows,
            ]
        )
    assignments = ranked.select(*join_key, _shard_and_slot(docs, runs).alias("place"))

    # Rows with the same join key get the same starting slot, so offset each one by its row number.
    key_col = unique_column_name(docs, "_member")
    joined = join_columns(
        docs,
        assignments.select(*join_key, "place.shard", "place.slot"),
        join_key,
        keep_key_as=key_col,
    )
    slot_offset = F.row_number().over(Window.partitionBy(key_col).orderBy("slot")) - 1
    return joined.withColumns(
        {"size": F.col(key_col)["bytes"], "slot": F.col("slot") + slot_offset}
    ).drop(key_col)


def assign_shards_in_order(
    docs: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Run ``assign_shards`` on sorted rows that have no sort column, preserving their order within each shard.

    Spark numbers the files of a sorted table in order. Rows read directly from Parquet, with only projections
    and filters applied, are ordered by file position. Any other input is first staged in its current order.
    """
    if (position := _file_position(docs)) is None:
        docs = stage(docs, "ordered")
        position = _file_position(docs)
    return assign_shards(docs, capacity=capacity, shards=shards, order_by=position)


def _file_position(docs: DataFrame) -> Column | None:
    """Return each row's source file and row index, or None if they are unavailable, as after a shuffle or join."""
    try:
        metadata = docs.metadataColumn("_metadata")
        first_row = docs.select(F.input_file_name()).first()
        position = F.struct(
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        )
        docs.select(position)
    except AnalysisException:
        return None
    return None if first_row and not first_row[0] else position


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as one Parquet file per shard, in slot order."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _plan_shard_runs(
    histogram: Sequence[Row], capacity: int | None, shards: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return (first rank, shard, first slot) for each run of rows assigned to a shard, and the row count per shard."""
    sizes = [(row["group_bytes"], row["count"]) for row in histogram]
    runs, shard_rows, rank = [], Counter(), 0
    for size_index, num_groups, shard in (
        best_fit_decreasing(sizes, capacity) if capacity else pack_evenly(sizes, shards)
    ):
        if not runs or runs[-1][1] != shard:
            runs.append((rank, shard, shard_rows[shard]))
        num_rows = num_groups * histogram[size_index]["group_rows"]
        rank += num_rows
        shard_rows[shard] += num_rows
    return np.array(runs, np.int64).reshape(-1, 3), np.array(
        [shard_rows[i] for i in range(len(shard_rows))], np.int64
    )


def _shard_and_slot(docs: DataFrame, runs: np.ndarray) -> Column:
    """Look up the shard and slot of each ``rank``.

    A shard's remaining capacity halves with each of its runs, so there are few enough runs to broadcast.
    """
    broadcast_runs = docs.sparkSession.sparkContext.broadcast(runs.T.copy())

    @F.arrow_udf("shard INT, slot BIGINT")
    def look_up_shard_and_slot(ranks: pa.Array) -> pa.Array:
        first_ranks, shards, first_slots = broadcast_runs.value
        rank = ranks.to_numpy()
        run_index = np.searchsorted(first_ranks, rank, side="right") - 1
        columns = [
            shards[run_index].astype(np.int32),
            first_slots[run_index] + rank - first_ranks[run_index],
        ]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    return look_up_shard_and_slot("rank")
