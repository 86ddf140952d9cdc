"""Assign dense integer surrogate ids in order of first appearance, without a global window."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.functions.sql import numbers
from rollcall.schema import KEY
from rollcall.session import stage

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33

DEFAULT_ID_TYPE = "INT"
_MAX_ID_BY_TYPE = {"INT": 2**31 - 1, "BIGINT": 2**63 - 1}


@dataclass(frozen=True)
class AssignedIds:
    """Keys with their ``niu_id`` and ``is_new`` columns, and the next available id."""

    keys: DataFrame
    next_id: int

    def check_fit(self, id_type: str) -> None:
        """Raise if ``id_type`` is unsupported or an id overflows it. The type is never widened automatically."""
        if id_type not in _MAX_ID_BY_TYPE:
            raise ValueError(
                f"the id type is one of {', '.join(_MAX_ID_BY_TYPE)}, not {id_type!r}"
            )
        if self.next_id - 1 > _MAX_ID_BY_TYPE[id_type]:
            raise OverflowError(
                f"id {self.next_id - 1} does not fit {id_type}; build with the id type BIGINT"
            )


def get_next_id(known: DataFrame) -> int:
    """Return the maximum ``niu_id`` plus one, or 0 if there are no ids. Gaps are never reused."""
    return known.selectExpr("coalesce(max(bigint(niu_id)) + 1, 0)").first()[0]


def assign_ids(
    keys_df: DataFrame, start: int = 0, known: DataFrame | None = None
) -> AssignedIds:
    """Reuse ids from ``known`` and assign sequential ids from ``start`` to new keys, ordered by ``first_row``.

    ``keys_df`` must have one row per key and a unique ``first_row`` struct. Keys are range-partitioned
    on that struct and numbered within each partition; adding the sizes of the preceding partitions
    gives the global id. The numbered keys are materialized before they are counted, so losing an
    executor cannot change an id.
    """
    if known is None:
        keys_df = keys_df.selectExpr("*", "bigint(NULL) AS known_id")
    else:
        keys_df = keys_df.join(
            known.selectExpr(KEY, "bigint(niu_id) AS known_id"), KEY, "left"
        )
    order_cols = [
        f"first_row.{field}"
        for field in keys_df.schema["first_row"].dataType.fieldNames()
    ]
    indexed_df = stage(
        keys_df.repartitionByRange(*order_cols)
        .sortWithinPartitions("known_id", *order_cols)
        .selectExpr("*", "monotonically_increasing_id() AS place"),
        "keys",
    )

    # Nulls sort first, so the new keys in each partition are indexed from 0.
    partition_id = f"int(shiftright(place, {_ROW_INDEX_BITS}))"
    new_key_counts = dict(
        indexed_df.filter("known_id IS NULL")
        .selectExpr(f"{partition_id} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = list(
        itertools.accumulate(
            (
                new_key_counts.get(index, 0)
                for index in range(max(new_key_counts, default=-1) + 1)
            ),
            initial=start,
        )
    )
    new_id = f"get({numbers(offsets, 'BIGINT')}, {partition_id}) + place % {1 << _ROW_INDEX_BITS}"
    assigned_df = indexed_df.selectExpr(
        "*", f"coalesce(known_id, {new_id}) AS niu_id", "known_id IS NULL AS is_new"
    )
    return AssignedIds(assigned_df.drop("known_id", "place"), next_id=offsets[-1])
