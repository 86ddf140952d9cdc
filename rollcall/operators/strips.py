"""Two compact representations of the presence table, used by all analytics.

Both are built with ``bit_or``, which deduplicates rows without a ``distinct``, keeps the aggregation in
whole-stage codegen, and partially aggregates hot ids before the shuffle.

- A *presence bitmap* (the ``strip`` column) is one taxpayer's history as a string, with one character
  per loaded month: ``0011101``.
- An *id bitset* is one integer marking which of 64 consecutive ids are present in a month. Ids are
  dense, so counting with bitsets shuffles up to 64 times fewer rows than counting distinct ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import never_broadcast
from rollcall.operators.calendar import Calendar

# Expressions on the ``strip`` column. Slots are 1-based; both expressions return 0 for an all-zero bitmap.
FIRST_SLOT = "instr(strip, '1')"
LAST_SLOT = "length(trim(TRAILING '0' FROM strip))"

ID_BLOCK = "shiftright(bigint(niu_id), 6)"
ID_BIT = "shiftleft(1L, int(niu_id & 63))"


def count_present_expr(bitmap: str = "strip") -> str:
    """Return SQL that counts the months present in a bitmap or a slice of one."""
    return f"length(replace({bitmap}, '0', ''))"


def build_presence_bitmaps(
    presence: DataFrame, calendar: Calendar, group_cols: Sequence[str] = ("niu_id",)
) -> DataFrame:
    """Return the bitmap (``strip``) and row count (``presence_rows``) for each id in ``presence``.

    The result grows with the number of taxpayers even when the source files are tiny, so it is never broadcast.
    """
    word_indices = range(len(calendar) // 64 + 1)
    # The oldest month in each 64-bit word is the most significant bit, so the binary string is chronological.
    bit_mask = "shiftleft(1L, 63 - offset % 64)"
    word_exprs = (
        f"lpad(bin(bit_or(IF(offset DIV 64 = {index}, {bit_mask}, 0L))), 64, '0')"
        for index in word_indices
    )
    return (
        presence.selectExpr(*group_cols, f"{calendar.slot_of(period())} - 1 AS offset")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                f"left(concat({', '.join(word_exprs)}), {len(calendar)}) AS strip",
                "count(*) AS presence_rows",
            )
        )
        .transform(never_broadcast)
    )


def with_presence_bitmaps(
    taxpayers: DataFrame, presence: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add each taxpayer's bitmap as ``strip``. It is all zeros for taxpayers with no presence rows."""
    bitmaps_df = build_presence_bitmaps(presence, calendar).select("niu_id", "strip")
    return taxpayers.join(bitmaps_df, "niu_id", "left").fillna(
        {"strip": "0" * len(calendar)}
    )


def explode_bitmaps(bitmaps_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per bitmap and loaded month, with the given columns, ``slot`` and ``present``."""
    non_empty_df = bitmaps_df.selectExpr(*columns, "strip AS _strip").filter(
        "_strip != ''"
    )
    exploded_df = non_empty_df.selectExpr(
        "*", "posexplode(split(_strip, '')) AS (offset, mark)"
    )
    return exploded_df.selectExpr(
        *non_empty_df.columns[:-1], "offset + 1 AS slot", "mark = '1' AS present"
    )


def build_id_bitsets(presence: DataFrame) -> DataFrame:
    """Return ``block, period, ids`` for each block of 64 ids and each month in which any of them is present."""
    return presence.groupBy(
        *exprs(f"{ID_BLOCK} AS block", f"{period()} AS period")
    ).agg(*exprs(f"bit_or({ID_BIT}) AS ids"))


def build_dense_id_bitsets(presence: DataFrame, calendar: Calendar) -> DataFrame:
    """Like ``build_id_bitsets``, but zero-filled for every block and loaded month, and partitioned by block."""
    return (
        build_id_bitsets(presence)
        .groupBy("block")
        .agg(*exprs("map_from_entries(collect_list(struct(period, ids))) AS by_period"))
        .selectExpr("block", "by_period", f"explode({calendar.array}) AS period")
        .selectExpr(
            "block", "period", "coalesce(try_element_at(by_period, period), 0L) AS ids"
        )
    )
