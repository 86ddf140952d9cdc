"""Derive the two registry tables from valid rows.

*Taxpayers* has one row per taxpayer ever listed, with the attributes of its latest record. *Presence*
has three integers per listing row. Both come from a single aggregation by taxpayer number, in which
even hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.functions.sql import exprs, struct
from rollcall.functions.text import clean
from rollcall.operators.broadcasts import never_broadcast
from rollcall.operators.calendar import get_latest_period
from rollcall.operators.cleaning import clean_columns, valid_rows
from rollcall.operators.ids import AssignedIds, assign_ids, get_next_id
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.schema import ATTRIBUTES, COLUMNS, KEY, LISTING_ORDER
from rollcall.session import stage

_LAST_SEEN = ("last_seen_year", "last_seen_month")


def summarize_first_seen(
    df: DataFrame, order_cols: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Return each key's earliest position (``first_row``) and row count (``times_listed``)."""
    return df.groupBy(KEY).agg(
        *exprs(f"min({struct(*order_cols)}) AS first_row", "count(*) AS times_listed")
    )


def summarize_keys(
    df: DataFrame, order_cols: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Like ``summarize_first_seen``, plus ``last_row``: the position and attributes of each key's latest record.

    All attributes come from that one record, so its blanks overwrite older values.
    """
    return df.groupBy(KEY).agg(
        *exprs(
            f"min({struct(*order_cols)}) AS first_row",
            f"max({struct(*order_cols, *ATTRIBUTES)}) AS last_row",
            "count(*) AS times_listed",
        )
    )


def summarize_listings(listings: DataFrame) -> DataFrame:
    """Apply ``summarize_keys`` to raw listings. Only each key's latest attributes are used, so only those are cleaned.

    Rows without a key are grouped under the empty key, because they may contain the latest month.
    """
    keys_df = summarize_keys(clean_columns(listings, [KEY]))
    fields = [f"last_row.{name}" for name in LISTING_ORDER]
    fields += [f"{clean(f'last_row.{name}')} AS {name}" for name in ATTRIBUTES]
    return keys_df.selectExpr(
        KEY, "first_row", f"{struct(*fields)} AS last_row", "times_listed"
    )


def get_latest_key_period(keys_df: DataFrame) -> int:
    """Return the latest period among the summarized keys."""
    return get_latest_period(keys_df, "last_row.year", "last_row.month")


def assign_listing_ids(listings: DataFrame) -> tuple[AssignedIds, int]:
    """Return the summarized keys with ids from 0 and the latest period of all rows, in one pass over raw listings."""
    empty_key_df = listings.sparkSession.sql(f"SELECT '' AS {KEY}, -1 AS niu_id")
    ids = assign_ids(summarize_listings(listings), known=empty_key_df)
    return AssignedIds(ids.keys.filter("is_new"), ids.next_id), get_latest_key_period(
        ids.keys
    )


def get_monthly_states(
    df: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    month: Sequence[str] = ("year", "month"),
) -> DataFrame:
    """Return the attributes and position of the latest record for each key and month.

    ``month`` lists the columns that identify the month, in grouping order.
    """
    last_row_expr = f"max({struct('file_id', 'row_pos', *attributes)}) AS last"
    return (
        df.groupBy(KEY, *month)
        .agg(*exprs(last_row_expr, "count(*) AS times_listed"))
        .selectExpr(
            KEY,
            *month,
            *(f"last.{name}" for name in (*attributes, "file_id", "row_pos")),
            "times_listed",
        )
    )


def flag_active(taxpayers: DataFrame, latest_period: int) -> DataFrame:
    """Add ``is_active``: whether the taxpayer was last seen in ``latest_period``."""
    return taxpayers.selectExpr(
        "*", f"{period(*_LAST_SEEN)} = {latest_period} AS is_active"
    )


def build_taxpayer_details(
    keys_df: DataFrame, id_type: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Build taxpayer rows, without ``is_active``, from summarized keys with assigned ids."""
    return keys_df.selectExpr(
        f"CAST(niu_id AS {id_type}) AS niu_id",
        KEY,
        *(f"last_row.{name}" for name in ATTRIBUTES),
        "last_row.year AS last_seen_year",
        "last_row.month AS last_seen_month",
        *(f"last_row.{name}" for name in tie_breakers),
    )


def join_stored_taxpayers(
    keys_df: DataFrame, stored_df: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Left join summarized keys to stored taxpayers and stage the result. ``stored_id`` is null for new keys.

    ``supersedes`` is true if the key has a stored row and its latest record is at least as recent. Rows
    are compared by last seen month, then by ``tie_breakers``. Stored attributes are not read.
    """
    incoming_recency = struct(
        period("last_row.year", "last_row.month"),
        *(f"last_row.{name}" for name in tie_breakers),
    )
    lookup_df = stored_df.selectExpr(
        KEY,
        "niu_id AS stored_id",
        f"{struct(period(*_LAST_SEEN), *tie_breakers)} AS kept",
    )
    joined_df = keys_df.join(never_broadcast(lookup_df), KEY, "left")
    joined_df = joined_df.selectExpr(
        "*", f"kept IS NOT NULL AND {incoming_recency} >= kept AS supersedes"
    )
    return stage(joined_df.drop("kept"), "matched")


def get_taxpayer_upserts(
    matched_df: DataFrame,
    new_ids: AssignedIds,
    id_type: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return rows to upsert, without ``is_active``: updates from ``join_stored_taxpayers``, inserts from ``new_ids``."""
    updates_df = matched_df.filter("supersedes").selectExpr(
        KEY, "last_row", "stored_id AS niu_id"
    )
    return build_taxpayer_details(
        updates_df.unionByName(new_ids.keys.select(updates_df.columns)),
        id_type,
        tie_breakers,
    )


def presence_rows(
    df: DataFrame, ids: AssignedIds, id_type: str, distinct: bool = False
) -> DataFrame:
    """Return ``niu_id, year, month`` for each valid row, deduplicated by key and month if ``distinct`` is set.

    Both sides of the join grow with the input, so neither is broadcast.
    """
    order_cols = ids.keys.schema["first_row"].dataType.fieldNames()
    if distinct:
        df = df.select(KEY, "year", "month").distinct()
        hot_keys = {}
    else:
        df = df.select(KEY, *order_cols)
        hot_keys = find_hot_keys_from_counts(ids.keys, [KEY], "times_listed")
    id_lookup_df = never_broadcast(ids.keys.select(KEY, "niu_id"))
    joined_df = salted_join(
        df, id_lookup_df, [KEY], spread_by=order_cols, hot_keys=hot_keys
    )
    return joined_df.selectExpr(f"CAST(niu_id AS {id_type}) AS niu_id", "year", "month")


def with_presence_counts(
    taxpayers: DataFrame, presence: DataFrame, **conditions: str
) -> DataFrame:
    """Add one column per named condition, counting the taxpayer's presence rows that satisfy it.

    The counts have one row per id even when presence is small on disk, so they are never broadcast.
    """
    counts_df = presence.groupBy("niu_id").agg(
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in conditions.items()
            )
        )
    )
    return taxpayers.join(never_broadcast(counts_df), "niu_id", "left").fillna(
        0, list(conditions)
    )


def attach_ids(listings: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Return each valid row's position, month and ``niu_id``. Rows with unmatched keys are dropped."""
    valid_df = valid_rows(listings.select(KEY, *LISTING_ORDER))
    joined_df = salted_join(
        valid_df,
        taxpayers.select(KEY, "niu_id"),
        [KEY],
        spread_by=["file_id", "row_pos"],
    )
    return joined_df.select("file_id", "row_pos", "niu_id", "year", "month")


def find_new_keys(listings: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Return the keys missing from ``taxpayers``, with their newly assigned ids and first occurrence."""
    new_keys_df = summarize_first_seen(valid_rows(listings)).join(
        taxpayers, KEY, "left_anti"
    )
    return assign_ids(new_keys_df, start=get_next_id(taxpayers)).keys.selectExpr(
        KEY,
        "niu_id",
        "first_row.year AS first_year",
        "first_row.month AS first_month",
        "first_row.file_id",
        "first_row.row_pos",
    )


def build_id_crosswalk(listings: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Map each key's stored id to the id that a full rebuild from ``listings`` would assign."""
    rebuilt_df = assign_ids(summarize_first_seen(valid_rows(listings))).keys.selectExpr(
        KEY, "niu_id AS new_id"
    )
    return (
        taxpayers.selectExpr(KEY, "bigint(niu_id) AS old_id")
        .join(rebuilt_df, KEY, "full")
        .selectExpr(
            "*",
            """CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'dropped'
                WHEN old_id = new_id THEN 'same' ELSE 'renumbered' END AS status""",
        )
    )


def select_listing_columns(df: DataFrame) -> DataFrame:
    """Select the position, month and seven data columns of each listing row."""
    return df.select("file_id", "row_pos", "year", "month", *COLUMNS)


def latest_snapshot(listings: DataFrame) -> DataFrame:
    """Return the valid rows of the latest month. The filter uses literals, so it is pushed down to the scan."""
    year, month = divmod(get_latest_period(listings), 12)
    return select_listing_columns(
        valid_rows(listings.filter(f"year = {year} AND month = {month + 1}"))
    )
