"""Merge new monthly listings into a published registry while keeping existing ids stable.

Both merges allocate new ids from a shared store, ``<out_dir>/issued_ids``. Given the same ``out_dir``, they can
run in any order and on any months and still assign the same id to each taxpayer.
"""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.operators.calendar import Calendar, get_latest_period
from rollcall.operators.cleaning import valid_rows, filter_rows_with_key
from rollcall.operators.ids import AssignedIds, assign_ids, get_next_id
from rollcall.operators.registry import (
    join_stored_taxpayers,
    get_taxpayer_upserts,
    summarize_first_seen,
    flag_active,
    presence_rows,
    summarize_listings,
)
from rollcall.schema import KEY, TAXPAYERS
from rollcall.session import stage, temporary_stages
from rollcall.sources.parts import MultipartTable
from rollcall.sources.presence import replace_months
from rollcall.sources.storage import Folder
from rollcall.sources.versions import Versions

_ADOPTED = "_ADOPTED"
_ASSIGNED_IDS = MultipartTable("ids")


def _get_or_assign_ids(
    unmatched_keys: DataFrame, taxpayers: DataFrame, out_dir: str
) -> AssignedIds:
    """Return ids for keys missing from ``taxpayers``, reusing issued ids and persisting new ones before use."""
    id_store = Versions(taxpayers.sparkSession, f"{out_dir}/issued_ids")
    previous = id_store.latest()
    next_id = get_next_id(taxpayers)
    if (issued_ids := _ASSIGNED_IDS.read(previous)) is not None:
        _check_id_consistency(issued_ids, taxpayers)
        next_id = max(next_id, get_next_id(issued_ids))
    ids = assign_ids(unmatched_keys, next_id, issued_ids)
    with id_store.publish() as draft:
        _ASSIGNED_IDS.append(
            draft, previous, ids.keys.filter("is_new").select(KEY, "niu_id")
        )
    return ids


def _check_id_consistency(issued_ids: DataFrame, taxpayers: DataFrame) -> None:
    for join_key, value_column in ((KEY, "niu_id"), ("niu_id", KEY)):
        joined = issued_ids.join(
            taxpayers.selectExpr(join_key, f"{value_column} AS stored"), join_key
        )
        if conflict := joined.filter(f"{value_column} != stored").first():
            raise ValueError(
                f"{join_key} {conflict[join_key]} was issued with {value_column} {conflict[value_column]}, but the taxpayer table has "
                f"{conflict['stored']}: merge both tables into the same folder"
            )


@temporary_stages()
def merge_taxpayers(stored: DataFrame, listings: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the listings and publish the result as the next version under ``out_dir``.

    The first merge starts from ``stored`` and each later one from the previous version, so rerunning a
    merge assigns no new ids. A late-arriving month never overwrites newer details.
    """
    versions = Versions(stored.sparkSession, out_dir)
    if previous := versions.latest():
        stored = previous.read(TAXPAYERS)
    joined = join_stored_taxpayers(summarize_listings(listings), stored)
    last_seen = stored.select("last_seen_year", "last_seen_month")
    latest_period = get_latest_period(
        joined.select("last_row.year", "last_row.month").union(last_seen)
    )
    valid_keys = filter_rows_with_key(joined)
    new_ids = _get_or_assign_ids(
        valid_keys.filter("stored_id IS NULL"), stored, out_dir
    )
    unchanged = stored.drop("is_active").join(
        valid_keys.filter("supersedes"), KEY, "left_anti"
    )
    merged = get_taxpayer_upserts(valid_keys, new_ids, "BIGINT").unionByName(unchanged)
    with versions.publish() as draft:
        return draft.write(TAXPAYERS, flag_active(merged, latest_period))


@temporary_stages()
def merge_presence(
    stored: DataFrame, taxpayers: DataFrame, listings: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite the delivered months in ``<out_dir>/presence`` and return the whole table.

    The first merge initializes that table from ``stored``. The merge is idempotent: a rerun or restart reuses
    the ids already issued and writes the same rows.
    """
    spark = stored.sparkSession
    path = f"{out_dir}/presence"
    rows = valid_rows(listings)
    keys = stage(
        summarize_first_seen(rows).join(
            taxpayers.selectExpr(KEY, "bigint(niu_id) AS niu_id"), KEY, "left"
        ),
        "keys",
    )
    new_ids = _get_or_assign_ids(
        keys.filter("niu_id IS NULL").drop("niu_id"), taxpayers, out_dir
    )
    ids = AssignedIds(
        keys.filter("niu_id IS NOT NULL").unionByName(new_ids.keys.drop("is_new")),
        new_ids.next_id,
    )

    new_presence = presence_rows(rows, ids, "BIGINT")
    table_folder = Folder(spark, path)
    if table_folder.exists(_ADOPTED):
        replace_months(new_presence, path)
    else:
        is_replaced = f"{Calendar.of(rows).slot_of(period())} > 0"
        unchanged = stored.filter(f"NOT {is_replaced}").selectExpr(
            "bigint(niu_id) AS niu_id", "year", "month"
        )
        replace_months(new_presence.unionByName(unchanged), path)
        table_folder.create_text(_ADOPTED, "")
    return (
        spark.read.schema(new_presence.schema)
        .parquet(path)
        .select("niu_id", "year", "month")
    )
