"""Checks for issues not evident in the registry tables: inconsistencies, duplicate keys and overwritten attributes."""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_key
from rollcall.functions.sql import exprs, labels_where, struct
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import clean_columns, valid_rows, filter_rows_with_key
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.operators.strips import (
    LAST_SLOT,
    build_presence_bitmaps,
    count_present_expr,
)
from rollcall.schema import ATTRIBUTES, KEY, LISTING_ORDER
from rollcall.session import stage


def audit_release(
    taxpayers: DataFrame, presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Return one row per id and inconsistency between the two tables. A consistent release returns no rows."""
    calendar = calendar or Calendar.of(presence)
    problems_expr = labels_where(
        {
            "orphan_presence": "last_seen IS NULL",
            "no_presence": "strip IS NULL",
            "last_seen_differs": f"last_seen != {calendar.period_at(LAST_SLOT)}",
            "active_flag_differs": "is_active != coalesce(endswith(strip, '1'), false)",
            "repeated_presence": f"presence_rows > {count_present_expr()}",
        }
    )
    return (
        taxpayers.selectExpr(
            "niu_id",
            "is_active",
            f"{period('last_seen_year', 'last_seen_month')} AS last_seen",
        )
        .join(build_presence_bitmaps(presence, calendar), "niu_id", "full")
        .selectExpr(
            "niu_id",
            f"explode({problems_expr}) AS problem",
            "coalesce(presence_rows, 0) AS presence_rows",
        )
    )


def diff_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two taxpayer tables to show which taxpayers dashboards will see as ``added``, ``removed`` or ``changed``.

    The last-seen month is excluded from the comparison because it advances for every taxpayer still listed.
    """
    compared_columns = sorted(("niu_id", *ATTRIBUTES, "is_active"))
    changed_columns_expr = labels_where(
        {name: f"old.{name} != new.{name}" for name in compared_columns}
    )
    return (
        before.selectExpr(KEY, f"{struct(*compared_columns)} AS old")
        .join(after.selectExpr(KEY, f"{struct(*compared_columns)} AS new"), KEY, "full")
        .selectExpr(
            KEY,
            "coalesce(new.niu_id, old.niu_id) AS niu_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"{changed_columns_expr} AS changed_columns",
        )
        .filter("change != 'changed' OR size(changed_columns) > 0")
    )


def repeated_keys(listings: DataFrame) -> DataFrame:
    """Find keys listed more than once in a month, and the attributes on which those rows conflict.

    A first pass over a few columns finds the duplicates, so attributes are compared only for those rows.
    Distinct files and variants are counted by grouping on them first, which spreads a hot key across partitions.
    """
    rows = filter_rows_with_key(clean_columns(listings, [KEY]))
    group_columns = [KEY, "year", "month"]
    duplicate_keys = rows.groupBy(*group_columns).agg(
        *exprs("count(*) AS times_listed", "count(DISTINCT file_id) AS files")
    )
    duplicate_keys = stage(duplicate_keys.filter("times_listed > 1"), "repeats")
    hot_keys = find_hot_keys_from_counts(duplicate_keys, group_columns, "times_listed")
    duplicate_rows = salted_join(
        rows,
        duplicate_keys,
        group_columns,
        spread_by=["file_id", "row_pos"],
        hot_keys=hot_keys,
    )
    conflicts_expr = labels_where(
        {name: f"min({name}) != max({name})" for name in sorted(ATTRIBUTES)}
    )
    variants = clean_columns(
        duplicate_rows.select(*duplicate_keys.columns, *ATTRIBUTES), ATTRIBUTES
    ).distinct()
    return variants.groupBy(*duplicate_keys.columns).agg(
        *exprs("count(*) AS variants", f"{conflicts_expr} AS conflicting_columns")
    )


def blank_overwrites(listings: DataFrame) -> DataFrame:
    """Find attributes that are blank in a taxpayer's latest row but were set earlier, with the last known value."""
    last_known_exprs = (
        f"max(IF({name} = '', NULL, {struct(*LISTING_ORDER, f'{name} AS value')})) AS {name}"
        for name in ATTRIBUTES
    )
    unpivot_structs = (
        f"struct('{name}' AS column_name, {name} AS known)" for name in ATTRIBUTES
    )
    return (
        valid_rows(listings)
        .groupBy(KEY)
        .agg(*exprs(f"max({struct(*LISTING_ORDER)}) AS last_row", *last_known_exprs))
        .selectExpr(KEY, "last_row", f"inline(array({', '.join(unpivot_structs)}))")
        .filter(
            " OR ".join(f"known.{name} != last_row.{name}" for name in LISTING_ORDER)
        )
        .selectExpr(
            KEY,
            "column_name",
            "known.value AS known_value",
            f"{period_key(period('known.year', 'known.month'))} AS value_period",
            f"{period_key(period('last_row.year', 'last_row.month'))} AS last_seen",
        )
    )
