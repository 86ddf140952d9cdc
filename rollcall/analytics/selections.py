"""Saved dashboard filters, which cross-filter the ``taxpayers`` and ``presence`` tables.

A filter has lists of ``regimes`` and ``cris`` (null matches everything) and a month range (a null bound
is open-ended). Filters are matched with an equi-join on (regime, region) in which null is a wildcard.
Monthly metrics are pre-aggregated by regime and region, so presence is scanned once regardless of the
number of filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_of_date, year_and_month
from rollcall.functions.sql import exprs, sums
from rollcall.operators.broadcasts import broadcast_if_small, never_broadcast
from rollcall.operators.calendar import Calendar
from rollcall.operators.strips import (
    FIRST_SLOT,
    build_presence_bitmaps,
    count_present_expr,
    explode_bitmaps,
)

_GROUP_COLUMNS = ("regime", "cri")


def _with_periods(filters: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``periods``, the loaded months in each filter's range, and drop filters that have none."""
    in_range = f"p BETWEEN coalesce({period_of_date('from_month')}, p) AND coalesce({period_of_date('to_month')}, p)"
    return filters.selectExpr(
        "*", f"filter({calendar.array}, p -> {in_range}) AS periods"
    ).filter("size(periods) > 0")


def _join_matching_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row to every filter that matches its regime and region."""
    exploded_filters = filters
    for array_col, key_col in (("regimes", "chosen_regime"), ("cris", "chosen_cri")):
        values_expr = f"IF({array_col} IS NULL, array(NULL), array_distinct(array_compact({array_col})))"
        exploded_filters = exploded_filters.selectExpr(
            "*", f"explode({values_expr}) AS {key_col}"
        ).drop(array_col)
    join_key_variants = (
        f"struct({regime} AS as_regime, {cri} AS as_cri)"
        for regime in ("regime", "NULL")
        for cri in ("cri", "NULL")
    )
    keyed_df = df.selectExpr(
        "*", f"inline(array_distinct(array({', '.join(join_key_variants)})))"
    )
    return keyed_df.join(
        broadcast_if_small(exploded_filters),
        exprs("as_regime <=> chosen_regime", "as_cri <=> chosen_cri"),
    )


def _monthly_sums(
    group_counts: DataFrame,
    filters: DataFrame,
    calendar: Calendar,
    count_cols: Sequence[str],
) -> DataFrame:
    """Roll up counts by regime, region and ``period`` into monthly totals per filter, zero-filling empty months."""
    filters = _with_periods(filters, calendar)
    filter_ranges = filters.selectExpr(
        "filter_id",
        "regimes",
        "cris",
        "periods[0] AS first",
        "array_max(periods) AS last",
    )
    matched_counts = (
        _join_matching_filters(group_counts, filter_ranges)
        .filter("period BETWEEN first AND last")
        .select("filter_id", "period", *count_cols)
    )
    zero_counts = filters.selectExpr(
        "filter_id",
        "explode(periods) AS period",
        *(f"0L AS {name}" for name in count_cols),
    )
    monthly_totals = (
        matched_counts.unionByName(zero_counts)
        .groupBy("filter_id", "period")
        .agg(*sums(count_cols))
    )
    return monthly_totals.selectExpr("filter_id", *year_and_month(), *count_cols)


def filter_presence(
    filters: DataFrame,
    taxpayers: DataFrame,
    presence: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Count distinct taxpayers and presence rows (including duplicates) per filter and month."""
    calendar = calendar or Calendar.of(presence)
    group_counts = (
        presence.groupBy("niu_id", *exprs(f"{period()} AS period"))
        .count()
        .transform(never_broadcast)
        .join(taxpayers, "niu_id")
        .groupBy(*_GROUP_COLUMNS, "period")
        .agg(*exprs("count(*) AS taxpayers", "sum(count) AS presence_rows"))
    )
    return _monthly_sums(
        group_counts, filters, calendar, ["taxpayers", "presence_rows"]
    )


def filter_taxpayers(
    filters: DataFrame,
    taxpayers: DataFrame,
    presence: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the taxpayers matching each filter, with the number of months they are present in its range."""
    calendar = calendar or Calendar.of(presence)
    filter_ranges = _with_periods(filters, calendar).selectExpr(
        "filter_id",
        "regimes",
        "cris",
        f"{calendar.slot_of('periods[0]')} AS first_slot",
        "size(periods) AS slots",
    )
    return (
        _join_matching_filters(
            taxpayers.join(build_presence_bitmaps(presence, calendar), "niu_id"),
            filter_ranges,
        )
        .selectExpr("*", "substring(strip, first_slot, slots) AS in_range")
        .selectExpr(
            "filter_id",
            "niu_id",
            "niu",
            "raison_sociale",
            f"{count_present_expr('in_range')} AS months_present",
        )
        .filter("months_present > 0")
    )


def filtered_kpis(
    filters: DataFrame,
    taxpayers: DataFrame,
    presence: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Compute active, new and lapsed taxpayer counts and the retention rate per filter and month.

    Each month is compared with the previous loaded month, even if that is outside the filter's range.
    """
    calendar = calendar or Calendar.of(presence)
    bitmaps = build_presence_bitmaps(presence, calendar).join(taxpayers, "niu_id")
    group_counts = (
        explode_bitmaps(
            bitmaps,
            *_GROUP_COLUMNS,
            f"{FIRST_SLOT} AS first_slot",
            "split(concat('0', strip), '') AS shifted",
        )
        .selectExpr("*", "shifted[slot - 1] = '1' AS was_present")
        .filter("present OR was_present")
        .groupBy(*_GROUP_COLUMNS, "slot")
        .agg(
            *exprs(
                "count_if(present) AS active",
                "count_if(slot = first_slot) AS new_count",
                "count_if(NOT present) AS lapsed",
                "count_if(was_present) AS before",
            )
        )
        .selectExpr("*", f"{calendar.period_at()} AS period")
    )
    monthly_totals = _monthly_sums(
        group_counts, filters, calendar, ["active", "new_count", "lapsed", "before"]
    )
    return monthly_totals.selectExpr(
        "* EXCEPT (before)", "try_divide(before - lapsed, before) AS retention_rate"
    )
