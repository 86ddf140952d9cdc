"""Taxpayer counts by industry, regime, region and tax office.

A taxpayer has one value per dimension, so counts are additive. Rollups are therefore computed from the
finest-grained aggregates instead of expanding every input row for every level.
"""

import itertools

from pyspark.sql import DataFrame

from rollcall.functions.periods import year_and_month
from rollcall.functions.sql import exprs, sums
from rollcall.operators.broadcasts import never_broadcast
from rollcall.operators.calendar import Calendar
from rollcall.operators.strips import (
    FIRST_SLOT,
    build_presence_bitmaps,
    explode_bitmaps,
)
from rollcall.sources.versions import publish_table

SLICERS = ("activite_principale", "regime", "cri", "centre_de_rattachement")
CUBE_SLICERS = ("regime", "cri", "activite_principale")
OFFICE = "centre_de_rattachement"


def slice_counts(taxpayers: DataFrame) -> DataFrame:
    """Count total and active taxpayers for each value of each slicer, plus an ``all`` grand total."""
    count_exprs = ("count(*) AS total", "count_if(is_active) AS active")
    unpivoted = taxpayers.unpivot("is_active", list(SLICERS), "slicer", "value")
    grand_total = taxpayers.selectExpr("'all' AS slicer", "'' AS value", *count_exprs)
    return (
        unpivoted.groupBy("slicer", "value")
        .agg(*exprs(*count_exprs))
        .unionByName(grand_total)
    )


def top_activities(taxpayers: DataFrame, places: int = 5) -> DataFrame:
    """Return the top industries per tax office by active taxpayer count, with their share of the office total."""
    activity_counts = (
        taxpayers.filter("is_active AND activite_principale != ''")
        .groupBy(OFFICE, "activite_principale")
        .agg(*exprs("count(*) AS taxpayers"))
    )
    # Join the totals instead of using a window so that Spark can push the rank limit below the shuffle.
    office_totals = activity_counts.groupBy(OFFICE).agg(
        *exprs("sum(taxpayers) AS total")
    )
    rank_expr = f"row_number() OVER (PARTITION BY {OFFICE} ORDER BY taxpayers DESC, activite_principale)"
    top_ranked = activity_counts.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {places}"
    )
    return top_ranked.join(office_totals, OFFICE).selectExpr(
        OFFICE,
        "place",
        "activite_principale",
        "taxpayers",
        "taxpayers / total AS share",
    )


def office_rollup(taxpayers: DataFrame, presence: DataFrame) -> DataFrame:
    """Roll up yearly taxpayer and filing-month counts at the ``office``, ``region`` and ``all`` levels."""
    yearly_presence = presence.groupBy("niu_id", "year").agg(
        *exprs("bit_count(bit_or(shiftleft(1, month))) AS months")
    )
    office_counts = (
        never_broadcast(yearly_presence)
        .join(taxpayers, "niu_id")
        .groupBy("year", "cri", OFFICE)
        .agg(
            *exprs(
                "count(*) AS taxpayers",
                "sum(months) AS filing_months",
                "count_if(is_active) AS active_now",
            )
        )
    )
    count_cols = office_counts.columns[3:]
    grouping_sets = [["year", "cri", OFFICE], ["year", "cri"], ["year"]]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'office' WHEN 1 THEN 'region' ELSE 'all' END AS level"
    rollup = office_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *exprs(level_expr), *sums(count_cols)
    )
    return rollup.fillna("", ["cri", OFFICE]).select(
        "year", "level", "cri", OFFICE, *count_cols
    )


def slicer_cube(
    taxpayers: DataFrame,
    presence: DataFrame,
    out_dir: str,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Publish a cube of monthly counts over three slicers so that dashboards do not have to scan presence.

    ``sliced_by`` is a bit string over regime, region and industry, with a 1 for each one the row is grouped by.
    """
    calendar = calendar or Calendar.of(presence)
    bitmaps = build_presence_bitmaps(presence, calendar).join(taxpayers, "niu_id")
    base_counts = (
        explode_bitmaps(bitmaps, *CUBE_SLICERS, f"{FIRST_SLOT} AS first_slot")
        .filter("present")
        .groupBy("slot", *CUBE_SLICERS)
        .agg(
            *exprs(
                "count(*) AS taxpayers", "count_if(slot = first_slot) AS new_taxpayers"
            )
        )
    )
    grouping_sets = [
        ["slot", *subset]
        for size in range(4)
        for subset in itertools.combinations(CUBE_SLICERS, size)
    ]
    cube = base_counts.groupingSets(grouping_sets, "slot", *CUBE_SLICERS).agg(
        *exprs(
            f"concat({', '.join(f'string(1 - grouping({name}))' for name in CUBE_SLICERS)}) AS sliced_by",
            "sum(taxpayers) AS taxpayers",
            "sum(new_taxpayers) AS new_taxpayers",
        )
    )
    table = cube.fillna("", list(CUBE_SLICERS)).selectExpr(
        *year_and_month(calendar.period_at()),
        "sliced_by",
        *CUBE_SLICERS,
        "taxpayers",
        "new_taxpayers",
    )
    return publish_table(
        table.sortWithinPartitions("sliced_by", "year", "month"), out_dir, "cube"
    )
