"""Approximate aggregations using mergeable sketches, for queries whose exact results would need a full shuffle."""

import math

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_key
from rollcall.functions.sql import exprs
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.strips import count_present_expr, with_presence_bitmaps
from rollcall.schema import KEY
from rollcall.sources.versions import publish_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
QUANTILE_ACCURACY = 10_000

PLACEHOLDER_COLUMNS = (KEY, "raison_sociale", "sigle")


def store_monthly_sketches(listings: DataFrame, out_dir: str) -> DataFrame:
    """Publish one HyperLogLog ``sketch`` of the taxpayer numbers per region and month."""
    sketches = (
        valid_rows(listings)
        .groupBy("cri", "year", "month")
        .agg(*exprs(f"hll_sketch_agg({KEY}, {HLL_PRECISION}) AS sketch"))
    )
    return publish_table(sketches, out_dir, "sketches")


def approx_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct taxpayers per region for each month, each year and ``all`` by merging the sketches."""
    month_key = period_key(period())
    return (
        sketches.selectExpr(
            "cri",
            "sketch",
            f"explode(array({month_key}, left({month_key}, 4), 'all')) AS span",
        )
        .groupBy("cri", "span")
        .agg(*exprs("hll_sketch_estimate(hll_union_agg(sketch)) AS taxpayers"))
    )


def approx_tenure_quantiles(
    taxpayers: DataFrame, presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Estimate quantiles of taxpayer tenure (number of months listed) for each regime."""
    calendar = calendar or Calendar.of(presence)
    quantiles_expr = f"array({', '.join(map(str, QUANTILES.values()))})"
    return (
        with_presence_bitmaps(taxpayers.select("niu_id", "regime"), presence, calendar)
        .groupBy("regime")
        .agg(
            *exprs(
                "count(*) AS taxpayers",
                f"percentile_approx({count_present_expr()}, {quantiles_expr}, {QUANTILE_ACCURACY}) AS tenures",
            )
        )
        .selectExpr(
            "regime",
            "taxpayers",
            *(f"tenures[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def approx_placeholder_values(
    listings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find taxpayer numbers, names and acronyms that occur in at least ``min_share`` of the valid rows.

    Such values are too frequent to belong to one taxpayer, so they are likely placeholders. A frequent-items
    sketch never underestimates, so there are no false negatives. It is sized to overestimate by less than a
    third of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(10 / min_share)
    sketches = valid_rows(listings).selectExpr(
        "count(*) AS total",
        *(
            f"approx_top_k({name}, {top_k}, {max_items_tracked}) AS {name}"
            for name in PLACEHOLDER_COLUMNS
        ),
    )
    return (
        sketches.unpivot("total", list(PLACEHOLDER_COLUMNS), "column_name", "frequent")
        .selectExpr("column_name", "total", "inline(frequent)")
        .filter(f"item != '' AND count >= total * {min_share}")
        .selectExpr("column_name", "item AS value", "count AS times_listed")
    )
