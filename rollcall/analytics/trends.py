"""Registry-wide monthly metrics. All counts are exact."""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_key, year_and_month
from rollcall.functions.sql import exprs
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import clean_columns
from rollcall.operators.strips import (
    FIRST_SLOT,
    ID_BIT,
    ID_BLOCK,
    build_dense_id_bitsets,
    build_presence_bitmaps,
    build_id_bitsets,
    explode_bitmaps,
    with_presence_bitmaps,
)
from rollcall.schema import KEY

_BLOCK_WINDOW_SPEC = "PARTITION BY block ORDER BY period"
_PREVIOUSLY_SEEN_IDS = f"coalesce(bit_or(ids) OVER ({_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)"


def _bitmap_count_expr(bitset_expr: str, alias: str) -> str:
    return f"sum(bit_count({bitset_expr})) AS {alias}"


def active_counts(listings: DataFrame) -> DataFrame:
    """Compute the registry's summary counts in one pass over the listings, without building the registry."""
    key_stats = (
        clean_columns(listings.select(KEY, "year", "month"))
        .groupBy(KEY)
        .agg(*exprs(f"max({period()}) AS period", "count(*) AS times_listed"))
    )
    # Rows with a blank key are excluded from the counts but still help determine the latest month.
    period_counts = key_stats.groupBy("period").agg(
        *exprs(
            f"count_if({KEY} != '') AS taxpayers",
            f"sum(IF({KEY} != '', times_listed, 0)) AS presence_rows",
        )
    )
    active_expr = "coalesce(max_by(taxpayers, period), 0)"
    total_expr = "coalesce(sum(taxpayers), 0)"
    return period_counts.selectExpr(
        f"{period_key('max(period)')} AS latest_period",
        f"{active_expr} AS active",
        f"{total_expr} - {active_expr} AS historical",
        f"{total_expr} AS total",
        "coalesce(sum(presence_rows), 0) AS presence_rows",
    )


def presence_heatmap(presence: DataFrame) -> DataFrame:
    """Pivot distinct taxpayer counts to one row per year and one column per month. Unloaded months are null."""
    bitset_exprs = {
        f"m{month:02d}": f"bit_or(IF(month = {month}, bit, NULL))"
        for month in range(1, 13)
    }
    bitset_exprs["whole_year"] = "bit_or(bit)"
    return (
        presence.selectExpr("year", "month", f"{ID_BLOCK} AS block", f"{ID_BIT} AS bit")
        .groupBy("year", "block")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in bitset_exprs.items())))
        .groupBy("year")
        .agg(*exprs(*(_bitmap_count_expr(name, name) for name in bitset_exprs)))
    )


def monthly_trend(presence: DataFrame) -> DataFrame:
    """Count taxpayers per loaded month, with the change from the previous loaded month and year-over-year growth."""
    return (
        build_id_bitsets(presence)
        .groupBy("period")
        .agg(*exprs(_bitmap_count_expr("ids", "taxpayers")))
        .selectExpr(
            *year_and_month(),
            "taxpayers",
            "taxpayers - lag(taxpayers) OVER (ORDER BY period) AS change",
            "max(taxpayers) OVER (ORDER BY period RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_ago",
        )
        .selectExpr("*", "(taxpayers - year_ago) / year_ago AS year_growth")
    )


def monthly_counts_by(
    taxpayers: DataFrame, presence: DataFrame, calendar: Calendar, column: str
) -> DataFrame:
    """Count ``taxpayers`` for each value of ``column`` in each loaded ``period``, including zero counts."""
    return (
        explode_bitmaps(
            with_presence_bitmaps(
                taxpayers.select("niu_id", column), presence, calendar
            ),
            column,
        )
        .groupBy(column, "slot")
        .agg(*exprs("count_if(present) AS taxpayers"))
        .selectExpr(column, f"{calendar.period_at()} AS period", "taxpayers")
    )


def monthly_trend_by(
    taxpayers: DataFrame,
    presence: DataFrame,
    column: str,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Compute the monthly trend per value of ``column``, using each taxpayer's stored value for all months."""
    calendar = calendar or Calendar.of(presence)
    return monthly_counts_by(taxpayers, presence, calendar, column).selectExpr(
        column,
        *year_and_month(),
        "taxpayers",
        f"taxpayers - lag(taxpayers) OVER (PARTITION BY {column} ORDER BY period) AS change",
    )


def monthly_kpis(presence: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Count active, new, retained, returning and lapsed taxpayers relative to the previous loaded month."""
    calendar = calendar or Calendar.of(presence)
    return (
        build_dense_id_bitsets(presence, calendar)
        .selectExpr(
            "period",
            "ids",
            f"lag(ids, 1, 0L) OVER ({_BLOCK_WINDOW_SPEC}) AS last",
            f"{_PREVIOUSLY_SEEN_IDS} AS seen",
        )
        .groupBy("period")
        .agg(
            *exprs(
                _bitmap_count_expr("ids", "active"),
                _bitmap_count_expr("ids & ~seen", "new_count"),
                _bitmap_count_expr("ids & last", "retained"),
                _bitmap_count_expr("ids & seen & ~last", "returning_count"),
                _bitmap_count_expr("last & ~ids", "lapsed"),
            )
        )
        .selectExpr(
            *year_and_month(),
            "* EXCEPT (period)",
            "try_divide(retained, retained + lapsed) AS retention_rate",
        )
    )


def new_registrations(presence: DataFrame) -> DataFrame:
    """Count taxpayers by the month they first appear, with a running total."""
    return (
        build_id_bitsets(presence)
        .selectExpr("period", f"ids & ~{_PREVIOUSLY_SEEN_IDS} AS new_ids")
        .groupBy("period")
        .agg(*exprs(_bitmap_count_expr("new_ids", "new_taxpayers")))
        .selectExpr(
            *year_and_month(),
            "new_taxpayers",
            "sum(new_taxpayers) OVER (ORDER BY period) AS registered_to_date",
        )
    )


def rolling_year_active(
    presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Count taxpayers listed at least once in the trailing 3 and 12 calendar months.

    ``always_present`` counts those listed in every loaded month of the 12-month window.
    """
    calendar = calendar or Calendar.of(presence)
    quarter_window, year_window = (
        f"OVER ({_BLOCK_WINDOW_SPEC} RANGE {months - 1} PRECEDING)"
        for months in (3, 12)
    )
    return (
        build_dense_id_bitsets(presence, calendar)
        .selectExpr(
            "period",
            f"bit_or(ids) {quarter_window} AS in_3",
            f"bit_or(ids) {year_window} AS in_12",
            f"bit_and(ids) {year_window} AS always",
        )
        .groupBy("period")
        .agg(
            *exprs(
                _bitmap_count_expr("in_3", "active_3"),
                _bitmap_count_expr("in_12", "active_12"),
                _bitmap_count_expr("always", "always_present"),
            )
        )
        .selectExpr(
            *year_and_month(),
            "active_3",
            "active_12",
            f"size(filter({calendar.array}, p -> p BETWEEN period - 11 AND period)) AS loaded_months",
            "always_present",
        )
    )


def cohort_retention(
    presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Compute monthly retention for cohorts of taxpayers grouped by the month they first appear."""
    calendar = calendar or Calendar.of(presence)
    return (
        explode_bitmaps(
            build_presence_bitmaps(presence, calendar), f"{FIRST_SLOT} AS first_slot"
        )
        .filter("slot >= first_slot")
        .groupBy("first_slot", "slot")
        .agg(*exprs("count(*) AS cohort_size", "count_if(present) AS present"))
        .selectExpr(
            f"{calendar.period_at('first_slot')} AS start",
            f"{calendar.period_at()} AS period",
            "*",
        )
        .selectExpr(
            f"{period_key('start')} AS cohort",
            f"{period_key()} AS period_key",
            "period - start AS age_months",
            "cohort_size",
            "present",
            "present / cohort_size AS share",
        )
    )
