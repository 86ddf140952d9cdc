"""Per-taxpayer filing history. Months that were never loaded are skipped, not counted as absences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.periods import period_key, year_and_month
from rollcall.functions.sql import exprs
from rollcall.operators.calendar import Calendar
from rollcall.operators.strips import (
    FIRST_SLOT,
    LAST_SLOT,
    build_presence_bitmaps,
    count_present_expr,
    explode_bitmaps,
)


def inactive_periods(
    presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Return the loaded months in which each id is absent, labeled ``before``, ``gap`` or ``after`` its presence."""
    calendar = calendar or Calendar.of(presence)
    monthly_presence = explode_bitmaps(
        build_presence_bitmaps(presence, calendar),
        "niu_id",
        f"{FIRST_SLOT} AS first",
        f"{LAST_SLOT} AS last",
    )
    return monthly_presence.filter("NOT present").selectExpr(
        "niu_id",
        *year_and_month(calendar.period_at()),
        "CASE WHEN slot < first THEN 'before' WHEN slot > last THEN 'after' ELSE 'gap' END AS phase",
    )


def presence_spells(presence: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Return the runs of consecutive loaded months in which each id is present (gaps and islands)."""
    calendar = calendar or Calendar.of(presence)
    # Each segment is one run plus its preceding gap. The bitmaps are already partitioned by id.
    segments = build_presence_bitmaps(presence, calendar).selectExpr(
        "niu_id", "posexplode(regexp_extract_all(strip, '0*1+', 0)) AS (index, piece)"
    )
    return segments.selectExpr(
        "*",
        f"{count_present_expr('piece')} AS months",
        "int(sum(length(piece)) OVER (PARTITION BY niu_id ORDER BY index)) AS last",
    ).selectExpr(
        "niu_id",
        "index + 1 AS spell_no",
        f"{period_key(calendar.period_at('last - months + 1'))} AS first_period",
        f"{period_key(calendar.period_at('last'))} AS last_period",
        "months",
        "IF(index = 0, NULL, length(piece) - months) AS gap_before",
        f"last = {len(calendar)} AS is_open",
    )


def filing_regularity(
    presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Return each id's presence bitmap, plus its presence rate and longest absence since it first appeared."""
    calendar = calendar or Calendar.of(presence)
    bitmaps = build_presence_bitmaps(presence, calendar)
    return bitmaps.selectExpr(
        "*", "trim(LEADING '0' FROM strip) AS since_first"
    ).selectExpr(
        "niu_id",
        "strip AS pattern",
        f"{count_present_expr()} AS months_present",
        "length(since_first) AS months_expected",
        f"{count_present_expr()} / length(since_first) AS regularity",
        "length(array_max(split(since_first, '1'))) AS longest_absence",
    )


def lapsed_taxpayers(
    taxpayers: DataFrame,
    presence: DataFrame,
    recent: int = 3,
    base: int = 12,
    at_least: int = 6,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return taxpayers absent for the last ``recent`` loaded months after filing regularly.

    A taxpayer must be present in ``at_least`` or more of the preceding ``base`` loaded months.
    """
    calendar = calendar or Calendar.of(presence)
    cutoff_slot = max(len(calendar) - recent, 0)
    base_bitmap_expr = f"right(left(strip, {cutoff_slot}), {base})"
    lapsed = (
        build_presence_bitmaps(presence, calendar)
        .selectExpr(
            "niu_id",
            f"{count_present_expr(base_bitmap_expr)} AS base_months",
            f"{LAST_SLOT} AS last",
        )
        .filter(f"last <= {cutoff_slot} AND base_months >= {at_least}")
    )
    return taxpayers.join(lapsed, "niu_id").selectExpr(
        "niu_id",
        "niu",
        "raison_sociale",
        "centre_de_rattachement",
        "base_months",
        f"{period_key(calendar.period_at('last'))} AS last_period",
        f"{len(calendar)} - last AS months_absent",
    )


def survival_curve(
    taxpayers: DataFrame, presence: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listing duration, in loaded months, for each regime.

    Taxpayers present in the first loaded month are excluded because their start date is unknown. Those
    present in the latest month are right-censored because their end date is unknown.
    """
    calendar = calendar or Calendar.of(presence)
    tenures = (
        build_presence_bitmaps(presence, calendar)
        .filter("startswith(strip, '0')")
        .selectExpr(
            "niu_id",
            "length(trim(BOTH '0' FROM strip)) AS duration",
            "endswith(strip, '1') AS is_censored",
        )
    )
    event_table = (
        taxpayers.join(tenures, "niu_id")
        .groupBy("regime", "duration")
        .agg(
            *exprs(
                "count_if(NOT is_censored) AS ended",
                "count_if(is_censored) AS censored",
            )
        )
        .selectExpr(
            "regime",
            "duration",
            "sum(ended + censored) OVER (PARTITION BY regime ORDER BY duration DESC) AS at_risk",
            "ended",
            "censored",
        )
    )
    cumulative_window = Window.partitionBy("regime").orderBy("duration")
    return event_table.withColumn(
        "survival", F.product(F.expr("1 - ended / at_risk")).over(cumulative_window)
    )
