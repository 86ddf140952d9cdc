"""Reconcile the ingestion state (feed markers and the load ledger) against the landed files.

The daily jobs rely on both: a feed with a current marker fetches nothing, and a month in the ledger is never
reloaded. An incorrect entry therefore causes a month to be silently skipped.
"""

from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.periods import (
    RETENTION_YEARS,
    expected_period,
    period,
    period_of_key,
    rolling_window,
)
from rollcall.functions.sql import exprs, labels_where
from rollcall.functions.text import strip
from rollcall.operators.manifest import FEED_MONTH, get_landed_months


def audit_markers(feeds: DataFrame, files: DataFrame, run_date: date) -> DataFrame:
    """Return each feed's trimmed ``marker``, its ``state``, ``months_behind`` and whether its month ``is_landed``.

    The state is ``missing``, ``malformed``, ``stale``, ``ahead`` or ``current``. An otherwise current marker
    whose list has not landed is ``unfounded``: no refresh fetches that month until the marker is reset or
    the next month is due.
    """
    markers = feeds.selectExpr("feed_id", f"coalesce({strip('marker')}, '') AS marker")
    landed_months = get_landed_months(files).selectExpr(
        "feed_id", f"{period()} AS period", "true AS is_landed"
    )
    expected = expected_period(run_date)
    state_expr = f"""CASE WHEN marker = '' THEN 'missing' WHEN period IS NULL THEN 'malformed'
                     WHEN period < {expected} THEN 'stale' WHEN period > {expected} THEN 'ahead'
                     WHEN is_landed THEN 'current' ELSE 'unfounded' END"""
    return (
        markers.selectExpr("*", f"{period_of_key('marker')} AS period")
        .join(landed_months, ["feed_id", "period"], "left")
        .selectExpr(
            "feed_id",
            "marker",
            f"{state_expr} AS state",
            f"{expected} - period AS months_behind",
            "is_landed",
        )
        .fillna(False)
    )


def audit_ledger(
    feeds: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    run_date: date,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Return the ledger months that fail a check, with their ``entries``, ``builds`` and ``findings``.

    ``file_gone`` flags a month in the retention window with no landed list, which the next rebuild would lose.
    ``future`` flags a month that cannot have been published yet and would be skipped once it is. The other
    findings are ``repeated_entry``, ``several_builds`` and ``unknown_feed``.
    """
    retention_window = rolling_window(run_date, years)
    ledger_months = ledger.groupBy(*FEED_MONTH).agg(
        *exprs(
            "count(*) AS entries",
            "count(DISTINCT build_no) AS builds",
            "max(build_no) AS last_build_no",
        )
    )
    findings_expr = labels_where(
        {
            "file_gone": f"is_canonical IS NULL AND {period()} BETWEEN {retention_window.start} AND {retention_window.stop - 1}",
            "future": f"{period()} >= {retention_window.stop}",
            "repeated_entry": "entries > builds",
            "several_builds": "builds > 1",
            "unknown_feed": "is_known IS NULL",
        }
    )
    return (
        ledger_months.join(get_landed_months(files), FEED_MONTH, "left")
        .join(feeds.selectExpr("feed_id", "true AS is_known"), "feed_id", "left")
        .selectExpr(*ledger_months.columns, f"{findings_expr} AS findings")
        .filter("size(findings) > 0")
    )
