"""Discover monthly workbooks on the portals and download missing ones to the landing zone."""

from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.file_names import canonical_name
from rollcall.functions.periods import RETENTION_YEARS, rolling_window
from rollcall.functions.sql import exprs
from rollcall.operators.manifest import (
    FEED_MONTH,
    with_candidate_uris,
    expand_feed_months,
)
from rollcall.session import temporary_stages
from rollcall.sources.landing import Landing
from rollcall.sources.portals import Portal
from rollcall.sources.versions import publish_table


def resolve_sources(
    feeds: DataFrame, portal: Portal, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return each feed's published months in the rolling window, with the preferred URI for each."""
    months_df = with_candidate_uris(
        expand_feed_months(feeds, rolling_window(run_date, years))
    )
    return (
        portal.available(months_df)
        .groupBy(*FEED_MONTH)
        .agg(
            *exprs(
                "min(priority) AS priority",
                "min_by(uri, priority) AS uri",
                "int(count(*)) AS spellings",
            )
        )
    )


@temporary_stages()
def fetch_snapshots(
    feeds: DataFrame,
    portal: Portal,
    landing: Landing,
    out_dir: str,
    run_date: date,
    years: int = RETENTION_YEARS,
    files: DataFrame | None = None,
) -> DataFrame:
    """Download each feed's missing months in the rolling window and publish a ``status`` row for every month.

    A month that has already landed under its canonical name is ``skipped`` without a request, even if the
    file is unreadable. Other months are ``downloaded`` or ``not_found``; the published table also includes
    an ``error`` column for failed requests. ``files`` is an optional, up-to-date file listing.
    """
    months_df = expand_feed_months(feeds, rolling_window(run_date, years))
    landed_df = (landing.files() if files is None else files).select(
        "feed_id", "file_name"
    )
    missing_df = months_df.join(landed_df, ["feed_id", "file_name"], "left_anti")
    downloads_df = portal.download(with_candidate_uris(missing_df)).selectExpr(
        "*",
        f"{canonical_name()} AS file_name",
        "bigint(length(file_bytes)) AS size_bytes",
    )
    results_df = landing.save(downloads_df).drop("file_name")
    status_df = months_df.join(results_df, FEED_MONTH, "left").selectExpr(
        *FEED_MONTH,
        "file_name",
        "CASE WHEN attempts IS NULL THEN 'skipped' WHEN uri IS NULL THEN 'not_found' ELSE 'downloaded' END AS status",
        "uri",
        "coalesce(attempts, 0) AS attempts",
        "size_bytes",
        "error",
    )
    return publish_table(status_df, out_dir, "status").drop("error")


def summarize_ingestion(status_df: DataFrame) -> DataFrame:
    """Return each feed's status counts, files not found (in chronological order) and ``outcome``.

    The outcome is ``error`` if more months failed than were downloaded, otherwise ``success`` if any
    were downloaded, otherwise ``warning``.
    """
    failures_expr = "collect_list(struct(year, month, file_name)) FILTER (WHERE status = 'not_found')"
    counts_df = status_df.groupBy("feed_id").agg(
        *exprs(
            "int(count_if(status = 'downloaded')) AS downloaded",
            "int(count_if(status = 'skipped')) AS skipped",
            "int(count_if(status = 'not_found')) AS failed",
            f"sort_array({failures_expr}).file_name AS failed_files",
        )
    )
    outcome_expr = "CASE WHEN failed > downloaded THEN 'error' WHEN downloaded > 0 THEN 'success' ELSE 'warning' END"
    return counts_df.selectExpr("*", f"{outcome_expr} AS outcome")
