"""Build manifests of landed files and compare them with the expected months."""

from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.file_names import (
    candidate_uris,
    canonical_name,
    looks_like_snapshot,
    snapshot_month,
    snapshot_year,
)
from rollcall.functions.periods import (
    RETENTION_YEARS,
    expected_period,
    period,
    period_key,
    rolling_window,
    year_and_month,
)
from rollcall.functions.sql import exprs, numbers
from rollcall.operators.calendar import get_latest_period

FEED_MONTH = ["feed_id", "year", "month"]


def with_period(files: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` parsed from ``file_name``. Both are null if parsing fails."""
    year = snapshot_year("file_name")
    month = snapshot_month("file_name")
    return files.selectExpr("*", f"{year} AS year", f"{month} AS month")


def filter_snapshot_files(files: DataFrame) -> DataFrame:
    """Return the files whose names contain a valid period, with ``year`` and ``month`` added."""
    return with_period(files).filter("year IS NOT NULL")


def build_snapshot_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest of the files named like snapshots, including those with an unparseable period.

    ``seq`` numbers each feed's files chronologically; ``is_latest`` flags the latest month across all feeds.
    """
    snapshots_df = with_period(files.filter(looks_like_snapshot("file_name")))
    # Each month has a limited number of file name variants, so a feed's window partition stays small.
    # Unparseable names are unbounded, so each gets its own partition.
    window_spec = "PARTITION BY feed_id, IF(year IS NULL, file_name, '') ORDER BY year, month, file_name"
    return snapshots_df.selectExpr(
        "feed_id",
        "file_name",
        "year",
        "month",
        f"{period_key(period())} AS period_key",
        f"IF(year IS NULL, NULL, row_number() OVER ({window_spec})) AS seq",
        f"coalesce({period()} = {get_latest_period(snapshots_df)}, false) AS is_latest",
        "size_bytes",
    )


def expand_feed_months(feeds: DataFrame, periods: range) -> DataFrame:
    """Return one row per feed and period, with its ``year``, ``month`` and canonical ``file_name``."""
    months_df = feeds.selectExpr("*", f"explode({numbers(periods)}) AS period")
    return months_df.selectExpr("*", *year_and_month()).selectExpr(
        "*", f"{canonical_name()} AS file_name"
    )


def with_candidate_uris(months_df: DataFrame) -> DataFrame:
    """Add ``uris``: each month's candidate URIs under ``base_uri``, in priority order."""
    return months_df.selectExpr("*", f"{candidate_uris()} AS uris")


def get_landed_months(files: DataFrame) -> DataFrame:
    """Return one row per landed feed and month. ``is_canonical`` is true if any file has the canonical name."""
    return (
        filter_snapshot_files(files.select("feed_id", "file_name"))
        .groupBy(*FEED_MONTH)
        .agg(*exprs(f"bool_or(file_name = {canonical_name()}) AS is_canonical"))
    )


def missing_periods(
    feeds: DataFrame, files: DataFrame, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Return each feed's months in the rolling window that have no file with the canonical name."""
    return (
        expand_feed_months(feeds, rolling_window(run_date, years))
        .join(get_landed_months(files), FEED_MONTH, "left")
        .filter("is_canonical IS NOT TRUE")
        .selectExpr(
            *FEED_MONTH, "file_name", "is_canonical IS NOT NULL AS other_spelling"
        )
    )


def pending_periods(
    feeds: DataFrame,
    ledger: DataFrame,
    files: DataFrame,
    run_date: date,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Return each feed's backlog: months in the rolling window missing from the ledger, with ``is_landed``."""
    return (
        expand_feed_months(feeds, rolling_window(run_date, years))
        .join(ledger.select(*FEED_MONTH).distinct(), FEED_MONTH, "left_anti")
        .join(get_landed_months(files), FEED_MONTH, "left")
        .selectExpr(
            "feed_id",
            f"{period_key()} AS period_key",
            f"{expected_period(run_date)} - period AS months_behind",
            "is_canonical IS NOT NULL AS is_landed",
        )
    )
