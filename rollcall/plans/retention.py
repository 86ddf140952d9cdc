"""Retention jobs that restrict files and tables to a rolling window of years."""

from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.periods import RETENTION_YEARS
from rollcall.functions.sql import sums
from rollcall.operators.manifest import with_period
from rollcall.operators.registry import with_presence_counts
from rollcall.plans.releases import write_release_presence, write_release_taxpayers
from rollcall.schema import KEY, PRESENCE, TAXPAYERS
from rollcall.sources.landing import LandingCopy
from rollcall.sources.versions import Version, Versions


def plan_retention_actions(
    files: DataFrame, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Assign each file a retention action: ``delete``, ``keep``, or ``ignore`` if it is not a monthly list."""
    action_expr = f"CASE WHEN year IS NULL THEN 'ignore' WHEN year < {run_date.year - years} THEN 'delete' ELSE 'keep' END"
    return with_period(files).selectExpr(
        "feed_id", "file_name", f"{action_expr} AS action", "size_bytes"
    )


def expire_workbooks(
    landing_copy: LandingCopy, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Delete expired workbooks from the job's copy of the landing folders and return the action for every file."""
    actions = plan_retention_actions(landing_copy.files(), run_date, years)
    landing_copy.delete(actions.filter("action = 'delete'"))
    return actions


def apply_retention(
    taxpayers: DataFrame,
    presence: DataFrame,
    out_dir: str,
    run_date: date,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Publish both tables without the rows older than the retention window, preserving all ids.

    Returns each retained taxpayer with its counts of kept and dropped presence rows.
    """
    return _publish_retained_tables(
        taxpayers,
        presence,
        Versions(taxpayers.sparkSession, out_dir),
        run_date.year - years,
        {},
    )


def apply_release_retention(
    release: Version, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Apply retention to a registry release and publish the trimmed tables as the next release.

    The new release still references the same source lists, so a refresh without new lists does not replace it.
    A rebuild rereads every landed list, so expire the old workbooks too. For an incremental registry, use
    ``IncrementalRegistry.trim`` instead.
    """
    releases = Versions(release.spark, release.root)
    return _publish_retained_tables(
        release.read(TAXPAYERS),
        release.read(PRESENCE),
        releases,
        run_date.year - years,
        release.facts,
    )


def _publish_retained_tables(
    taxpayers: DataFrame,
    presence: DataFrame,
    releases: Versions,
    first_year: int,
    metadata: dict,
) -> DataFrame:
    with releases.publish() as draft:
        draft.facts.update(metadata)
        retained_taxpayers = write_release_taxpayers(
            draft, taxpayers.filter(f"last_seen_year >= {first_year}")
        )
        write_release_presence(draft, presence.filter(f"year >= {first_year}"))
    return build_retention_report(retained_taxpayers, presence, first_year)


def build_retention_report(
    retained_taxpayers: DataFrame, presence: DataFrame, first_year: int
) -> DataFrame:
    """Count ``rows_kept`` and ``rows_dropped`` per retained taxpayer, given the untrimmed presence table."""
    count_conditions = {
        "rows_kept": f"year >= {first_year}",
        "rows_dropped": f"year < {first_year}",
    }
    return with_presence_counts(
        retained_taxpayers.select("niu_id", KEY), presence, **count_conditions
    )


def build_retention_schedule(
    taxpayers: DataFrame,
    presence: DataFrame,
    run_date: date,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Preview what ``apply_retention`` will drop now and in future runs, without writing anything.

    Returns one row per year with its ``presence_rows``, the ``taxpayers`` last seen in it, how many of those are
    still flagged ``active``, its expiry date (``expires_on``), and whether it ``is_expired`` on the run date.
    """
    combined = presence.selectExpr(
        "year", "1L AS presence_rows", "0L AS taxpayers", "0L AS active"
    ).union(taxpayers.selectExpr("last_seen_year", "0L", "1L", "bigint(is_active)"))
    return (
        combined.groupBy("year")
        .agg(*sums(combined.columns[1:]))
        .selectExpr(
            "*",
            f"make_date(year + {years + 1}, 1, 1) AS expires_on",
            f"year < {run_date.year - years} AS is_expired",
        )
    )
