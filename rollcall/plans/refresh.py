"""Scheduled refresh: fetch new snapshots, rebuild if needed, advance the markers and report."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.file_names import canonical_name
from rollcall.functions.periods import RETENTION_YEARS, expected_period, format_period
from rollcall.functions.sql import exprs
from rollcall.functions.text import strip
from rollcall.operators.manifest import with_candidate_uris, expand_feed_months
from rollcall.plans.build import WorkbookRegistry
from rollcall.plans.fetch import fetch_snapshots, summarize_ingestion
from rollcall.session import stage, temporary_stages
from rollcall.sources.landing import Landing
from rollcall.sources.portals import Portal
from rollcall.sources.versions import Versions

log = logging.getLogger(__name__)


@temporary_stages()
def refresh_registry(
    feeds: DataFrame,
    portal: Portal,
    landing: Landing,
    out_dir: str,
    run_date: date,
    years: int = RETENTION_YEARS,
    id_type: str | None = None,
) -> DataFrame:
    """Refresh the registry under ``out_dir`` as of ``run_date``, and return one summary row per feed.

    A feed is skipped if its marker is already at the expected month (``up_to_date``) or its portal
    does not have that month yet (``unpublished``). The tables are rebuilt when the landed snapshots differ
    from those they were built from, or a table is missing. Checking this rather than the download count
    lets a restart complete a run that failed after its fetch. A rebuild decodes only new workbooks.
    Markers are updated last, and only if both tables are published, which requires at least one valid row
    in any feed.

    In addition to the registry's own folders, the run publishes ``fetches``, and ``runs`` with the tables
    ``summary`` and ``markers``. Stored markers override those in ``feeds``.
    """
    runs = Versions(landing.spark, f"{out_dir}/runs")
    target_period = expected_period(run_date)
    feed_states = stage(
        _with_skip_reason(_with_stored_markers(feeds, runs), portal, target_period),
        "gates",
    )
    due_feeds = feed_states.filter("gate IS NULL")
    existing_files = landing.files()
    statuses = fetch_snapshots(
        due_feeds,
        portal,
        landing,
        f"{out_dir}/fetches",
        run_date,
        years,
        existing_files,
    )

    updated_feeds = (
        statuses.filter("status = 'downloaded'").select("feed_id").distinct()
    )
    files = stage(
        existing_files.join(updated_feeds, "feed_id", "left_anti").unionByName(
            landing.files(updated_feeds)
        ),
        "listing",
    )
    registry = WorkbookRegistry(landing, out_dir, id_type)
    if registry.is_current(files):
        log.info("No new lists: the published tables stay as they are")
        is_published = True
    else:
        is_published = registry.rebuild(files, reuse_scans=True).version is not None

    summary = _summary(
        feed_states,
        statuses,
        registry.last_reading().read("files"),
        target_period,
        is_published,
    )
    with runs.publish() as draft:
        summary = draft.write("summary", summary)
        draft.write("markers", summary.selectExpr("feed_id", "marker_after AS marker"))
    return summary.select(
        "feed_id",
        "outcome",
        "downloaded",
        "skipped",
        "failed",
        "marker_after",
        "presence_rows",
    )


def _with_stored_markers(feeds: DataFrame, runs: Versions) -> DataFrame:
    last_run = runs.latest()
    if last_run is None:
        return feeds
    stored_markers = last_run.read("markers").withColumnRenamed(
        "marker", "stored_marker"
    )
    return feeds.join(stored_markers, "feed_id", "left").selectExpr(
        "feed_id", "base_uri", "coalesce(stored_marker, marker) AS marker"
    )


def _with_skip_reason(
    feeds: DataFrame, portal: Portal, target_period: int
) -> DataFrame:
    """Add a ``gate`` column with the reason each feed is skipped, or null if it is due for a fetch."""
    feeds = feeds.selectExpr(
        "feed_id", "base_uri", f"coalesce({strip('marker')}, '') AS marker"
    )
    is_up_to_date = f"marker = '{format_period(target_period)}'"
    candidates = with_candidate_uris(
        expand_feed_months(
            feeds.filter(f"NOT {is_up_to_date}"),
            range(target_period, target_period + 1),
        )
    )
    published = portal.available(candidates, first_only=True).selectExpr(
        "feed_id", "true AS is_published"
    )
    skip_reason = f"CASE WHEN {is_up_to_date} THEN 'up_to_date' WHEN is_published IS NULL THEN 'unpublished' END"
    return feeds.join(published, "feed_id", "left").selectExpr(
        *feeds.columns, f"{skip_reason} AS gate"
    )


def _summary(
    feed_states: DataFrame,
    statuses: DataFrame,
    files: DataFrame,
    target_period: int,
    is_published: bool,
) -> DataFrame:
    file_stats = files.groupBy("feed_id").agg(
        *exprs(
            "sum(valid_rows) AS presence_rows",
            "sort_array(collect_list(file_name) FILTER (WHERE status = 'unreadable')) AS unreadable_files",
        )
    )
    expected_file = canonical_name(
        str(target_period // 12), str(target_period % 12 + 1)
    )
    should_advance = f"{is_published} AND gate IS NULL AND NOT array_contains(failed_files, {expected_file})"
    return (
        feed_states.join(summarize_ingestion(statuses), "feed_id", "left")
        .join(file_stats, "feed_id", "left")
        .selectExpr(
            "feed_id",
            "coalesce(gate, outcome) AS outcome",
            *(
                f"coalesce({column}, 0) AS {column}"
                for column in ("downloaded", "skipped", "failed", "presence_rows")
            ),
            *(
                f"coalesce({column}, array()) AS {column}"
                for column in ("failed_files", "unreadable_files")
            ),
            "marker AS marker_before",
            f"IF({should_advance}, '{format_period(target_period)}', marker) AS marker_after",
        )
    )
