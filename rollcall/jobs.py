"""Entry points for all jobs that run on a directory of input tables, as functions of ``(spark, data_dir)``.

Each function only selects the input tables and delegates to the module that implements the job. Jobs that
write tables take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Date-dependent jobs take a ``run_date`` and never read the system clock, so runs are reproducible.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.analytics import (
    filing,
    history,
    lookups,
    search,
    selections,
    sketches,
    slicers,
    trends,
)
from rollcall.models import activities, columns, forecast, labels, lapse, segments
from rollcall.operators import manifest, registry
from rollcall.operators.cleaning import valid_rows
from rollcall.plans import build, fetch, intake, merge, pending, repair, retention
from rollcall.quality import feeds as feed_quality
from rollcall.quality import identities, months, progress, sheets, tables
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.session import new_scratch_path, repartition_scan
from rollcall.sources.landing import LandingCopy
from rollcall.sources.portals import RecordedPortal
from rollcall.sources.tables import read_table, read_tables

# Default run dates: one for current deliveries, one for applying retention to the previous release.
RUN_DATE = date(2026, 4, 15)
RETENTION_DATE = date(2023, 4, 15)

_RELEASE_TABLES = ("stored_taxpayers", "stored_presence")
_SHEET_TABLES = ("sheets", "sheet_rows")


# Acquisition


def missing_periods(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each feed's months in the five-year window that have no landed workbook."""
    return manifest.missing_periods(
        *read_tables(spark, data_dir, "feeds", "workbooks"), run_date
    )


def pending_periods(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each feed's backlog against the load ledger, and flag the months that are ready to load."""
    return manifest.pending_periods(
        *read_tables(spark, data_dir, "feeds", "load_ledger", "workbooks"), run_date
    )


def audit_markers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the status of each feed's progress marker, and whether the month it references has landed."""
    return progress.audit_markers(
        *read_tables(spark, data_dir, "feeds", "workbooks"), run_date
    )


def audit_ledger(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the months whose load ledger entries are duplicated, premature or have no matching file."""
    return progress.audit_ledger(
        *read_tables(spark, data_dir, "feeds", "load_ledger", "workbooks"), run_date
    )


def resolve_sources(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve the preferred URI for each month that a portal has published."""
    feeds, responses = read_tables(spark, data_dir, "feeds", "portal_responses")
    return fetch.resolve_sources(feeds, RecordedPortal(responses), run_date)


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's delay between month end and the arrival of that month's snapshot."""
    return feed_quality.compute_publication_delays(
        read_table(spark, data_dir, "workbooks")
    )


def portal_health(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each portal's timeouts, errors and most common URI variant."""
    return feed_quality.summarize_portal_health(
        *read_tables(spark, data_dir, "feeds", "portal_responses"), run_date
    )


def expire_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Copy the workbooks into landing folders of the job's own, and delete the expired ones there."""
    return retention.expire_workbooks(
        LandingCopy(read_table(spark, data_dir, "workbooks")), run_date
    )


# Ingestion


def quarantine_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every landed snapshot and quarantine the unreadable ones."""
    workbooks = repartition_scan(read_table(spark, data_dir, "workbooks"))
    return intake.quarantine_workbooks(
        workbooks, out_dir or new_scratch_path(spark, "quarantine")
    )


def load_pending_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the landed months missing from the ledger, and record each one after it is written."""
    workbooks, ledger = read_tables(spark, data_dir, "workbooks", "load_ledger")
    loader = pending.PeriodLoader(spark, out_dir or new_scratch_path(spark, "loads"))
    return loader.load(repartition_scan(workbooks), ledger, run_date)


def conform_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and union sheets with drifting headers into the standard seven-column schema."""
    return sheets.conform_sheet_rows(*read_tables(spark, data_dir, *_SHEET_TABLES))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences between each sheet's header and the expected columns."""
    return sheets.header_drift(*read_tables(spark, data_dir, *_SHEET_TABLES))


def rows_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, rows read and valid rows per month and in total."""
    return sheets.rows_per_period(*read_tables(spark, data_dir, *_SHEET_TABLES))


def clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw rows into a staging table, and quarantine those without a taxpayer number."""
    return intake.clean_listings(
        read_table(spark, data_dir, "listings"),
        out_dir or new_scratch_path(spark, "staging"),
    )


# Building and maintaining the registry


def build_taxpayers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the taxpayer table: dense ids, latest attributes, last month seen and active flag."""
    listings = read_table(spark, data_dir, "listings")
    out_dir = out_dir or new_scratch_path(spark, "release")
    return build.build_from_listings(listings, out_dir, [TAXPAYERS]).tables[TAXPAYERS]


def build_presence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the presence table: the taxpayer id, year and month of each appearance in a snapshot."""
    listings = read_table(spark, data_dir, "listings")
    out_dir = out_dir or new_scratch_path(spark, "release")
    return build.build_from_listings(listings, out_dir, [PRESENCE]).tables[PRESENCE]


def merge_taxpayers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the listings into the published taxpayer table, preserving existing ids."""
    inputs = read_tables(spark, data_dir, "stored_taxpayers", "listings")
    return merge.merge_taxpayers(*inputs, out_dir or new_scratch_path(spark, "merged"))


def merge_presence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late-arriving and reissued months into the published presence table."""
    inputs = read_tables(
        spark, data_dir, "stored_presence", "stored_taxpayers", "listings"
    )
    return merge.merge_presence(*inputs, out_dir or new_scratch_path(spark, "merged"))


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RETENTION_DATE,
) -> DataFrame:
    """Apply the five-year retention window to both published tables, without reassigning ids."""
    inputs = read_tables(spark, data_dir, *_RELEASE_TABLES)
    return retention.apply_retention(
        *inputs, out_dir or new_scratch_path(spark, "trimmed"), run_date
    )


def retention_schedule(
    spark: SparkSession, data_dir: str, run_date: date = RETENTION_DATE
) -> DataFrame:
    """Report each year's expiration date and the number of presence rows and taxpayers it will remove."""
    return retention.build_retention_schedule(
        *read_tables(spark, data_dir, *_RELEASE_TABLES), run_date
    )


def repair_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the two published tables, without reassigning ids."""
    return repair.repair_release(
        *read_tables(spark, data_dir, *_RELEASE_TABLES),
        out_dir or new_scratch_path(spark, "repaired")
    )


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxpayer numbers that have no id yet, with their newly assigned ids."""
    return registry.find_new_keys(
        *read_tables(spark, data_dir, "listings", "stored_taxpayers")
    )


def attach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming row to the existing id for its taxpayer number."""
    return registry.attach_ids(
        *read_tables(spark, data_dir, "listings", "stored_taxpayers")
    )


def id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ids in the published release to those of a full rebuild."""
    return registry.build_id_crosswalk(
        *read_tables(spark, data_dir, "listings", "stored_taxpayers")
    )


def dedupe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by taxpayer and month, keeping the last row."""
    return registry.get_monthly_states(
        valid_rows(read_table(spark, data_dir, "listings"))
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid rows of the latest month."""
    return registry.latest_snapshot(read_table(spark, data_dir, "listings"))


# Trends


def active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, historical and total taxpayers, and presence rows."""
    return trends.active_counts(read_table(spark, data_dir, "listings"))


def presence_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct taxpayers by year and calendar month."""
    return trends.presence_heatmap(read_table(spark, data_dir, "stored_presence"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxpayers per month, with month-over-month and year-over-year comparisons."""
    return trends.monthly_trend(read_table(spark, data_dir, "stored_presence"))


def monthly_trend_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap-filled monthly trend for each tax office."""
    return trends.monthly_trend_by(
        *read_tables(spark, data_dir, *_RELEASE_TABLES), "centre_de_rattachement"
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and lapsed taxpayers per month."""
    return trends.monthly_kpis(read_table(spark, data_dir, "stored_presence"))


def new_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxpayers by first month seen, with a running total."""
    return trends.new_registrations(read_table(spark, data_dir, "stored_presence"))


def rolling_year_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxpayers listed at least once in the trailing quarter and year."""
    return trends.rolling_year_active(read_table(spark, data_dir, "stored_presence"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxpayers from each monthly cohort that are listed in each subsequent month."""
    return trends.cohort_retention(read_table(spark, data_dir, "stored_presence"))


# Filing records


def inactive_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every loaded month in which a taxpayer was not listed."""
    return filing.inactive_periods(read_table(spark, data_dir, "stored_presence"))


def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each taxpayer's runs of consecutive filing months."""
    return filing.presence_spells(read_table(spark, data_dir, "stored_presence"))


def filing_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxpayer's monthly presence pattern, filing regularity and longest gap."""
    return filing.filing_regularity(read_table(spark, data_dir, "stored_presence"))


def lapsed_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find formerly frequent filers that are missing from recent snapshots."""
    return filing.lapsed_taxpayers(*read_tables(spark, data_dir, *_RELEASE_TABLES))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long newly registered taxpayers remain listed, by regime."""
    return filing.survival_curve(*read_tables(spark, data_dir, *_RELEASE_TABLES))


# Slicers and saved filters


def slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active taxpayers for each industry, regime, region and tax office."""
    return slicers.slice_counts(read_table(spark, data_dir, "stored_taxpayers"))


def top_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five industries for each tax office."""
    return slicers.top_activities(read_table(spark, data_dir, "stored_taxpayers"))


def office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly taxpayer and filing-month counts from tax office level to the registry total."""
    return slicers.office_rollup(*read_tables(spark, data_dir, *_RELEASE_TABLES))


def slicer_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish monthly counts for every combination of regime, region and industry."""
    return slicers.slicer_cube(
        *read_tables(spark, data_dir, *_RELEASE_TABLES),
        out_dir or new_scratch_path(spark, "cube")
    )


def filter_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly time series for each saved filter."""
    return selections.filter_presence(
        *read_tables(spark, data_dir, "saved_filters", *_RELEASE_TABLES)
    )


def filter_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxpayers that match each saved filter."""
    return selections.filter_taxpayers(
        *read_tables(spark, data_dir, "saved_filters", *_RELEASE_TABLES)
    )


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active, new and lapsed taxpayer counts and the retention rate for each saved filter."""
    return selections.filtered_kpis(
        *read_tables(spark, data_dir, "saved_filters", *_RELEASE_TABLES)
    )


# Lookups and search


def lookup_taxpayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxpayer's attributes and listed months for each lookup request."""
    return lookups.lookup_taxpayers(
        *read_tables(spark, data_dir, "lookups", *_RELEASE_TABLES)
    )


def status_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxpayer's listing status, name and regime as of a given date."""
    return lookups.status_on_date(*read_tables(spark, data_dir, "lookups", "listings"))


def search_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the taxpayers whose name or acronym contains each search string."""
    return search.search_names(
        *read_tables(spark, data_dir, "name_searches", "stored_taxpayers")
    )


def fuzzy_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches per search, ignoring case and accents and allowing one typo per word."""
    return search.fuzzy_name_search(
        *read_tables(spark, data_dir, "name_searches", "stored_taxpayers")
    )


# Attribute history


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with one version per change to a taxpayer's attributes."""
    return history.attribute_history(read_table(spark, data_dir, "listings"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the taxpayers added, removed or changed between consecutive monthly snapshots."""
    return history.snapshot_diff(read_table(spark, data_dir, "listings"))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between tax regimes by year."""
    return history.transitions(
        read_table(spark, data_dir, "listings"), "regime", "regime"
    )


def office_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers between tax offices by year."""
    listings = read_table(spark, data_dir, "listings")
    return history.transitions(
        listings, "centre_de_rattachement", "office", skip_placeholders=True
    )


def office_counts_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly taxpayers by point-in-time office and by current office."""
    return history.office_counts_as_listed(read_table(spark, data_dir, "listings"))


# Approximate aggregates


def approx_active_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per region and month, and use them to estimate distinct taxpayers over any time range."""
    listings = read_table(spark, data_dir, "listings")
    out_dir = out_dir or new_scratch_path(spark, "sketches")
    return sketches.approx_active_counts(
        sketches.store_monthly_sketches(listings, out_dir)
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the number of months listed, by regime."""
    return sketches.approx_tenure_quantiles(
        *read_tables(spark, data_dir, *_RELEASE_TABLES)
    )


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder numbers and names: values too frequent to belong to a single taxpayer."""
    return sketches.approx_placeholder_values(read_table(spark, data_dir, "listings"))


# Data quality


def audit_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that are inconsistent between the two published tables."""
    return tables.audit_release(*read_tables(spark, data_dir, *_RELEASE_TABLES))


def release_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the listings into the published taxpayer table, and return the resulting diff."""
    published = read_table(spark, data_dir, "stored_taxpayers")
    return tables.diff_releases(published, merge_taxpayers(spark, data_dir, out_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxpayer numbers duplicated within a month, and flag those with conflicting rows."""
    return tables.repeated_keys(read_table(spark, data_dir, "listings"))


def blank_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes overwritten by blanks in a taxpayer's latest row, with their last known values."""
    return tables.blank_overwrites(read_table(spark, data_dir, "listings"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in each monthly snapshot."""
    return months.column_completeness(read_table(spark, data_dir, "listings"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months whose snapshot is missing, truncated or abnormally large."""
    return months.volume_anomalies(read_table(spark, data_dir, "listings"))


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving months restate the originally reported new registrations."""
    return months.measure_late_arrival_impact(read_table(spark, data_dir, "listings"))


def republished_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap of monthly snapshots, and flag republished duplicates."""
    return months.detect_republished_months(read_table(spark, data_dir, "listings"))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxpayer numbers that differ only by case or extraneous characters."""
    return identities.key_variants(read_table(spark, data_dir, "listings"))


def mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxpayer numbers that differ by one typo from a much more frequent number with the same name."""
    return identities.mistyped_keys(read_table(spark, data_dir, "listings"))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered names that differ by one typo."""
    return identities.similar_names(read_table(spark, data_dir, "stored_taxpayers"))


def link_reregistrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group taxpayer numbers into connected components linked by shared names."""
    return identities.link_reregistrations(read_table(spark, data_dir, "listings"))


# Models


def segment_filing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment taxpayers into six filing patterns based on their last two years of presence."""
    return segments.segment_filing_patterns(
        read_table(spark, data_dir, "stored_presence")
    )


def predict_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently listed taxpayer's risk of absence from the latest snapshot, with the actual outcome."""
    return lapse.predict_lapse(read_table(spark, data_dir, "stored_presence"))


def forecast_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's taxpayer count for the latest six months, alongside the actual counts."""
    return forecast.forecast_active_counts(
        *read_tables(spark, data_dir, *_RELEASE_TABLES)
    )


def infer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each taxpayer's industry from its name."""
    return activities.infer_activity(read_table(spark, data_dir, "stored_taxpayers"))


def harmonize_activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled, reworded and concatenated industry labels to canonical labels."""
    return labels.harmonize_activity_labels(read_table(spark, data_dir, "listings"))


def recover_unmatched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify columns with renamed or missing headers from their values."""
    return columns.recover_unmatched_columns(
        *read_tables(spark, data_dir, *_SHEET_TABLES)
    )


def rescue_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows from sheets that required column recovery."""
    return columns.rescue_sheet_rows(*read_tables(spark, data_dir, *_SHEET_TABLES))
