"""Incrementally load the landed months that are not yet in the ledger, or whose files have changed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.periods import RETENTION_YEARS, period, rolling_window
from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.operators.manifest import FEED_MONTH, filter_snapshot_files
from rollcall.plans.horizon import (
    inherit_retention_cutoff,
    advance_retention_cutoff,
    filter_unexpired,
)
from rollcall.plans.intake import Intake
from rollcall.schema import KEY
from rollcall.session import stage, temporary_stages
from rollcall.sources.landing import Landing, repartition_by_file_size
from rollcall.sources.parts import MultipartTable
from rollcall.sources.versions import Version, Versions

_LEDGER_ENTRY_COLUMNS = [*FEED_MONTH, "build_no"]
# Columns that identify a version of a file, in either a folder listing or a table of workbooks.
_FILE_VERSION_COLUMNS = ("file_name", "size_bytes", "modified_at", "landed_at")

_LEDGER = MultipartTable("load_ledger")
_ROWS = MultipartTable("rows", key=FEED_MONTH)
_PROVISIONAL_TABLE = "provisional_rows"
_REPORT_TABLE = "periods"


class PeriodLoader:
    """Loads valid rows by feed and month under ``root``, and maintains its own copy of the load ledger.

    Each run with pending months creates one version. It writes its rows and then its ledger entries, and commits
    both atomically. Runs only append to ``rows`` and ``load_ledger``, which are compacted as they grow.
    The few rows of months that stay pending are stored separately in ``provisional_rows``, where the next attempt
    replaces them. Regardless of the number of runs, a reader opens one version entry and a few parts.

    Reloading a reissued month is also append-only. Its rows are added under a new build number, and those of the
    previous build are filtered out on read until a compaction drops them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = Versions(spark, root)

    def ledger(self) -> DataFrame | None:
        """Return ``feed_id, year, month, build_no`` for every committed load, or None before the first run."""
        latest = self.versions.latest()
        return _LEDGER.read(latest).select(*_LEDGER_ENTRY_COLUMNS) if latest else None

    def rows(self, months: DataFrame | None = None) -> DataFrame | None:
        """Return the rows from the latest load of each feed and month, or None before the first run.

        If ``months`` is given, only the rows matching its ``feed_id, year, month`` are read.
        """
        if (latest := self.versions.latest()) is None:
            return None
        table = _get_rows_table(latest, _LEDGER.read(latest))
        provisional = latest.read(_PROVISIONAL_TABLE)
        if months is None:
            return table.read(latest).drop("build_no").unionByName(provisional)
        committed = table.lookup(latest, months).drop("build_no")
        return committed.unionByName(provisional.join(months, FEED_MONTH, "left_semi"))

    @temporary_stages()
    def load(
        self,
        files: DataFrame,
        initial_ledger: DataFrame,
        run_date: date,
        landing: Landing | None = None,
        years: int = RETENTION_YEARS,
        reload_reissued: bool = False,
    ) -> DataFrame:
        """Load the pending months and return a report row for each. No other files are decoded.

        A month with an unreadable file is partially loaded but stays pending, with a null ``build_no``.
        ``initial_ledger`` is copied by the first run and ignored afterwards. A later run with no pending
        months writes nothing.

        With ``reload_reissued``, a month committed by this loader is pending again if any of its files was added,
        changed or removed. It keeps its old rows until all its files are readable, and also if no files remain.
        """
        previous = self.versions.latest()
        ledger = _ensure_checksum_column(
            _LEDGER.read(previous)
            if previous
            else initial_ledger.select(*_LEDGER_ENTRY_COLUMNS)
        )
        window = rolling_window(run_date, years)
        snapshots = filter_unexpired(
            filter_snapshot_files(files.drop("file_bytes")), previous
        )
        files_in_window = snapshots.filter(
            f"{period()} BETWEEN {window.start} AND {window.stop - 1}"
        )
        loaded_months = (
            _find_unchanged_months(ledger, files_in_window)
            if reload_reissued
            else ledger.select(*FEED_MONTH).distinct()
        )
        # Materialize the pending file names first, so the workbook bytes are not shuffled when few are pending.
        pending = stage(
            files_in_window.join(loaded_months, FEED_MONTH, "left_anti"), "pending"
        )
        if previous and pending.isEmpty():
            return previous.read(_REPORT_TABLE).limit(0)

        files_to_load = (
            repartition_by_file_size(pending)
            if landing
            else files.join(pending, ["feed_id", "file_name"])
        )
        intake = Intake.of(files_to_load, landing).staged()
        build_no = ledger.selectExpr("coalesce(max(build_no), 0) + 1").first()[0]
        with self.versions.publish() as draft:
            inherit_retention_cutoff(draft, previous)
            draft.facts["reloads"] = bool(
                previous and (reload_reissued or previous.facts.get("reloads"))
            )
            report = draft.write(_REPORT_TABLE, _build_load_report(intake, build_no))
            entries = (
                report.filter("build_no IS NOT NULL")
                .join(_compute_month_checksums(pending), FEED_MONTH)
                .select(ledger.columns)
            )
            _write_rows(
                draft,
                previous,
                intake.rows(),
                report,
                build_no,
                entries.unionByName(ledger),
            )
            _LEDGER.append(
                draft, previous, entries if previous else entries.unionByName(ledger)
            )
        return report

    def trim(self, run_date: date, years: int = RETENTION_YEARS) -> bool:
        """Permanently delete rows older than the rolling window. Returns whether the window advanced.

        Ledger entries are retained, so that build numbers are never reused.
        """
        previous = self.versions.latest()

        def delete_expired(draft: Version, first_year: int) -> None:
            _get_rows_table(draft, _LEDGER.read(draft)).remove(
                draft, f"year < {first_year}"
            )
            for name in (_PROVISIONAL_TABLE, _REPORT_TABLE):
                draft.write(name, previous.read(name).filter(f"year >= {first_year}"))

        return advance_retention_cutoff(self.versions, run_date, years, delete_expired)


def _ensure_checksum_column(ledger: DataFrame) -> DataFrame:
    """Add a null ``stamp`` column if it is missing. The source files of external ledger entries are unknown."""
    return (
        ledger
        if "stamp" in ledger.columns
        else ledger.selectExpr("*", "bigint(NULL) AS stamp")
    )


def _compute_month_checksums(files: DataFrame) -> DataFrame:
    """Compute a checksum of file names, sizes and timestamps per feed and month, without opening any file."""
    version_columns = ", ".join(
        name for name in _FILE_VERSION_COLUMNS if name in files.columns
    )
    return files.groupBy(*FEED_MONTH).agg(
        *exprs(f"bit_xor(xxhash64({version_columns})) AS stamp")
    )


def _find_unchanged_months(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Return the committed months in ``files`` whose latest build has a matching or unknown checksum."""
    loaded_checksums = ledger.groupBy(*FEED_MONTH).agg(
        *exprs("max_by(stamp, build_no) AS loaded")
    )
    return (
        loaded_checksums.join(_compute_month_checksums(files), FEED_MONTH)
        .filter("loaded IS NULL OR loaded = stamp")
        .select(*FEED_MONTH)
    )


def _get_rows_table(version: Version, ledger: DataFrame) -> MultipartTable:
    """Return the table of committed rows, limited to each month's latest build if months may have been reloaded."""

    def filter_latest_builds(rows: DataFrame) -> DataFrame:
        last_build_expr = (
            f"max(build_no) OVER (PARTITION BY {', '.join(FEED_MONTH)}) AS last_build"
        )
        superseded = (
            ledger.filter("stamp IS NOT NULL")
            .selectExpr(*_LEDGER_ENTRY_COLUMNS, last_build_expr)
            .filter("build_no < last_build")
        )
        return rows.join(
            broadcast_if_small(superseded), _LEDGER_ENTRY_COLUMNS, "left_anti"
        ).select(rows.columns)

    return (
        replace(_ROWS, reduce=filter_latest_builds)
        if version.facts.get("reloads")
        else _ROWS
    )


def _write_rows(
    draft: Version,
    previous: Version | None,
    rows: DataFrame,
    report: DataFrame,
    build_no: int,
    ledger: DataFrame,
) -> None:
    """Append the rows of fully loaded months, and replace the provisional rows of all attempted months."""

    def filter_by_months(df: DataFrame, months: DataFrame, how: str) -> DataFrame:
        return df.join(months, FEED_MONTH, how).select(rows.columns)

    incomplete_months = broadcast_if_small(
        report.filter("build_no IS NULL").select(*FEED_MONTH)
    )
    completed_rows = filter_by_months(rows, incomplete_months, "left_anti").selectExpr(
        "*", f"{build_no}L AS build_no"
    )
    _get_rows_table(draft, ledger).append(
        draft, previous, completed_rows, at_most=rows.count()
    )
    if draft.facts["reloads"]:
        incomplete_months = broadcast_if_small(
            report.select(*FEED_MONTH).join(ledger, FEED_MONTH, "left_anti")
        )
    provisional = filter_by_months(rows, incomplete_months, "left_semi")
    if previous:
        provisional = provisional.unionByName(
            filter_by_months(previous.read(_PROVISIONAL_TABLE), report, "left_anti")
        )
    draft.write(_PROVISIONAL_TABLE, provisional)


def _build_load_report(intake: Intake, build_no: int) -> DataFrame:
    file_stats = (
        intake.files()
        .groupBy(*FEED_MONTH)
        .agg(
            *exprs(
                "int(count(*)) AS files",
                "int(count_if(status = 'unreadable')) AS unreadable_files",
                "sum(valid_rows) AS valid_rows",
            )
        )
    )
    taxpayer_counts = (
        intake.rows()
        .groupBy(*FEED_MONTH)
        .agg(*exprs(f"count(DISTINCT {KEY}) AS taxpayers"))
    )
    return file_stats.join(taxpayer_counts, FEED_MONTH, "left").selectExpr(
        *file_stats.columns,
        "coalesce(taxpayers, 0) AS taxpayers",
        f"IF(unreadable_files = 0, {build_no}L, NULL) AS build_no",
    )
