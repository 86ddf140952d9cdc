"""Watching landing folders for new monthly workbooks, and correcting what was taken from them.

The table ``files`` says which lists have been taken and how they read, and is published together with their rows.
It alone decides what is new, so the checkpoint may be lost. A list that could not be read stays in quarantine
until its size or date changes, as when an upload finishes or a mended copy takes its place. One that was withdrawn
stays there until it lands with other rows.

Decoded rows name the batch that took them, and are *in force* while their file's entry names the same batch. So a
reissue or a withdrawal rewrites none of them: it adds an entry, and a registry restates the months concerned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.periods import RETENTION_YEARS
from rollcall.operators.broadcasts import broadcast_if_small, never_broadcast
from rollcall.operators.calendar import Calendar, get_latest_period
from rollcall.operators.manifest import filter_snapshot_files
from rollcall.plans.horizon import (
    inherit_retention_cutoff,
    advance_retention_cutoff,
    filter_unexpired,
)
from rollcall.plans.incremental import DECODED_ROWS, IncrementalRegistry
from rollcall.plans.intake import Intake, unreadable_files
from rollcall.plans.withdraw import WITHDRAWN
from rollcall.schema import COLUMNS, PRESENCE, TAXPAYERS
from rollcall.session import stage, temporary_stages
from rollcall.sources.landing import Landing, repartition_by_file_size
from rollcall.sources.parts import MultipartTable, inherit_parts, get_latest_per_key
from rollcall.sources.versions import Version, Versions
from rollcall.sources.workbooks import FILE_COLUMNS
from rollcall.streaming.arrivals import process_new_files
from rollcall.streaming.batches import publish_batch
from rollcall.streaming.checkpoints import CheckpointMismatch

_FILE_KEY = ["feed_id", "file_name"]
# Compare at millisecond precision, since stored modification times may be less precise than those in a file listing.
_FILE_VERSION_EXPR = "struct(size_bytes, unix_millis(modified_at) AS millis)"
_CHECKSUM_EXPR = f"bit_xor(xxhash64(row_pos, {', '.join(COLUMNS)}))"
# True if the version that wrote an entry also ingested the file's rows; false for withdrawals and metadata updates.
_IS_INGESTED_EXPR = "batch_no = entry_no"
# Version metadata flag, set once some decoded rows are no longer current. Until then, reads can skip the join.
_HAS_CORRECTIONS_KEY = "corrected"

_FILES = MultipartTable(
    "files",
    reduce=lambda files: get_latest_per_key(files, _FILE_KEY, ["entry_no"]),
    key=_FILE_KEY,
)


def stream_snapshots(
    landing: Landing,
    out_dir: str,
    files_per_batch: int | None = None,
    take_reissues: bool = False,
) -> DataFrame:
    """Ingest each new file once, append its valid rows to the ``rows`` table, and return all current rows.

    Unreadable files are quarantined with their error and do not stop the stream. With ``take_reissues``, a file whose
    size or modification time has changed is reread. If it is readable and its rows differ, they replace the old ones.
    """
    return _read_current_rows(
        _ingest_pending_files(landing, out_dir, files_per_batch, take_reissues)
    )


def apply_snapshot_retention(
    landing: Landing, out_dir: str, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame | None:
    """Delete ``stream_snapshots`` rows older than the rolling retention window, and return the remaining rows.

    Their files remain marked as processed, and late-arriving files for the expired years add no rows.
    """
    versions = Versions(landing.spark, out_dir)
    _check_tables(versions.latest(), has_registry=False)
    advance_retention_cutoff(
        versions,
        run_date,
        years,
        lambda draft, cutoff_year: DECODED_ROWS.remove(draft, f"year < {cutoff_year}"),
    )
    return (latest := versions.latest()) and _read_current_rows(latest)


def stream_workbook_registry(
    landing: Landing,
    out_dir: str,
    files_per_batch: int | None = None,
    id_type: str | None = None,
    take_reissues: bool = False,
) -> IncrementalRegistry:
    """Ingest files like ``stream_snapshots``, and merge them into the taxpayer and presence tables under ``out_dir``.

    IDs are assigned in arrival order, with each run's new files before its changed files, and never change. Everything
    else matches a full rebuild from the current files. New files only require processing their own rows; a batch
    containing a reissue restates its months, as a withdrawal does.
    """
    registry = IncrementalRegistry(landing.spark, out_dir, id_type)
    _ingest_pending_files(landing, out_dir, files_per_batch, take_reissues, registry)
    return registry


@temporary_stages()
def withdraw_lists(files: DataFrame, out_dir: str) -> DataFrame:
    """Withdraw ``files``, identified by ``feed_id`` and ``file_name``, from the output of either workbook stream.

    In a registry, this removes their presence rows and restores the attributes they overwrote. A taxpayer with no
    remaining presence is deleted, but regains its ID if it reappears before the next retention run. No workbook is
    opened, and all tables are updated atomically. Files that were never ingested or are already withdrawn are ignored.

    Returns the entries of all currently withdrawn files, each with its original ``valid_rows`` count.
    """
    versions = Versions(files.sparkSession, out_dir)
    if not is_workbook_stream_version(previous := versions.latest()):
        raise ValueError(f"no stream has taken workbooks into {out_dir}")
    matched_df = _FILES.lookup(
        previous, stage(files.select(*_FILE_KEY), "named"), many=True
    )
    to_withdraw_df = stage(matched_df.filter(f"status != '{WITHDRAWN}'"), "faulty")
    if months := Calendar.of(to_withdraw_df):
        with versions.publish() as draft:
            inherit_parts(draft, previous)
            withdrawal_columns = {
                "status": F.lit(WITHDRAWN),
                "error": F.lit(WITHDRAWN),
                "entry_no": F.expr(f"{draft.number}L"),
            }
            _FILES.append(
                draft, previous, to_withdraw_df.withColumns(withdrawal_columns)
            )
            draft.facts[_HAS_CORRECTIONS_KEY] = True
            if TAXPAYERS in previous.schemas:
                _restate_months(
                    IncrementalRegistry(versions.spark, out_dir),
                    months,
                    draft,
                    previous,
                )
    return _FILES.read(versions.latest()).filter(f"status = '{WITHDRAWN}'")


def is_workbook_stream_version(version: Version | None) -> bool:
    """Return whether a version was published by one of the workbook streams."""
    return (
        version is not None
        and {_FILES.name, DECODED_ROWS.name} <= version.facts.get("parts", {}).keys()
    )


def read_processed_files(landing: Landing, out_dir: str) -> DataFrame | None:
    """Return every processed file with its ``status``, ``valid_rows``, ``error`` and ``batch_no``."""
    return _FILES.read(Versions(landing.spark, out_dir).latest())


def read_quarantined_files(landing: Landing, out_dir: str) -> DataFrame | None:
    """Return unreadable and withdrawn files with their ``error``, or None before the stream's first run."""
    files = read_processed_files(landing, out_dir)
    return None if files is None else unreadable_files(files)


def find_outdated_files(landing: Landing, out_dir: str) -> DataFrame | None:
    """Return current files that were ``changed`` or ``removed`` since ingestion, as shown in the ``drift`` column.

    After a run with ``take_reissues``, any files still reported as changed are unreadable reissues. No workbook is opened.
    """
    if (files := read_processed_files(landing, out_dir)) is None:
        return None
    landed_df = landing.files().selectExpr(*_FILE_KEY, f"{_FILE_VERSION_EXPR} AS stamp")
    outdated_df = (
        files.filter("error IS NULL")
        .join(landed_df, _FILE_KEY, "left")
        .filter(f"NOT stamp <=> {_FILE_VERSION_EXPR}")
    )
    return outdated_df.selectExpr(
        *files.columns, "IF(stamp IS NULL, 'removed', 'changed') AS drift"
    )


def _filter_current_rows(rows_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    current_keys_df = entries_df.filter("error IS NULL").select(*_FILE_KEY, "batch_no")
    return rows_df.join(
        broadcast_if_small(current_keys_df), current_keys_df.columns, "left_semi"
    ).select(rows_df.columns)


def _read_current_rows(version: Version) -> DataFrame:
    rows_df = DECODED_ROWS.read(version)
    return (
        _filter_current_rows(rows_df, _FILES.read(version))
        if version.facts[_HAS_CORRECTIONS_KEY]
        else rows_df
    ).drop("batch_no")


def _restate_months(
    registry: IncrementalRegistry, months: Calendar, draft: Version, previous: Version
) -> None:
    """Recompute the given months of the registry from the files and rows already written to the draft."""
    latest_period = get_latest_period(
        _FILES.read(draft).filter(f"status != '{WITHDRAWN}'")
    )
    registry.restate_months(
        months, _read_current_rows(draft), latest_period, draft, previous
    )


def _check_tables(latest: Version | None, has_registry: bool) -> None:
    """Reject another job's output directory, since the next version would omit its tables or leave them stale."""
    expected_tables = {
        _FILES.name,
        DECODED_ROWS.name,
        *((TAXPAYERS, PRESENCE) if has_registry else ()),
    }
    if latest and (
        latest.facts.get("parts", {}).keys() != expected_tables
        or _HAS_CORRECTIONS_KEY not in latest.facts
    ):
        raise CheckpointMismatch(
            f"{latest.root} holds the tables of another job; give the stream a new folder"
        )


def _find_pending_files(
    files: DataFrame, previous: Version | None, take_reissues: bool
) -> DataFrame:
    """Return new files and changed files eligible for reprocessing, with any existing entry in ``so_far``."""
    if previous is None:
        return files.selectExpr("*", "string(NULL) AS so_far")
    existing_entry_expr = "struct(status, error, checksum, batch_no) AS so_far"
    processed_df = _FILES.lookup(previous, files, many=True).selectExpr(
        *_FILE_KEY, f"{_FILE_VERSION_EXPR} AS stamp", existing_entry_expr
    )
    pending_df = files.join(never_broadcast(processed_df), _FILE_KEY, "left").filter(
        f"NOT stamp <=> {_FILE_VERSION_EXPR}"
    )
    pending_df = pending_df.select(*files.columns, "so_far")
    return (
        pending_df
        if take_reissues
        else pending_df.filter("so_far IS NULL OR so_far.error IS NOT NULL")
    )


def _reconcile_file_entries(entries_df: DataFrame) -> DataFrame:
    """Reconcile a batch's file entries with the existing entries.

    A current or withdrawn file keeps its status if it has become unreadable. It also keeps its status if its rows are
    unchanged, e.g. after a landing directory is copied; in that case only its size and modification time are updated.
    """
    accepted_df = entries_df.filter(
        "error IS NULL OR so_far IS NULL OR so_far.status = status"
    )
    is_unchanged_expr = f"error IS NULL AND checksum <=> so_far.checksum AND so_far.status IN (status, '{WITHDRAWN}')"
    reconciled_columns = {
        name: F.expr(f"IF({is_unchanged_expr}, so_far.{name}, {name})")
        for name in ("status", "error", "batch_no")
    }
    return accepted_df.withColumns(reconciled_columns)


def _ingest_pending_files(
    landing: Landing,
    out_dir: str,
    files_per_batch: int | None,
    take_reissues: bool,
    registry: IncrementalRegistry | None = None,
) -> Version:
    """Decode pending files into one version per batch, update ``registry`` if given, and return the latest version."""

    def write_batch(files: DataFrame, draft: Version, previous: Version | None) -> None:
        pending_df = stage(_find_pending_files(files, previous, take_reissues), "due")
        file_count, existing_count = pending_df.selectExpr(
            "count(*)", "count(so_far)"
        ).first()
        if previous and not file_count:
            return
        intake = Intake.of(repartition_by_file_size(pending_df), landing).staged()
        batch_no = F.lit(draft.number).cast("long")
        entries_df = intake.files(checksum=_CHECKSUM_EXPR).join(
            never_broadcast(pending_df), list(FILE_COLUMNS)
        )
        entries_df = entries_df.withColumns(
            {"batch_no": batch_no, "entry_no": batch_no}
        )
        rows_df = filter_unexpired(intake.rows(), previous).withColumn(
            "batch_no", batch_no
        )
        reissue_count = 0
        if existing_count:
            entries_df = stage(_reconcile_file_entries(entries_df), "reviewed")
            is_reissue_expr = (
                f"{_IS_INGESTED_EXPR} AND so_far IS NOT NULL AND so_far.error IS NULL"
            )
            file_count, reissue_count = entries_df.selectExpr(
                "count(*)", f"count_if({is_reissue_expr})"
            ).first()
            if not file_count:
                return
            rows_df = _filter_current_rows(rows_df, entries_df)
        ingested_files_df = _FILES.append(
            draft, previous, entries_df.drop("so_far"), file_count
        ).filter(_IS_INGESTED_EXPR)
        rows_df = DECODED_ROWS.append(draft, previous, rows_df)
        draft.facts[_HAS_CORRECTIONS_KEY] = bool(
            reissue_count or previous and previous.facts[_HAS_CORRECTIONS_KEY]
        )
        inherit_retention_cutoff(draft, previous)
        if registry and reissue_count:
            _restate_months(registry, Calendar.of(ingested_files_df), draft, previous)
        elif registry:
            registry.write_workbooks(
                rows_df, get_latest_period(ingested_files_df), draft, previous
            )

    latest = Versions(landing.spark, out_dir).latest()
    _check_tables(latest, has_registry=registry is not None)
    with temporary_stages():
        candidates_df = stage(
            _find_pending_files(
                filter_snapshot_files(landing.files()), latest, take_reissues
            ),
            "offered",
        )
        new_files_df, changed_files_df = (
            candidates_df.filter(f"so_far IS {null_check}").drop("so_far")
            for null_check in ("NULL", "NOT NULL")
        )
        versions = process_new_files(
            new_files_df, out_dir, write_batch, files_per_batch
        )
        # The stream never revisits a file name, so process changed files afterwards. A first run publishes even empty tables.
        if versions.latest() is None or not changed_files_df.isEmpty():
            publish_batch(versions, changed_files_df, write_batch)
    return versions.latest()
