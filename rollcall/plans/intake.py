"""Ingest workbooks into valid rows and report the status of every file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.functions.file_names import looks_like_snapshot
from rollcall.functions.sql import exprs
from rollcall.operators.cleaning import (
    clean_columns,
    filter_rows_without_key,
    valid_rows,
    filter_rows_with_key,
)
from rollcall.operators.headers import HAS_KEY_COLUMN, POSITIONS, conformed_column_exprs
from rollcall.operators.manifest import filter_snapshot_files, with_period
from rollcall.operators.registry import select_listing_columns
from rollcall.schema import COLUMNS, KEY
from rollcall.session import stage
from rollcall.sources.landing import Landing, repartition_by_file_size
from rollcall.sources.versions import Version, Versions
from rollcall.sources.workbooks import FILE_COLUMNS, decode_workbooks, sheet_rows

# A file is considered unchanged if all of these columns match.
_FILE_IDENTITY = ["feed_id", "file_name", "size_bytes", "modified_at"]


@dataclass(frozen=True)
class Intake:
    """The result of scanning a set of workbooks.

    ``scan`` holds every cleaned row with its file's ``error`` and ``has_key_column``. A file without
    rows gets one placeholder row with no key, so that it can still be reported.
    """

    scan: DataFrame

    @classmethod
    def of(cls, files: DataFrame, landing: Landing | None = None) -> "Intake":
        """Lazily decode, conform and clean the files. See ``decode_workbooks`` for the arguments."""
        chunks = decode_workbooks(files, landing).selectExpr(
            "*", f"{POSITIONS} AS positions"
        )
        rows = chunks.selectExpr(
            *FILE_COLUMNS, "error", "positions", "inline_outer(rows)"
        ).selectExpr(
            *FILE_COLUMNS,
            "error",
            f"{HAS_KEY_COLUMN} AS has_key_column",
            "row_pos",
            *conformed_column_exprs(),
        )
        return cls(clean_columns(rows))

    def staged(self) -> "Intake":
        """Materialize the scan, so that the workbooks are decoded only once for all consumers."""
        return Intake(stage(self.scan, "scan"))

    def rows(self) -> DataFrame:
        """Return the valid rows."""
        return filter_rows_with_key(self.scan).select(
            "feed_id", "file_name", "row_pos", "year", "month", *COLUMNS
        )

    def files(self, **aggregates: str) -> DataFrame:
        """Return each file's ``status``, ``valid_rows`` and ``error``, plus any ``aggregates`` of its valid rows."""
        extra_exprs = (
            f"{expression} FILTER (WHERE {KEY} != '') AS {name}"
            for name, expression in aggregates.items()
        )
        return (
            self.scan.groupBy(*FILE_COLUMNS, "error", "has_key_column")
            .agg(*exprs(f"count_if({KEY} != '') AS valid_rows", *extra_exprs))
            .selectExpr(
                *FILE_COLUMNS,
                """CASE WHEN error IS NOT NULL THEN 'unreadable' WHEN NOT has_key_column THEN 'no_key_column'
                        WHEN valid_rows = 0 THEN 'no_valid_rows' ELSE 'ok' END AS status""",
                "valid_rows",
                "error",
                *aggregates,
            )
        )

    def unreadable(self) -> DataFrame:
        """Return the files to quarantine, each with its ``error``."""
        return unreadable_files(self.scan)


class IngestionLog:
    """The readings of a set of landing folders, kept so that a workbook need be decoded only once.

    Each reading is a version below ``root``. Its ``files`` give the status of every list, ``quarantine``
    the unreadable ones, and ``skipped_names`` those that do not parse. Its ``scan`` holds only the files
    that it decoded itself; ``intake_no`` tells in which reading's scan a file is.
    """

    def __init__(self, landing: Landing, root: str):
        self.landing = landing
        self.versions = Versions(landing.spark, root)

    def record(self, files: DataFrame, reuse_scans: bool) -> Version:
        """Ingest the snapshots in ``files``. With ``reuse_scans``, only new and changed ones are decoded."""
        snapshots = filter_snapshot_files(files)
        known_files = self._known_files() if reuse_scans else None
        new_files = (
            snapshots
            if known_files is None
            else snapshots.join(known_files, _FILE_IDENTITY, "left_anti")
        )
        with self.versions.publish() as ingestion:
            intake_no_expr = f"{ingestion.number} AS intake_no"
            scan = ingestion.write(
                "scan",
                Intake.of(
                    repartition_by_file_size(new_files), self.landing
                ).scan.selectExpr("*", intake_no_expr),
            )
            report = (
                Intake(scan)
                .files()
                .join(snapshots, list(FILE_COLUMNS))
                .selectExpr("*", intake_no_expr)
            )
            if known_files is not None:
                report = report.unionByName(
                    known_files.join(snapshots, _FILE_IDENTITY, "left_semi")
                )
            report = ingestion.write("files", report)
            ingestion.write("quarantine", unreadable_files(report))
            misnamed_files = with_period(
                files.filter(looks_like_snapshot("file_name"))
            ).filter("year IS NULL")
            ingestion.write(
                "skipped_names", misnamed_files.select("feed_id", "file_name")
            )
            reused_scans = (
                []
                if known_files is None
                else report.selectExpr("collect_set(intake_no)").first()[0]
            )
            ingestion.facts["scans"] = sorted({ingestion.number, *reused_scans})
        return ingestion

    def rows(self, ingestion: Version) -> DataFrame:
        """Return the valid rows of an ingestion run's files, from whichever scans contain them."""
        scan_numbers = ingestion.facts["scans"]
        join_keys = ["feed_id", "file_name", "intake_no"]
        scan = self.versions.read_all("scan", scan_numbers)
        if len(scan_numbers) > 1:
            # Few files are replaced or removed between runs, so an anti join on those is the cheaper join.
            stale_files = (
                self.versions.read_all("files", scan_numbers)
                .select(*join_keys)
                .subtract(ingestion.read("files").select(*join_keys))
            )
            scan = scan.join(stage(stale_files, "gone"), join_keys, "left_anti")
        return Intake(scan).rows()

    def covers(self, ingestion: Version, files: DataFrame) -> bool:
        """Return whether an ingestion run covers exactly the snapshots in ``files``, with none changed since."""
        ingested = ingestion.read("files").selectExpr(
            *_FILE_IDENTITY, "true AS was_read"
        )
        landed = filter_snapshot_files(files).selectExpr(
            *_FILE_IDENTITY, "true AS is_landed"
        )
        return (
            ingested.join(landed, _FILE_IDENTITY, "full")
            .filter("was_read IS NULL OR is_landed IS NULL")
            .isEmpty()
        )

    def _known_files(self) -> DataFrame | None:
        """Return the files of the latest run, or None if there is no run or a scan it references has expired."""
        latest = self.versions.latest()
        committed = self.versions.numbers()
        if latest and all(
            number in committed and self.versions.get(number).has("scan")
            for number in latest.facts["scans"]
        ):
            return latest.read("files")
        return None


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the file columns and ``error`` for the rows of a scan or file report that have an error."""
    return files.filter("error IS NOT NULL").select(*FILE_COLUMNS, "error")


def read_workbooks(landing: Landing) -> DataFrame:
    """Read the rows of all landed snapshots as raw text cells, each with its position and header."""
    return sheet_rows(
        decode_workbooks(
            repartition_by_file_size(filter_snapshot_files(landing.files())), landing
        )
    )


def quarantine_workbooks(
    files: DataFrame, out_dir: str, landing: Landing | None = None
) -> DataFrame:
    """Validate every snapshot, publish the unreadable ones as ``quarantine``, and return a report on all of them."""
    with Versions(files.sparkSession, out_dir).publish() as draft:
        report = draft.write(
            "files", Intake.of(filter_snapshot_files(files), landing).files()
        )
        draft.write("quarantine", unreadable_files(report))
    return report.drop("year", "month")


def clean_listings(listings: DataFrame, out_dir: str) -> DataFrame:
    """Publish the valid rows as ``staging`` and the rows without a key, unmodified, as ``rejects``."""
    with Versions(listings.sparkSession, out_dir).publish() as draft:
        draft.write("rejects", filter_rows_without_key(listings))
        return draft.write("staging", select_listing_columns(valid_rows(listings)))
