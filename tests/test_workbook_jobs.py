"""Run the workbook-parsing jobs on all generated files and compare with a plain Python reference implementation."""

import pytest

from rollcall.jobs import RUN_DATE
from rollcall.plans.build import WorkbookRegistry
from rollcall.plans.incremental import with_presence_row_count
from rollcall.plans.pending import PeriodLoader
from rollcall.plans.refresh import refresh_registry
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources import buckets
from rollcall.sources.landing import LandingCopy
from rollcall.sources.portals import RecordedPortal
from rollcall.sources.tables import empty_table, read_table, read_tables
from rollcall.streaming.workbooks import (
    stream_snapshots,
    stream_workbook_registry,
    read_processed_files,
)
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def books(data_dir):
    return brute_force.parse_snapshots(brute_force.read_landed_files(data_dir))


@pytest.fixture
def workbooks(spark, data_dir):
    return read_table(spark, data_dir, "workbooks")


def test_rebuild_matches_reference(workbooks, books, tmp_path):
    tables = WorkbookRegistry(LandingCopy(workbooks), str(tmp_path)).rebuild().tables
    expected_taxpayers, expected_presence = brute_force.registry(books)
    assert_same_rows(collect_sorted_rows(tables[TAXPAYERS]), expected_taxpayers)
    assert_same_rows(collect_sorted_rows(tables[PRESENCE]), expected_presence)


def test_refresh_matches_reference(spark, data_dir, workbooks, tmp_path):
    feeds, responses = read_tables(spark, data_dir, "feeds", "portal_responses")
    summary = refresh_registry(
        feeds,
        RecordedPortal(responses),
        LandingCopy(workbooks),
        str(tmp_path),
        RUN_DATE,
    )
    assert_same_rows(
        collect_sorted_rows(summary), brute_force.expected_refresh_summary(data_dir)
    )


def test_pending_months_load_matches_reference(
    spark, data_dir, workbooks, books, tmp_path
):
    loader = PeriodLoader(spark, str(tmp_path))
    report = loader.load(
        workbooks, read_table(spark, data_dir, "load_ledger"), RUN_DATE
    )
    assert_same_rows(
        collect_sorted_rows(report), brute_force.expected_load_report(data_dir, books)
    )
    assert_same_rows(
        collect_sorted_rows(loader.rows()),
        brute_force.expected_cleaned_rows(
            brute_force.get_pending_workbooks(data_dir, books)
        ),
    )


def test_reload_of_months_with_new_files_matches_reference(
    spark, workbooks, books, tmp_path
):
    books_by_name_desc = sorted(books, key=lambda book: book.name, reverse=True)
    first_file_by_month = {
        (book.feed_id, book.year, book.month): (book.feed_id, book.name)
        for book in books_by_name_desc
    }
    initial_workbooks = workbooks.join(
        make_df(
            spark, "feed_id BIGINT, file_name STRING", first_file_by_month.values()
        ),
        ["feed_id", "file_name"],
    )
    loader = PeriodLoader(spark, str(tmp_path))
    empty_ledger = empty_table(spark, "load_ledger")
    for files in (initial_workbooks, workbooks):
        loader.load(files, empty_ledger, RUN_DATE, reload_reissued=True)
    assert_same_rows(
        collect_sorted_rows(loader.rows()),
        brute_force.expected_cleaned_rows(brute_force.get_reloaded_workbooks(books)),
    )
    ledger_entries = collect_sorted_rows(loader.ledger(), "feed_id", "year", "month")
    assert len(ledger_entries) > len(set(ledger_entries))


def test_streamed_snapshots_match_reference(workbooks, books, tmp_path):
    landing = LandingCopy(workbooks)
    output_dir = str(tmp_path)
    assert_same_rows(
        collect_sorted_rows(
            stream_snapshots(landing, output_dir, len(books) // 2 + 20)
        ),
        brute_force.expected_cleaned_rows(books),
    )
    expected_reports = [
        (book.feed_id, book.name, book.status(), len(book.valid_rows()))
        for book in books
    ]
    assert_same_rows(
        collect_sorted_rows(
            read_processed_files(landing, output_dir),
            "feed_id",
            "file_name",
            "status",
            "valid_rows",
        ),
        expected_reports,
    )


def test_streamed_registry_matches_reference_after_checkpoint_loss(
    workbooks, books, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 40)
    landing = LandingCopy(workbooks.filter("file_name > 'FICHIER_J'"))
    output_dir = str(tmp_path)
    assigned_ids = set(
        collect_sorted_rows(
            stream_workbook_registry(landing, output_dir).taxpayers(), "niu_id", "niu"
        )
    )
    (tmp_path / "checkpoint").rename(tmp_path / "lost")
    landing.save(workbooks)

    release = stream_workbook_registry(landing, output_dir).publish_release()
    streamed_rows = collect_sorted_rows(
        with_presence_row_count(release.read(TAXPAYERS), release.read(PRESENCE))
    )
    assert_same_rows(
        [row[1:] for row in streamed_rows], brute_force.expected_taxpayer_counts(books)
    )
    assert [row[0] for row in streamed_rows] == list(range(len(streamed_rows)))
    assert assigned_ids and assigned_ids < {row[:2] for row in streamed_rows}
