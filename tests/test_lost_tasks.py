"""Results are unchanged when Spark tasks fail partway through and are retried."""

from datetime import date

from pyspark import TaskContext
from pyspark.sql import functions as F

from rollcall.plans.build import build_from_listings
from rollcall.plans.fetch import fetch_snapshots
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources.portals import HttpPortal
from rollcall.sources.tables import read_table
from tests.builders import write_landing_files, make_input_table
from tests.compare import collect_sorted_rows


def test_build_recovers_when_every_scan_task_fails_once(spark, data_dir, tmp_path):
    @F.udf("boolean")
    def fail_first_attempt(row_pos):
        if TaskContext.get().attemptNumber() == 0 and row_pos == 100:
            raise ConnectionError("executor lost")
        return True

    listings = read_table(spark, data_dir, "listings")
    baseline_tables = build_from_listings(listings, str(tmp_path)).tables
    retried_tables = build_from_listings(
        listings.filter(fail_first_attempt("row_pos")), str(tmp_path)
    ).tables
    assert collect_sorted_rows(retried_tables[TAXPAYERS]) == collect_sorted_rows(
        baseline_tables[TAXPAYERS]
    )
    assert collect_sorted_rows(retried_tables[PRESENCE]) == collect_sorted_rows(
        baseline_tables[PRESENCE]
    )


def test_fetch_recovers_from_task_failure(spark, tmp_path):
    # Fake portal that serves every month but fails the first task attempt on its third request.
    requested_uris = []

    def fake_request(method: str, uri: str):
        requested_uris.append(uri)
        if TaskContext.get().attemptNumber() == 0 and len(requested_uris) == 3:
            raise SystemExit("executor lost")
        return 200, uri.encode()

    landing = write_landing_files(spark, tmp_path / "landing", {})
    portal = HttpPortal(connections=1, request=fake_request)
    feeds = make_input_table(spark, "feeds", [(1, "a", None)])
    statuses = collect_sorted_rows(
        fetch_snapshots(
            feeds, portal, landing, str(tmp_path / "out"), date(2026, 5, 1), years=0
        )
    )
    assert [(status, attempts) for *_, status, _, attempts, _ in statuses] == [
        ("downloaded", 1)
    ] * 4
    assert {
        file.name: file.read_text()
        for file in (tmp_path / "landing/feed_id=1").iterdir()
    } == {name: uri for _, _, _, name, _, uri, _, _ in statuses}
