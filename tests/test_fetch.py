"""Fetching and the scheduled refresh. No host is contacted: the portals' answers are made up."""

import collections
import urllib.error
from datetime import date

import pytest
from pyspark import TaskContext

from rollcall.functions.periods import rolling_window
from rollcall.operators.manifest import with_candidate_uris, expand_feed_months
from rollcall.plans import refresh
from rollcall.plans.build import WorkbookRegistry
from rollcall.plans.fetch import fetch_snapshots, summarize_ingestion, resolve_sources
from rollcall.plans.refresh import refresh_registry
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources.portals import HttpPortal, RecordedPortal, http_request
from rollcall.sources.versions import Versions
from tests.builders import (
    generate_edge_case_tables,
    make_df,
    make_keys_workbook,
    write_landing_files,
    make_input_table,
)
from tests.compare import collect_sorted_rows

RUN_DATE = date(2026, 4, 15)


def scripted_portal(responses) -> HttpPortal:
    """A live portal whose requests are answered from rows of ``portal_responses``."""
    answers = {
        (uri, attempt): (status, body or b"")
        for uri, attempt, status, body in responses
    }
    published = {uri for uri, _, status, _ in responses if status == 200}
    asked = collections.Counter()

    def request(method: str, uri: str):
        if method == "HEAD":
            return (200 if uri in published else 404), b""
        asked[uri] += 1
        return answers.get((uri, asked[uri]), (404, b""))

    return HttpPortal(connections=2, retry_seconds=0, request=request)


@pytest.fixture(params=["recorded", "live"])
def portal_of(request, spark):
    if request.param == "live":
        return scripted_portal
    return lambda rows: RecordedPortal(
        make_input_table(spark, "portal_responses", rows)
    )


def test_addresses_are_tried_in_order_with_retries(spark, tmp_path, portal_of):
    first = "a/FICHIER%20{}%202026.xlsx"
    third = "a/FICHIER%20{}_2026.xlsx"
    responses = [
        (first.format("JANVIER"), 1, 200, b"never asked for"),
        (first.format("FEVRIER"), 1, 404, None),
        (first.format("FEVRIER"), 2, 200, b"after a 404"),
        (third.format("FEVRIER"), 1, 200, b"third"),
        (third.format("Fevrier"), 1, 200, b"eleventh"),
        (first.format("MARS"), 1, 500, None),
        (first.format("MARS"), 2, None, None),
        (first.format("MARS"), 3, 200, None),
        *((first.format("AVRIL"), attempt, 503, None) for attempt in range(1, 6)),
        (first.format("AVRIL"), 6, 200, b"late"),
    ]
    landing = write_landing_files(
        spark,
        tmp_path / "landing",
        {"FICHIER_JANVIER_2026.xlsx": b"old", "FICHIER_Mai_2026.xlsx": b"other"},
    )
    arguments = (
        make_input_table(spark, "feeds", [(1, "a", None)]),
        portal_of(responses),
        landing,
        str(tmp_path / "out"),
    )

    statuses = fetch_snapshots(*arguments, date(2026, 6, 1), years=0)
    assert collect_sorted_rows(
        statuses, "month", "status", "uri", "attempts", "size_bytes"
    ) == [
        (1, "skipped", None, 0, None),
        (2, "downloaded", third.format("FEVRIER"), 3, 5),
        (3, "downloaded", first.format("MARS"), 3, 0),
        (4, "not_found", None, 20, None),
        (5, "not_found", None, 16, None),
    ]
    assert {
        file.name: file.read_bytes()
        for file in (tmp_path / "landing/feed_id=1").iterdir()
    } == {
        "FICHIER_JANVIER_2026.xlsx": b"old",
        "FICHIER_FEVRIER_2026.xlsx": b"third",
        "FICHIER_MARS_2026.xlsx": b"",
        "FICHIER_Mai_2026.xlsx": b"other",
    }
    assert collect_sorted_rows(summarize_ingestion(statuses)) == [
        (1, 2, 1, 2, ("FICHIER_AVRIL_2026.xlsx", "FICHIER_MAI_2026.xlsx"), "success")
    ]
    again = fetch_snapshots(*arguments, date(2026, 4, 1), years=0)
    assert collect_sorted_rows(again, "status", "attempts") == [("skipped", 0)] * 3


def test_recorded_and_live_portals_agree_on_random_answers(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    feeds = make_input_table(spark, "feeds", tables["feeds"][:2])
    responses = tables["portal_responses"]
    results = []
    for name, portal in (
        ("a", scripted_portal(responses)),
        ("b", RecordedPortal(make_input_table(spark, "portal_responses", responses))),
    ):
        statuses = fetch_snapshots(
            feeds,
            portal,
            write_landing_files(spark, tmp_path / name, {}),
            str(tmp_path / "out"),
            RUN_DATE,
            years=1,
        )
        results.append(
            (
                collect_sorted_rows(statuses),
                collect_sorted_rows(resolve_sources(feeds, portal, RUN_DATE, years=1)),
            )
        )
    assert results[0] == results[1]
    assert any(row[4] == "downloaded" for row in results[0][0])


def test_a_portal_that_refuses_head_is_probed_with_get(spark):
    def request(method: str, uri: str):
        return (
            405 if method == "HEAD" else 200 if uri.endswith("_MARS_2026.xlsx") else 404
        ), b""

    found = resolve_sources(
        make_input_table(spark, "feeds", [(1, "a", None)]),
        HttpPortal(request=request),
        RUN_DATE,
        years=0,
    )
    assert collect_sorted_rows(found) == [
        (1, 2026, 3, 3, "a/FICHIER_MARS_2026.xlsx", 2)
    ]


@pytest.mark.parametrize(
    ("error", "status"),
    [(urllib.error.HTTPError("a", 503, "", {}, None), 503), (TimeoutError(), None)],
)
def test_request_failures_become_statuses(monkeypatch, error, status):
    def fail(*args, **kwargs):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", fail)
    assert http_request("GET", "https://portal.example/list") == (status, b"")


def test_outcome_weighs_failures_against_downloads(spark):
    runs = {
        1: [],
        2: ["downloaded"],
        3: ["downloaded", "not_found"],
        4: ["not_found"],
        5: ["downloaded", "not_found", "not_found"],
    }
    rows = [
        (feed, 2026, month, "f", status)
        for feed, run in runs.items()
        for month, status in enumerate(["skipped", *run], 1)
    ]
    statuses = make_df(
        spark, "feed_id INT, year INT, month INT, file_name STRING, status STRING", rows
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            summarize_ingestion(statuses), "feed_id", "outcome"
        )
    ]
    assert outcomes == ["warning", "success", "success", "error", "error"]


def test_a_half_written_file_is_not_listed_and_a_landed_one_not_replaced(
    spark, tmp_path
):
    landing = write_landing_files(
        spark, tmp_path, {".unfinished-1": b"half", "a.xlsx": b"old"}
    )
    landing.save(
        make_df(
            spark,
            "feed_id BIGINT, file_name STRING, file_bytes BINARY",
            [(1, "a.xlsx", b"newer"), (2, "b.gz", b"b")],
        )
    )
    assert collect_sorted_rows(
        landing.files(), "feed_id", "file_name", "size_bytes"
    ) == [(1, "a.xlsx", 3), (2, "b.gz", 1)]


class ScheduledFeeds:
    """Three feeds: one with a new month, one that is up to date, and one whose portal is behind."""

    def __init__(self, spark, tmp_path):
        self.out = str(tmp_path / "out")
        self.feeds = make_input_table(
            spark,
            "feeds",
            [(1, "a", "2026-02\n"), (2, "b", " 2026-03\r\n"), (3, "c", None)],
        )
        self.portal = RecordedPortal(
            make_input_table(
                spark,
                "portal_responses",
                [
                    ("a/FICHIER_MARS_2026.xlsx", 1, 200, make_keys_workbook("A", "B")),
                    (
                        "b/FICHIER_MARS_2026.xlsx",
                        1,
                        200,
                        make_keys_workbook("never fetched"),
                    ),
                    (
                        "c/FICHIER_FEVRIER_2026.xlsx",
                        1,
                        200,
                        make_keys_workbook("never fetched"),
                    ),
                ],
            )
        )
        write_landing_files(
            spark,
            tmp_path / "landing",
            {"FICHIER_MAI_2019.xlsx": make_keys_workbook("C", "C")},
            feed_id=2,
        )
        self.landing = write_landing_files(
            spark, tmp_path / "landing", {"FICHIER_JANVIER_2026.xlsx": b"<html>"}
        )
        self.registry = WorkbookRegistry(self.landing, self.out)
        self.runs = Versions(spark, f"{self.out}/runs")

    def run(self) -> list[tuple]:
        return collect_sorted_rows(
            refresh_registry(
                self.feeds, self.portal, self.landing, self.out, RUN_DATE, years=0
            )
        )

    def assert_published(self) -> None:
        release = self.registry.releases.latest()
        assert collect_sorted_rows(
            release.read(TAXPAYERS), "niu_id", "niu", "is_active"
        ) == [(0, "C", False), (1, "A", True), (2, "B", True)]
        assert collect_sorted_rows(release.read(PRESENCE)) == [
            (0, 2019, 5),
            (0, 2019, 5),
            (1, 2026, 3),
            (2, 2026, 3),
        ]
        assert collect_sorted_rows(self.runs.read_latest("markers")) == [
            (1, "2026-03"),
            (2, "2026-03"),
            (3, ""),
        ]


def test_refresh_rebuilds_only_for_new_input_or_a_missing_table(
    spark, tmp_path, monkeypatch
):
    scheduled = ScheduledFeeds(spark, tmp_path)
    assert scheduled.run() == [
        (1, "success", 1, 1, 1, "2026-03", 2),
        (2, "up_to_date", 0, 0, 0, "2026-03", 2),
        (3, "unpublished", 0, 0, 0, "", 0),
    ]
    scheduled.assert_published()
    summary = scheduled.runs.read_latest("summary").filter("feed_id = 1")
    assert collect_sorted_rows(summary, "failed_files", "unreadable_files") == [
        (("FICHIER_FEVRIER_2026.xlsx",), ("FICHIER_JANVIER_2026.xlsx",))
    ]

    assert scheduled.run()[0] == (1, "up_to_date", 0, 0, 0, "2026-03", 2)
    assert scheduled.registry.releases.numbers() == [1]

    files = scheduled.landing.files()
    assert not scheduled.registry.is_current(files.filter("feed_id = 1"))
    with monkeypatch.context() as patch:
        patch.setattr(
            "rollcall.sources.storage.Folder.exists", lambda _, name: name != PRESENCE
        )
        assert not scheduled.registry.is_current(files)

    reissued = write_landing_files(
        spark, tmp_path / "landing", {"FICHIER_JANVIER_2026.xlsx": b"<HTML>"}
    )
    assert not scheduled.registry.is_current(reissued.files())


@pytest.mark.parametrize(
    "stop_at", ["rollcall.plans.build.presence_rows", f"{refresh.__name__}._summary"]
)
def test_refresh_finishes_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    def stop(*args):
        raise KeyboardInterrupt

    scheduled = ScheduledFeeds(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stop_at, stop)
        scheduled.run()
    assert scheduled.runs.numbers() == []

    assert scheduled.run()[0] == (1, "error", 0, 2, 1, "2026-03", 2)
    scheduled.assert_published()
    assert scheduled.registry.releases.numbers() == [1]


def test_markers_stay_until_some_feed_has_a_valid_row(spark, tmp_path):
    feeds = make_input_table(spark, "feeds", [(1, "a", " 2026-02\n"), (2, "b", None)])
    out = str(tmp_path / "out")
    portal = RecordedPortal(
        make_input_table(
            spark, "portal_responses", [("a/FICHIER_MARS_2026.xlsx", 1, 200, b"<html>")]
        )
    )

    def run(files_of_the_second: dict) -> list[tuple]:
        landing = write_landing_files(
            spark, tmp_path / "landing", files_of_the_second, feed_id=2
        )
        summary = refresh_registry(feeds, portal, landing, out, RUN_DATE, years=0)
        stored = Versions(spark, f"{out}/runs").read_latest("markers")
        assert collect_sorted_rows(stored) == collect_sorted_rows(
            summary, "feed_id", "marker_after"
        )
        return collect_sorted_rows(
            summary, "feed_id", "downloaded", "marker_after", "presence_rows"
        )

    assert run({}) == [(1, 1, "2026-02", 0), (2, 0, "", 0)]
    assert Versions(spark, f"{out}/releases").latest() is None
    assert run({"FICHIER_MAI_2019.xlsx": make_keys_workbook("A")}) == [
        (1, 0, "2026-03", 0),
        (2, 0, "", 1),
    ]


def test_a_malformed_address_leaves_the_other_feeds_published(spark, tmp_path):
    content = make_keys_workbook("A")

    def request(method: str, uri: str):
        if "://" not in uri:
            return http_request(method, uri)
        return (200, content) if uri.endswith("FICHIER_MARS_2026.xlsx") else (404, b"")

    feeds = make_input_table(
        spark, "feeds", [(1, "no-scheme", None), (2, "https://b.example", None)]
    )
    out = str(tmp_path / "out")
    portal = HttpPortal(request=request)
    landing = write_landing_files(spark, tmp_path / "landing", {})
    summary = refresh_registry(feeds, portal, landing, out, RUN_DATE, years=0)
    assert collect_sorted_rows(summary, "feed_id", "downloaded", "marker_after") == [
        (1, 0, ""),
        (2, 1, "2026-03"),
    ]

    fetch_snapshots(feeds, portal, landing, f"{out}/again", RUN_DATE, years=0)
    statuses = Versions(spark, f"{out}/again").read_latest("status")
    failed = statuses.filter("error IS NOT NULL").selectExpr(
        "feed_id", "status", "left(error, 10)"
    )
    assert collect_sorted_rows(failed) == [(1, "not_found", "ValueError")] * 3


def test_the_gate_stops_at_its_first_hit_and_hosts_have_their_own_connections(
    spark, tmp_path
):
    log = tmp_path / "requests"

    def request(method: str, uri: str):
        with log.open("a") as file:
            file.write(f"{uri.split('/')[2]} {TaskContext.get().partitionId()}\n")
        return 200, b""

    feeds = make_input_table(
        spark,
        "feeds",
        [(n, f"https://host{n % 12}.example/{n}", None) for n in range(24)],
    )
    months = with_candidate_uris(expand_feed_months(feeds, rolling_window(RUN_DATE, 0)))
    assert (
        collect_sorted_rows(
            HttpPortal(2, request=request).available(months, first_only=True),
            "priority",
        )
        == [(0,)] * 72
    )
    requests = [tuple(line.split()) for line in log.read_text().splitlines()]
    assert len(requests) == 72
    assert max(collections.Counter(host for host, _ in set(requests)).values()) == 2
    assert len({task for _, task in requests}) > 2
