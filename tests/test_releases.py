"""Tests for exporting a release to a fixed directory, repairing a release, and withdrawing months from it."""

import pyarrow.parquet as pq
import pytest

from rollcall.functions.periods import parse_period, period
from rollcall.operators import broadcasts
from rollcall.plans.build import build_from_listings, get_recorded_calendar
from rollcall.plans.export import export_release, read_exported_taxpayers
from rollcall.plans.incremental import with_presence_row_count
from rollcall.plans.repair import repair_release
from rollcall.plans.withdraw import withdraw_months, build_withdrawal_report
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources.storage import Folder
from rollcall.sources.tables import read_table
from rollcall.sources.versions import Versions
from tests.builders import make_listing, make_input_table, make_taxpayer
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def releases(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("releases"))
    rows_per_release = [make_listing("2024-01", 1, 1, "OLD")], [
        make_listing(f"2024-0{n}", n, pos, "NEW") for n in (3, 2) for pos in (1, 2)
    ]
    return [
        build_from_listings(make_input_table(spark, "listings", rows), root).version
        for rows in rows_per_release
    ]


def read_exported_rows(spark, target) -> list[tuple]:
    return collect_sorted_rows(
        read_exported_taxpayers(spark, str(target)), "niu", "presence_rows", "months"
    )


def test_export_replaces_only_previous_export(spark, releases, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    export_release(releases[0], str(tmp_path))
    report = export_release(releases[1], str(tmp_path))
    assert read_exported_rows(spark, tmp_path) == [("NEW", 4, ("2024-02", "2024-03"))]
    assert collect_sorted_rows(
        report.selectExpr("table", "rows", "size_bytes > 0")
    ) == [(PRESENCE, 4, True), (TAXPAYERS, 1, True)]
    parquet_file = next(tmp_path.glob("presence/*.parquet"))
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "SNAPPY"

    files_before = sorted(tmp_path.rglob("*"))
    assert collect_sorted_rows(
        export_release(releases[1], str(tmp_path))
    ) == collect_sorted_rows(report)
    assert sorted(tmp_path.rglob("*")) == files_before
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "notes.txt",
        PRESENCE,
        TAXPAYERS,
    ]


def test_export_moves_replaced_tables_to_archive(releases, tmp_path):
    def read_keys_and_presence_count(folder) -> tuple[list, int]:
        rows = [
            row
            for file in folder.rglob("*.parquet")
            for row in pq.read_table(file).to_pylist()
        ]
        return [row["niu"] for row in rows if "niu" in row], sum(
            "month" in row for row in rows
        )

    target = tmp_path / "dashboard"
    archive = tmp_path / "dashboard archive"
    for release in releases:
        export_release(release, str(target), archive=str(archive))
    assert (
        read_keys_and_presence_count(target),
        read_keys_and_presence_count(archive),
    ) == ((["NEW"], 4), (["OLD"], 1))
    with pytest.raises(ValueError, match="lies in"):
        export_release(releases[0], str(target), archive=str(target / "old"))


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_interrupted_export_completes_on_retry(
    spark, releases, tmp_path, monkeypatch, renames
):
    export_release(releases[0], str(tmp_path))
    original_rename = Folder.rename
    completed_renames = []

    def rename_or_interrupt(*args, **kwargs):
        if len(completed_renames) == renames:
            raise KeyboardInterrupt
        completed_renames.append(original_rename(*args, **kwargs))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", rename_or_interrupt)
        export_release(releases[1], str(tmp_path))
    if not renames:
        assert read_exported_rows(spark, tmp_path) == [("OLD", 1, ("2024-01",))]
    export_release(releases[1], str(tmp_path))
    assert read_exported_rows(spark, tmp_path) == [("NEW", 4, ("2024-02", "2024-03"))]


def test_export_does_not_overwrite_unmanaged_table(releases, tmp_path):
    (tmp_path / PRESENCE).mkdir()
    with pytest.raises(FileExistsError):
        export_release(releases[0], str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == [PRESENCE]


def test_repair_uses_presence_as_source_of_truth_and_is_idempotent(spark, tmp_path):
    taxpayers = make_input_table(
        spark,
        "stored_taxpayers",
        [make_taxpayer(1, "A"), make_taxpayer(2, "B"), make_taxpayer(3, "C")],
    )
    presence_rows = [
        (1, 2020, 12),
        (1, 2020, 12),
        (1, 2020, 10),
        (2, 2020, 11),
        (9, 2021, 1),
        (9, 2021, 1),
    ]
    report = repair_release(
        taxpayers,
        make_input_table(spark, "stored_presence", presence_rows),
        str(tmp_path),
    )
    columns = (
        "niu_id",
        "last_seen_month",
        "is_active",
        "presence_rows",
        "repeats_removed",
        "was_corrected",
    )
    assert collect_sorted_rows(report, *columns) == [
        (1, 12, True, 2, 1, False),
        (2, 11, False, 1, 0, True),
        (3, 12, False, 0, 0, True),
    ]

    first_release = Versions(spark, str(tmp_path)).latest()
    assert collect_sorted_rows(first_release.read("quarantine")) == [(9, 2021, 1)] * 2
    assert (
        repair_release(
            first_release.read(TAXPAYERS), first_release.read(PRESENCE), str(tmp_path)
        )
        .filter("was_corrected")
        .isEmpty()
    )
    second_release = Versions(spark, str(tmp_path)).latest()
    assert all(
        collect_sorted_rows(second_release.read(name))
        == collect_sorted_rows(first_release.read(name))
        for name in (TAXPAYERS, PRESENCE)
    )


def test_withdrawal_matches_rebuild_without_those_months_but_preserves_ids(
    spark, data_dir, tmp_path
):
    listings = read_table(spark, data_dir, "listings")
    months = tuple(map(parse_period, ["2021-01", "2026-03"]))
    release = build_from_listings(listings, str(tmp_path / "registry")).version
    report = build_withdrawal_report(withdraw_months(release, listings, months))
    rebuilt = build_from_listings(
        listings.filter(f"{period()} NOT IN {months}"), str(tmp_path / "rebuilt")
    )
    expected = with_presence_row_count(
        rebuilt.tables[TAXPAYERS], rebuilt.tables[PRESENCE]
    )
    assert report.dtypes[:-1] == expected.dtypes
    assert collect_sorted_rows(
        report.drop("niu_id", "rows_withdrawn")
    ) == collect_sorted_rows(expected.drop("niu_id"))
    assert set(collect_sorted_rows(report, "niu_id", "niu")) < set(
        collect_sorted_rows(release.read(TAXPAYERS), "niu_id", "niu")
    )
    metadata = Versions(spark, release.root).latest().facts
    assert metadata == {**rebuilt.version.facts, "withdrawn": list(months)}


@pytest.fixture
def faulty(spark):
    return make_input_table(
        spark,
        "listings",
        [
            make_listing("2024-01", 1, 1, "A", "January"),
            make_listing("2024-01", 1, 2, "A", None),
            make_listing("2024-02", 2, 1, "B", "Ghost"),
            make_listing("2024-02", 2, 2, "A", "February"),
            make_listing("2024-03", 3, 1, "C", "March"),
            make_listing("2024-04", 4, 1, "A", "April"),
            make_listing("2024-04", 4, 2, "A"),
            make_listing("2024-05", 5, 1, "N/A"),
        ],
    )


def test_sequential_and_repeated_withdrawals_match_bulk_withdrawal(
    faulty, tmp_path, shuffled, monkeypatch
):
    def withdraw(release, *months):
        return withdraw_months(release, faulty, map(parse_period, months))

    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    initial_release = build_from_listings(faulty, str(tmp_path)).version
    bulk_release = withdraw(initial_release, "2024-02", "2024-04", "1999-01")
    sequential_release = withdraw(withdraw(initial_release, "2024-02"), "2024-04")
    columns = (
        "niu_id",
        "niu",
        "raison_sociale",
        "last_seen_month",
        "is_active",
        "presence_rows",
        "rows_withdrawn",
    )
    for release in (bulk_release, sequential_release):
        assert collect_sorted_rows(build_withdrawal_report(release), *columns) == [
            (0, "A", "", 1, False, 2, 3),
            (2, "C", "March", 3, False, 1, 0),
        ]
        assert collect_sorted_rows(release.read(PRESENCE)) == [
            (0, 2024, 1),
            (0, 2024, 1),
            (2, 2024, 3),
        ]
        assert len(get_recorded_calendar(release)) == 2

    # May has no valid rows but was the latest month, so withdrawing it changes is_active.
    repeated_release = withdraw(sequential_release, "2024-04", "2024-05")
    assert collect_sorted_rows(
        build_withdrawal_report(repeated_release), "niu", "is_active", "rows_withdrawn"
    ) == [("A", False, 3), ("C", True, 0)]
    assert initial_release.read(PRESENCE).count() == 7


def test_withdrawal_rejects_incomplete_listings_and_allows_removing_all_months(
    spark, faulty, tmp_path
):
    release = build_from_listings(faulty, str(tmp_path)).version
    with pytest.raises(ValueError, match="A was last present in 2024-02"):
        withdraw_months(release, faulty.filter("month != 2"), [parse_period("2024-04")])
    assert Versions(spark, str(tmp_path)).numbers() == [1]
    assert (
        collect_sorted_rows(
            build_withdrawal_report(
                withdraw_months(release, faulty, release.facts["periods"])
            )
        )
        == []
    )
