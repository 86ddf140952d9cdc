"""Test corrections to incremental tables: reissues and withdrawals match a full rebuild and keep IDs stable."""

import random
from datetime import date

import pytest

from rollcall import cli
from rollcall.functions.periods import parse_period
from rollcall.plans.incremental import DECODED_ROWS, IncrementalRegistry
from rollcall.sources import buckets, parts
from rollcall.sources.versions import Versions
from rollcall.streaming import workbooks
from rollcall.streaming.checkpoints import CheckpointMismatch
from rollcall.streaming.listings import stream_registry
from tests.builders import (
    make_df,
    make_keys_workbook,
    write_landing_files,
    make_listing,
    make_input_table,
    make_workbook,
)
from tests.compare import collect_sorted_rows
from tests.test_streaming import LandingDirectory, simulate_checkpoint_loss

FILE_NAMES_BY_MONTH = {
    3: "FICHIER_MARS_2024.xlsx",
    4: "FICHIER_AVRIL_2024.xlsx",
    5: "FICHIER_MAI_2024.xlsx",
}
MARCH, APRIL, MAY = FILE_NAMES_BY_MONTH.values()
DETAIL_COLUMNS = ("niu_id", "niu", "raison_sociale", "last_seen_month", "is_active")
# Simulates an HTML error page that was saved in place of a workbook.
CORRUPT_FILE_BYTES = b"<html>"


def create_file_names_df(spark, *files):
    return make_df(spark, "feed_id BIGINT, file_name STRING", files)


def test_reissues_and_withdrawals_match_reference_implementation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 12)
    rng, output_dir, active_snapshots, ingested_keys, ids_by_niu = (
        random.Random(3),
        str(tmp_path / "out"),
        {},
        set(),
        {},
    )
    registry = IncrementalRegistry(spark, output_dir)
    steps = [
        ("land", [(3, 1), (4, 1), (4, 2)]),
        ("land", [(4, 1), (5, 1)]),
        ("withdraw", [(4, 2), (5, 1)]),
        ("land", [(3, 1), (5, 1)]),
    ]
    for step, (action, snapshot_keys) in enumerate(steps):
        if action == "withdraw":
            workbooks.withdraw_lists(
                create_file_names_df(
                    spark,
                    *(
                        (feed_id, FILE_NAMES_BY_MONTH[month])
                        for month, feed_id in snapshot_keys
                    ),
                ),
                output_dir,
            )
            active_snapshots = {
                key: rows
                for key, rows in active_snapshots.items()
                if key not in snapshot_keys
            }
        else:
            for month, feed_id in sorted(
                snapshot_keys, key=lambda key: (key in ingested_keys, key)
            ):
                rows = [
                    [f"K{rng.randrange(30)}", f"{step}/{month}/{feed_id}/{row}"]
                    for row in range(12 + step)
                ]
                content = make_workbook(["NIU", "RAISON_SOCIALE"], *rows)
                landing, active_snapshots[month, feed_id] = (
                    write_landing_files(
                        spark,
                        tmp_path / "landing",
                        {FILE_NAMES_BY_MONTH[month]: content},
                        feed_id,
                    ),
                    rows,
                )
                for niu, _ in rows:
                    ids_by_niu.setdefault(niu, len(ids_by_niu))
            ingested_keys.update(snapshot_keys)
            workbooks.stream_workbook_registry(landing, output_dir, take_reissues=True)

        listing_rows = [
            (month, niu, name)
            for (month, _), rows in sorted(active_snapshots.items())
            for niu, name in rows
        ]
        latest_rows = {
            niu: (ids_by_niu[niu], niu, name, month, month == max(active_snapshots)[0])
            for month, niu, name in listing_rows
        }
        assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == sorted(
            latest_rows.values()
        )
        assert collect_sorted_rows(registry.presence()) == sorted(
            (ids_by_niu[niu], 2024, month) for month, niu, _ in listing_rows
        )
    assert len(ids_by_niu) > len(latest_rows)


def test_reissue_is_ingested_only_when_enabled_and_readable(spark, tmp_path):
    def run_stream(files, **options):
        return collect_sorted_rows(
            workbooks.stream_snapshots(
                write_landing_files(spark, tmp_path / "landing", files),
                output_dir,
                **options,
            ),
            "niu",
        )

    landing = write_landing_files(spark, tmp_path / "landing", {})
    output_dir = str(tmp_path / "out")
    assert workbooks.find_outdated_files(landing, output_dir) is None
    assert run_stream(
        {MARCH: make_keys_workbook("A"), APRIL: make_keys_workbook("B")}
    ) == [("A",), ("B",)]
    versions = Versions(spark, output_dir)
    first_version = versions.latest()
    assert run_stream({MARCH: make_keys_workbook("C", "D")}) == [("A",), ("B",)]
    assert run_stream({APRIL: CORRUPT_FILE_BYTES}, take_reissues=True) == [
        ("B",),
        ("C",),
        ("D",),
    ]
    assert first_version.path("rows") in DECODED_ROWS.paths(versions.latest())

    (tmp_path / "landing" / "feed_id=1" / MARCH).unlink()
    version_numbers = versions.numbers()
    assert (
        run_stream({}, take_reissues=True) == [("B",), ("C",), ("D",)]
        and versions.numbers() == version_numbers
    )
    assert collect_sorted_rows(
        workbooks.find_outdated_files(landing, output_dir), "month", "drift"
    ) == [(3, "removed"), (4, "changed")]
    with pytest.raises(CheckpointMismatch, match="another job"):
        workbooks.stream_workbook_registry(landing, output_dir)


def test_withdrawal_is_atomic_and_survives_checkpoint_loss(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    files = {
        "FICHIER_MAI_2019.xlsx": make_keys_workbook("B"),
        MARCH: make_keys_workbook("A"),
        APRIL: make_keys_workbook("A", "B"),
    }
    landing = write_landing_files(
        spark, tmp_path / "landing", {**files, MAY: CORRUPT_FILE_BYTES}
    )
    output_dir = str(tmp_path / "out")
    withdrawals_df = create_file_names_df(
        spark, (1, APRIL), (1, APRIL), (1, MAY), (7, MARCH), (None, None)
    )
    with pytest.raises(ValueError, match="no stream"):
        workbooks.withdraw_lists(withdrawals_df, output_dir)
    registry = workbooks.stream_workbook_registry(landing, output_dir)
    registry.trim(date(2026, 4, 15))
    assert (
        collect_sorted_rows(DECODED_ROWS.read(registry.versions.latest()), "year")
        == [(2024,)] * 3
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(IncrementalRegistry, "write_presence", raise_interrupt)
        workbooks.withdraw_lists(withdrawals_df, output_dir)
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (0, "B", "", 4, False),
        (1, "A", "", 4, False),
    ]

    assert collect_sorted_rows(
        workbooks.withdraw_lists(withdrawals_df, output_dir), "month", "valid_rows"
    ) == [(4, 2), (5, 0)]
    version_numbers = registry.versions.numbers()
    assert (
        workbooks.withdraw_lists(withdrawals_df, output_dir).count() == 2
        and registry.versions.numbers() == version_numbers
    )
    simulate_checkpoint_loss(output_dir)
    workbooks.stream_workbook_registry(landing, output_dir, take_reissues=True)
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (1, "A", "", 3, True)
    ]
    assert collect_sorted_rows(registry.presence()) == [(1, 2024, 3)]
    with pytest.raises(CheckpointMismatch, match="another job"):
        workbooks.stream_snapshots(landing, output_dir)


def test_recopying_landing_files_does_not_undo_withdrawals_or_restate_months(
    spark, tmp_path, monkeypatch
):
    files = {MARCH: make_keys_workbook("A"), APRIL: make_keys_workbook("B")}
    output_dir = str(tmp_path / "out")
    registry = workbooks.stream_workbook_registry(
        landing := write_landing_files(spark, tmp_path / "landing", files), output_dir
    )
    workbooks.withdraw_lists(create_file_names_df(spark, (1, APRIL)), output_dir)
    monkeypatch.delattr(IncrementalRegistry, "restate_months")
    for copied_files in ({APRIL: files[APRIL][:100]}, files):
        workbooks.stream_workbook_registry(
            write_landing_files(spark, tmp_path / "landing", copied_files),
            output_dir,
            take_reissues=True,
        )
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (0, "A", "", 3, True)
    ]
    assert collect_sorted_rows(registry.presence()) == [(0, 2024, 3)]
    assert collect_sorted_rows(
        workbooks.read_processed_files(landing, output_dir), "month", "status"
    ) == [(3, "ok"), (4, "withdrawn")]
    assert workbooks.find_outdated_files(landing, output_dir).isEmpty()


def test_reloading_withdrawn_month_with_corrected_listings_preserves_ids(
    spark, tmp_path
):
    landing = LandingDirectory(spark, tmp_path, "listings")
    good_rows = [
        make_listing("2024-03", 1, 1, "A", "first"),
        make_listing("2024-03", 1, 2, "A", "March"),
    ]
    bad_rows = [
        make_listing("2024-04", 9, 1, "A", "faulty"),
        make_listing("2024-04", 9, 2, "B", "faulty"),
    ]
    registry = stream_registry(landing.deliver(*good_rows, *bad_rows), landing.out)
    registry.withdraw(
        make_input_table(spark, "listings", good_rows + bad_rows),
        [parse_period("2024-04")],
    )
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (0, "A", "March", 3, True)
    ]
    assert registry.taxpayers(spark.sql("SELECT 'B' AS niu")).isEmpty()

    simulate_checkpoint_loss(landing.out)
    corrected_rows = [
        make_listing("2024-04", 2, 1, "C", "new"),
        make_listing("2024-04", 2, 2, "B", "corrected"),
    ]
    stream_registry(landing.deliver(*corrected_rows), landing.out)
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (0, "A", "March", 3, False),
        (1, "B", "corrected", 4, True),
        (2, "C", "new", 4, True),
    ]
    assert collect_sorted_rows(registry.presence()) == [
        (0, 2024, 3),
        (0, 2024, 3),
        (1, 2024, 4),
        (2, 2024, 4),
    ]
    with pytest.raises(ValueError, match="2024-04 has 2 presence rows, but 4"):
        registry.withdraw(
            make_input_table(spark, "listings", good_rows + bad_rows + corrected_rows),
            [parse_period("2024-03")],
        )


def test_months_can_be_withdrawn_until_registry_is_empty(spark, tmp_path):
    null_key_row = make_listing("2024-04", 2, 1, None)
    rows = [
        make_listing("2024-03", 1, 1, "A", "March"),
        null_key_row,
        make_listing("2024-05", 3, 1, "A", "May"),
    ]
    listings_df = make_input_table(spark, "listings", rows)
    registry = IncrementalRegistry(spark, str(tmp_path))
    registry.withdraw(listings_df, [parse_period("2024-03")])
    registry.add_batch(listings_df, 0)
    expected_after_withdrawal = {
        "2024-04": [(0, "A", "May", 5, True)],
        "2024-05": [(0, "A", "March", 3, True)],
        "2024-03": [],
    }
    for month, expected in expected_after_withdrawal.items():
        registry.withdraw(listings_df, [parse_period(month)])
        assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == expected

    # Withdrawals consume version numbers but do not count as batches.
    registry.add_batch(listings_df.filter("month = 3"), 1)
    assert collect_sorted_rows(registry.taxpayers(), *DETAIL_COLUMNS) == [
        (0, "A", "March", 3, True)
    ]


def test_cli_retracts_one_feed_and_ingests_reissue(
    spark, tmp_path, monkeypatch, capsys
):
    def read_published_taxpayers() -> list[tuple]:
        return collect_sorted_rows(
            Versions(spark, f"{output_dir}/releases").read_latest("taxpayers"),
            "niu_id",
            "niu",
        )

    monkeypatch.setattr(cli, "get_session", lambda: spark)
    write_landing_files(spark, tmp_path / "landing", {MAY: make_keys_workbook("A")})
    landing = write_landing_files(
        spark, tmp_path / "landing", {MAY: make_keys_workbook("B")}, 2
    )
    output_dir = str(tmp_path / "out")
    path_args = ["--landing", landing.root, "--out", output_dir]
    cli.main(["follow", *path_args])
    with pytest.raises(SystemExit, match="retract"):
        cli.main(
            ["withdraw", "--landing", landing.root, "--registry", output_dir, "2024-05"]
        )
    cli.main(["retract", *path_args, "--feed", "2", "2024-05"])
    assert read_published_taxpayers() == [(0, "A")]

    write_landing_files(
        spark, tmp_path / "landing", {MAY: make_keys_workbook("C", "B")}
    )
    cli.main(["outdated", *path_args])
    assert "changed" in capsys.readouterr().out
    cli.main(["follow", *path_args, "--reissued"])
    assert read_published_taxpayers() == [(1, "B"), (2, "C")]
