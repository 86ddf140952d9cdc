"""Retention on incremental tables: expired rows are not restored by late-arriving or replayed data."""

import random
from datetime import date

import pytest

from rollcall.plans.incremental import IncrementalRegistry
from rollcall.plans.pending import PeriodLoader
from rollcall.schema import PRESENCE
from rollcall.sources import buckets, parts
from rollcall.streaming.listings import stream_registry
from rollcall.streaming.workbooks import (
    stream_snapshots,
    read_processed_files,
    apply_snapshot_retention,
)
from tests.builders import (
    LANDED_AT,
    make_keys_workbook,
    write_landing_files,
    make_listing,
    make_input_table,
)
from tests.compare import collect_sorted_rows
from tests.test_streaming import LandingDirectory, simulate_checkpoint_loss

RUN_DATE = date(2026, 4, 15)


def test_batches_and_trims_match_reference_implementation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 12)
    rng = random.Random(5)
    registry = IncrementalRegistry(spark, str(tmp_path))
    id_by_key, latest_positions, expected_presence, next_id, cutoff_year = (
        {},
        {},
        [],
        0,
        0,
    )
    for batch_id in range(4):
        rows = sorted(
            (rng.randint(2019, 2024), batch_id, row_pos, f"K{rng.randrange(40)}")
            for row_pos in range(30)
        )
        listings = [
            make_listing(f"{year}-01", file_id, row_pos, key, f"{file_id}/{row_pos}")
            for year, file_id, row_pos, key in rows
        ]
        registry.add_batch(make_input_table(spark, "listings", listings), batch_id)
        for *position, key in (row for row in rows if row[0] >= cutoff_year):
            if key not in id_by_key:
                id_by_key[key], latest_positions[key], next_id = (
                    next_id,
                    position,
                    next_id + 1,
                )
            latest_positions[key] = max(latest_positions[key], position)
            expected_presence.append((id_by_key[key], position[0], 1))
        if batch_id in (0, 2):
            cutoff_year = 2021 + batch_id // 2
            assert registry.trim(date(cutoff_year + 5, 1, 1))
            id_by_key = {
                key: niu_id
                for key, niu_id in id_by_key.items()
                if latest_positions[key][0] >= cutoff_year
            }
            expected_presence = [
                row for row in expected_presence if row[1] >= cutoff_year
            ]

    # The trims consumed version numbers, but a replay of the last batch is still detected by its batch ID.
    registry.add_batch(make_input_table(spark, "listings", listings), 3)
    expected = [
        (id_by_key[key], key, f"{file_id}/{row_pos}", year)
        for key in id_by_key
        for year, file_id, row_pos in [latest_positions[key]]
    ]
    assert collect_sorted_rows(
        registry.taxpayers(), "niu_id", "niu", "raison_sociale", "last_seen_year"
    ) == sorted(expected)
    assert collect_sorted_rows(registry.presence()) == sorted(expected_presence)
    assert next_id > len(latest_positions)


def test_trim_is_atomic_and_rewrites_only_parts_with_expired_rows(
    spark, tmp_path, monkeypatch
):
    def interrupt_on_presence(table, *args):
        if table.name == PRESENCE:
            raise KeyboardInterrupt
        original_remove(table, *args)

    registry = IncrementalRegistry(spark, str(tmp_path))
    original_remove = parts.MultipartTable.remove
    assert not registry.trim(RUN_DATE)
    registry.backfill(
        make_input_table(
            spark,
            "listings",
            [make_listing("2020-12", 1, 1, "OLD"), make_listing("2021-01", 2, 1, "A")],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(parts.MultipartTable, "remove", interrupt_on_presence)
        registry.trim(RUN_DATE)
    assert collect_sorted_rows(registry.taxpayers(), "niu") == [("A",), ("OLD",)]

    assert registry.trim(RUN_DATE)
    assert collect_sorted_rows(registry.taxpayers(), "niu_id", "niu") == [(1, "A")]
    assert collect_sorted_rows(registry.presence()) == [(1, 2021, 1)]
    is_live = [
        registry.versions.get(year).path(PRESENCE) in registry.live_folders()
        for year in (2020, 2021)
    ]
    assert is_live == [False, True]
    assert not registry.trim(RUN_DATE) and not registry.trim(RUN_DATE, years=9)
    with pytest.raises(ValueError, match="negative"):
        registry.trim(RUN_DATE, years=-1)


def test_checkpoint_loss_does_not_restore_expired_rows(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    first_batch = (
        make_listing("2020-12", 1, 1, "BACK"),
        make_listing("2020-12", 1, 2, "A"),
        make_listing("2024-01", 2, 1, "A"),
    )
    stream_registry(landing.deliver(*first_batch), landing.out).trim(RUN_DATE)
    simulate_checkpoint_loss(landing.out)
    source = landing.deliver(
        make_listing("2020-11", 3, 1, "LATE"), make_listing("2024-02", 4, 1, "BACK")
    )
    registry = stream_registry(source, landing.out)
    assert collect_sorted_rows(registry.taxpayers(), "niu_id", "niu", "is_active") == [
        (1, "A", False),
        (2, "BACK", True),
    ]
    assert collect_sorted_rows(registry.presence()) == [(1, 2024, 1), (2, 2024, 2)]


def test_snapshot_retention_drops_rows_but_keeps_files_marked_processed(
    spark, tmp_path
):
    workbooks = {
        "FICHIER_MAI_2020.xlsx": make_keys_workbook("OLD"),
        "FICHIER_MAI_2024.xlsx": make_keys_workbook("A"),
    }
    landing = write_landing_files(spark, tmp_path / "landing", workbooks)
    output_dir = str(tmp_path / "out")
    assert apply_snapshot_retention(landing, output_dir, RUN_DATE) is None
    stream_snapshots(landing, output_dir)
    assert collect_sorted_rows(
        apply_snapshot_retention(landing, output_dir, RUN_DATE), "niu"
    ) == [("A",)]

    new_workbooks = {
        "FICHIER_JUIN_2020.xlsx": make_keys_workbook("LATE"),
        "FICHIER_JUIN_2024.xlsx": make_keys_workbook("B"),
    }
    assert collect_sorted_rows(
        stream_snapshots(
            write_landing_files(spark, tmp_path / "landing", new_workbooks), output_dir
        ),
        "niu",
    ) == [("A",), ("B",)]
    assert read_processed_files(landing, output_dir).count() == 4


def test_loader_trim_drops_recorded_and_provisional_rows_but_keeps_ledger(
    spark, tmp_path
):
    workbooks = {
        "FICHIER_MAI_2021.xlsx": make_keys_workbook("RECORDED"),
        "FICHIER_JUIN_2021.xlsx": make_keys_workbook("PROVISIONAL"),
        "FICHIER_Juin_2021.xlsx": b"<html>",
        "FICHIER_MAI_2024.xlsx": make_keys_workbook("A"),
    }
    files = make_input_table(
        spark,
        "workbooks",
        [(1, name, LANDED_AT, content) for name, content in workbooks.items()],
    )
    loader = PeriodLoader(spark, str(tmp_path))
    empty_ledger = make_input_table(spark, "load_ledger", [])
    loader.load(files, empty_ledger, RUN_DATE)
    assert loader.rows().count() == 3 and loader.trim(date(2027, 1, 1))
    assert collect_sorted_rows(loader.load(files, empty_ledger, RUN_DATE)) == []
    assert collect_sorted_rows(loader.rows(), "niu") == [("A",)]
    assert collect_sorted_rows(loader.ledger()) == [(1, 2021, 5, 1), (1, 2024, 5, 1)]
