"""Jobs that update a published registry are idempotent and can resume after an interruption."""

from datetime import date
from pathlib import Path

import pytest

from rollcall.functions.file_names import MONTH_NAMES
from rollcall.operators import ids
from rollcall.plans import merge
from rollcall.plans.build import build_from_listings
from rollcall.plans.incremental import IncrementalRegistry, compute_control_totals
from rollcall.plans.merge import merge_presence, merge_taxpayers
from rollcall.plans.pending import PeriodLoader
from rollcall.plans.retention import apply_retention, expire_workbooks
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources import buckets, parts
from rollcall.sources.landing import LandingCopy
from rollcall.sources.versions import Versions
from tests.builders import (
    LANDED_AT,
    make_keys_workbook,
    write_landing_files,
    make_listing,
    make_input_table,
    make_taxpayer,
)
from tests.compare import get_input_folders, collect_sorted_rows

RUN_DATE = date(2026, 4, 15)


def stop(*args):
    raise KeyboardInterrupt


@pytest.fixture
def stored(spark):
    return make_input_table(
        spark,
        "stored_taxpayers",
        [
            make_taxpayer(4, "A", "Stored A"),
            make_taxpayer(9, "B", "Stored B", "2020-11"),
        ],
    )


def test_merge_taxpayers_is_idempotent_and_keeps_previous_version(
    spark, stored, tmp_path
):
    late_listings = [
        make_listing("2020-11", 1, 1, "A", "Late A"),
        make_listing("2020-11", 1, 2, "B", "Reissued B"),
        make_listing("2020-11", 1, 3, "C"),
    ]
    expected = [
        (4, "A", "Stored A", True),
        (9, "B", "Reissued B", False),
        (10, "C", "", False),
    ]
    columns = "niu_id", "niu", "raison_sociale", "is_active"
    for _ in range(2):
        assert (
            collect_sorted_rows(
                merge_taxpayers(
                    stored,
                    make_input_table(spark, "listings", late_listings),
                    str(tmp_path),
                ),
                *columns,
            )
            == expected
        )

    updated = merge_taxpayers(
        stored,
        make_input_table(spark, "listings", [make_listing("2021-01", 2, 1, "D")]),
        str(tmp_path),
    )
    assert collect_sorted_rows(updated.filter("is_active"), "niu_id", "niu") == [
        (11, "D")
    ]
    assert (
        collect_sorted_rows(
            Versions(spark, str(tmp_path)).get(1).read(TAXPAYERS), *columns
        )
        == expected
    )


def test_merge_presence_overwrites_only_delivered_month_partitions(
    spark, stored, tmp_path, monkeypatch
):
    presence = make_input_table(
        spark,
        "stored_presence",
        [(4, 2020, 11), (9, 2020, 11), (4, 2020, 12), (4, 2020, 12), (77, 2020, 12)],
    )
    december_rows = [(4, 2020, 12), (4, 2020, 12), (77, 2020, 12)]

    def merge_and_collect(*rows) -> list[tuple]:
        return collect_sorted_rows(
            merge_presence(
                presence,
                stored,
                make_input_table(spark, "listings", rows),
                str(tmp_path),
            )
        )

    november_batch = (
        make_listing("2020-11", 1, 1, "C"),
        make_listing("2020-11", 1, 2, "B"),
        make_listing("2020-12", 2, 1, None),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merge, "replace_months", stop)
        merge_and_collect(*november_batch)
    assert merge_and_collect(*november_batch) == sorted(
        [(9, 2020, 11), (10, 2020, 11), *december_rows]
    )

    december_files = sorted(Path(tmp_path, "presence/year=2020/month=12").iterdir())
    assert merge_and_collect(*november_batch) == sorted(
        [(9, 2020, 11), (10, 2020, 11), *december_rows]
    )
    assert merge_and_collect(
        make_listing("2020-11", 3, 1, "D"), make_listing("2021-01", 4, 1, "C")
    ) == sorted([(11, 2020, 11), (10, 2021, 1), *december_rows])
    assert (
        sorted(Path(tmp_path, "presence/year=2020/month=12").iterdir())
        == december_files
    )
    assert collect_sorted_rows(
        Versions(spark, f"{tmp_path}/issued_ids").read_all("ids")
    ) == [("C", 10), ("D", 11)]


def test_taxpayer_and_presence_merges_share_issued_ids(spark, stored, tmp_path):
    january = make_listing("2021-01", 1, 1, "BBB")
    february = make_listing("2021-02", 2, 1, "AAA")
    empty_presence = make_input_table(spark, "stored_presence", [])
    output_dir = str(tmp_path / "out")
    merge_presence(
        empty_presence,
        stored,
        make_input_table(spark, "listings", [february]),
        output_dir,
    )
    taxpayers = merge_taxpayers(
        stored, make_input_table(spark, "listings", [january, february]), output_dir
    )
    presence = merge_presence(
        empty_presence,
        taxpayers,
        make_input_table(spark, "listings", [january]),
        output_dir,
    )
    assert collect_sorted_rows(
        presence.join(taxpayers, "niu_id"), "niu_id", "niu", "month"
    ) == [(10, "AAA", 2), (11, "BBB", 1)]

    conflicting_taxpayers = merge_taxpayers(
        stored,
        make_input_table(spark, "listings", [january, february]),
        str(tmp_path / "elsewhere"),
    )
    with pytest.raises(ValueError, match="was issued with"):
        merge_presence(
            empty_presence,
            conflicting_taxpayers,
            make_input_table(spark, "listings", [january]),
            output_dir,
        )


def test_id_type_is_configurable_persisted_and_never_changes_implicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(ids._MAX_ID_BY_TYPE, "INT", 0)
    listings = make_input_table(
        spark,
        "listings",
        [make_listing("2024-01", 1, 1, "A"), make_listing("2024-01", 1, 2, "B")],
    )
    with pytest.raises(OverflowError, match="BIGINT"):
        build_from_listings(listings, str(tmp_path / "built"))
    bigint_build = build_from_listings(
        listings, str(tmp_path / "built"), id_type="BIGINT"
    )
    assert {df.dtypes[0] for df in bigint_build.tables.values()} == {
        ("niu_id", "bigint")
    }
    assert (bigint_build.version.number, bigint_build.version.facts["id_type"]) == (
        1,
        "BIGINT",
    )

    root = str(tmp_path / "growing")
    IncrementalRegistry(spark, root, "BIGINT").add_batch(listings, 1)
    IncrementalRegistry(spark, root).add_batch(listings, 2)
    assert IncrementalRegistry(spark, root).presence().dtypes[0] == ("niu_id", "bigint")
    with pytest.raises(ValueError, match="has BIGINT ids"):
        IncrementalRegistry(spark, root, "INT").add_batch(listings, 3)


def test_small_batch_writes_only_its_own_keys_and_parts_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    registry = IncrementalRegistry(spark, str(tmp_path / "growing"))
    batches = [
        [
            make_listing("2024-01", 1, n, f"K{n}", f"Name {n * 7919}")
            for n in range(3000)
        ]
    ]
    for n in (2, 3, 4):
        batches.append(
            [
                make_listing(f"2024-0{n}", n, 1, "K0", f"Month {n}"),
                make_listing(f"2024-0{n}", n, 2, f"N{n}"),
            ]
        )
    for batch_id, rows in enumerate(batches):
        registry.add_batch(make_input_table(spark, "listings", rows), batch_id)
    assert collect_sorted_rows(registry.versions.latest().read(TAXPAYERS), "niu") == [
        ("K0",),
        ("N4",),
    ]
    assert len(registry.live_folders()) <= 4
    assert registry.versions.get(0).path(TAXPAYERS) in registry.live_folders()

    rebuilt = build_from_listings(
        make_input_table(spark, "listings", sum(batches, [])), str(tmp_path / "rebuild")
    ).tables
    assert collect_sorted_rows(registry.taxpayers()) == collect_sorted_rows(
        rebuilt[TAXPAYERS]
    )
    assert collect_sorted_rows(registry.presence()) == collect_sorted_rows(
        rebuilt[PRESENCE]
    )


def test_backfill_interrupted_between_writes_resumes_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    keys_by_month = {
        "2023-05": ["B", " A", "B"],
        "2023-12": ["C"],
        "2024-01": [None],
        "2025-02": ["D", "A"],
        "2025-03": ["B"],
    }
    rows = [
        make_listing(month, int(month[2:4] + month[5:]), n, key, month)
        for month in keys_by_month
        for n, key in enumerate(keys_by_month[month])
    ]
    listings = make_input_table(spark, "listings", rows)
    registry = IncrementalRegistry(spark, str(tmp_path / "backfill"))

    registry.backfill(listings.filter("year < 2025"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(IncrementalRegistry, "write_presence", stop)
        registry.backfill(listings)
    assert registry.versions.numbers() == [2023, 2024]
    assert (registry.taxpayers().count(), registry.presence().count()) == (3, 4)

    registry.backfill(listings)
    rebuilt = build_from_listings(listings, str(tmp_path / "rebuild")).tables
    assert collect_sorted_rows(registry.taxpayers()) == collect_sorted_rows(
        rebuilt[TAXPAYERS]
    )
    assert collect_sorted_rows(registry.presence()) == collect_sorted_rows(
        rebuilt[PRESENCE]
    )
    assert len(list(Path(tmp_path, "backfill").glob("v002023-*"))) == 1
    assert collect_sorted_rows(
        compute_control_totals(registry.taxpayers(), registry.presence())
    ) == [
        (2023, 5, 3, 1, 2, 2, 0),
        (2023, 12, 1, 2, 1, 1, 1),
        (2025, 2, 2, 4, 2, 1, 2),
        (2025, 3, 1, 0, 1, 0, 1),
    ]
    with pytest.raises(ValueError, match="must ascend"):
        registry.add_batch(listings, 2022)


def test_loads_only_pending_months_and_retries_unreadable_ones(spark, tmp_path):
    files = {
        "FICHIER_JANVIER_2026.xlsx": make_keys_workbook("recorded already"),
        "FICHIER_DECEMBRE_2020.xlsx": make_keys_workbook("before the window"),
        "FICHIER_FEVRIER_2026.xlsx": make_keys_workbook("A", "A", "a"),
        "FICHIER_MARS_2026.xlsx": make_keys_workbook("B"),
        "FICHIER_Mars_2026.xlsx": b"<html>",
    }
    ledger = make_input_table(spark, "load_ledger", [(1, 2026, 1, 3), (2, 2026, 2, 7)])
    loader = PeriodLoader(spark, str(tmp_path / "out"))

    def load(new_files: dict) -> list[tuple]:
        landing = write_landing_files(spark, tmp_path / "landing", new_files)
        return collect_sorted_rows(
            loader.load(landing.files(), ledger, RUN_DATE, landing)
        )

    assert load(files) == [(1, 2026, 2, 1, 0, 3, 2, 8), (1, 2026, 3, 2, 1, 1, 1, None)]
    assert load({}) == [(1, 2026, 3, 2, 1, 1, 1, None)]
    assert collect_sorted_rows(loader.rows(), "month", "niu") == [
        (2, "A"),
        (2, "A"),
        (2, "a"),
        (3, "B"),
    ]

    repaired_files = {
        "FICHIER_MARS_2026.xlsx": make_keys_workbook(),
        "FICHIER_Mars_2026.xlsx": make_keys_workbook(),
    }
    assert load(repaired_files) == [(1, 2026, 3, 2, 0, 0, 0, 9)]
    assert collect_sorted_rows(loader.rows(), "month", "niu") == [
        (2, "A"),
        (2, "A"),
        (2, "a"),
    ]
    assert collect_sorted_rows(loader.ledger()) == [
        (1, 2026, 1, 3),
        (1, 2026, 2, 8),
        (1, 2026, 3, 9),
        (2, 2026, 2, 7),
    ]


def test_loader_reads_only_latest_version_and_bounded_parts_after_many_runs(
    spark, tmp_path, monkeypatch
):
    loader = PeriodLoader(spark, str(tmp_path))
    empty_ledger = make_input_table(spark, "load_ledger", [])
    files = []
    for run in range(20):
        files.append(
            (
                1,
                f"FICHIER_{MONTH_NAMES[run % 12]}_{2021 + run // 12}.xlsx",
                LANDED_AT,
                make_keys_workbook(f"K{run}"),
            )
        )
        loader.load(
            make_input_table(spark, "workbooks", files).coalesce(1),
            empty_ledger,
            RUN_DATE,
        )

    original_get, opened_versions = Versions.get, []
    monkeypatch.setattr(
        Versions,
        "get",
        lambda store, number: opened_versions.append(number)
        or original_get(store, number),
    )
    assert (
        collect_sorted_rows(
            loader.load(
                make_input_table(spark, "workbooks", files), empty_ledger, RUN_DATE
            )
        )
        == []
    )
    ledger, rows = loader.ledger(), loader.rows()
    assert (
        set(opened_versions) == {20}
        and max(len(get_input_folders(ledger)), len(get_input_folders(rows)))
        <= parts.MAX_PARTS
    )
    assert collect_sorted_rows(ledger, "build_no") == [(run + 1,) for run in range(20)]
    assert [niu for *_, niu in collect_sorted_rows(rows, "year", "month", "niu")] == [
        f"K{run}" for run in range(20)
    ]


def test_load_interrupted_before_ledger_write_commits_nothing_and_month_lookup_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    def interrupt_on_ledger(table, *args, **kwargs):
        return (
            stop()
            if table.name == "load_ledger"
            else original_append(table, *args, **kwargs)
        )

    def load(files: list[tuple]) -> None:
        loader.load(
            make_input_table(spark, "workbooks", files),
            make_input_table(spark, "load_ledger", []),
            RUN_DATE,
        )

    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 2)
    loader = PeriodLoader(spark, str(tmp_path))
    original_append = parts.MultipartTable.append
    monthly_files = [
        (1, f"FICHIER_{name}_2025.xlsx", LANDED_AT, make_keys_workbook(name))
        for name in MONTH_NAMES
    ]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(parts.MultipartTable, "append", interrupt_on_ledger)
        load(monthly_files)
    assert loader.ledger() is None and loader.rows() is None

    # May stays pending and keeps its provisional rows even after its files leave the input.
    load([*monthly_files[:-1], (1, "FICHIER_mai_2025.xlsx", LANDED_AT, b"<html>")])
    load(monthly_files[-1:])
    assert collect_sorted_rows(loader.rows(), "month", "niu") == list(
        enumerate(MONTH_NAMES, 1)
    )
    assert collect_sorted_rows(loader.ledger(), "month") == [
        (month,) for month in range(1, 13) if month != 5
    ]
    selected_rows = loader.rows(
        spark.sql("VALUES (1, 2025, 4), (1, 2025, 5) AS months(feed_id, year, month)")
    )
    assert collect_sorted_rows(selected_rows, "niu") == [
        ("AVRIL",),
        ("MAI",),
    ] and get_input_folders(selected_rows) < get_input_folders(loader.rows())


@pytest.mark.parametrize("max_parts", [1, 8])
def test_reissued_month_is_replaced_once_all_its_files_are_readable(
    spark, tmp_path, monkeypatch, max_parts
):
    def load(new_files: dict, reload_reissued: bool = True) -> list[tuple]:
        landing = write_landing_files(spark, tmp_path / "landing", new_files)
        report = loader.load(
            landing.files(),
            external_ledger,
            RUN_DATE,
            landing,
            reload_reissued=reload_reissued,
        )
        return collect_sorted_rows(report, "month", "files", "build_no")

    monkeypatch.setattr(parts, "MAX_PARTS", max_parts)
    loader = PeriodLoader(spark, str(tmp_path / "out"))
    external_ledger = make_input_table(spark, "load_ledger", [(1, 2026, 1, 3)])
    january, february, march = (f"FICHIER_{name}_2026.xlsx" for name in MONTH_NAMES[:3])
    assert load(
        {name: make_keys_workbook("A") for name in (january, february, march)}
    ) == [(2, 1, 4), (3, 1, 4)]

    # January comes from the external ledger, so changes to it cannot be detected. March gains a corrupt file.
    reissued_files = dict.fromkeys(
        (january, february), make_keys_workbook("B", "C")
    ) | {"FICHIER_Mars_2026.xlsx": b"<html>"}
    assert load(reissued_files, reload_reissued=False) == []
    assert load({}) == [(2, 1, 5), (3, 2, None)]
    assert collect_sorted_rows(loader.rows(), "month", "niu") == [
        (2, "B"),
        (2, "C"),
        (3, "A"),
    ]

    assert load(
        {
            february: make_keys_workbook(),
            "FICHIER_Mars_2026.xlsx": make_keys_workbook("D"),
        }
    ) == [(2, 1, 6), (3, 2, 6)]
    assert load({}) == []
    assert collect_sorted_rows(loader.rows(), "month", "niu") == [(3, "A"), (3, "D")]
    assert (
        collect_sorted_rows(
            loader.rows(spark.sql("SELECT 1 AS feed_id, 2026 AS year, 2 AS month"))
        )
        == []
    )


def test_expired_workbooks_are_deleted_once(spark):
    retained_names = [
        "FICHIER_JANVIER_2021.xlsx",
        "FICHIER_MAI_2010_v2.xlsx",
        "FICHIER_MAI_2031.xlsx",
    ]
    landing = LandingCopy(
        make_input_table(
            spark,
            "workbooks",
            [
                (1, name, LANDED_AT, b"")
                for name in [*retained_names, "FICHIER_decembre_2020.xlsx"]
            ],
        )
    )
    assert collect_sorted_rows(expire_workbooks(landing, RUN_DATE), "action") == [
        ("delete",),
        ("ignore",),
        ("keep",),
        ("keep",),
    ]
    assert collect_sorted_rows(landing.files(), "file_name") == [
        (name,) for name in retained_names
    ]
    assert expire_workbooks(landing, RUN_DATE).filter("action = 'delete'").isEmpty()


def test_retention_trims_both_tables_idempotently_and_preserves_ids(spark, tmp_path):
    taxpayers = make_input_table(
        spark,
        "stored_taxpayers",
        [
            make_taxpayer(1, "A", last_seen="2020-12"),
            make_taxpayer(5, "B", last_seen="2021-01"),
        ],
    )
    presence = make_input_table(
        spark,
        "stored_presence",
        [(1, 2020, 12), (5, 2020, 12), (5, 2021, 1), (5, 2021, 1), (8, 2022, 1)],
    )
    assert collect_sorted_rows(
        apply_retention(taxpayers, presence, str(tmp_path), RUN_DATE)
    ) == [(5, "B", 2, 1)]

    trimmed_version = Versions(spark, str(tmp_path)).latest()
    assert collect_sorted_rows(trimmed_version.read(PRESENCE)) == [
        (5, 2021, 1),
        (5, 2021, 1),
        (8, 2022, 1),
    ]
    rerun_report = apply_retention(
        trimmed_version.read(TAXPAYERS),
        trimmed_version.read(PRESENCE),
        str(tmp_path),
        RUN_DATE,
    )
    assert collect_sorted_rows(rerun_report) == [(5, "B", 2, 0)]
