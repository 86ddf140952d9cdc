"""Streaming tests that stop each stream after every delivery and force a replay of an already published batch.

Each stream is also tested after checkpoint loss, when Spark rereads all earlier input and restarts batch IDs at 0.
"""

import os
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.plans.incremental import IncrementalRegistry
from rollcall.session import stage
from rollcall.sources import buckets
from rollcall.sources.parts import SMALL_KEY_SET_LIMIT, MultipartTable
from rollcall.sources.tables import DELIVERY, SCHEMAS, read_table_stream
from rollcall.sources.versions import Versions, publish_table
from rollcall.streaming import batches
from rollcall.streaming.checkpoints import CheckpointMismatch
from rollcall.streaming.deliveries import read_processed_deliveries
from rollcall.streaming.listings import (
    stream_monthly_counts,
    stream_new_registrations,
    stream_registry,
)
from rollcall.streaming.lookups import stream_lookups
from rollcall.streaming.workbooks import (
    read_quarantined_files,
    stream_snapshots,
    stream_workbook_registry,
    read_processed_files,
)
from tests.builders import (
    LANDED_AT,
    make_arrow_table,
    make_keys_workbook,
    write_landing_files,
    make_listing,
    make_input_table,
    make_taxpayer,
)
from tests.compare import get_input_folders, count_plan_operators, collect_sorted_rows


class LandingDirectory:
    """Landing directory for one table, where each new file gets an older modification time than the previous one."""

    def __init__(self, spark, tmp_path, name: str):
        self.spark = spark
        self.name = name
        self.folder = tmp_path / "inbox"
        self.out = str(tmp_path / "out")
        self.folder.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[self.name], rows), path)
        os.utime(path, (0, LANDED_AT.timestamp() - file_index * 30 * 86400))
        return self.watch()

    def watch(self, files_per_batch: int | None = None):
        return read_table_stream(
            self.spark, str(self.folder), self.name, files_per_batch
        )


def simulate_checkpoint_loss(output_dir: str) -> None:
    os.rename(f"{output_dir}/checkpoint", f"{output_dir}-lost-checkpoint")


@pytest.fixture
def with_replay(monkeypatch):
    """Return a runner that fails a job between publishing a batch and committing its checkpoint, then reruns it."""
    original_drain = batches.drain

    def failing_drain(stream, checkpoint, on_batch):
        def publish_and_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        original_drain(stream, checkpoint, publish_and_fail)

    def run_with_replay(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(batches, "drain", failing_drain)
            job(*args)
        return job(*args)

    return run_with_replay


def test_registry_preserves_ids_and_keeps_latest_row_regardless_of_arrival_order(
    spark, tmp_path, with_replay
):
    landing = LandingDirectory(spark, tmp_path, "listings")
    stream_registry(
        landing.deliver(
            make_listing("2024-02", 5, 2, "B", "Last B"),
            make_listing("2024-02", 5, 1, "A", "First A"),
        ),
        landing.out,
    )
    late_rows = (
        make_listing("2024-01", 9, 1, "C"),
        make_listing("2024-02", 4, 7, "B", "Earlier B"),
        make_listing("2024-02", 5, 3, "A"),
    )
    registry = with_replay(stream_registry, landing.deliver(*late_rows), landing.out)
    assert collect_sorted_rows(
        registry.taxpayers(), "niu_id", "niu", "raison_sociale", "is_active"
    ) == [
        (0, "A", "", True),
        (1, "B", "Last B", True),
        (2, "C", "", False),
    ]
    registry = stream_registry(
        landing.deliver(make_listing("2024-03", 1, 1, None)), landing.out
    )
    assert collect_sorted_rows(registry.taxpayers(), "niu_id", "is_active") == [
        (0, False),
        (1, False),
        (2, False),
    ]
    assert collect_sorted_rows(registry.presence()) == [
        (0, 2024, 2),
        (0, 2024, 2),
        (1, 2024, 2),
        (1, 2024, 2),
        (2, 2024, 1),
    ]


def test_monthly_counts_are_exact_across_batches(spark, tmp_path, with_replay):
    landing = LandingDirectory(spark, tmp_path, "listings")
    first_stream = landing.deliver(
        make_listing("2024-02", 1, 1, "A", regime="R"),
        make_listing("2024-02", 1, 2, "A"),
        make_listing("2024-02", 1, 3, ""),
    )
    assert collect_sorted_rows(stream_monthly_counts(first_stream, landing.out)) == [
        (2024, 2, "", 1, 1),
        (2024, 2, "R", 1, 1),
    ]
    second_stream = landing.deliver(
        make_listing("2024-02", 2, 1, " A", regime="R"),
        make_listing("2024-02", 2, 2, "a", regime="R"),
    )
    with_replay(stream_monthly_counts, second_stream, landing.out)
    third_stream = landing.deliver(
        make_listing("2024-02", 3, 1, "a", regime="R"),
        make_listing("2001-01", 4, 1, "A"),
    )
    assert collect_sorted_rows(stream_monthly_counts(third_stream, landing.out)) == [
        (2001, 1, "", 1, 1),
        (2024, 2, "", 1, 1),
        (2024, 2, "R", 4, 2),
    ]


def test_emits_only_new_and_corrected_registrations(spark, tmp_path, with_replay):
    landing = LandingDirectory(spark, tmp_path, "listings")
    known_taxpayers = make_input_table(
        spark, "stored_taxpayers", [make_taxpayer(1, "K")]
    )
    day_before = LANDED_AT - timedelta(days=1)
    day_after = LANDED_AT + timedelta(days=1)
    stream_new_registrations(
        landing.deliver(
            *(make_listing("2024-05", 1, n, key, "May") for n, key in enumerate("KABC"))
        ),
        known_taxpayers,
        landing.out,
    )
    second_stream = landing.deliver(
        make_listing("2024-01", 2, 1, "A", landed_at=day_after),
        make_listing("2024-06", 3, 1, "B", "June", landed_at=day_before),
        make_listing("2024-06", 3, 2, "C", "June"),
        make_listing("2024-06", 3, 3, "D", "June"),
    )
    registrations = with_replay(
        stream_new_registrations, second_stream, known_taxpayers, landing.out
    )
    assert collect_sorted_rows(
        registrations, "niu", "first_month", "raison_sociale"
    ) == [("A", 1, ""), ("B", 5, "May"), ("C", 5, "May"), ("D", 6, "June")]
    assert [
        landed_at.day
        for _, landed_at in collect_sorted_rows(registrations, "niu", "first_landed_at")
    ] == [1, 31, 1, 1]
    assert collect_sorted_rows(
        Versions(spark, landing.out).read_all("announcements"),
        "batch_no",
        "niu",
        "kind",
    ) == [
        (0, "A", "new"),
        (0, "B", "new"),
        (0, "C", "new"),
        (1, "A", "corrected"),
        (1, "B", "corrected"),
        (1, "D", "new"),
    ]


def test_lookups_are_processed_exactly_once(spark, tmp_path, with_replay):
    landing = LandingDirectory(spark, tmp_path, "lookups")
    known_taxpayers = make_input_table(
        spark,
        "stored_taxpayers",
        [
            make_taxpayer(1, "A"),
            make_taxpayer(2, "B", is_active=False),
            make_taxpayer(3, ""),
        ],
    )
    requests = [
        (n, LANDED_AT + timedelta(minutes=25 * n), key, None)
        for n, key in enumerate([" A", "A", "B", "a", "N/A"])
    ]
    stream_lookups(
        landing.deliver(requests[0], requests[0], requests[4]),
        known_taxpayers,
        landing.out,
    )
    with_replay(
        stream_lookups, landing.deliver(*requests[:3]), known_taxpayers, landing.out
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        totals = stream_lookups(
            landing.deliver(*requests), known_taxpayers, landing.out
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [
        (f"{hour:%H:%M}", *rest) for hour, *rest in collect_sorted_rows(totals)
    ] == [
        ("00:00", "active", 2),
        ("00:00", "historical", 1),
        ("01:00", "invalid", 1),
        ("01:00", "unknown", 1),
    ]
    assert collect_sorted_rows(
        Versions(spark, landing.out).read_all("answers"), "lookup_id"
    ) == [(n,) for n in range(5)]


def test_workbooks_are_ingested_once_and_unreadable_files_are_quarantined(
    spark, tmp_path, with_replay
):
    root = tmp_path / "landing folders"
    output_dir = str(tmp_path / "out")
    assert (
        collect_sorted_rows(
            stream_snapshots(write_landing_files(spark, root, {}), output_dir)
        )
        == []
    )
    stream_snapshots(
        write_landing_files(
            spark,
            root,
            {
                "FICHIER_MAI_2024.xlsx": make_keys_workbook("A", None, "A"),
                "FICHIER_JUIN_2024.xlsx": b"",
            },
        ),
        output_dir,
    )

    late_files = {
        "FICHIER_mai_2010.xlsx": make_keys_workbook("B"),
        "FICHIER_AOUT_2024.xlsx": b"<html>",
        "notes: 1.xlsx": make_keys_workbook("C"),
    }
    landing = write_landing_files(spark, root, late_files, feed_id=2)
    os.utime(root / "feed_id=2/FICHIER_mai_2010.xlsx", (0, 86400))
    snapshots = with_replay(stream_snapshots, landing, output_dir)
    assert collect_sorted_rows(snapshots, "feed_id", "year", "row_pos", "niu") == [
        (1, 2024, 1, "A"),
        (1, 2024, 3, "A"),
        (2, 2010, 1, "B"),
    ]
    assert collect_sorted_rows(
        read_quarantined_files(landing, output_dir), "feed_id", "month"
    ) == [(1, 6), (2, 8)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_registry_ingests_each_delivery_once_after_checkpoint_loss(
    spark, tmp_path, files_per_batch
):
    landing = LandingDirectory(spark, tmp_path, "listings")
    stream_registry(
        landing.deliver(
            make_listing("2024-02", 1, 1, "A"), make_listing("2024-02", 1, 2, "B")
        ),
        landing.out,
    )
    simulate_checkpoint_loss(landing.out)
    landing.deliver(
        make_listing("2024-01", 2, 1, "C"),
        make_listing("2024-03", 3, 1, "A"),
        make_listing("2024-03", 3, 2, None),
    )
    for _ in range(2):
        registry = stream_registry(landing.watch(files_per_batch), landing.out)
    assert collect_sorted_rows(registry.taxpayers(), "niu_id", "niu", "is_active") == [
        (0, "A", True),
        (1, "B", False),
        (2, "C", False),
    ]
    assert collect_sorted_rows(registry.presence()) == [
        (0, 2024, 2),
        (0, 2024, 3),
        (1, 2024, 2),
        (2, 2024, 1),
    ]
    processed_df = read_processed_deliveries(spark, landing.out).selectExpr(
        f"right({DELIVERY}, 9)", "rows", "batch_no"
    )
    assert collect_sorted_rows(processed_df) == [
        ("0.parquet", 2, 0),
        ("1.parquet", 3, 1),
    ]
    assert {
        f"file://{folder}" for folder in registry.live_folders()
    } > get_input_folders(processed_df)


def test_monthly_counts_do_not_double_count_after_checkpoint_loss(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    stream_monthly_counts(
        landing.deliver(make_listing("2024-02", 1, 1, "A")), landing.out
    )
    simulate_checkpoint_loss(landing.out)
    counts = stream_monthly_counts(
        landing.deliver(*(make_listing("2024-02", 2, 1, key) for key in "AB")),
        landing.out,
    )
    assert collect_sorted_rows(counts) == [(2024, 2, "", 3, 2)]


def test_deliveries_are_deduplicated_by_content_regardless_of_path(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    rows = [make_listing("2024-02", 1, n, "A") for n in (1, 2)]
    landing.deliver(*rows)
    assert collect_sorted_rows(
        stream_monthly_counts(landing.deliver(*reversed(rows)), landing.out)
    ) == [(2024, 2, "", 2, 1)]

    simulate_checkpoint_loss(landing.out)
    landing.folder = landing.folder.rename(tmp_path / "moved inbox")
    for key in "BC":
        stream = landing.deliver(*[make_listing("2024-02", 2, 1, key)] * 2)
    assert collect_sorted_rows(stream_monthly_counts(stream, landing.out)) == [
        (2024, 2, "", 6, 3)
    ]


def test_stream_fails_when_replayed_delivery_has_changed(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    rows = [make_listing("2024-02", 1, n, "A") for n in (1, 2)]
    stream_monthly_counts(landing.deliver(rows[0]), landing.out)
    simulate_checkpoint_loss(landing.out)
    pq.write_table(
        make_arrow_table(SCHEMAS["listings"], rows), landing.folder / "0.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="0.parquet has changed since it was taken"
    ):
        stream_monthly_counts(landing.watch(), landing.out)
    assert Versions(spark, landing.out).numbers() == [0]


def test_registrations_are_not_reemitted_after_checkpoint_loss(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    known_taxpayers = make_input_table(spark, "stored_taxpayers", [])
    stream_new_registrations(
        landing.deliver(make_listing("2024-02", 1, 1, "A")),
        known_taxpayers,
        landing.out,
    )
    simulate_checkpoint_loss(landing.out)
    registrations = stream_new_registrations(
        landing.deliver(make_listing("2024-03", 2, 1, "B")),
        known_taxpayers,
        landing.out,
    )
    assert collect_sorted_rows(registrations, "niu", "first_month") == [
        ("A", 2),
        ("B", 3),
    ]
    assert collect_sorted_rows(
        Versions(spark, landing.out).read_all("announcements"), "batch_no", "niu"
    ) == [(0, "A"), (1, "B")]


def test_lookups_are_not_reprocessed_after_checkpoint_loss(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "lookups")
    known_taxpayers = make_input_table(
        spark, "stored_taxpayers", [make_taxpayer(1, "A")]
    )
    stream_lookups(
        landing.deliver((1, LANDED_AT, "A", None)), known_taxpayers, landing.out
    )
    simulate_checkpoint_loss(landing.out)
    totals = stream_lookups(
        landing.deliver((2, LANDED_AT, "A", None), (3, LANDED_AT, "B", None)),
        known_taxpayers,
        landing.out,
    )
    assert collect_sorted_rows(totals, "answer", "lookups") == [
        ("active", 2),
        ("unknown", 1),
    ]


def test_workbooks_are_ingested_once_after_checkpoint_loss_and_fixed_files_leave_quarantine(
    spark, tmp_path
):
    root = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    may, june, july, august, march = (
        f"FICHIER_{name}_2024.xlsx" for name in "MAI JUIN JUILLET AOUT MARS".split()
    )
    # June is an empty upload, July is a partial upload, and August is an HTML error page.
    initial_files = {
        may: make_keys_workbook("A"),
        june: b"",
        july: make_keys_workbook("C")[:99],
        august: b"<html>",
    }
    stream_snapshots(write_landing_files(spark, root, initial_files), output_dir)
    landing = write_landing_files(
        spark,
        root,
        {
            may: make_keys_workbook("reissued"),
            june: make_keys_workbook("B"),
            july: make_keys_workbook("C"),
        },
    )
    assert collect_sorted_rows(
        stream_snapshots(landing, output_dir), "month", "niu"
    ) == [(5, "A"), (6, "B"), (7, "C")]

    simulate_checkpoint_loss(output_dir)
    processed_before = collect_sorted_rows(
        read_processed_files(landing, output_dir), "month", "batch_no"
    )
    snapshots = stream_snapshots(
        write_landing_files(spark, root, {march: make_keys_workbook("D")}), output_dir
    )
    assert collect_sorted_rows(snapshots, "month", "niu") == [
        (3, "D"),
        (5, "A"),
        (6, "B"),
        (7, "C"),
    ]
    assert (
        collect_sorted_rows(
            read_processed_files(landing, output_dir), "month", "batch_no"
        )[1:]
        == processed_before
    )
    assert collect_sorted_rows(
        read_quarantined_files(landing, output_dir), "file_name"
    ) == [(august,)]

    versions_before = Versions(spark, output_dir).numbers()
    stream_snapshots(landing, output_dir)
    assert Versions(spark, output_dir).numbers() == versions_before


def test_unreadable_latest_workbook_marks_all_inactive_and_releases_publish_only_on_change(
    spark, tmp_path
):
    root = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    registry = stream_workbook_registry(
        write_landing_files(spark, root, {"FICHIER_JUIN_2024.xlsx": b"<html>"}),
        output_dir,
    )
    assert registry.publish_release() is None
    registry = stream_workbook_registry(
        write_landing_files(
            spark, root, {"FICHIER_MAI_2024.xlsx": make_keys_workbook("A", " N/A")}
        ),
        output_dir,
    )
    release = registry.publish_release()
    assert collect_sorted_rows(
        release.read("taxpayers"), "niu_id", "niu", "is_active"
    ) == [(0, "A", False), (1, "N/A", False)]
    assert registry.publish_release().number == release.number
    with pytest.raises(ValueError, match="fed by a stream"):
        registry.add_batch(make_input_table(spark, "listings", []), 2024)


def test_restoring_stale_checkpoint_causes_no_data_loss_or_duplicates(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    stream_monthly_counts(
        landing.deliver(make_listing("2024-02", 1, 1, "A")), landing.out
    )
    shutil.copytree(f"{landing.out}/checkpoint", tmp_path / "backup")
    stream_monthly_counts(
        landing.deliver(make_listing("2024-02", 2, 1, "B")), landing.out
    )
    simulate_checkpoint_loss(landing.out)
    shutil.copytree(tmp_path / "backup", f"{landing.out}/checkpoint")

    # This batch has the same stream ID and batch ID as the previous one, but different rows.
    third_stream = landing.deliver(make_listing("2024-02", 3, 1, "C"))
    with pytest.raises(CheckpointMismatch, match="does not know batch 1"):
        stream_monthly_counts(third_stream.drop(DELIVERY), landing.out)
    assert collect_sorted_rows(stream_monthly_counts(third_stream, landing.out)) == [
        (2024, 2, "", 3, 3)
    ]


def test_stream_without_delivery_column_requires_original_checkpoint(
    spark, tmp_path, with_replay
):
    landing = LandingDirectory(spark, tmp_path, "listings")
    counts = with_replay(
        stream_monthly_counts,
        landing.deliver(make_listing("2024-02", 1, 1, "A")).drop(DELIVERY),
        landing.out,
    )
    assert collect_sorted_rows(counts) == [(2024, 2, "", 1, 1)]
    simulate_checkpoint_loss(landing.out)
    second_stream = landing.deliver(make_listing("2024-02", 2, 1, "B"))
    for stream in (second_stream.drop(DELIVERY), second_stream):
        with pytest.raises(CheckpointMismatch, match="restore that checkpoint"):
            stream_monthly_counts(stream, landing.out)

    os.rename(f"{landing.out}-lost-checkpoint", f"{landing.out}/checkpoint")
    assert collect_sorted_rows(stream_monthly_counts(second_stream, landing.out)) == [
        (2024, 2, "", 2, 2)
    ]


def test_rejects_checkpoint_ahead_of_output(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    stream = landing.deliver(make_listing("2024-02", 1, 1, "A"))
    stream_monthly_counts(stream, landing.out)
    os.rename(f"{landing.out}/ledger", tmp_path / "lost-ledger")
    with pytest.raises(CheckpointMismatch, match="move the checkpoint aside"):
        stream_monthly_counts(stream, landing.out)
    simulate_checkpoint_loss(landing.out)
    assert collect_sorted_rows(stream_monthly_counts(stream, landing.out)) == [
        (2024, 2, "", 1, 1)
    ]


def test_rejects_output_directory_written_by_another_job(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "listings")
    publish_table(spark.range(1), landing.out, "numbers")
    with pytest.raises(CheckpointMismatch, match="name no stream"):
        stream_registry(landing.deliver(), landing.out)


@pytest.mark.parametrize("announce", [False, True], ids=["registry", "registrations"])
def test_small_batch_prunes_buckets_by_key(spark, tmp_path, monkeypatch, announce):
    def run_job(stream):
        if announce:
            return stream_new_registrations(
                stream, make_input_table(spark, "stored_taxpayers", []), landing.out
            )
        return stream_registry(stream, landing.out).taxpayers()

    def spy_lookup(*args):
        matched_df = original_lookup(*args)
        scanned_folders.update(
            folder for folder in get_input_folders(matched_df) if landing.out in folder
        )
        return matched_df

    landing = LandingDirectory(spark, tmp_path, "listings")
    original_lookup = MultipartTable.lookup
    scanned_folders = set()
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(MultipartTable, "lookup", spy_lookup)
    run_job(
        landing.deliver(
            *(make_listing("2024-02", 1, n, f"K{n}", "First") for n in range(3000))
        )
    )
    assert len(list(tmp_path.glob("out/v000000-*/*/key_bucket=*"))) == 32

    month = "2024-01" if announce else "2024-03"
    result = run_job(
        landing.deliver(
            make_listing(month, 2, 1, "K7", "Second"),
            make_listing(month, 2, 2, "NEW", "Second"),
        )
    )
    assert 1 <= len(scanned_folders) <= 2
    assert result.count() == 3001 and collect_sorted_rows(
        result.filter("raison_sociale = 'Second'"), "niu"
    ) == [("K7",), ("NEW",)]
    if not announce:
        lookup_df = IncrementalRegistry(spark, landing.out).taxpayers(
            spark.sql("SELECT 'K7' AS niu")
        )
        assert (
            collect_sorted_rows(lookup_df, "niu_id", "raison_sociale")
            == [(7, "Second")]
            and len(get_input_folders(lookup_df)) == 2
        )


def test_large_batch_is_counted_once_and_does_not_shuffle_stored_taxpayers(
    spark, tmp_path, monkeypatch
):
    def spy_stage(df, label):
        operator_counts.append(count_plan_operators(df))
        return stage(df, label)

    def spy_count(df):
        row_counts.append(original_count(df))
        return row_counts[-1]

    landing = LandingDirectory(spark, tmp_path, "listings")
    dataframe_cls = type(spark.range(0))
    original_count = dataframe_cls.count
    operator_counts = []
    row_counts = []
    stream_registry(landing.deliver(make_listing("2024-01", 1, 1, "K7")), landing.out)
    monkeypatch.setattr("rollcall.operators.registry.stage", spy_stage)
    monkeypatch.setattr(dataframe_cls, "count", spy_count)
    stream_registry(
        landing.deliver(
            *(
                make_listing("2024-02", 2, n, f"K{n}")
                for n in range(SMALL_KEY_SET_LIMIT + 1)
            )
        ),
        landing.out,
    )
    assert [
        (operators["Scan parquet"], operators["Exchange"])
        for operators in operator_counts
    ] == [(1, 1)]
    assert row_counts == [SMALL_KEY_SET_LIMIT + 1]


def test_monthly_counts_do_not_shuffle_previously_counted_keys(
    spark, shuffled, tmp_path, monkeypatch
):
    def spy_append(table, draft, previous, df):
        operator_counts[table.name] = count_plan_operators(df)
        return original_append(table, draft, previous, df)

    landing = LandingDirectory(spark, tmp_path, "listings")
    original_append = MultipartTable.append
    operator_counts = {}
    stream_monthly_counts(
        landing.deliver(make_listing("2024-02", 1, 1, "A")), landing.out
    )
    monkeypatch.setattr(MultipartTable, "append", spy_append)
    counts = stream_monthly_counts(
        landing.deliver(*(make_listing("2024-02", 2, 1, key) for key in "AB")),
        landing.out,
    )
    assert collect_sorted_rows(counts) == [(2024, 2, "", 3, 2)]
    assert (
        operator_counts["counted"]["Scan parquet"],
        operator_counts["counted"]["Exchange"],
    ) == (1, 1)


@pytest.fixture
def odd_inbox(spark, tmp_path):
    """Edge-case deliveries: duplicate rows, null keys and strings, a file with no valid keys, and an empty file."""
    landing = LandingDirectory(spark, tmp_path, "listings")
    duplicate_row = make_listing("2024-02", 2, 1, "B", "Twice", regime="R")
    landing.deliver(
        make_listing("2024-03", 3, 1, None, "Nobody"),
        make_listing("2024-03", 3, 2, "N/A"),
    )
    landing.deliver(
        duplicate_row,
        duplicate_row,
        make_listing("2024-02", 2, 2, " A", None, regime=None),
        make_listing("2024-02", 2, 3, None),
    )
    landing.deliver()
    landing.deliver(make_listing("2024-02", 1, 1, "A", "Named"))
    return landing


def test_registry_handles_nulls_duplicates_and_empty_batches(odd_inbox):
    registry = stream_registry(odd_inbox.watch(1), odd_inbox.out)
    assert collect_sorted_rows(
        registry.taxpayers(), "niu_id", "niu", "raison_sociale", "is_active"
    ) == [(0, "A", "", False), (1, "B", "Twice", False)]
    assert collect_sorted_rows(registry.presence()) == [
        (0, 2024, 2),
        (0, 2024, 2),
        (1, 2024, 2),
        (1, 2024, 2),
    ]


def test_monthly_counts_handle_nulls_duplicates_and_empty_batches(odd_inbox):
    counts = stream_monthly_counts(odd_inbox.watch(1), odd_inbox.out)
    assert collect_sorted_rows(counts) == [(2024, 2, "", 2, 1), (2024, 2, "R", 2, 1)]


@pytest.mark.parametrize("job", [stream_registry, stream_monthly_counts])
def test_batch_unpersists_cached_data_on_success_and_failure(
    spark, tmp_path, monkeypatch, job
):
    def failing_append(table, *args, **kwargs):
        part = original_append(table, *args, **kwargs)
        if table.name != "deliveries":
            raise RuntimeError("stopped")
        return part

    landing = LandingDirectory(spark, tmp_path, "listings")
    original_append = MultipartTable.append
    stream = landing.deliver(make_listing("2024-02", 1, 1, "A"))
    cache_manager = spark._jsparkSession.sharedState().cacheManager()
    spark.catalog.clearCache()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(MultipartTable, "append", failing_append)
        job(stream, landing.out)
    assert cache_manager.isEmpty()
    job(stream, landing.out)
    assert cache_manager.isEmpty()
