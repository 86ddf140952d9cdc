"""Tests for multipart tables, which are appended to incrementally and bucketed by key."""

import pytest

from rollcall.sources import buckets, parts
from rollcall.sources.parts import MultipartTable, get_latest_per_key, live_folders
from rollcall.sources.versions import Versions
from tests.compare import get_input_folders, collect_sorted_rows

VALUES_TABLE = MultipartTable(
    "values", reduce=lambda df: get_latest_per_key(df, ["id"], ["batch"]), key=["id"]
)


@pytest.fixture
def grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(parts, "MAX_PARTS", 3)
    versions = Versions(spark, str(tmp_path))

    def append_batches(*batches: range):
        for ids in batches:
            previous_version = versions.latest()
            with versions.publish() as draft:
                batch_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
                    "id", f"{draft.number} AS batch"
                )
                assert VALUES_TABLE.append(
                    draft, previous_version, batch_df
                ).columns == ["id", "batch"]
        return versions.latest()

    return append_batches


def test_bucket_count_is_bounded_power_of_two():
    row_counts = [0, 250_000, 250_001, 1_000_000, 1_000_001, 10**15]
    assert list(map(buckets.bucket_count, row_counts)) == [
        1,
        1,
        2,
        4,
        8,
        buckets.MAX_BUCKETS,
    ]


def test_lookup_reads_one_bucket_per_part_regardless_of_part_size(spark, grow):
    version = grow(range(800), range(0, 800, 4), range(10))
    result = VALUES_TABLE.lookup(version, spark.sql("SELECT 12S AS id"))
    assert collect_sorted_rows(result) == [(12, 2)]
    assert (
        len(get_input_folders(result)),
        len(get_input_folders(VALUES_TABLE.read(version))),
    ) == (3, 16 + 4 + 1)


def test_lookups_match_reference_dict_across_compactions(spark, grow):
    batches = (
        range(300),
        range(0),
        range(250, 420),
        range(0, 500, 7),
        range(5),
        range(100, 300, 2),
    )
    version = grow(*batches)
    expected = {key: batch_id for batch_id, ids in enumerate(batches, 1) for key in ids}
    assert len(VALUES_TABLE.paths(version)) <= 3 and live_folders(version) == sorted(
        VALUES_TABLE.paths(version)
    )
    assert collect_sorted_rows(VALUES_TABLE.read(version)) == sorted(expected.items())
    lookup_keys = range(-13, 600, 13)
    result = VALUES_TABLE.lookup(
        version, spark.range(lookup_keys.start, lookup_keys.stop, lookup_keys.step)
    )
    assert collect_sorted_rows(result) == [
        (key, expected[key]) for key in lookup_keys if key in expected
    ]


def test_lookup_with_no_keys_reads_no_files(spark, grow):
    result = VALUES_TABLE.lookup(grow(range(100)), spark.range(0))
    assert (result.columns, collect_sorted_rows(result), get_input_folders(result)) == (
        ["id", "batch"],
        [],
        set(),
    )


def test_lookup_broadcasts_only_small_key_sets(spark, grow):
    version = grow(range(100))
    for num_keys, join_strategy in (
        (10, "BroadcastHashJoin"),
        (20_000, "SortMergeJoin"),
    ):
        result = VALUES_TABLE.lookup(version, spark.range(num_keys))
        assert join_strategy in result._jdf.queryExecution().sparkPlan().toString()
        assert result.count() == min(num_keys, 100)
