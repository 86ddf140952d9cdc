import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.llm import jobs
from rollcall.llm.packing import best_fit_decreasing, find_min_capacity, pack_evenly
from rollcall.llm.sharding import assign_shards, assign_shards_in_order, write_shards
from rollcall.session import stage
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    read_stored_rows,
    create_df_with_colliding_columns,
)

SIZES_STRATEGY = st.lists(st.integers(1, 60), max_size=120)


def build_size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


@given(SIZES_STRATEGY, st.integers(1, 100))
def test_best_fit_decreasing_matches_per_item_placement(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        _, bin_index = min(
            ((space, i) for i, space in enumerate(free_space) if space >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (bin_index == len(free_space))
        free_space[bin_index] -= size
        expected.append(bin_index)
    plan = best_fit_decreasing(build_size_histogram(sizes), capacity)
    assert [
        placement.bin for placement in plan for _ in range(placement.count)
    ] == expected


@given(SIZES_STRATEGY, st.integers(1, 9))
def test_min_capacity_fits_items_within_bin_count(sizes, num_bins):
    histogram = build_size_histogram(sizes)
    assert all(
        placement.bin < num_bins
        for placement in best_fit_decreasing(
            histogram, find_min_capacity(histogram, num_bins)
        )
    )


@given(
    SIZES_STRATEGY | st.lists(st.sampled_from([7, 7, 7, 3, 10**6]), max_size=120),
    st.integers(1, 17),
)
def test_pack_evenly_places_all_items_with_imbalance_bounded_by_largest_item(
    sizes, num_bins
):
    histogram = build_size_histogram(sizes)
    loads = [0] * num_bins
    plan = pack_evenly(histogram, num_bins)
    assert [
        histogram[entry][0] for entry, count, _ in plan for _ in range(count)
    ] == sorted(sizes, reverse=True)
    for entry, count, bin_index in plan:
        loads[bin_index] += histogram[entry][0] * count
    assert max(loads) - min(loads) <= max(sizes, default=0)
    assert all(loads[: len(sizes)])


def test_pack_evenly_balances_billions_of_items_across_thousands_of_bins():
    histogram = [(size, 10**7) for size in range(2000, 0, -1)]
    loads = Counter()
    for entry, count, bin_index in pack_evenly(histogram, 3000):
        loads[bin_index] += histogram[entry][0] * count
    assert len(loads) == 3000 and max(loads.values()) - min(loads.values()) <= 2000


def validate_and_get_shard_sizes(rows) -> dict[int, int]:
    """Validate sizes, slot numbering and duplicate co-location of ``(text, size, shard, slot)`` rows; return bytes per shard."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for text, size, shard, slot in rows:
        assert size == len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return shard_sizes


def test_corpus_is_split_into_sixteen_balanced_shards(spark, data_dir):
    texts = dict(read_stored_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_sorted_rows(
        jobs.shard_assignments(spark, data_dir),
        "doc_id",
        "text_crc32",
        "size",
        "shard",
        "slot",
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = validate_and_get_shard_sizes(
        [(texts[row[0]], *row[2:]) for row in rows]
    )
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_equal_sizes_leave_no_shard_empty(spark):
    sharded_df = assign_shards(
        create_df_with_colliding_columns(
            spark, [(i, f"{i:09d}", None) for i in range(33)]
        ),
        shards=16,
    )
    assert sorted(
        validate_and_get_shard_sizes(
            collect_sorted_rows(sharded_df, "text", "size", "shard", "slot")
        ).values()
    ) == [20] * 15 + [30]


def test_oversized_duplicate_group_gets_its_own_shard(spark, as_if_large):
    rows = [(i, "same" * 5, None) for i in range(50)] + [
        (50 + i, f"{i:09d}", None) for i in range(30)
    ]
    sharded_df = assign_shards(create_df_with_colliding_columns(spark, rows), shards=4)
    assert validate_and_get_shard_sizes(
        collect_sorted_rows(sharded_df, "text", "size", "shard", "slot")
    ) == {0: 1050, 1: 100, 2: 100, 3: 100}


def test_texts_are_shuffled_only_once(spark, data_dir, shuffled):
    sharded_df = assign_shards(jobs.read(spark, data_dir, "documents"), shards=4)
    # One exchange for the documents, and one for their shard assignments.
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    sharded_df = assign_shards(
        create_df_with_colliding_columns(spark, make_edge_case_rows()), capacity=800
    )
    assert_same_rows(
        collect_sorted_rows(sharded_df, "doc_id", "text", "source"),
        make_edge_case_rows(),
    )
    assert (
        len(
            validate_and_get_shard_sizes(
                collect_sorted_rows(sharded_df, "text", "size", "shard", "slot")
            )
        )
        == 5
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_order_by_sorts_slots_without_changing_shard_assignment(spark, as_if_large):
    rows = [
        (i, "word " * (i % 37), None if i % 50 == 0 else f"{i * 7 % 101:03d}")
        for i in range(200)
    ]
    docs = create_df_with_colliding_columns(spark, rows + rows[:5])
    sharded_df = assign_shards(docs, shards=4, order_by="source")
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == collect_sorted_rows(
        assign_shards(docs, shards=4), "doc_id", "shard"
    )
    validate_and_get_shard_sizes(
        collect_sorted_rows(sharded_df, "text", "size", "shard", "slot")
    )
    assignments = collect_sorted_rows(
        sharded_df.fillna(""), "shard", "slot", "source", "doc_id"
    )
    assert sorted(assignments) == sorted(
        assignments, key=lambda row: (row[0], *row[2:])
    )


@pytest.mark.parametrize(
    "passed_on",
    [
        lambda df: df,
        lambda df: stage(df, "test"),
        lambda df: stage(df, "test").select("*").filter("doc_id >= 0"),
    ],
    ids=["unstored", "stored", "projected"],
)
def test_shards_preserve_input_order(spark, shuffled, passed_on):
    docs = create_df_with_colliding_columns(
        spark, [(i, "word " * (i % 37), None) for i in range(200)]
    ).withColumn("_metadata", F.lit("junk"))
    ordered_df = stage(docs, "test").orderBy(F.expr("doc_id * 7 % 200"))
    sharded_df = assign_shards_in_order(passed_on(ordered_df), shards=3)
    assert sharded_df.columns == docs.columns
    assignments = [
        (shard, doc_id * 7 % 200)
        for shard, _, doc_id in collect_sorted_rows(
            sharded_df, "shard", "slot", "doc_id"
        )
    ]
    assert assignments == sorted(assignments) and len(assignments) == 200


def test_handles_empty_input_and_rejects_conflicting_arguments(spark):
    assert (
        assign_shards(create_df_with_colliding_columns(spark, []), shards=3).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(create_df_with_colliding_columns(spark, []), shards=3, capacity=9)
