import itertools
import re
from collections import Counter, defaultdict

import pytest

from rollcall.llm import jobs
from rollcall.llm.curriculum import (
    WORD_PATTERN,
    mix_documents,
    plan_mix,
    schedules_by_name,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    read_stored_rows,
    create_df_with_colliding_columns,
)


def compute_targets_by_redistribution(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle([3, 1, 2]))), {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(plan_df, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for (_, text, source), row_count in Counter(rows).items():
        word_count = row_count * len(re.findall(WORD_PATTERN, text or ""))
        source_sizes[source] += word_count
        max_doc_sizes[source] = max(max_doc_sizes[source], word_count)
    targets = compute_targets_by_redistribution(source_sizes)
    plan_rows = plan_df.collect()
    assert sum(row.repeats for row in plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken * row.repeats
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_source_totals_are_within_half_a_document_of_targets(spark, data_dir):
    plan_df = jobs.mix_plan(jobs.read(spark, data_dir, "documents"))
    assert_meets_targets(
        plan_df, read_stored_rows(data_dir, "documents", "doc_id", "text", "source")
    )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()
    repartitioned_plan_df = jobs.mix_plan(
        jobs.read(spark, data_dir, "documents").repartition(3)
    )
    assert collect_sorted_rows(repartitioned_plan_df) == collect_sorted_rows(plan_df)


def find_time_by_bisection(
    fraction: float, start_weight: float, end_weight: float
) -> float:
    """Return the time in [0, 1] at which a linear weight schedule has accumulated ``fraction`` of its total area."""
    low, high = 0.0, 1.0
    for _ in range(50):
        time = (low + high) / 2
        is_below_target = (
            start_weight * time + (end_weight - start_weight) * time**2 / 2
            < fraction * (start_weight + end_weight) / 2
        )
        low, high = (time, high) if is_below_target else (low, time)
    return low


def test_positions_and_sampled_words_match_brute_force(spark, data_dir):
    docs_df = jobs.read(spark, data_dir, "documents")
    hash_ordered_rows = collect_sorted_rows(
        docs_df.selectExpr(
            "source", "xxhash64(0, doc_id, xxhash64(text))", "doc_id", "text"
        )
    )
    docs_by_source = {
        source: [
            (doc_id, len(re.findall(WORD_PATTERN, text))) for _, _, doc_id, text in rows
        ]
        for source, rows in itertools.groupby(hash_ordered_rows, lambda row: row[0])
    }
    targets = compute_targets_by_redistribution(
        {
            source: sum(size for _, size in rows)
            for source, rows in docs_by_source.items()
        }
    )
    positions = defaultdict(list)
    sampled_words = Counter()
    for (source, rows), schedule in zip(
        docs_by_source.items(), itertools.cycle([(2, 4), (2, 0), (2, 2)])
    ):
        cumulative_words = 0
        for doc_id, size in rows * 2:
            if (fraction := (cumulative_words + size / 2) / targets[source]) <= 1:
                positions[doc_id].append(find_time_by_bisection(fraction, *schedule))
                sampled_words[doc_id] += size
            cumulative_words += size
    for row in jobs.mix_plan(docs_df).collect():
        assert (row.taken, row.positions) == (
            sampled_words[row.doc_id],
            pytest.approx(positions[row.doc_id]),
        )


def test_mix_order_follows_schedules(spark):
    rows = [
        (i, prose(i, 10), ("rising", "peak", "flat", "unused")[i % 4])
        for i in range(1600)
    ]
    docs_df = create_df_with_colliding_columns(spark, rows)
    schedules = schedules_by_name({"rising": (0, 2), "peak": (0, 2, 0), "flat": (1,)})
    mixed_rows = (
        mix_documents(docs_df, plan_mix(docs_df, schedules, budget=0.75))
        .select("source", "position")
        .collect()
    )
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    # The fraction of a source's words emitted by a given time equals the area under its schedule up to that time.
    for time, fractions in {
        0.25: (1 / 16, 1 / 8, 1 / 4),
        0.75: (9 / 16, 7 / 8, 3 / 4),
        1: (1, 1, 1),
    }.items():
        source_counts = Counter(
            row.source for row in mixed_rows if row.position <= time
        )
        assert source_counts == {
            source: 400 * fraction
            for source, fraction in zip(("rising", "peak", "flat"), fractions)
        }


def test_report_lists_all_documents_sorted_by_first_position(spark, data_dir):
    report = jobs.source_mix(spark, data_dir).collect()
    first_positions = [min(row.positions, default=2) for row in report]
    assert first_positions == sorted(first_positions) and len(report) == len(
        read_stored_rows(data_dir, "documents", "doc_id")
    )


def test_handles_edge_case_rows(spark, as_if_large):
    docs_df = create_df_with_colliding_columns(spark, make_edge_case_rows())
    plan_df = jobs.mix_plan(docs_df)
    assert_meets_targets(plan_df, make_edge_case_rows())
    mixed_df = mix_documents(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    word_count = sum(
        len(re.findall(WORD_PATTERN, text or ""))
        for text, in collect_sorted_rows(mixed_df, "text")
    )
    assert word_count == plan_df.selectExpr("sum(taken * repeats)").first()[0]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    plan_df = jobs.mix_plan(create_df_with_colliding_columns(spark, rows))
    assert collect_sorted_rows(plan_df, "target", "taken") == [(0, 0)] * len(rows)
    assert (
        mix_documents(create_df_with_colliding_columns(spark, rows), plan_df).count()
        == 0
    )
