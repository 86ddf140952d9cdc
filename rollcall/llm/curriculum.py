"""Mix data sources using weights that vary over the course of training.

Training time runs from 0 to 1. A source's ``schedule`` lists its weight at evenly spaced times, with linear
interpolation in between. The schedule's integral determines the source's target word count; its cumulative
integral, scaled to that target, is the demand for the source up to a given time. Each source's documents are
concatenated in a seeded order, repeated on each pass, and a document's ``position`` is the time at which demand
reaches its midpoint. Sorting by position interleaves the sources as scheduled. Only built-in expressions are used.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs, numbers, quote
from rollcall.llm.frames import join_columns, join_counted, with_prefix_sums
from rollcall.session import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds ``schedule`` to the sources table (``source``, ``source_size``, ``rank`` in code point order, nulls last).
ScheduleAssigner = Callable[[DataFrame], DataFrame]


def schedules_by_name(
    by_source: dict[str, Sequence[float]], default: Sequence[float] = (0.0,)
) -> ScheduleAssigner:
    """Return an assigner that looks up schedules by source name, falling back to ``default``."""
    map_entries = ", ".join(
        f"{quote(name)}, {_schedule_literal(schedule)}"
        for name, schedule in by_source.items()
    )
    schedule_sql = (
        f"coalesce(try_element_at(map({map_entries}), source), {_schedule_literal(default)})"
        if by_source
        else _schedule_literal(default)
    )
    return lambda sources: sources.withColumn("schedule", F.expr(schedule_sql))


def round_robin_schedules(schedules: Sequence[Sequence[float]]) -> ScheduleAssigner:
    """Return an assigner that distributes the schedules round-robin over the sources in code point order."""
    schedule_sql = f"get(array({', '.join(map(_schedule_literal, schedules))}), int(rank % {len(schedules)}))"
    return lambda sources: sources.withColumn("schedule", F.expr(schedule_sql))


def _schedule_literal(schedule: Sequence[float]) -> str:
    if not schedule or min(schedule) < 0:
        raise ValueError("a schedule needs at least one weight, and none below zero")
    return numbers(schedule, "DOUBLE")


def _doc_key_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": F.xxhash64("text"),
    }


def plan_mix(
    docs: DataFrame,
    assign_schedules: ScheduleAssigner,
    *,
    budget: float = 1.0,
    max_passes: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``size`` in words, ``source_size``, ``target``, ``positions`` and words ``taken``.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is capped at
    ``max_passes`` times the source size, and the excess is redistributed to the other sources by weight.
    Documents are never split, so a source misses its target by at most half a document. A null source is
    treated like any other. Duplicate rows (same ID, source and text, compared null-safely) share one plan row
    with their count in ``repeats``; every copy counts, and all are selected or skipped together. The order
    depends only on ``seed`` and the rows, so reruns are deterministic.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        *(value.alias(name) for name, value in _doc_key_columns().items()),
        word_count.alias("size"),
    )
    unique_docs = stage(
        doc_sizes.groupBy(doc_sizes.columns).agg(*exprs("count(*) AS repeats")), "sizes"
    )

    source_order = [F.asc_nulls_last("source")]
    totals = unique_docs.groupBy("source").agg(
        *exprs("sum(size * repeats) AS source_size", "count(*) AS units")
    )
    sources = with_prefix_sums(
        totals, source_order, rank="1", source_start="source_size"
    )
    sources = _with_targets(
        _with_schedule_integrals(assign_schedules(sources)), budget, max_passes
    )

    shuffled = unique_docs.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    doc_offsets = with_prefix_sums(
        shuffled, [*source_order, "lot", "doc_id", "text_hash"], start="size * repeats"
    )
    # Wrap the join key in a struct to make the join null-safe.
    doc_offsets, sources = (
        df.withColumn("source_key", F.struct("source")) for df in (doc_offsets, sources)
    )
    joined = join_counted(
        doc_offsets,
        sources.drop("source"),
        "source_key",
        counted_by="units",
        spread_by=["lot"],
    )

    midpoints = F.expr(
        f"transform(sequence(0, {math.ceil(max_passes) - 1}),"
        " pass -> pass * source_size + start - source_start + size * repeats / 2)"
    )
    within_target = F.filter(
        midpoints,
        lambda midpoint: (midpoint <= F.col("target")) & (F.col("target") > 0),
    )
    positions = F.transform(
        within_target,
        lambda midpoint: _invert_schedule_integral(
            midpoint / F.col("target") * F.element_at("areas", -1)
        ),
    )
    plan = joined.select(
        *_doc_key_columns(),
        "repeats",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return plan.withColumn("taken", F.col("size") * F.size("positions"))


def mix_documents(
    docs: DataFrame, plan: DataFrame, position_col: str = "position"
) -> DataFrame:
    """Return the documents in training order, with one row per ``plan_mix`` position, stored in ``position_col``."""
    joined = join_columns(
        docs,
        plan.select(*_doc_key_columns(), F.col("positions").alias(position_col)),
        _doc_key_columns(),
    )
    return joined.withColumn(position_col, F.explode(position_col)).orderBy(
        position_col, "doc_id"
    )


def _with_schedule_integrals(sources: DataFrame) -> DataFrame:
    """Add ``areas``, the schedule's cumulative integral at each knot, and ``weight``, the schedule's mean."""
    knots_sql = "IF(size(schedule) = 1, concat(schedule, schedule), schedule)"
    areas_sql = """aggregate(
        sequence(1, size(schedule) - 1), array(0D),
        (sums, at) -> array_append(sums, sums[at - 1] + (schedule[at - 1] + schedule[at]) / 2))"""
    return (
        sources.withColumn("schedule", F.expr(knots_sql))
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(areas) - 1)"))
    )


def _with_targets(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until the uncapped sources fill the budget."""
    cap = f"source_size * {max_passes}D"
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"weight > 0 AND {cap} <= {words_per_weight!r}D * weight"
        num_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(source_size) * {budget}D - sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.expr(f"least({cap}, {words_per_weight!r}D * weight)")
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _invert_schedule_integral(area: Column) -> Column:
    """Return the time at which the row's schedule integral reaches ``area``, by solving a quadratic in one segment."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    num_segments = F.size(areas) - 1
    segment = (
        F.least(
            F.greatest(F.size(F.filter(areas, lambda x: x < area)), F.lit(1)),
            num_segments,
        )
        - 1
    )
    remaining_area = area - areas[segment]
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - start_weight
    current_weight = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    segment_fraction = F.coalesce(
        F.try_divide(2 * remaining_area, start_weight + current_weight), F.lit(0.0)
    )
    return F.least((segment + segment_fraction) / num_segments, F.lit(1.0))
