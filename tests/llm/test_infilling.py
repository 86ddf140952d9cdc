import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.definitions import INFILLED_DIGESTS
from rollcall.llm.infilling import (
    InfillRules,
    fill_in_middle,
    restore_text,
    split_units,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_matches_documents_sql,
    make_edge_case_rows,
    prose,
    run_as_stream,
    create_df_with_colliding_columns,
)

UNIT_PATTERNS = {
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"(?s).",
    "line": r"[^\n]*\n|[^\n]+",
}
OUTPUT_COLUMNS = "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"

# Synthetic texts with sentinels, partial sentinels, and characters adjacent to the ASCII letter ranges.
EDGE_CASE_TEXTS = [
    "a <M> b",
    "<P",
    "P> <",
    "<<S M>>",
    "@AZ[`az{",
    "é\r\nß\n\n",
    "x",
    "<p><s><m>",
    "é👩‍👩‍👧",
]


def make_rows_with_edge_case_texts() -> list[tuple]:
    return make_edge_case_rows() + [
        (100 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS * 12)
    ]


def reference_infill(doc_id, text, rules: InfillRules) -> tuple:
    units = re.findall(UNIT_PATTERNS[rules.unit], text := text or "")
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in rules.sentinels)
        or draws[2] % 100 >= rules.rearranged_percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    segments = ["".join(part) for part in (units[:low], units[low:high], units[high:])]
    prefix, middle, suffix = (
        sentinel + segment for sentinel, segment in zip(rules.sentinels, segments)
    )
    form, context = (
        ("spm", suffix + prefix)
        if draws[3] % 100 < rules.suffix_first_percent
        else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        len(units),
        form,
        len(segments[0]),
        len(segments[1]),
        context + middle,
    )


@given(
    st.lists(st.text(st.sampled_from("aZ@[`{ \n\0é𝄞")) | st.text(), min_size=1),
    st.sampled_from(sorted(UNIT_PATTERNS)),
)
def test_split_units_matches_regex_on_sliced_array(texts, unit):
    units = split_units(pa.array(["before", *texts, "after"])[1:-1], unit)
    assert units.to_pylist() == [
        re.findall(UNIT_PATTERNS[unit], text) for text in texts
    ]


def test_corpus_matches_reference_sql_and_configured_rates(spark, data_dir):
    digests_df = jobs.infilled_digests(spark, data_dir)
    assert_matches_documents_sql(digests_df, INFILLED_DIGESTS, data_dir)
    form_counts = Counter(form for form, in collect_sorted_rows(digests_df, "form"))
    rates = [
        form_counts[form] / form_counts.total() for form in ("plain", "spm", "psm")
    ]
    assert rates == pytest.approx([0.1, 0.18, 0.72], abs=0.04)


def test_edge_cases_match_reference_sql(spark, tmp_path):
    create_df_with_colliding_columns(
        spark, make_rows_with_edge_case_texts()
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_documents_sql(
        jobs.infilled_digests(spark, str(tmp_path)), INFILLED_DIGESTS, str(tmp_path)
    )


@pytest.mark.parametrize(
    "rules",
    [
        InfillRules(),
        InfillRules("character", 100, 50, seed=7),
        InfillRules("line", 50, 100, sentinels=("<|prefix|>", "<|middle|>", "§")),
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, rules):
    rows = make_rows_with_edge_case_texts()
    docs = create_df_with_colliding_columns(spark, rows)
    infilled_df = fill_in_middle(docs, rules)
    assert_same_rows(
        collect_sorted_rows(infilled_df, *OUTPUT_COLUMNS),
        [reference_infill(doc_id, text, rules) for doc_id, text, _ in rows],
    )
    restored_df = infilled_df.select("doc_id", "output", "form").select(
        "doc_id", restore_text(rules)
    )
    assert_same_rows(
        collect_sorted_rows(restored_df),
        [(doc_id, text or "") for doc_id, text, _ in rows],
    )
    assert infilled_df.columns == [*docs.columns, "prefix_chars", "middle_chars"]
    assert infilled_df.filter("_infilled != 'junk'").isEmpty()


def test_large_arrow_batch_preserves_row_alignment(spark):
    text = prose(1, 150_000)
    rows = [(i, text[i:] if i % 3 else "", None) for i in range(12)]
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    try:
        infilled_rows = collect_sorted_rows(
            fill_in_middle(create_df_with_colliding_columns(spark, rows).coalesce(1)),
            *OUTPUT_COLUMNS,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")
    assert_same_rows(
        infilled_rows,
        [reference_infill(doc_id, text, InfillRules()) for doc_id, text, _ in rows],
    )


def test_streaming_output_matches_reference(spark, tmp_path):
    rows = make_rows_with_edge_case_texts()
    infilled_rows = collect_sorted_rows(
        run_as_stream(
            create_df_with_colliding_columns(spark, rows), fill_in_middle, tmp_path
        ),
        *OUTPUT_COLUMNS,
    )
    assert_same_rows(
        infilled_rows,
        [reference_infill(doc_id, text, InfillRules()) for doc_id, text, _ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(create_df_with_colliding_columns(spark, [])).count() == 0


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "page"},
        {"sentinels": ("<P>", "<P>", "<S>")},
        {"sentinels": ("||", "<M>", "<S>")},
        {"sentinels": ("", "<M>", "<S>")},
    ],
)
def test_rejects_unknown_unit_and_ambiguous_sentinels(options):
    with pytest.raises(ValueError):
        InfillRules(**options)
