import random
import re
from collections import Counter, defaultdict

import pytest

from rollcall.llm import divergence, jobs, term_counts, texts
from rollcall.llm.definitions import SOURCE_DIVERGENCES
from rollcall.llm.divergence import AuditRules, audit_sources
from rollcall.llm.term_counts import count_terms
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_matches_documents_sql,
    make_edge_case_rows,
    create_df_with_colliding_columns,
)

DOCUMENTS_WITH_LANG_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang STRING"


def reference_audit(rows, rules: AuditRules) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, source, lang in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_scaled_shares(
        term_freqs: Counter, vocabulary: list[str]
    ) -> dict[str, int]:
        total = sum(term_freqs[term] + rules.smoothing for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_freqs[term] + rules.smoothing) // total
            for term in vocabulary
        }

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    result = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= rules.min_documents
        ]
        shares_by_source = {
            source: compute_scaled_shares(term_freqs, vocabulary)
            for source, term_freqs in sources.items()
        }
        q = compute_scaled_shares(sum(sources.values(), Counter()), vocabulary)
        for source, p in shares_by_source.items():
            pairs = {
                other: sum(
                    term_divergence(p[t], shares_by_source[other][t])
                    for t in vocabulary
                )
                for other in sources
                if other != source
            }
            terms = {
                term: term_divergence(p[term], q[term])
                for term in vocabulary
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, rules.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return result


def make_varied_rows() -> list[tuple]:
    """Return edge-case rows plus skewed, identical and term-free sources, and languages with no vocabulary or one source."""
    rng = random.Random(1)
    words = [
        "The",
        "the",
        "É",
        "é",
        "𝄞",
        "￮",
        "a b",
        "x_y",
        "q1r",
        *(a + b for a in "bcdfgh" for b in "aeiou"),
    ]
    rows = [(*row, lang) for row in make_edge_case_rows() for lang in ("en", None)]
    for doc_id in range(300):
        source = rng.choice(["hot"] * 4 + [None, "", "é", *"ABCDE"])
        source_words = random.Random(source or "").sample(words, 20)
        rows.append(
            (
                doc_id,
                rng.choice(" ,\n").join(rng.choices(source_words, k=12)),
                source,
                rng.choice(["en", "", None]),
            )
        )
    rows += [
        (0, "ba be bi", duplicate_source, "en")
        for duplicate_source in ("twin 1", "twin 2")
        for _ in range(3)
    ]
    rows += [
        (0, "123", "mute", "en"),
        (0, "rare", "A", "xx"),
        (0, None, "B", "xx"),
        *[(0, "alone", "A", "yy")] * 10,
    ]
    return rows


def test_corpus_matches_reference_sql(spark, data_dir):
    audit_df = jobs.source_divergences(spark, data_dir)
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_documents_sql(audit_df, SOURCE_DIVERGENCES, data_dir)


def test_edge_cases_match_reference_sql(spark, tmp_path):
    create_df_with_colliding_columns(
        spark, make_varied_rows(), DOCUMENTS_WITH_LANG_SCHEMA
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_documents_sql(
        jobs.source_divergences(spark, str(tmp_path)), SOURCE_DIVERGENCES, str(tmp_path)
    )


@pytest.mark.parametrize(
    "rules",
    [
        AuditRules(groups_per_block=3, terms_per_block=4),
        AuditRules(
            min_documents=30,
            smoothing=1,
            top_terms=3,
            groups_per_block=1,
            terms_per_block=1,
        ),
    ],
)
def test_audit_matches_reference_regardless_of_block_size(spark, as_if_large, rules):
    rows = make_varied_rows()
    assert_same_rows(
        collect_sorted_rows(
            audit_sources(
                create_df_with_colliding_columns(
                    spark, rows, DOCUMENTS_WITH_LANG_SCHEMA
                ),
                rules,
            )
        ),
        reference_audit(rows, rules),
    )


def test_term_counts_are_unchanged_when_task_buffer_overflows(spark, monkeypatch):
    docs = create_df_with_colliding_columns(
        spark, make_varied_rows(), DOCUMENTS_WITH_LANG_SCHEMA
    )
    expected = collect_sorted_rows(count_terms(docs, min_documents=3))
    monkeypatch.setattr(texts, "RANGE_BYTES", 200)
    monkeypatch.setattr(term_counts, "HELD_ROWS", 100)
    assert collect_sorted_rows(count_terms(docs, min_documents=3)) == expected


def test_scaled_share_is_exact_for_counts_in_the_trillions(spark):
    count = 3_333_333_333_331
    total = 10**13 - 2 * 10**8
    vocabulary_size = 10**8
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, {vocabulary_size}L AS vocabulary"
    )
    assert collect_sorted_rows(
        counts_df.selectExpr(divergence._scaled_share("count", "total", AuditRules()))
    ) == [(333_333_334,)]


def test_plan_avoids_cross_joins_and_limits_terms_before_shuffle(
    spark, data_dir, capsys
):
    jobs.source_divergences(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        not re.search("CartesianProduct|NestedLoop", plan)
        and "row_number(), 10, Partial" in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_sources(
                create_df_with_colliding_columns(spark, [], DOCUMENTS_WITH_LANG_SCHEMA)
            )
        )
        == []
    )
