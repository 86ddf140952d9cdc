import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import blocks, jobs, repeats
from rollcall.llm.suffix_array import suffix_array
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    read_stored_rows,
    create_df_with_colliding_columns,
)


@given(
    st.one_of(
        st.lists(st.integers(0, 1), max_size=90),
        st.lists(st.sampled_from([0, 7, 1 << 40]), max_size=40),
    )
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def brute_force_repeats(rows, length):
    """Yield ``(doc_id, n_bytes, spans, kept)``, removing ``length``-byte substrings seen under a lower ``doc_id``."""
    docs = [
        (row[0], math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for doc_id, sort_key, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                duplicate_mask[start : start + length] = b"\1" * length
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(duplicate_mask, np.uint8), prepend=0, append=0)
        ).tolist()
        deduplicated = bytes(
            itertools.compress(
                data, (not is_duplicate for is_duplicate in duplicate_mask)
            )
        )
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), deduplicated


def test_corpus_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(
            read_stored_rows(data_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.repeated_passages(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("length", "hot_pieces"), [(50, 50_000), (50, 3), (16, 40), (100, 50_000)]
)
def test_edge_cases_and_overlapping_passages_match_brute_force(
    spark, monkeypatch, length, hot_pieces
):
    monkeypatch.setattr(repeats, "HOT_PIECES", hot_pieces)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    rng = random.Random(length)
    passage = prose(30, 60).replace("a", "é")
    rows = make_edge_case_rows() + [
        (20, passage[: length - 1], None),
        (21, passage[length - 1 :], None),
        (22, passage, None),
        (23, "x" * 333, None),
        (24, prose(31, 30) * 3, None),
        (25, "\0" * 200, None),
        (26, "\0" * (length + 1), None),
    ]
    for doc_id in range(30, 90):
        offsets = [rng.randrange(len(passage)) for _ in range(3)]
        rows.append(
            (
                doc_id,
                "".join(
                    passage[offset : offset + length + rng.randint(-9, 30)]
                    for offset in offsets
                ),
                None,
            )
        )
    result = repeats.remove_repeats(
        create_df_with_colliding_columns(spark, rows), length
    ).collect()
    assert_same_rows(
        [(*row[:3], bytes(row.kept)) for row in result],
        brute_force_repeats(rows, length),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted_rows(
        repeats.remove_repeats(create_df_with_colliding_columns(spark, rows))
    ) == [(1, 0, (), b"")] * len(rows)
