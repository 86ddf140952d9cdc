"""Count term frequencies in a corpus by language and source.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each task pre-aggregates its own
texts with vectorized operations, so the shuffle carries one row per term and group rather than one per occurrence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import sums
from rollcall.llm.frames import utf8_bytes
from rollcall.llm.texts import split_at_offsets, flatten_texts, iter_row_ranges
from rollcall.session import repartition_scan

GROUP_COLUMNS = ["lang", "source"]

# A task merges its buffered counts once they reach this many rows, and flushes them unless fewer than half as many remain.
HELD_ROWS = 2_000_000
_ROWS_PER_BATCH = 1 << 16

# Maps each byte to its normalized form in a term, or to a space if it is a delimiter.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
        for byte in range(256)
    ],
    np.uint8,
)


def select_group_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and the UTF-8 bytes of ``text``, replacing nulls with empty values."""
    group_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in GROUP_COLUMNS
    )
    return docs.select(*group_cols, utf8_bytes().alias("text"))


class _TermCounts(NamedTuple):
    """Partial term and document counts, keyed by ``entry = term_id * len(groups) + group_id``."""

    terms: pa.Array
    groups: pa.Table
    entry: np.ndarray
    uses: np.ndarray
    documents: np.ndarray

    def batches(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.entry), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            term_ids, group_ids = np.divmod(self.entry[batch_slice], len(self.groups))
            key_columns = {
                name: self.groups[name].take(group_ids) for name in GROUP_COLUMNS
            }
            key_columns["term"] = self.terms.take(term_ids).cast(
                self.groups["lang"].type
            )
            rows = pa.table(
                {
                    **key_columns,
                    "count": self.uses[batch_slice],
                    "documents": self.documents[batch_slice],
                }
            )
            yield from rows.filter(pc.not_equal(rows["term"], "")).to_batches()


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _distinct_groups(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct groups in ``rows``, and each row's group id."""
    lang, source = (
        pc.dictionary_encode(rows[name].combine_chunks()).indices.to_numpy()
        for name in GROUP_COLUMNS
    )
    _, first_rows, group_ids = np.unique(
        lang.astype(np.int64) * len(rows) + source,
        return_index=True,
        return_inverse=True,
    )
    return rows.take(first_rows), group_ids


def _count_terms_in_rows(rows: pa.RecordBatch) -> _TermCounts:
    data, offsets = flatten_texts(rows["text"])
    term_lists = pc.ascii_split_whitespace(
        split_at_offsets(_BYTE_NORMALIZATION_TABLE[data], offsets)
    )
    terms = pc.dictionary_encode(pc.list_flatten(term_lists))
    groups, group_ids = _distinct_groups(pa.table(rows.select(GROUP_COLUMNS)))

    # Pack each occurrence's term, group and row into one integer, so a single sort orders by all three.
    row_indices = pc.list_parent_indices(term_lists).to_numpy()
    occurrence_keys = (
        terms.indices.to_numpy().astype(np.int64) * len(groups) + group_ids[row_indices]
    )
    occurrences = np.sort(occurrence_keys * len(rows) + row_indices)
    doc_starts = _run_starts(occurrences)
    keys = occurrences[doc_starts] // len(rows)
    key_starts = _run_starts(keys)
    term_freqs = np.diff(doc_starts[key_starts], append=len(occurrences))
    doc_freqs = np.diff(key_starts, append=len(keys))
    return _TermCounts(
        terms.dictionary, groups, keys[key_starts], term_freqs, doc_freqs
    )


def _merge_counts(partials: list[_TermCounts]) -> _TermCounts:
    terms = pc.dictionary_encode(
        pa.concat_arrays([partial.terms for partial in partials])
    )
    groups, group_id_map = _distinct_groups(
        pa.concat_tables(partial.groups for partial in partials)
    )
    term_id_map = terms.indices.to_numpy().astype(np.int64)
    remapped_keys = []
    for partial in partials:
        term_ids, group_ids = np.divmod(partial.entry, len(partial.groups))
        remapped_keys.append(
            term_id_map[term_ids] * len(groups) + group_id_map[group_ids]
        )
        term_id_map = term_id_map[len(partial.terms) :]
        group_id_map = group_id_map[len(partial.groups) :]

    keys = np.sort(np.concatenate(remapped_keys))
    keys = keys[_run_starts(keys)]
    merged = _TermCounts(
        terms.dictionary, groups, keys, np.zeros_like(keys), np.zeros_like(keys)
    )
    for partial, partial_keys in zip(partials, remapped_keys):
        positions = np.searchsorted(keys, partial_keys)
        merged.uses[positions] += partial.uses
        merged.documents[positions] += partial.documents
    return merged


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for row_range in iter_row_ranges(batch["text"]):
            buffer.append(_count_terms_in_rows(batch[row_range]))
            if sum(len(partial.entry) for partial in buffer) >= HELD_ROWS:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0].entry) >= HELD_ROWS:
                    yield from buffer.pop().batches()
    yield from _merge_counts(buffer).batches() if buffer else ()


def count_terms(docs: DataFrame, min_documents: int = 1) -> DataFrame:
    """Return ``lang, source, term, count`` for terms that occur in at least ``min_documents`` rows of their language.

    ``lang_count`` is the term's total count in the language, and ``is_first`` flags exactly one row per language
    and term. Zero counts are omitted. Every input row counts as a document, regardless of its id.
    """
    partial_counts = repartition_scan(select_group_texts(docs)).mapInArrow(
        _count_batches,
        "lang STRING, source STRING, term STRING, count BIGINT, documents BIGINT",
    )
    # The aggregation and windows share one shuffle. Common terms don't skew the windows: each has at most a row per source.
    counts = (
        partial_counts.repartition("lang", "term")
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(*sums(["count", "documents"]))
    )
    term_window = "OVER (PARTITION BY term, lang)"
    return (
        counts.selectExpr(
            *GROUP_COLUMNS,
            "term",
            "count",
            f"sum(count) {term_window} AS lang_count",
            f"source = min(source) {term_window} AS is_first",
            f"sum(documents) {term_window} AS documents",
        )
        .filter(f"documents >= {min_documents}")
        .drop("documents")
    )
