"""SimHash near-duplicate detection, using Golay-code bucket keys to find fingerprints within a small Hamming distance.

A fingerprint is split into three segments of two blocks each. Each hash table is keyed on the Golay indices of one
segment, which tolerate two bit errors, plus some other blocks that must match exactly. By the pigeonhole principle,
a few tables cover every distribution of the allowed errors. Fingerprints that share a key are then compared.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm import golay
from rollcall.llm.linking import (
    distinct_nodes,
    deduplicate_by_class,
    link_within_buckets,
    with_class_ids,
)
from rollcall.llm.texts import map_texts, shingle_hashes, iter_slices
from rollcall.session import repartition_scan, stage

_BLOCK_BOUNDARIES = (0, 11, 22, 33, 43, 54, 64)
_BLOCKS, _SEGMENTS = range(6), range(3)

# The segment to Golay-decode, and the blocks that must match exactly.
TableSpec = tuple[int, tuple[int, ...]]


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer, or 0 if it has no words.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    hashes = shingle_hashes(data, shingle_words).astype("<u8")
    bit_counts = np.zeros(64, np.int64)
    for chunk in iter_slices(hashes, 1 << 15):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def choose_tables(max_distance: int) -> list[TableSpec]:
    """Greedily choose tables with the longest possible keys, covering every pattern of ``max_distance`` bit errors."""

    def tolerates(table: TableSpec, errors: tuple[int, ...]) -> bool:
        segment, exact_blocks = table
        segment_errors = sum(block // 2 == segment for block in errors)
        return segment_errors <= golay.TOLERATED_ERRORS and not set(exact_blocks) & set(
            errors
        )

    for num_exact in (4, 3, 2, 1, 0):
        candidates = [
            (segment, exact_blocks)
            for segment in _SEGMENTS
            for exact_blocks in itertools.combinations(
                (block for block in _BLOCKS if block // 2 != segment), num_exact
            )
        ]
        uncovered, chosen = (
            list(itertools.combinations_with_replacement(_BLOCKS, max_distance)),
            [],
        )
        if all(
            any(tolerates(table, errors) for table in candidates)
            for errors in uncovered
        ):
            while uncovered:
                chosen.append(
                    max(
                        candidates,
                        key=lambda table: sum(
                            tolerates(table, errors) for errors in uncovered
                        ),
                    )
                )
                uncovered = [
                    errors for errors in uncovered if not tolerates(chosen[-1], errors)
                ]
            return chosen
    raise ValueError(f"three segments cannot absorb {max_distance} errors")


def _block_mask_and_shift(
    first_block: int, end_block: int
) -> tuple[np.uint64, np.uint64]:
    """Return the bit mask for a range of blocks, and the position of its lowest bit."""
    low = _BLOCK_BOUNDARIES[first_block]
    high = _BLOCK_BOUNDARIES[end_block]
    return np.uint64((1 << high) - (1 << low)), np.uint64(low)


def bucket_keys(fingerprints: np.ndarray, tables: list[TableSpec]) -> np.ndarray:
    """Compute six bucket keys per table for each fingerprint.

    A key holds the exact-match blocks, with the table index and a Golay index in place of the decoded segment.
    """
    keys = []
    for table_index, (segment, exact_blocks) in enumerate(tables):
        mask, shift = _block_mask_and_shift(2 * segment, 2 * segment + 2)
        indices = golay.nearby_codeword_indices((fingerprints & mask) >> shift).astype(
            np.uint64
        )
        exact_bits = fingerprints & sum(
            (_block_mask_and_shift(block, block + 1)[0] for block in exact_blocks),
            np.uint64(0),
        )
        keys.append(
            exact_bits[:, None]
            | (indices | np.uint64(table_index << golay.INDEX_BITS)) << shift
        )
    return np.concatenate(keys, axis=1)


def _bucket_keys_column(column: str, max_distance: int) -> Column:
    tables = choose_tables(max_distance)

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = bucket_keys(fingerprints.to_numpy().view(np.uint64), tables).view(
            np.int64
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        )

    return F.array_distinct(compute_keys(column))


def link_fingerprints(nodes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``a, b`` connecting all distinct ``node`` fingerprints within Hamming distance ``max_distance``."""

    def build_matcher(
        fingerprints: pa.Array,
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        bits = fingerprints.to_numpy().view(np.uint64)
        return (
            lambda index, candidates: np.bitwise_count(bits[candidates] ^ bits[index])
            <= max_distance
        )

    buckets = nodes.select(
        F.explode(_bucket_keys_column("node", max_distance)).alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
    )
    return link_within_buckets(buckets, build_matcher)


def simhash_classes(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits (up to 8), with no false negatives.
    Null and blank texts have fingerprint 0, which is linked like any other. Duplicate rows are preserved.
    ``class_id`` is null only if every id in the class is null.
    """
    simhash = map_texts(
        "text", lambda: lambda data: fingerprint(data, shingle_words), "BIGINT"
    )
    fingerprints = stage(
        repartition_scan(docs.select("doc_id", "text")).select(
            "doc_id", simhash.alias("node")
        ),
        "fingerprints",
    )
    nodes = distinct_nodes(fingerprints)
    classes = with_class_ids(
        fingerprints, nodes, link_fingerprints(nodes, max_distance)
    )
    return classes.selectExpr("doc_id", "node AS fingerprint", "class_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row per near-duplicate class: the document with the smallest id."""
    return deduplicate_by_class(
        docs,
        simhash_classes(docs, shingle_words=shingle_words, max_distance=max_distance),
    )
