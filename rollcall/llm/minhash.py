"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's word shingles under each of many universal hash functions. The
fraction of positions at which two signatures match estimates the Jaccard similarity of the texts.

Exact duplicates are merged first. Texts that share an LSH band, and whose estimated similarity could meet the
threshold, then form candidate clusters. Only candidate texts are shuffled to their clusters for verification by
exact Jaccard similarity. A very large cluster of dissimilar texts, such as texts generated from one template, is
first re-bucketed by its rarest shingles (prefix filtering).
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import join_counted, text_digest, utf8_bytes, filter_by_ids
from rollcall.llm.linking import (
    Comparator,
    distinct_nodes,
    deduplicate_by_class,
    link_within_buckets,
    with_class_ids,
)
from rollcall.llm.prefix_filter import prefix_buckets
from rollcall.llm.texts import map_texts, shingle_hashes, iter_slices
from rollcall.operators.components import find_connected_components
from rollcall.session import repartition_scan, stage

# Pairs whose estimated similarity is up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 4
# Bytes of text per unit of weight when candidates are split into blocks.
_BYTES_PER_WEIGHT = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _shingle_keys(data: bytes, width: int) -> np.ndarray:
    """Return a 32-bit key per shingle. Words are hashed once and combined, so shingles are never materialized."""
    word_hashes = np.fromiter(map(zlib.crc32, data.lower().split()), np.uint64)
    keys = np.zeros(
        max(len(word_hashes) - width + 1, min(len(word_hashes), 1)), np.uint64
    )
    for offset in range(min(width, len(word_hashes))):
        keys += word_hashes[offset : offset + len(keys)]
        keys *= _HASH_MULTIPLIER
    return (keys >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class MinHasher:
    """MinHash and LSH parameters. The defaults miss 1 in 6,000 pairs at similarity 0.8, and almost none at 0.85."""

    shingle_words: int = 5
    bands: int = 22
    rows_per_band: int = 5
    seed: int = 1

    @property
    def permutations(self) -> int:
        return self.bands * self.rows_per_band

    def signer(self) -> Callable[[bytes], bytes]:
        """Return a function that computes a text's signature, keeping 16 bits of each minimum hash.

        All texts without words have the same signature.
        """
        multipliers, offsets = (
            np.random.PCG64(self.seed)
            .random_raw((2, self.permutations, 1))
            .astype(np.uint32)
        )
        multipliers |= 1

        def compute_signature(data: bytes) -> bytes:
            min_hashes = np.full(self.permutations, np.iinfo(np.uint32).max, np.uint32)
            for shingles in iter_slices(_shingle_keys(data, self.shingle_words), 1024):
                # For an odd a, a * x + b modulo 2^32 is a permutation whose upper bits are a universal hash.
                permuted = multipliers * shingles
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            return min_hashes.astype(">u2").tobytes()

        return compute_signature

    def signature(self, text: str | Column) -> Column:
        """Return the signature of each full text as a binary column. Null is treated as empty text."""
        return map_texts(text, self.signer, "BINARY")

    def likeness(self, first: str | Column, second: str | Column) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""

        @F.arrow_udf("DOUBLE")
        def match_fraction(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (self.as_matrix(left) == self.as_matrix(right)).mean(axis=1)
            )

        return match_fraction(first, second)

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
            -1, self.permutations
        )

    def band_keys(self, signature: str) -> Column:
        band_bytes = 2 * self.rows_per_band
        return F.array(
            *(
                F.xxhash64(
                    F.lit(band),
                    F.substring(signature, 1 + band * band_bytes, band_bytes),
                )
                for band in range(self.bands)
            )
        )


def _candidate_clusters(
    nodes: DataFrame, hasher: MinHasher, threshold: float
) -> DataFrame:
    """Return the ``node`` and cluster id (``bucket``) of each text that may have a near duplicate."""
    relaxed_threshold = threshold - _STANDARD_ERRORS * math.sqrt(
        threshold * (1 - threshold) / hasher.permutations
    )

    def compare_signatures(values: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = hasher.as_matrix(values)
        min_matches = relaxed_threshold * hasher.permutations
        return (
            lambda member, others: np.count_nonzero(
                signatures[others] == signatures[member], axis=1
            )
            >= min_matches
        )

    bands = nodes.select(
        F.explode(hasher.band_keys("signature")).alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
    )
    signatures = nodes.selectExpr("node", "signature AS value")
    # Treat a large unresolved bucket as one cluster to avoid comparing all its signatures pairwise.
    links = link_within_buckets(
        bands,
        compare_signatures,
        signatures,
        lambda members: members.selectExpr("pivot AS a", "node AS b"),
    )
    return (
        find_connected_components(links)
        .selectExpr("root AS bucket", "explode(array(node, root)) AS node")
        .distinct()
    )


def _shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return the distinct shingle hashes. Texts without words all get the same sentinel hash."""
    hashes = shingle_hashes(data, width).view(np.int64)
    return np.unique(hashes) if len(hashes) else np.zeros(1, np.int64)


def _jaccard_comparator(shingle_words: int, threshold: float) -> Comparator:
    def compare_texts(texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = [_shingle_set(text.as_py(), shingle_words) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        shared_ids = [
            ids[doc_freqs[ids] > 1]
            for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]
        shared_sizes = np.array(list(map(len, shared_ids)))
        in_member = np.zeros(len(doc_freqs), bool)

        def is_linked(member: int, others: np.ndarray) -> np.ndarray:
            def meets_threshold(overlap: np.ndarray) -> np.ndarray:
                return overlap / (sizes[member] + sizes[others] - overlap) >= threshold

            # Shingles shared with any text bound the overlap; count it exactly only where that bound is high enough.
            overlap = np.minimum(shared_sizes[member], shared_sizes[others])
            candidates = np.flatnonzero(meets_threshold(overlap))
            in_member[shared_ids[member]] = True
            overlap[candidates] = [
                np.count_nonzero(in_member[shared_ids[other]])
                for other in others[candidates]
            ]
            in_member[shared_ids[member]] = False
            return meets_threshold(overlap)

        return is_linked

    return compare_texts


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    comparator = _jaccard_comparator(shingle_words, threshold)

    def link_with_prefix_filter(members: DataFrame) -> DataFrame:
        elements = map_texts(
            "value",
            lambda: lambda data: _shingle_set(data, shingle_words),
            "ARRAY<BIGINT>",
        )
        members = stage(
            members.drop("pivot").distinct().withColumn("elements", elements),
            "shingles",
        )
        buckets = stage(
            prefix_buckets(members, threshold).join(
                members.select("node", "weight"), "node"
            ),
            "regrouped",
        )
        return link_within_buckets(buckets, comparator, members.select("node", "value"))

    return link_within_buckets(candidates, comparator, texts, link_with_prefix_filter)


def _signature_columns(hasher: MinHasher) -> list[str | Column]:
    """Return the columns that represent a document in place of its text: id, digest, size and signature."""
    size = F.length(utf8_bytes()).alias("bytes")
    return [
        "doc_id",
        text_digest().alias("node"),
        size,
        hasher.signature("text").alias("signature"),
    ]


def _link_similar_nodes(
    docs: DataFrame, nodes: DataFrame, hasher: MinHasher, threshold: float
) -> DataFrame:
    """Return links that connect near duplicates among the distinct texts of ``docs``."""
    clusters = _candidate_clusters(nodes, hasher, threshold).join(
        nodes.select("node", "first_id", "bytes"), "node"
    )
    candidates = stage(
        clusters.selectExpr(
            "bucket",
            "node",
            "first_id AS doc_id",
            f"1 + bytes div {_BYTES_PER_WEIGHT} AS weight",
        ),
        "candidates",
    )
    texts = filter_by_ids(docs, candidates).select(
        text_digest().alias("node"), utf8_bytes().alias("value")
    )
    return _verify_candidates(
        candidates.drop("doc_id"), texts, hasher.shingle_words, threshold
    )


def minhash_classes(
    docs: DataFrame, hasher: MinHasher = MinHasher(), threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of similar texts.

    Texts are similar if the Jaccard similarity of their shingle sets is at least ``threshold``. Null and blank
    texts are similar to each other. Duplicate input rows each produce an output row. ``class_id`` is null only
    if every id in the class is null.
    """
    signatures = stage(
        repartition_scan(docs.select("doc_id", "text")).select(
            *_signature_columns(hasher)
        ),
        "signatures",
    )
    nodes = distinct_nodes(signatures, "bytes", "signature")
    links = _link_similar_nodes(docs, nodes, hasher, threshold)
    return with_class_ids(signatures.select("doc_id", "node"), nodes, links).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinHasher = MinHasher(), threshold: float = 0.8
) -> DataFrame:
    """Return one unchanged row per near-duplicate class: the document with the smallest id."""
    return deduplicate_by_class(docs, minhash_classes(docs, hasher, threshold))


def compare_fingerprints(
    docs: DataFrame,
    revisions: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = 0.8,
) -> DataFrame:
    """Estimate each document's similarity to its revision and to another document, and assign its class.

    ``revisions`` contains every row of ``docs``, plus its ``edited`` text and the ``text_digest`` of the ``other``
    document. The result replaces those two columns and ``text`` with ``signature``, ``edited_signature``,
    ``near_edited``, ``near_other`` and ``class_id``, and keeps any other columns. Null text is treated as empty,
    and each row is compared independently of its id. Signatures are reused rather than recomputed.
    """
    signature_cols = [
        *_signature_columns(hasher),
        hasher.signature("edited").alias("edited_signature"),
        "other",
    ]
    passthrough = revisions.drop("text", "edited", "other")
    signatures = stage(
        revisions.select(
            *signature_cols, F.struct(*passthrough.columns).alias("carried")
        ),
        "signatures",
    )
    nodes = distinct_nodes(signatures, "bytes", "signature")
    classified = with_class_ids(
        signatures, nodes, _link_similar_nodes(docs, nodes, hasher, threshold)
    )
    other_signatures = nodes.selectExpr(
        "node AS other", "signature AS other_signature", "copies"
    )
    paired = join_counted(
        classified, other_signatures, "other", counted_by="copies", spread_by=["doc_id"]
    )
    added_cols = [
        "signature",
        "edited_signature",
        "near_edited",
        "near_other",
        "class_id",
    ]
    return paired.withColumns(
        {
            f"near_{name}": hasher.likeness("signature", f"{name}_signature")
            for name in ("edited", "other")
        }
    ).select(
        *(
            F.col("carried")[name].alias(name)
            for name in passthrough.drop(*added_cols).columns
        ),
        *added_cols,
    )
