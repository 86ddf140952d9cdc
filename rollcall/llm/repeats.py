"""Exact substring deduplication: remove passages that occur in an earlier document, using a sharded suffix array.

A *window* is the substring of the minimum match length that starts at a given byte. Its *anchor* (a minimizer) is
the smallest hash among its substrings of about half that length, so identical windows always have the same anchor
and adjacent windows usually do.

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate, which filters out
   most of the text while shuffling less than one byte per input byte.
2. Extract each run of windows with the same anchor as a *chunk* (``piece`` in the schemas) and send it to that
   anchor's shard. This co-locates suffixes that could match, so no global sort across shards is needed.
3. In each shard, sort the chunks' suffixes with the difference-cover algorithm and compare adjacent prefixes to
   find the earliest document containing each window. Hot anchors, which are too frequent for one task, take a
   separate exact path that uses Spark's partial aggregation.
4. Send the repeated windows back to their source texts and remove the bytes they cover.

Hashes are used only for routing. Every removal is based on comparing the actual bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Block,
    pack_blocks,
    decode_messages,
    build_records,
    encode_messages,
)
from rollcall.llm.frames import join_counted
from rollcall.llm.suffix_array import find_min_owners
from rollcall.session import (
    RollingCheckpoint,
    get_shuffle_partitions,
    stage,
    temporary_stages,
)

# An anchor with at least this many chunks is a hot key that would make its shard too large.
HOT_PIECES = 50_000

_SLICE_BYTES = 1 << 16
_CHUNKS_PER_SORT = 4096
# Maximum number of windows per chunk. One mask bit per window marks whether it is repeated.
_MASK_BITS = 32
_MAX_DOC_ID = np.iinfo(np.int64).max
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u8"), ("uses", "u2")])
_REPEAT_DTYPE = np.dtype([("start", "u4"), ("mask", "u4")])
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


class _Chunker(NamedTuple):
    """Splits texts into chunks of overlapping ``length``-byte windows."""

    length: int

    @property
    def seed_bytes(self) -> int:
        return self.length // 16 * 8

    @property
    def max_windows(self) -> int:
        return min(self.length - self.seed_bytes + 1, _MASK_BITS)

    @property
    def piece_bytes(self) -> int:
        return self.length + self.max_windows - 1

    @property
    def layout(self) -> np.dtype:
        """Record dtype of a chunk. ``content`` holds the window count followed by the zero-padded bytes."""
        return np.dtype(
            [
                ("route", "u4"),
                ("doc_id", "i8"),
                ("start", "u4"),
                ("content", "u1", 1 + self.piece_bytes),
            ]
        )

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every window."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIERS[0]
        words ^= words >> np.uint64(29)
        num_seeds = len(data) - self.seed_bytes + 1
        hashes = np.zeros(num_seeds, np.uint64)
        for offset in range(0, self.seed_bytes, 8):
            hashes += words[offset : offset + num_seeds]
            hashes *= _HASH_MULTIPLIERS[1]
        covered = 1
        seeds_per_window = self.length - self.seed_bytes + 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start, window count and anchor. Every window inside a text is in exactly one chunk."""
        slice_runs = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        boundaries = np.sort(np.concatenate([block.ends, block.ends - self.length + 1]))
        for offset in range(0, len(block.data) - self.length + 1, _SLICE_BYTES):
            anchors = self.anchors(
                block.data[offset : offset + _SLICE_BYTES + self.length - 1]
            )
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [offset, offset + len(is_start)])
                    )
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            counts = np.diff(starts, append=len(is_start))
            for start, count in zip(
                starts[counts > self.max_windows], counts[counts > self.max_windows]
            ):
                is_start[start : start + count : self.max_windows] = True
            starts = np.flatnonzero(is_start)
            slice_runs.append(
                (
                    offset + starts,
                    np.diff(starts, append=len(is_start)),
                    anchors[starts],
                )
            )
        starts, counts, anchors = map(np.concatenate, zip(*slice_runs))
        in_bounds = starts + self.length <= block.ends[block.owners(starts)]
        return starts[in_bounds], counts[in_bounds], anchors[in_bounds]

    def pieces(self, block: Block, target_anchors: np.ndarray) -> np.ndarray:
        """Extract the chunks of a block whose anchor is in ``target_anchors``."""
        starts, counts, anchors = self.runs(block)
        is_target = np.isin(anchors, target_anchors)
        starts = starts[is_target]
        counts = counts[is_target]
        padded = np.append(block.data, np.zeros(self.piece_bytes, np.uint8))
        content = sliding_window_view(padded, self.piece_bytes)[starts]
        content *= np.arange(self.piece_bytes) < (counts + self.length - 1)[:, None]
        doc_ids = block.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[block.owners(starts)]
        content = np.column_stack([counts.astype(np.uint8), content])
        return build_records(
            self.layout, _partition_hashes(anchors[is_target]), doc_ids, starts, content
        )

    def repeated_windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a bitmask per chunk of the windows that also occur in a document with a smaller id.

        Identical chunks are deduplicated before sorting.
        """
        contents = (
            np.ascontiguousarray(chunks["content"])
            .view(f"V{1 + self.piece_bytes}")
            .ravel()
        )
        distinct, inverse = np.unique(contents, return_inverse=True)
        first_ids = np.full(len(distinct), _MAX_DOC_ID)
        np.minimum.at(first_ids, inverse, chunks["doc_id"])

        distinct = distinct.view(np.uint8).reshape(len(distinct), -1)
        counts = distinct[:, 0].astype(np.int64)
        sizes = counts + self.length - 1
        data = distinct[:, 1:][np.arange(self.piece_bytes) < sizes[:, None]]
        is_window = np.arange(_MASK_BITS) < counts[:, None]
        starts = ((np.cumsum(sizes) - sizes)[:, None] + np.arange(_MASK_BITS))[
            is_window
        ]
        earliest_ids = np.full(is_window.shape, _MAX_DOC_ID)
        earliest_ids[is_window] = find_min_owners(
            data, starts, np.repeat(first_ids, counts), self.length
        )
        return (
            np.packbits(
                earliest_ids[inverse] < chunks["doc_id"][:, None],
                axis=1,
                bitorder="little",
            )
            .view("<u4")
            .ravel()
        )


def _partition_hashes(anchors: np.ndarray) -> np.ndarray:
    """Rehash anchors for even partitioning. Anchors are minima, so they skew toward small values."""
    return (anchors * _HASH_MULTIPLIERS[0] >> np.uint64(32)).astype(np.uint32)


def _find_shared_anchors(
    blocks: DataFrame, chunker: _Chunker, shards: int
) -> DataFrame:
    """Return messages that list each block's anchors that occur more than once, with hot anchors flagged."""

    def count_block_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block.of(batch.slice(row, 1))
                anchors, counts = np.unique(chunker.runs(block)[2], return_counts=True)
                records = build_records(
                    _ANCHOR_COUNT_DTYPE, anchors, counts.clip(max=HOT_PIECES)
                )
                yield from encode_messages(
                    records, _partition_hashes(anchors) % shards, block.number
                ).to_batches()

    def merge_counts(messages: pa.Table) -> pa.Table:
        records, senders = decode_messages(messages, _ANCHOR_COUNT_DTYPE)
        inverse = np.unique(records["anchor"], return_inverse=True)[1]
        totals = np.bincount(inverse, records["uses"])[inverse]
        masks = {
            False: (totals > 1) & (totals < HOT_PIECES),
            True: totals >= HOT_PIECES,
        }
        replies = {
            is_hot: encode_messages(records[mask], senders[mask])
            for is_hot, mask in masks.items()
        }
        return pa.concat_tables(
            table.append_column("is_hot", pa.repeat(is_hot, len(table)))
            for is_hot, table in replies.items()
        )

    partial_counts = blocks.mapInArrow(count_block_anchors, MESSAGE_SCHEMA)
    return partial_counts.groupBy("receiver").applyInArrow(
        merge_counts, f"{MESSAGE_SCHEMA}, is_hot BOOLEAN"
    )


def _cogroup_messages(blocks: DataFrame, messages: DataFrame):
    return blocks.groupBy("block").cogroup(messages.groupBy("receiver"))


def _find_repeats_by_suffix_array(
    blocks: DataFrame, anchors: DataFrame, chunker: _Chunker, shards: int
) -> DataFrame:
    """Return messages that list each block's repeated windows, found with per-shard suffix arrays."""

    def extract_chunks(row: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block.of(row)
        chunks = chunker.pieces(
            block, decode_messages(messages, _ANCHOR_COUNT_DTYPE)[0]["anchor"]
        )
        return encode_messages(chunks, chunks["route"] % shards, block.number)

    def find_shard_repeats(messages: pa.Table) -> pa.Table:
        chunks, senders = decode_messages(messages, chunker.layout)
        order = np.argsort(chunks["route"])
        routes = chunks["route"][order]
        masks = np.empty(len(chunks), np.uint32)
        # Build several small suffix arrays, split at anchor boundaries, to keep the task within cache and memory.
        for indices in np.split(
            order, np.unique(np.searchsorted(routes, routes[::_CHUNKS_PER_SORT]))
        )[1:]:
            masks[indices] = chunker.repeated_windows(chunks[indices])
        return encode_messages(
            build_records(_REPEAT_DTYPE, chunks["start"], masks)[masks > 0],
            senders[masks > 0],
        )

    return (
        _cogroup_messages(blocks, anchors)
        .applyInArrow(extract_chunks, MESSAGE_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(find_shard_repeats, MESSAGE_SCHEMA)
    )


def _find_hot_anchor_repeats(
    blocks: DataFrame, anchors: DataFrame, chunker: _Chunker
) -> DataFrame:
    """Return messages that list each block's repeated windows for hot anchors.

    Identical chunks, and then identical windows, are partially aggregated before they are shuffled.
    """

    def extract_chunks(row: pa.Table, messages: pa.Table) -> pa.Table:
        block = Block.of(row)
        chunks = chunker.pieces(
            block, decode_messages(messages, _ANCHOR_COUNT_DTYPE)[0]["anchor"]
        )
        texts = [
            content[1 : int(content[0]) + chunker.length].tobytes()
            for content in chunks["content"]
        ]
        location_cols = [
            np.full(len(chunks), block.number),
            chunks["start"].astype(np.int64),
            chunks["doc_id"].copy(),
        ]
        return pa.table(
            [*location_cols, pa.array(texts, pa.binary())],
            ["block", "start", "doc_id", "piece"],
        )

    def encode_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = build_records(
                _REPEAT_DTYPE, batch["start"].to_numpy(), batch["mask"].to_numpy()
            )
            yield from encode_messages(records, batch["block"].to_numpy()).to_batches()

    schema = "block BIGINT, start BIGINT, doc_id BIGINT, piece BINARY"
    chunks = stage(
        _cogroup_messages(blocks, anchors).applyInArrow(extract_chunks, schema),
        "hot-pieces",
    )
    occurrence_aggs = exprs("min(doc_id) AS first_id", "count(*) AS uses")
    distinct_chunks = stage(
        chunks.groupBy("piece").agg(*occurrence_aggs), "distinct-pieces"
    )
    windows = distinct_chunks.selectExpr(
        "piece",
        "first_id AS doc_id",
        "uses AS copies",
        f"explode(sequence(0, length(piece) - {chunker.length})) AS at",
    ).withColumn("window", F.expr(f"substring(piece, at + 1, {chunker.length})"))
    window_stats = stage(windows.groupBy("window").agg(*occurrence_aggs), "windows")
    window_first_ids = join_counted(
        windows, window_stats, "window", counted_by="uses", spread_by=["piece", "at"]
    )
    chunk_first_ids = window_first_ids.groupBy("piece", "copies").agg(
        *exprs("collect_list(struct(at, first_id)) AS firsts")
    )
    joined = join_counted(
        chunks,
        stage(chunk_first_ids, "firsts"),
        "piece",
        counted_by="copies",
        spread_by=["block", "start"],
    )
    mask_expr = "aggregate(firsts, 0L, (mask, it) -> mask | IF(it.first_id < doc_id, shiftleft(1L, it.at), 0))"
    return (
        joined.selectExpr("block", "start", f"{mask_expr} AS mask")
        .filter("mask > 0")
        .mapInArrow(encode_repeats, MESSAGE_SCHEMA)
    )


def _remove_block_repeats(block: Block, repeats: np.ndarray, length: int) -> pa.Table:
    bits = np.unpackbits(
        repeats["mask"].astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, _MASK_BITS)
    chunk_idx, window_idx = np.nonzero(bits)
    starts = np.sort(repeats["start"][chunk_idx] + window_idx)
    doc_idx = block.owners(starts)
    is_new_span = (np.diff(starts, prepend=0) > length) | (
        np.diff(doc_idx, prepend=-1) > 0
    )
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + length
    doc_idx = doc_idx[is_new_span]

    segment_lengths = np.diff(
        np.column_stack([span_starts, span_ends]).ravel(),
        prepend=0,
        append=len(block.data),
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    text_starts = np.append(0, block.ends)
    span_offsets = np.searchsorted(doc_idx, np.arange(len(text_starts)))
    kept_starts = (
        text_starts - np.append(0, np.cumsum(span_ends - span_starts))[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts[doc_idx], span_ends - text_starts[doc_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(text_starts),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.array(
                [part.tobytes() for part in np.split(kept_bytes, kept_starts[1:-1])],
                pa.binary(),
            ),
        }
    )


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_length`` bytes that
    also occurs in the original text of a document with a smaller id. Spans are maximal, have zero-based ``start``
    and ``end`` offsets, and may split a multi-byte character. Null text is treated as empty. Repeats within one id
    are kept, so rows with the same id are not deduplicated against each other. Null ids sort last.
    """
    if min_length < 16:
        raise ValueError("min_length must be 16 or more")
    chunker = _Chunker(min_length)
    blocks = pack_blocks(docs)
    total_bytes = blocks.selectExpr("coalesce(sum(element_at(ends, -1)), 0)").first()[0]
    shards = max(get_shuffle_partitions(docs.sparkSession), total_bytes // BLOCK_BYTES)

    checkpoint = RollingCheckpoint("repeats")
    anchors = checkpoint.stage(_find_shared_anchors(blocks, chunker, shards))
    with temporary_stages():
        repeats = _find_repeats_by_suffix_array(
            blocks, anchors.filter("NOT is_hot"), chunker, shards
        )
        if not anchors.filter("is_hot").isEmpty():
            repeats = repeats.union(
                _find_hot_anchor_repeats(blocks, anchors.filter("is_hot"), chunker)
            )
        repeats = checkpoint.stage(repeats)

    def remove_spans(row: pa.Table, messages: pa.Table) -> pa.Table:
        return _remove_block_repeats(
            Block.of(row), decode_messages(messages, _REPEAT_DTYPE)[0], min_length
        )

    return _cogroup_messages(blocks, repeats).applyInArrow(remove_spans, _RESULT_SCHEMA)
