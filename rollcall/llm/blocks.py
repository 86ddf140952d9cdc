"""Pack texts into blocks and small records into messages, for work too fine-grained for one row per element."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import utf8_bytes
from rollcall.session import repartition_scan, stage

BLOCK_BYTES = 4 << 20

# A message holds the records from one ``sender`` (a block or a shard) to one ``receiver``.
MESSAGE_SCHEMA = "receiver BIGINT, sender BIGINT, is_compressed BOOLEAN, records BINARY"
_MIN_RECORDS_TO_COMPRESS = 16


class Block(NamedTuple):
    """Complete texts concatenated into one byte buffer."""

    number: int
    doc_ids: pa.Array
    ends: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "Block":
        data = np.frombuffer(zstandard.decompress(row["data"][0].as_py()), np.uint8)
        return cls(
            row["block"][0].as_py(),
            row["doc_ids"][0].values,
            row["ends"][0].values.to_numpy(),
            data,
        )

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.ends, offsets, side="right")


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Stage the texts as numbered, compressed blocks of about ``BLOCK_BYTES``, without a shuffle.

    Texts are never split, so a long text produces a larger block.
    """

    def build_block(rows: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
        doc_ids, texts = zip(*rows)
        columns = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (doc_ids, np.cumsum(list(map(len, texts))))
        ]
        data = pa.array([zstandard.compress(b"".join(texts))])
        return pa.record_batch([*columns, data], ["doc_ids", "ends", "data"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, text.as_py()))
                buffered_bytes += len(rows[-1][1]) + 8
                if buffered_bytes >= BLOCK_BYTES:
                    yield build_block(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield build_block(rows)

    texts = repartition_scan(
        docs.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    )
    blocks = texts.mapInArrow(
        pack_partition, "doc_ids ARRAY<BIGINT>, ends ARRAY<BIGINT>, data BINARY"
    )
    # Materialize the block IDs with the blocks so that task retries cannot change them.
    return stage(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def encode_messages(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialize the records into one message per receiver. ``sender`` identifies where replies should go."""
    order = np.argsort(receivers, kind="stable")
    unique_receivers, start_indices = np.unique(receivers[order], return_index=True)
    offsets = np.append(start_indices, len(order)).astype(np.int32) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records[order].tobytes())]
    payloads = pa.Array.from_buffers(pa.binary(), len(unique_receivers), buffers)
    # With many receivers, payloads are too small to justify a compression call each.
    is_compressed = len(records) >= _MIN_RECORDS_TO_COMPRESS * len(unique_receivers)
    if is_compressed:
        payloads = pa.array(
            map(zstandard.ZstdCompressor().compress, payloads.to_pylist()), pa.binary()
        )
    return pa.table(
        {
            "receiver": unique_receivers.astype(np.int64),
            "sender": np.full(len(unique_receivers), sender, np.int64),
            "is_compressed": np.full(len(unique_receivers), is_compressed),
            "records": payloads,
        }
    )


def decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the messages and return all their records, along with the sender of each record."""
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = [
        decompress(payload) if is_compressed else payload
        for payload, is_compressed in zip(
            messages["records"].to_pylist(), messages["is_compressed"].to_pylist()
        )
    ]
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        messages["sender"].to_numpy(), counts
    )


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records
