"""Helpers for applying Python functions to texts in Arrow batches, and for hashing word shingles for fingerprints."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollcall.llm.frames import utf8_bytes

SHINGLE_SEED = 42
RANGE_BYTES = 2 << 20


def map_texts(
    column: str | Column,
    func_factory: Callable[[], Callable[[bytes], object]],
    return_type: str,
) -> Column:
    """Apply a function to the UTF-8 bytes of each text, returning a column of the DDL type ``return_type``.

    ``func_factory`` runs once per task and returns the function to apply, so it can build lookup structures.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], arrow_type)

    return map_batches(utf8_bytes(column))


def decode(data: bytes) -> str:
    return data.decode(errors="replace")


def shingle_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the XXH64 hash of every space-joined shingle of ``width`` words, in order and including duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words yields
    one shingle; a text with no words yields none.
    """
    words = data.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SHINGLE_SEED)
    )
    return np.fromiter(hashes, np.uint64)


def iter_slices(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield consecutive slices of at most ``size`` elements, to bound memory usage on very long texts."""
    return (values[start : start + size] for start in range(0, len(values), size))


def iter_row_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield row ranges with about ``RANGE_BYTES`` of text each, for memory-intensive work. Rows are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // RANGE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. The input must have no nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes between consecutive ``offsets``, without copying ``data``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
