"""Decode workbooks on the executors, one file at a time."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.sources.landing import Landing
from rollcall.sources.xlsx import iter_first_sheet_rows

FILE_COLUMNS = ("feed_id", "file_name", "year", "month")

_ROWS_PER_CHUNK = 2048
_FIRST_POSITION = -(1 << 63)
_LAST_POSITION = (1 << 63) - 1
_CELLS_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    [
        ("feed_id", pa.int64()),
        ("file_name", pa.string()),
        ("year", pa.int16()),
        ("month", pa.int16()),
        ("error", pa.string()),
        ("headers", _CELLS_TYPE),
        (
            "rows",
            pa.list_(pa.struct([("row_pos", pa.int64()), ("cells", _CELLS_TYPE)])),
        ),
    ]
)


def decode_workbooks(files_df: DataFrame, landing: Landing | None = None) -> DataFrame:
    """Decode each file's first sheet into chunks with ``FILE_COLUMNS``, ``error``, ``headers`` and ``rows``.

    Content is read from ``landing`` if given, otherwise from the ``file_bytes`` column. Every file produces
    at least one chunk; a file that cannot be parsed produces a single chunk with its ``error``. I/O errors
    do not indicate a corrupt file, so they fail the task and Spark retries it.
    """
    folders = landing.folders if landing else None

    def read_contents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            for index, file_info in enumerate(batch.select(FILE_COLUMNS).to_pylist()):
                if folders:
                    yield file_info, folders.read(
                        file_info["feed_id"], file_info["file_name"]
                    )
                else:
                    yield file_info, batch["file_bytes"][index].as_py()

    required_columns = FILE_COLUMNS if landing else (*FILE_COLUMNS, "file_bytes")
    return files_df.select(*required_columns).mapInArrow(
        lambda batches: _decode_files(read_contents(batches)),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def _decode_files(contents: Iterator[tuple[dict, bytes]]) -> Iterator[pa.RecordBatch]:
    """Decode files into batches of chunks. Small chunks share a batch, whose overhead equals that of dozens of rows."""
    buffered_chunks, buffered_row_count = [], 0
    for file_info, content in contents:
        full_batches, last_chunk = _decode_file(file_info, content)
        if buffered_chunks and (full_batches or buffered_row_count >= _ROWS_PER_CHUNK):
            yield pa.RecordBatch.from_pylist(buffered_chunks, _CHUNK_SCHEMA)
            buffered_chunks, buffered_row_count = [], 0
        yield from full_batches
        buffered_chunks.append(last_chunk)
        buffered_row_count += 1 + len(last_chunk.get("rows", ()))
    if buffered_chunks:
        yield pa.RecordBatch.from_pylist(buffered_chunks, _CHUNK_SCHEMA)


def _decode_file(file_info: dict, content: bytes) -> tuple[list[pa.RecordBatch], dict]:
    """Return a file's full chunks as batches, plus its last chunk. No rows are returned unless the whole sheet parses."""
    try:
        rows = (
            (row_number - 1, cells)
            for row_number, cells in iter_first_sheet_rows(content)
        )
        full_batches, last_chunk, headers = [], None, []
        while chunk_rows := list(itertools.islice(rows, _ROWS_PER_CHUNK)):
            if last_chunk:
                full_batches.append(
                    pa.RecordBatch.from_pylist([last_chunk], _CHUNK_SCHEMA)
                )
            if chunk_rows[0][0] == 0:
                headers = chunk_rows.pop(0)[1]
            # Check for int64 overflow here; in a shared batch it would fail the other files too.
            if not all(
                _FIRST_POSITION <= position <= _LAST_POSITION
                for position, _ in chunk_rows
            ):
                raise OverflowError("a row number does not fit 64 bits")
            last_chunk = {**file_info, "headers": headers, "rows": chunk_rows}
        return full_batches, last_chunk or {**file_info, "headers": [], "rows": []}
    except MemoryError:
        raise
    except Exception as error:
        return [], {**file_info, "error": f"{type(error).__name__}: {error}"}


def sheet_rows(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per non-empty sheet row below the header, keeping cell values unchanged."""
    rows_df = chunks_df.selectExpr(*FILE_COLUMNS, "headers", "inline(rows)")
    return rows_df.select(
        "feed_id", "file_name", "row_pos", "year", "month", "headers", "cells"
    )
