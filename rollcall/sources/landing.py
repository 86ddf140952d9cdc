"""Landing directories (``<root>/feed_id=<id>/<file name>``), listed, read and written on the executors.

Spark's ``binaryFile`` source ignores empty files and cannot prune files through a join. Here the file
listing is a regular DataFrame, and only the files left in it after filtering are opened.
"""

import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.session import new_scratch_path, repartition_scan, stage
from rollcall.sources.storage import Folder

_FEED_FOLDER = re.compile(r"feed_id=(-?[0-9]+)")
_IN_PROGRESS_MARKER = ".unfinished-"
_FOLDERS_PER_TASK = 100
_BYTES_PER_TASK = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10

_FILE_LISTING_SCHEMA = pa.schema(
    [
        ("feed_id", pa.int64()),
        ("file_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


class FeedFolders:
    """File-level access to the landing directories, lightweight enough to serialize into tasks."""

    def __init__(self, uri: str):
        self.filesystem, self.root = arrow_fs.FileSystem.from_uri(
            re.sub(r"^s3a:", "s3:", uri)
        )

    def folder(self, feed_id: int) -> str:
        return f"{self.root}/feed_id={feed_id}"

    def path(self, feed_id: int, file_name: str) -> str:
        if "/" in file_name:
            raise ValueError(f"not a file name: {file_name!r}")
        return f"{self.folder(feed_id)}/{file_name}"

    def feed_ids(self) -> list[int]:
        entries = self.filesystem.get_file_info(
            arrow_fs.FileSelector(self.root, allow_not_found=True)
        )
        matches = (
            _FEED_FOLDER.fullmatch(entry.base_name)
            for entry in entries
            if not entry.is_file
        )
        return [int(match[1]) for match in matches if match]

    def files(self, feed_id: int) -> list[dict]:
        return [
            {
                "feed_id": feed_id,
                "file_name": entry.base_name,
                "size_bytes": entry.size,
                "modified_at": entry.mtime,
            }
            for entry in self.filesystem.get_file_info(
                arrow_fs.FileSelector(self.folder(feed_id))
            )
            if entry.is_file and not entry.base_name.startswith(_IN_PROGRESS_MARKER)
        ]

    def read(self, feed_id: int, file_name: str) -> bytes:
        with self.filesystem.open_input_file(self.path(feed_id, file_name)) as stream:
            return stream.read()

    def add(self, feed_id: int, file_name: str, content: bytes) -> None:
        """Write a file unless it exists. A temporary file is renamed once complete, so retries are safe."""
        path = self.path(feed_id, file_name)
        if self.filesystem.get_file_info(path).is_file:
            return
        self.filesystem.create_dir(self.folder(feed_id))
        temp_path = self.path(feed_id, _IN_PROGRESS_MARKER + uuid.uuid4().hex)
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self.filesystem.move(temp_path, path)


class Landing:
    """The landing folders below one root, which all executors must be able to reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = FeedFolders(Folder(spark, self.root).uri)

    def files(self, feeds_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of each file's ``feed_id, file_name, size_bytes, modified_at`` without opening it.

        If ``feeds_df`` is given, list only its feeds. Its ``feed_id`` values must be distinct and their
        directories must exist.
        """
        folders = self.folders
        if feeds_df is None:
            feeds_df = self.spark.createDataFrame(
                pa.table({"feed_id": pa.array(folders.feed_ids(), pa.int64())})
            )

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for feed_id in batch["feed_id"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        folders.files(feed_id), _FILE_LISTING_SCHEMA
                    )

        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            feeds_df.count() // _FOLDERS_PER_TASK,
        )
        return stage(
            feeds_df.repartition(num_partitions).mapInArrow(
                list_files, from_arrow_schema(_FILE_LISTING_SCHEMA)
            ),
            "listing",
        )

    def save(self, files_df: DataFrame) -> DataFrame:
        """Write each non-null ``file_bytes`` value to a file, leaving existing files untouched.

        Returns the rows without ``file_bytes``. The result is materialized, so reading it does not repeat the writes.
        """
        folders = self.folders

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for feed_id, file_name, content in zip(
                    batch["feed_id"], batch["file_name"], batch["file_bytes"]
                ):
                    if content.is_valid:
                        folders.add(feed_id.as_py(), file_name.as_py(), content.as_py())
                yield batch.drop_columns("file_bytes")

        return stage(
            files_df.mapInArrow(write_files, files_df.drop("file_bytes").schema),
            "landed",
        )


class LandingCopy(Landing):
    """A job's own copy of landing folders, in a new folder. Only such a copy can lose files."""

    def __init__(self, files_df: DataFrame):
        super().__init__(
            files_df.sparkSession, new_scratch_path(files_df.sparkSession, "landing")
        )
        self.save(
            repartition_scan(files_df.select("feed_id", "file_name", "file_bytes"))
        )

    def delete(self, files_df: DataFrame) -> None:
        """Delete the listed files, skipping any that are already missing (e.g. on a task retry)."""
        folders = self.folders

        def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    path = folders.path(file["feed_id"], file["file_name"])
                    if folders.filesystem.get_file_info(path).is_file:
                        folders.filesystem.delete_file(path)
                yield batch

        file_keys_df = files_df.select("feed_id", "file_name")
        file_keys_df.mapInArrow(delete_files, file_keys_df.schema).write.format(
            "noop"
        ).mode("append").save()


def repartition_by_file_size(files_df: DataFrame) -> DataFrame:
    """Repartition a listing by total file size, since the listing's own size does not reflect the workload.

    The partition count is a multiple of the core count, so no core sits idle during the last wave of tasks.
    """
    total_bytes = (
        files_df.selectExpr(f"sum(size_bytes + {_FILE_OPEN_COST_BYTES})").first()[0]
        or 0
    )
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        num_cores * max(1, math.ceil(total_bytes / (num_cores * _BYTES_PER_TASK)))
    )
