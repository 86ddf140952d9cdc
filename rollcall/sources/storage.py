"""Lightweight metadata operations on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that includes old files. By default, Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Folder:
    """A directory accessed through the Hadoop FileSystem API, so its path resolves exactly as it does in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._root.toUri().toASCIIString()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._root).getLength()

    def rename(self, name: str, into: "Folder") -> None:
        """Move an entry to another directory on the same file system. The destination path must not exist."""
        into.create()
        if into.exists(name) or not self._fs.rename(
            self._child(name), into._child(name)
        ):
            raise OSError(f"cannot move {self.uri}/{name} into {into.uri}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")


class ScratchFolder:
    """A temporary directory with a unique random name. It holds no other data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        folder = Folder(self._spark, self.path)
        folder._fs.delete(folder._root, True)
