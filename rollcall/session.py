"""Spark session setup and helpers for staging intermediate tables in shared storage."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.sources.storage import ScratchFolder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The lists compress so well that even a few megabytes are worth parallelizing across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile longer methods, so Spark should split such a codegen stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These take effect only at session startup. Jobs with many short steps benefit from a larger codegen cache, and
# disabling DataFrame debugging saves one JVM call per expression at the cost of Python line numbers in errors.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A staged table needs no _SUCCESS file: it is read only by the job that wrote it, which knows when it is complete.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# The default Parquet row group size. A row group is never split across tasks.
_ROW_GROUP_BYTES = 128 << 20

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "staged tables", default=None
)


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS`` as defaults for unset options. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("rollcall").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for name, value in SETTINGS.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/rollcall/{label}-{uuid.uuid4().hex}"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Recursively read the Parquet files under ``paths`` in a single scan, without partition discovery."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def write_table(
    frame: DataFrame,
    path: str,
    options: dict[str, str] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Uses Snappy unless ``options`` override it.

    The ``partition_by`` column only determines each row's partition directory and is not in the returned schema.
    """
    frame.write.options(**{"compression": "snappy", **(options or {})}).parquet(
        path, partitionBy=partition_by
    )
    return read_folders(
        frame.sparkSession,
        (frame.drop(partition_by) if partition_by else frame).schema,
        [path],
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stage(
    frame: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Materialize ``frame`` in the shared folder, truncating its lineage.

    Unlike a cache, the table survives executor loss. Readers can prune columns, and Spark knows its actual
    size when deciding whether to broadcast it. Upstream shuffle files are cleaned up immediately.
    """
    spark = frame.sparkSession
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/rollcall", label)
    if (staged_folders := _scope.get()) is not None:
        staged_folders.append(folder)
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(frame, folder.path, {**_NO_SUCCESS_FILE, **(options or {})})


@contextmanager
def held_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on the executors' disks for the duration of the block.

    Unlike a staged table it keeps its partitioning, so an aggregate can be joined on its keys without another
    shuffle. Lost partitions are recomputed, so ``frame`` must be deterministic.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


class RollingCheckpoint:
    """Checkpoints the successive results of an iterative computation, keeping only the latest on disk.

    Each result must contain everything that later steps need from the previous one. The latest checkpoint
    has the same lifetime as a table staged in the scope where this object was created.
    """

    def __init__(self, label: str, options: dict[str, str] | None = None):
        self._label, self._options = label, options
        self._held: list[ScratchFolder] = []
        self._scope = _scope.get()

    def stage(self, frame: DataFrame) -> DataFrame:
        with _track_staged_folders() as new_folders:
            table = stage(frame, self._label, self._options)
        self.release()
        self._held = new_folders
        if self._scope is not None:
            self._scope.extend(new_folders)
        return table

    def release(self) -> None:
        """Delete the latest checkpoint."""
        for folder in self._held:
            folder.remove()
        self._held = []


@contextmanager
def _track_staged_folders() -> Iterator[list[ScratchFolder]]:
    staged_folders: list[ScratchFolder] = []
    token = _scope.set(staged_folders)
    try:
        yield staged_folders
    finally:
        _scope.reset(token)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside a block or decorated function when it exits.

    Use this for jobs that publish their results. Outside such a scope, staged tables are kept because a
    returned DataFrame may still read from them.
    """
    with _track_staged_folders() as staged_folders:
        try:
            yield
        finally:
            for folder in staged_folders:
                folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a table scan across all cores if it has too few row groups to parallelize downstream work.

    The input split count is misleading: when several splits cover one row group, all but one are empty. Scans
    with enough files or bytes are returned unchanged, so a large table is never shuffled. Streaming DataFrames
    are also returned unchanged because their size is unknown.
    """
    if scan.isStreaming:
        return scan
    cores = scan.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes >= cores * _ROW_GROUP_BYTES or len(scan.inputFiles()) >= cores:
        return scan
    return scan.repartition(cores)
