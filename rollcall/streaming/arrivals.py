"""Stream any number of landed files without collecting their names on the driver.

Spark's file source handles every path on the driver: it fetches the full listing, writes each name to the
checkpoint, and looks each file up again for its batch. To avoid this, the executors list the landing directories
and append each batch's file names to a Parquet journal, ``<out_dir>/arrivals``. The stream reads that journal
instead, so its checkpoint only tracks the few journal files that each batch adds.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from rollcall.operators.broadcasts import never_broadcast
from rollcall.operators.ids import assign_ids
from rollcall.session import stage
from rollcall.sources.storage import Folder, create_file_stream_reader
from rollcall.sources.versions import Version, Versions
from rollcall.streaming.batches import BatchWriter, write_stream_to_versions

_FILE_KEY = ["feed_id", "file_name"]


def process_new_files(
    new_files_df: DataFrame,
    out_dir: str,
    write: BatchWriter,
    files_per_batch: int | None = None,
) -> Versions:
    """Stream a materialized listing of new files to ``write``, oldest first, and publish one version per batch.

    Any incomplete batch is retried first. ``write`` must be idempotent, skipping files it has already processed.
    It only receives files in the current listing, so replaying a journal entry for a deleted file is safe.
    """
    spark = new_files_df.sparkSession
    journal_dir = f"{out_dir}/arrivals"
    Folder(spark, journal_dir).create()
    # A checkpoint from a stream that read the landing directories directly refers to workbooks, so filter those out.
    reader = create_file_stream_reader(spark, None).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    stream = reader.schema(new_files_df.select(*_FILE_KEY).schema).parquet(journal_dir)

    def write_listed_files(
        file_keys_df: DataFrame, draft: Version, previous: Version | None
    ) -> None:
        write(
            stage(
                new_files_df.join(
                    never_broadcast(file_keys_df), _FILE_KEY, "left_semi"
                ),
                "arrived",
            ),
            draft,
            previous,
        )

    versions = write_stream_to_versions(
        stream, out_dir, write_listed_files, ignores_repeats=True
    )
    for batch in _batches(new_files_df, files_per_batch):
        batch.select(*_FILE_KEY).write.parquet(journal_dir, mode="append")
        write_stream_to_versions(
            stream, out_dir, write_listed_files, ignores_repeats=True
        )
    return versions


def _batches(files_df: DataFrame, files_per_batch: int | None) -> Iterator[DataFrame]:
    """Split a file listing into non-empty batches, ordered by modification time."""
    if files_per_batch is not None and files_per_batch < 0:
        raise ValueError(f"a batch cannot have {files_per_batch} files")
    if files_df.isEmpty():
        return
    if not files_per_batch:
        yield files_df
        return
    file_ids = assign_ids(
        files_df.selectExpr(
            *_FILE_KEY, "struct(modified_at, feed_id, file_name) AS first_row"
        )
    )
    for start_id in range(0, file_ids.next_id, files_per_batch):
        yield file_ids.keys.filter(
            f"niu_id >= {start_id} AND niu_id < {start_id + files_per_batch}"
        )
