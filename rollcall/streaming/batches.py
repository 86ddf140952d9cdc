"""Run a stream with exactly-once semantics, even if its checkpoint is lost or replaced.

Each micro-batch produces one version, and new rows are identified from the previous version's tables. Some jobs
deduplicate against their own tables. For the others, the ``deliveries`` table tracks processed files and is
published atomically with their rows. In both cases the checkpoint is only an optimization: without it, all input
is replayed and duplicates are skipped. A stream that supports neither approach requires its original checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall.functions.sql import sums
from rollcall.session import temporary_stages
from rollcall.sources.versions import Version, Versions
from rollcall.streaming import deliveries
from rollcall.streaming.checkpoints import Checkpoint, Position

# Writes a draft version from a batch and the previous version. May write nothing if there are no changes.
BatchWriter = Callable[[DataFrame, Version, Version | None], None]


def drain(
    stream: DataFrame,
    checkpoint: Checkpoint,
    on_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``on_batch`` for every micro-batch available since the checkpoint, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    writer.foreachBatch(on_batch).trigger(availableNow=True).start().awaitTermination()


def write_stream_to_versions(
    stream: DataFrame, out_dir: str, write: BatchWriter, ignores_repeats: bool = False
) -> Versions:
    """Publish one version per micro-batch under ``out_dir``.

    Set ``ignores_repeats`` if ``write`` is idempotent. Otherwise, replayed rows are filtered out before it is
    called: by the ``delivery`` column if the stream has always had one, or else by batch ID.
    Raises ``CheckpointMismatch``, before reading any input, if rows would be lost or duplicated.
    """
    versions = Versions(stream.sparkSession, out_dir)
    checkpoint = Checkpoint(stream.sparkSession, out_dir)
    latest = versions.latest()
    if not ignores_repeats and deliveries.can_track_deliveries(stream, latest):
        write, ignores_repeats = _make_idempotent_writer(write), True
    checkpoint.check(Position.of(latest), may_start_over=ignores_repeats)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        position = Position(checkpoint.stream_id(), batch_id)
        if ignores_repeats or position != Position.of(versions.latest()):
            publish_batch(versions, batch, write, position)

    drain(stream, checkpoint, on_batch)
    return versions


@temporary_stages()
def publish_batch(
    versions: Versions,
    batch: DataFrame,
    write: BatchWriter,
    position: Position | None = None,
) -> None:
    """Publish the next version if the data or stream position changed. Omit ``position`` for non-streaming input."""
    previous = versions.latest()
    draft = versions.draft(previous.number + 1 if previous else 0)
    position = position or Position.of(previous)
    write(batch, draft, previous)
    if not draft.schemas:
        if position == Position.of(previous):
            return
        draft.carry_over(previous)
    draft.facts["position"] = position
    versions.record(draft)


def _make_idempotent_writer(write: BatchWriter) -> BatchWriter:
    def write_new_deliveries(
        batch: DataFrame, draft: Version, previous: Version | None
    ) -> None:
        if (
            new_rows_df := deliveries.record_new_deliveries(batch, draft, previous)
        ) is not None:
            write(new_rows_df, draft, previous)

    return write_new_deliveries


def update_running_totals(
    draft: Version,
    previous: Version | None,
    table: str,
    deltas_df: DataFrame,
    keys: list[str],
) -> None:
    """Add a batch's deltas to the previous version's totals by ``keys``, and rewrite the small aggregate table."""
    combined_df = deltas_df.unionByName(previous.read(table)) if previous else deltas_df
    draft.write(
        table,
        combined_df.groupBy(*keys).agg(
            *sums(name for name in deltas_df.columns if name not in keys)
        ),
    )
