"""Validate a stream's checkpoint against its output before the stream starts.

Spark assigns batch IDs per checkpoint and only reads input that the checkpoint has not seen. A lost, replaced or
restored checkpoint therefore replays old rows under batch IDs that the output has recorded for different rows.
Conversely, if the output is lost but the checkpoint remains, those rows are never replayed. To detect both cases,
every version records the *position* it was written at: the stream ID from the checkpoint, and the batch ID.
"""

import json
import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from rollcall.sources.storage import Folder
from rollcall.sources.versions import Version

log = logging.getLogger(__name__)

NO_BATCH = -1


class CheckpointMismatch(RuntimeError):
    """Raised when starting a stream would lose or duplicate rows."""


class Position(NamedTuple):
    """The stream ID and batch ID of the last batch written to an output. The default means no batch was written."""

    stream_id: str | None = None
    batch: int = NO_BATCH

    @classmethod
    def of(cls, version: Version | None) -> "Position":
        if version and "position" not in version.facts:
            raise CheckpointMismatch(
                f"{version.root} holds versions that name no stream; give the stream a new folder"
            )
        return cls(*version.facts["position"]) if version else cls()


class Checkpoint:
    """Read-only view of the Structured Streaming checkpoint in ``<out_dir>/checkpoint``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.path = f"{out_dir}/checkpoint"
        self._spark = spark

    def stream_id(self) -> str | None:
        """Return the query ID that Spark assigned on the first run from this checkpoint, if any."""
        folder = Folder(self._spark, self.path)
        return (
            json.loads(folder.read_text("metadata"))["id"]
            if folder.exists("metadata")
            else None
        )

    def check(self, output_position: Position, may_start_over: bool) -> None:
        """Raise ``CheckpointMismatch`` if resuming from this checkpoint would lose or duplicate rows.

        Set ``may_start_over`` if the job is idempotent and can safely replay input it has already processed.
        """
        is_same_stream = output_position.stream_id == self.stream_id()
        if (last_committed := self._last_batch("commits")) > (
            output_position.batch if is_same_stream else NO_BATCH
        ):
            remedy = (
                "move the checkpoint aside and start again"
                if may_start_over
                else "give the stream a new folder"
            )
            raise CheckpointMismatch(
                f"{self.path} has finished batch {last_committed}, which the output lacks and would never be offered "
                f"again: restore the output, or {remedy}"
            )
        if output_position.batch > (
            self._last_batch("offsets") if is_same_stream else NO_BATCH
        ):
            problem = f"{self.path} does not know batch {output_position.batch} of stream {output_position.stream_id}"
            if not may_start_over:
                raise CheckpointMismatch(
                    f"{problem}, and the output does not list its deliveries: restore that checkpoint, "
                    "or give the stream a new folder"
                )
            log.warning(
                "%s: starting over, and passing over what has been taken", problem
            )

    def _last_batch(self, log_name: str) -> int:
        """Return the ID of the last batch that Spark planned (``offsets``) or committed (``commits``)."""
        file_names = Folder(self._spark, f"{self.path}/{log_name}").names()
        return max(
            (int(name) for name in file_names if name.isdigit()), default=NO_BATCH
        )
