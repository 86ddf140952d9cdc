"""Track the files (deliveries) a stream has processed, in a table published atomically with their rows.

A delivery is identified by a checksum of its rows, so duplicates are detected when Spark replays it after a
checkpoint loss, when its directory has moved, and when a sender resends it under a different name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.session import stage
from rollcall.sources.parts import MultipartTable
from rollcall.sources.tables import DELIVERY
from rollcall.sources.versions import Version, Versions

_DELIVERIES = MultipartTable("deliveries")


def can_track_deliveries(stream: DataFrame, latest: Version | None) -> bool:
    """Return whether the stream has a delivery column and all previous batches tracked their deliveries."""
    return DELIVERY in stream.columns and (
        latest is None or _DELIVERIES.name in latest.schemas
    )


def record_new_deliveries(
    batch: DataFrame, draft: Version, previous: Version | None
) -> DataFrame | None:
    """Record a batch's new deliveries and return their rows, or None if ``previous`` already contains them all.

    A delivery is never split across batches. Raises ``ValueError`` if a processed file is redelivered with
    different content, since there is no way to tell which of its rows are new.
    """
    flagged_df = stage(_flag_duplicate_deliveries(batch, previous), "deliveries")
    first_changed_expr = f"min({DELIVERY}) FILTER (WHERE is_new AND is_known_name)"
    total_count, new_count, changed_file = flagged_df.selectExpr(
        "count(*)", "count_if(is_new)", first_changed_expr
    ).first()
    if changed_file:
        raise ValueError(
            f"{changed_file} has changed since it was taken: restore or remove it, deliver any new rows under another "
            "name, and move the checkpoint aside"
        )
    if previous and not new_count:
        return None
    entries_df = flagged_df.filter("is_new").selectExpr(
        DELIVERY, "rows", "checksum", f"{draft.number}L AS batch_no"
    )
    entries_df = _DELIVERIES.append(draft, previous, entries_df)
    if new_count < total_count:
        batch = batch.join(
            broadcast_if_small(entries_df.select(DELIVERY)), DELIVERY, "left_semi"
        )
    return batch.drop(DELIVERY)


def read_processed_deliveries(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Return each processed ``delivery`` with its ``rows`` and ``batch_no``, or None before the first batch."""
    return _DELIVERIES.read(Versions(spark, out_dir).latest())


def _compute_delivery_checksums(batch: DataFrame) -> DataFrame:
    """Compute an order-independent checksum per delivery. The sum covers duplicate rows, which cancel out in XOR."""
    hashed_df = batch.select(
        DELIVERY, F.xxhash64(*batch.drop(DELIVERY).columns).alias("row")
    )
    checksum_expr = (
        "struct(bit_xor(row) AS parity, sum(shiftright(row, 32)) AS sum) AS checksum"
    )
    return hashed_df.groupBy(DELIVERY).agg(
        *exprs("count(*) AS rows", checksum_expr, "bigint(NULL) AS batch_no")
    )


def _flag_duplicate_deliveries(batch: DataFrame, previous: Version | None) -> DataFrame:
    """Flag whether each delivery in a batch is the first with its content, and whether its name is already recorded."""
    deliveries_df = _compute_delivery_checksums(batch)
    if previous:
        deliveries_df = deliveries_df.unionByName(_DELIVERIES.read(previous))
    return deliveries_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY rows, checksum ORDER BY batch_no NULLS LAST, {DELIVERY}) = 1 AS is_new",
        f"count(batch_no) OVER (PARTITION BY {DELIVERY}) > 0 AS is_known_name",
    ).filter("batch_no IS NULL")
