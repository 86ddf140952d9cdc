"""Resolve a stream of company lookup requests against the taxpayer table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.cleaning import clean_columns
from rollcall.operators.skew import salted_join
from rollcall.schema import KEY
from rollcall.session import stage
from rollcall.sources.parts import MultipartTable
from rollcall.sources.versions import Version
from rollcall.streaming.batches import update_running_totals, write_stream_to_versions

_LOOKUP_RESULTS = MultipartTable("answers")

_LOOKUP_STATUS_EXPR = f"""CASE WHEN {KEY} = '' THEN 'invalid' WHEN niu_id IS NULL THEN 'unknown'
                   WHEN is_active THEN 'active' ELSE 'historical' END"""

# Truncate to the UTC hour, regardless of the session time zone.
_HOUR_START = (
    "timestamp_micros(unix_micros(asked_at) - pmod(unix_micros(asked_at), 3600000000))"
)


def stream_lookups(
    lookups: DataFrame, taxpayers: DataFrame, out_dir: str
) -> DataFrame | None:
    """Append one row per request to ``answers``, update the ``hourly`` totals, and return the latest totals.

    Each request is processed in the first batch that contains it. Duplicates are dropped however late they arrive.
    """
    valid_taxpayers_df = taxpayers.filter(f"{KEY} != ''").select(
        KEY, "niu_id", "is_active"
    )

    def write_batch(batch: DataFrame, draft: Version, previous: Version | None) -> None:
        requests_df = batch.distinct()
        if previous:
            # The ID range filter is pushed down to the scan, which skips most of the existing results.
            min_id, max_id = batch.selectExpr(
                "min(lookup_id)", "max(lookup_id)"
            ).first()
            processed_df = _LOOKUP_RESULTS.read(previous).filter(
                F.col("lookup_id").between(min_id, max_id)
            )
            requests_df = requests_df.join(processed_df, "lookup_id", "left_anti")
        joined_df = salted_join(
            stage(requests_df, "requests"),
            valid_taxpayers_df,
            [KEY],
            "left",
            spread_by=["lookup_id"],
        )
        results_df = _LOOKUP_RESULTS.append(
            draft,
            previous,
            joined_df.selectExpr(
                *batch.columns, "niu_id", f"{_LOOKUP_STATUS_EXPR} AS answer"
            ),
        )
        deltas_df = results_df.selectExpr(
            f"{_HOUR_START} AS hour_start", "answer", "1L AS lookups"
        )
        update_running_totals(
            draft, previous, "hourly", deltas_df, ["hour_start", "answer"]
        )

    cleaned_df = clean_columns(lookups).select("lookup_id", "asked_at", KEY)
    return write_stream_to_versions(
        cleaned_df, out_dir, write_batch, ignores_repeats=True
    ).read_latest("hourly")
