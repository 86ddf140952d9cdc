"""Streaming jobs that consume raw listings.

Each batch is first aggregated by taxpayer. Partial aggregation combines each key's rows before the shuffle, so the
catch-all taxpayer number, a hot key, does not cause skew.
"""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs, struct
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import valid_rows
from rollcall.plans.incremental import IncrementalRegistry
from rollcall.schema import KEY, LISTING_ORDER
from rollcall.session import held_on_disk, stage
from rollcall.sources.parts import MultipartTable, get_latest_per_key
from rollcall.sources.versions import Version
from rollcall.streaming.batches import update_running_totals, write_stream_to_versions

_GROUP_COLUMNS = ["year", "month", "regime"]
_ANNOUNCEMENT_COLUMNS = ("raison_sociale", "centre_de_rattachement")

_COUNTED = MultipartTable("counted")
_ANNOUNCEMENTS = MultipartTable(
    "announcements",
    reduce=lambda df: get_latest_per_key(df, [KEY], ["batch_no"]),
    key=[KEY],
)


def stream_registry(
    listings: DataFrame, out_dir: str, id_type: str | None = None
) -> IncrementalRegistry:
    """Incrementally update the taxpayer and presence tables under ``out_dir``.

    IDs are assigned in arrival order and never change. Everything else matches a full rebuild. A stream from
    ``read_table_stream`` tolerates checkpoint loss; see ``write_stream_to_versions``.
    """
    registry = IncrementalRegistry(listings.sparkSession, out_dir, id_type)
    write_stream_to_versions(listings, out_dir, registry.write_listings)
    return registry


def stream_monthly_counts(listings: DataFrame, out_dir: str) -> DataFrame | None:
    """Maintain exact row and distinct taxpayer counts per month and regime, and return the latest counts.

    The ``counted`` table tracks the taxpayers already counted in each group. A batch reads it only for its own months.
    """

    def write_batch(batch: DataFrame, draft: Version, previous: Version | None) -> None:
        with held_on_disk(
            valid_rows(batch).groupBy(*_GROUP_COLUMNS, KEY).count()
        ) as counts_df:
            new_keys_df = counts_df.drop("count")
            if previous:
                new_keys_df = new_keys_df.join(
                    Calendar.of(counts_df).within(_COUNTED.read(previous)),
                    new_keys_df.columns,
                    "left_anti",
                )
            new_keys_df = _COUNTED.append(draft, previous, new_keys_df)
            deltas_df = counts_df.selectExpr(
                *_GROUP_COLUMNS, "count AS presence_rows", "0L AS taxpayers"
            ).unionByName(
                new_keys_df.selectExpr(
                    *_GROUP_COLUMNS, "0L AS presence_rows", "1L AS taxpayers"
                )
            )
            update_running_totals(draft, previous, "counts", deltas_df, _GROUP_COLUMNS)

    return write_stream_to_versions(listings, out_dir, write_batch).read_latest(
        "counts"
    )


def stream_new_registrations(
    listings: DataFrame, taxpayers: DataFrame, out_dir: str
) -> DataFrame | None:
    """Record announcements for taxpayer numbers missing from ``taxpayers``, and return the latest for each number.

    Each batch appends to ``announcements`` the numbers that are ``new``, and those ``corrected`` by an older row
    or an earlier arrival time. Rows that change nothing produce no announcement, and no state is stored for
    numbers already in ``taxpayers``. A batch reads only the announcements for its own keys.
    """

    def write_batch(batch: DataFrame, draft: Version, previous: Version | None) -> None:
        first_seen_aggs = exprs(
            f"min({struct(*LISTING_ORDER, *_ANNOUNCEMENT_COLUMNS)}) AS first_row",
            "min(landed_at) AS first_landed_at",
        )
        unmatched_df = stage(
            batch.groupBy(KEY)
            .agg(*first_seen_aggs)
            .join(taxpayers.select(KEY), KEY, "left_anti"),
            "unknown",
        )
        existing_df = (
            _ANNOUNCEMENTS.lookup(previous, unmatched_df)
            if previous
            else unmatched_df.limit(0)
        )
        existing_df = existing_df.selectExpr(
            KEY, "first_row AS row_before", "first_landed_at AS landed_before"
        )
        changes_df = unmatched_df.join(existing_df, KEY, "left").filter(
            "row_before IS NULL OR first_row < row_before OR first_landed_at < landed_before"
        )
        _ANNOUNCEMENTS.append(
            draft,
            previous,
            changes_df.selectExpr(
                KEY,
                "least(first_row, row_before) AS first_row",
                "least(first_landed_at, landed_before) AS first_landed_at",
                "IF(row_before IS NULL, 'new', 'corrected') AS kind",
                f"{draft.number}L AS batch_no",
            ),
            at_most=unmatched_df.count(),
        )

    versions = write_stream_to_versions(
        valid_rows(listings), out_dir, write_batch, ignores_repeats=True
    )
    if (announcements_df := _ANNOUNCEMENTS.read(versions.latest())) is None:
        return None
    first_row_fields = (
        "year AS first_year",
        "month AS first_month",
        *_ANNOUNCEMENT_COLUMNS,
    )
    return announcements_df.selectExpr(
        KEY, *(f"first_row.{field}" for field in first_row_fields), "first_landed_at"
    )
