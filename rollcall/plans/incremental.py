"""Incremental registry loads, committed batch by batch and safe to restart after a failure at any point."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.periods import (
    RETENTION_YEARS,
    format_period,
    period,
    year_and_month,
)
from rollcall.functions.sql import exprs
from rollcall.operators.calendar import NO_PERIOD, Calendar, get_latest_period
from rollcall.operators.cleaning import valid_rows, filter_rows_with_key
from rollcall.operators.ids import DEFAULT_ID_TYPE, AssignedIds, assign_ids
from rollcall.operators.registry import (
    join_stored_taxpayers,
    get_taxpayer_upserts,
    flag_active,
    build_taxpayer_details,
    get_latest_key_period,
    presence_rows,
    summarize_keys,
    summarize_listings,
    with_presence_counts,
)
from rollcall.plans.horizon import (
    inherit_retention_cutoff,
    advance_retention_cutoff,
    filter_unexpired,
)
from rollcall.plans.releases import write_release_presence, write_release_taxpayers
from rollcall.plans.withdraw import WITHDRAWN, restore_taxpayer_details
from rollcall.schema import (
    KEY,
    LISTING_ORDER,
    PRESENCE,
    TAXPAYER_COLUMNS,
    TAXPAYERS,
    WORKBOOK_ORDER,
)
from rollcall.session import held_on_disk, stage, temporary_stages
from rollcall.sources.parts import (
    SMALL_KEY_SET_LIMIT,
    MultipartTable,
    inherit_parts,
    get_latest_per_key,
    live_folders,
)
from rollcall.sources.presence import write_presence
from rollcall.sources.versions import Version, Versions

log = logging.getLogger(__name__)

# Sentinel last_seen_year for a row that only reserves an id for its key. Any listed row supersedes it.
_RESERVED = -1


def _get_latest_details(rows: DataFrame) -> DataFrame:
    """Return the latest row for each taxpayer.

    A month may span several batches, so rows are ordered by their trailing columns: the month, then the
    position within that month.
    """
    return get_latest_per_key(
        rows, [KEY], rows.columns[rows.columns.index("last_seen_year") :]
    )


_TAXPAYERS = MultipartTable(TAXPAYERS, reduce=_get_latest_details, key=[KEY])
_PRESENCE = MultipartTable(PRESENCE, write=write_presence)
# A registry loaded from workbooks also stores their rows, so that corrections do not have to decode them again.
DECODED_ROWS = MultipartTable("rows")


class IncrementalRegistry:
    """The taxpayer and presence tables under ``root``, loaded from numbered batches of listings.

    Each batch is one version containing only its new or updated taxpayers and its own presence rows; the
    active flag is computed at read time. A batch is committed to the ledger only after both tables are written.
    Loads are idempotent: a committed batch is skipped if resubmitted, and an uncommitted one is invisible to
    readers and can simply be rerun. The first batch sets the ``id_type``, which defaults to INT.

    Taxpayers are bucketed by taxpayer number, so a small batch reads only a small part of the table.
    """

    def __init__(self, spark: SparkSession, root: str, id_type: str | None = None):
        self.versions = Versions(spark, root)
        self.id_type = id_type

    @temporary_stages()
    def add_batch(self, listings: DataFrame, batch_number: int) -> None:
        """Merge a batch of raw listings, which may cover any months, into the registry."""
        previous = self.versions.latest()
        if previous and "position" in previous.facts:
            raise ValueError(
                f"{self.versions.root} is fed by a stream; deliver the rows to that"
            )
        committed = self._batches(previous)
        if batch_number in committed:
            return
        if committed and batch_number < committed[-1]:
            raise ValueError(
                f"batch {batch_number} comes after batch {committed[-1]}; numbers must ascend"
            )
        with self.versions.publish(
            max(batch_number, previous.number + 1) if previous else batch_number
        ) as draft:
            self.write_listings(listings, draft, previous)
            draft.facts["batches"] = [*committed, batch_number]

    def _batches(self, version: Version | None) -> list[int]:
        """Return the committed batch numbers. They match the version numbers until a trim uses one of those."""
        return (
            version.facts.get("batches") or self.versions.numbers() if version else []
        )

    def _pin_batches(self, draft: Version) -> None:
        """Store the batch numbers explicitly, so that a non-batch version is not mistaken for a batch."""
        if "position" not in draft.facts:
            draft.facts["batches"] = self._batches(draft)

    def write_listings(
        self, listings: DataFrame, draft: Version, previous: Version | None
    ) -> None:
        """Write to ``draft`` the changes that raw listings make to the previous version."""
        listings = filter_unexpired(listings, previous)
        with held_on_disk(summarize_listings(listings)) as keys:
            self._write(
                filter_rows_with_key(keys),
                valid_rows(listings),
                get_latest_key_period(keys),
                draft,
                previous,
            )

    def write_workbooks(
        self,
        rows: DataFrame,
        latest_period: int,
        draft: Version,
        previous: Version | None,
    ) -> None:
        """Write to ``draft`` the changes that valid, unexpired workbook rows make to the previous version.

        ``latest_period`` may come from the name of an unreadable workbook.
        """
        self._write(
            stage(summarize_keys(rows, WORKBOOK_ORDER), "batch"),
            rows,
            latest_period,
            draft,
            previous,
        )

    def restate_months(
        self,
        months: Calendar,
        rows: DataFrame,
        latest_period: int,
        draft: Version,
        previous: Version,
    ) -> None:
        """Write a version that fully replaces ``months``. ``rows`` must cover all workbooks currently in effect."""
        restated_rows = months.within(rows)
        keys = stage(summarize_keys(restated_rows, WORKBOOK_ORDER), "batch")
        self._write(
            keys,
            restated_rows,
            latest_period,
            draft,
            self._without(months, rows, WORKBOOK_ORDER, latest_period, previous, keys),
        )

    def _write(
        self,
        keys: DataFrame,
        rows: DataFrame,
        latest_period: int,
        draft: Version,
        previous: Version | None,
    ) -> None:
        id_type = (
            previous.facts["id_type"] if previous else self.id_type or DEFAULT_ID_TYPE
        )
        if self.id_type not in (None, id_type):
            raise ValueError(
                f"{self.versions.root} has {id_type} ids; load into a new folder to change that"
            )
        key_count = keys.count()
        ids, upserts = _assign_batch_ids(
            keys, previous, id_type, many=key_count > SMALL_KEY_SET_LIMIT
        )
        ids.check_fit(id_type)
        _TAXPAYERS.append(draft, previous, upserts, at_most=key_count)
        self.write_presence(draft, previous, presence_rows(rows, ids, id_type))
        latest_period = max(
            latest_period, previous.facts["newest_period"] if previous else NO_PERIOD
        )
        draft.facts.update(
            next_id=ids.next_id, newest_period=latest_period, id_type=id_type
        )
        draft.facts[WITHDRAWN] = previous.facts.get(WITHDRAWN, []) if previous else []
        inherit_retention_cutoff(draft, previous)
        log.info("Wrote batch %d: %d ids issued so far", draft.number, ids.next_id)

    def write_presence(
        self, draft: Version, previous: Version | None, presence: DataFrame
    ) -> None:
        """Append a batch's presence rows. This is the second of its two writes."""
        _PRESENCE.append(draft, previous, presence)

    def backfill(self, listings: DataFrame) -> None:
        """Load one calendar year per batch, oldest first, resuming after the last committed batch.

        The result equals a full rebuild. The year filter is pushed down to the scan, which skips the other years.
        """
        for year in sorted(
            {month // 12 for month in Calendar.of(listings).periods}
        ) or [0]:
            self.add_batch(listings.filter(f"year = {year}"), year)

    @temporary_stages()
    def withdraw(self, listings: DataFrame, periods: Iterable[int]) -> None:
        """Remove faulty months from a registry loaded from listings, and restore the details they overwrote.

        A taxpayer with no remaining presence is removed, but gets the same id if listed again before the next trim.
        The months may be redelivered; the faulty deliveries stay marked as processed, so they are never reloaded.

        ``listings`` are the raw listings currently in effect. Months with no presence rows are ignored. If the valid
        row count of any other month differs from its presence row count, nothing is published.
        """
        if (previous := self.versions.latest()) is None:
            return
        if DECODED_ROWS.name in previous.schemas:
            raise ValueError(
                f"{self.versions.root} is fed with workbooks; withdraw those with withdraw_lists"
            )
        months = Calendar(tuple(sorted(set(periods))))
        rows = valid_rows(listings)
        remaining_months = _validate_monthly_counts(
            _PRESENCE.read(previous).filter(f"NOT {months.holds()}"), rows
        )
        withdrawn = Calendar(
            tuple(sorted({*previous.facts.get(WITHDRAWN, ()), *months.periods}))
        )
        if (latest_period := previous.facts["newest_period"]) in months.periods:
            older_listings = listings.filter(
                f"{period()} < {latest_period} AND ({remaining_months.holds()} OR NOT {withdrawn.holds()})"
            )
            latest_period = get_latest_period(older_listings)
        draft = self._without(
            months,
            remaining_months.within(rows),
            LISTING_ORDER,
            latest_period,
            previous,
        )
        draft.facts[WITHDRAWN] = list(withdrawn.periods)
        self._pin_batches(draft)
        self.versions.record(draft)

    def _without(
        self,
        months: Calendar,
        rows: DataFrame,
        order_columns: Sequence[str],
        latest_period: int,
        previous: Version,
        relisted_keys: DataFrame | None = None,
    ) -> Version:
        """Return an uncommitted copy of ``previous`` without ``months``, restoring details from the valid ``rows``.

        ``relisted_keys`` are the summarized keys of a batch that is written immediately afterwards. Details that
        it will overwrite are not restored.
        """
        draft = self.versions.draft()
        last_seen_filter = months.holds("last_seen_year", "last_seen_month")
        inherit_parts(draft, previous)
        draft.facts["newest_period"] = latest_period
        _PRESENCE.remove(draft, months.holds())
        to_restore = overwritten = stage(
            _TAXPAYERS.read(previous).filter(last_seen_filter), "overwritten"
        )
        if relisted_keys is not None:
            relisted = relisted_keys.selectExpr(
                KEY,
                "last_row.year AS last_seen_year",
                "last_row.month AS last_seen_month",
            )
            to_restore = stage(
                overwritten.join(relisted, relisted.columns, "left_anti"), "unlisted"
            )
        remaining_rows = rows.filter(f"NOT {months.holds()}")
        tiebreak_columns = order_columns[2:]
        restored = restore_taxpayer_details(
            to_restore,
            _PRESENCE.read(draft),
            remaining_rows,
            order_columns,
            tiebreak_columns,
        )
        reserved = overwritten.withColumn(
            "last_seen_year", F.lit(_RESERVED).cast("smallint")
        )
        _TAXPAYERS.remove(
            draft, last_seen_filter, instead=reserved.unionByName(restored)
        )
        return draft

    def trim(self, run_date: date, years: int = RETENTION_YEARS) -> bool:
        """Permanently delete presence rows older than the rolling window, and taxpayers last seen before it.

        The remaining taxpayers keep their ids. Ids are never reused, so a deleted taxpayer who is listed again gets
        a new one. Later batches add nothing to the expired years. Returns whether the window advanced.
        """

        def delete_expired(draft: Version, first_year: int) -> None:
            _TAXPAYERS.remove(draft, f"last_seen_year < {first_year}")
            _PRESENCE.remove(draft, f"year < {first_year}")
            if DECODED_ROWS.name in draft.schemas:
                DECODED_ROWS.remove(draft, f"year < {first_year}")
            self._pin_batches(draft)

        return advance_retention_cutoff(self.versions, run_date, years, delete_expired)

    def taxpayers(self, keys: DataFrame | None = None) -> DataFrame | None:
        """Return the taxpayer table as of the last committed batch, or None if there is none.

        If ``keys`` is given, only the taxpayers matching its ``niu`` values are read.
        """
        latest = self.versions.latest()
        return _read_taxpayers(latest, keys) if latest else None

    def presence(self) -> DataFrame | None:
        """Return the presence rows of all committed batches, or None if there are none."""
        return _PRESENCE.read(self.versions.latest())

    def publish_release(self) -> Version | None:
        """Publish a snapshot of both tables under ``<root>/releases`` for exports and analyses.

        Returns the new release, or the previous one if no batch has changed anything since. As with a rebuild,
        nothing is published if the registry has no taxpayers.
        """
        releases = Versions(self.versions.spark, f"{self.versions.root}/releases")
        latest = self.versions.latest()
        release = releases.latest()
        if latest is None or not latest.facts["next_id"]:
            return None
        if (
            release
            and release.facts["batch"] == latest.name
            and release.has(TAXPAYERS)
            and release.has(PRESENCE)
        ):
            return release
        with releases.publish() as release:
            write_release_taxpayers(release, _read_taxpayers(latest))
            write_release_presence(release, _PRESENCE.read(latest))
            release.facts.update(batch=latest.name, id_type=latest.facts["id_type"])
        return release

    def live_folders(self) -> list[str]:
        """Return the table folders that the latest version references. Folders of other batches may be expired."""
        latest = self.versions.latest()
        return live_folders(latest) if latest else []


def _read_taxpayers(version: Version, keys: DataFrame | None = None) -> DataFrame:
    rows = (
        _TAXPAYERS.read(version) if keys is None else _TAXPAYERS.lookup(version, keys)
    )
    listed = rows.filter(f"last_seen_year != {_RESERVED}")
    return flag_active(listed, version.facts["newest_period"]).select(*TAXPAYER_COLUMNS)


def _validate_monthly_counts(presence: DataFrame, rows: DataFrame) -> Calendar:
    """Check that each month in ``presence`` has the same row count in the valid ``rows``, and return those months."""
    presence_counts, listing_counts = (
        dict(table.groupBy(*exprs(period())).count().collect())
        for table in (presence, rows)
    )
    for month, count in sorted(presence_counts.items()):
        if listing_counts.get(month, 0) != count:
            raise ValueError(
                f"{format_period(month)} has {count} presence rows, but {listing_counts.get(month, 0)} valid rows in the "
                "lists: give those that the registry has taken, without any that were withdrawn and corrected"
            )
    return Calendar(tuple(sorted(presence_counts)))


def _assign_batch_ids(
    keys: DataFrame, previous: Version | None, id_type: str, many: bool
) -> tuple[AssignedIds, DataFrame]:
    """Return the ids for a batch's materialized keys and the taxpayer rows to upsert. Only new keys are sorted."""
    _, _, *tiebreak_columns = keys.schema["first_row"].dataType.fieldNames()
    if previous is None:
        ids = assign_ids(keys)
        return ids, build_taxpayer_details(ids.keys, id_type, tiebreak_columns)
    joined = join_stored_taxpayers(
        keys, _TAXPAYERS.lookup(previous, keys, many), tiebreak_columns
    )
    new_ids = assign_ids(joined.filter("stored_id IS NULL"), previous.facts["next_id"])
    existing_keys = joined.filter("stored_id IS NOT NULL").selectExpr(
        KEY, "first_row", "times_listed", "stored_id AS niu_id"
    )
    ids = AssignedIds(
        existing_keys.unionByName(new_ids.keys.select(existing_keys.columns)),
        new_ids.next_id,
    )
    return ids, get_taxpayer_upserts(joined, new_ids, id_type, tiebreak_columns)


def compute_control_totals(taxpayers: DataFrame, presence: DataFrame) -> DataFrame:
    """Compute monthly control totals over both tables, for reconciling two loads of the same rows."""
    taxpayer_months = (
        presence.groupBy("niu_id", *exprs(f"{period()} AS period"))
        .count()
        .selectExpr("*", "period = min(period) OVER (PARTITION BY niu_id) AS is_first")
    )
    monthly_totals = taxpayer_months.groupBy("period").agg(
        *exprs(
            "sum(count) AS presence_rows",
            "sum(count * niu_id) AS id_sum",
            "count(*) AS taxpayers",
            "count_if(is_first) AS new_taxpayers",
        )
    )
    last_seen_counts = taxpayers.groupBy(
        *exprs(f"{period('last_seen_year', 'last_seen_month')} AS period")
    ).count()
    return monthly_totals.join(last_seen_counts, "period", "left").selectExpr(
        *year_and_month(),
        *monthly_totals.columns[1:],
        "coalesce(count, 0) AS last_seen_here",
    )


def with_presence_row_count(taxpayers: DataFrame, presence: DataFrame) -> DataFrame:
    """Add a ``presence_rows`` column with each taxpayer's presence row count."""
    return with_presence_counts(taxpayers, presence, presence_rows="true")
