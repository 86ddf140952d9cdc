"""Full rebuilds of the registry. Each is published as a single new version, so its tables are always consistent."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.operators.calendar import NO_PERIOD, Calendar, get_latest_period
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.ids import DEFAULT_ID_TYPE, AssignedIds, assign_ids
from rollcall.operators.registry import (
    summarize_first_seen,
    flag_active,
    build_taxpayer_details,
    assign_listing_ids,
    presence_rows,
    summarize_keys,
)
from rollcall.plans.intake import IngestionLog
from rollcall.plans.releases import write_release_presence, write_release_taxpayers
from rollcall.schema import PRESENCE, TAXPAYERS, WORKBOOK_ORDER
from rollcall.session import temporary_stages
from rollcall.sources.landing import Landing
from rollcall.sources.versions import Version, Versions

log = logging.getLogger(__name__)

REGISTRY_TABLES = (TAXPAYERS, PRESENCE)


@dataclass(frozen=True)
class BuildResult:
    """The output of a build. If there are no valid rows, the tables are empty and ``version`` is None."""

    tables: dict[str, DataFrame]
    version: Version | None


def _derive_tables(
    valid_df: DataFrame,
    ids: AssignedIds,
    latest_period: int,
    table_names: Sequence[str],
    distinct: bool,
    id_type: str,
) -> tuple[dict, int]:
    """Derive the requested tables from valid rows and their ids, and return them with the taxpayer count."""
    tables = {}
    ids.check_fit(id_type)
    if TAXPAYERS in table_names:
        tables[TAXPAYERS] = flag_active(
            build_taxpayer_details(ids.keys, id_type), latest_period
        )
    if PRESENCE in table_names:
        tables[PRESENCE] = presence_rows(valid_df, ids, id_type, distinct)
    return tables, ids.next_id


def _publish_tables(
    releases: Versions, tables: dict[str, DataFrame], taxpayer_count: int, **metadata
) -> BuildResult:
    """Publish the tables as one version and record their counts in its metadata."""
    if taxpayer_count == 0:
        log.warning("No valid rows: nothing is published below %s", releases.root)
        return BuildResult(
            {name: table.limit(0) for name, table in tables.items()}, None
        )

    with releases.publish() as draft:
        draft.facts.update(metadata, total=taxpayer_count)
        if TAXPAYERS in tables:
            tables[TAXPAYERS] = write_release_taxpayers(draft, tables[TAXPAYERS])
        if PRESENCE in tables:
            tables[PRESENCE] = write_release_presence(draft, tables[PRESENCE])
    sizes_mb = {name: round(draft.size_bytes(name) / 2**20, 1) for name in tables}
    counts = {name: value for name, value in draft.facts.items() if name != "periods"}
    log.info("Published %s: %s, megabytes: %s", draft.folder, counts, sizes_mb)
    return BuildResult(tables, draft)


@temporary_stages()
def build_from_listings(
    listings: DataFrame,
    out_dir: str,
    tables: Sequence[str] = REGISTRY_TABLES,
    distinct_presence: bool = False,
    id_type: str = DEFAULT_ID_TYPE,
) -> BuildResult:
    """Rebuild the requested tables from raw listings.

    Rows without a key still count towards the latest month, and so affect ``is_active``. A key listed
    twice in a month gets two presence rows unless ``distinct_presence`` is set. ``id_type`` (INT or BIGINT)
    is recorded with the release; ids that overflow it raise an error.
    """
    valid_df = valid_rows(listings)
    ids, latest_period = (
        assign_listing_ids(listings)
        if TAXPAYERS in tables
        else (assign_ids(summarize_first_seen(valid_df)), NO_PERIOD)
    )
    derived = _derive_tables(
        valid_df, ids, latest_period, tables, distinct_presence, id_type
    )
    return _publish_tables(
        Versions(listings.sparkSession, out_dir), *derived, id_type=id_type
    )


def get_recorded_calendar(release: Version) -> Calendar | None:
    """Return the loaded months of a release's presence table, or None if the build did not record them."""
    return (
        Calendar(tuple(release.facts["periods"]))
        if "periods" in release.facts
        else None
    )


def _get_id_type(release: Version | None) -> str:
    return release.facts.get("id_type", DEFAULT_ID_TYPE) if release else DEFAULT_ID_TYPE


class WorkbookRegistry:
    """A registry built from landing folders.

    ``<root>/releases`` holds the two tables, and ``<root>/intakes`` the log of what was read for them.
    A reading is logged even if it gives nothing to publish. Without an ``id_type``, releases keep that of
    the one before, and the first has INT.
    """

    def __init__(self, landing: Landing, root: str, id_type: str | None = None):
        self.landing = landing
        self.releases = Versions(landing.spark, f"{root}/releases")
        self.intakes = IngestionLog(landing, f"{root}/intakes")
        self.id_type = id_type or _get_id_type(self.releases.latest())

    @temporary_stages()
    def rebuild(
        self,
        files: DataFrame | None = None,
        tables: Sequence[str] = REGISTRY_TABLES,
        distinct_presence: bool = False,
        reuse_scans: bool = False,
    ) -> BuildResult:
        """Ingest all snapshots once and publish the tables. ``files`` is an optional, up-to-date file listing.

        The latest month is taken from the file names. If that month's file is unreadable, no taxpayer is
        active. ``reuse_scans`` gives the same result but decodes only new and changed workbooks.
        """
        ingestion = self.intakes.record(
            self.landing.files() if files is None else files, reuse_scans
        )
        valid_df = self.intakes.rows(ingestion)
        latest_period = get_latest_period(ingestion.read("files"))
        ids = assign_ids(summarize_keys(valid_df, WORKBOOK_ORDER))
        derived = _derive_tables(
            valid_df, ids, latest_period, tables, distinct_presence, self.id_type
        )
        return _publish_tables(
            self.releases, *derived, intake=ingestion.number, id_type=self.id_type
        )

    def is_current(self, files: DataFrame) -> bool:
        """Return whether both tables exist and were built with this id type from exactly the snapshots in ``files``."""
        release = self.releases.latest()
        ingestion = self.last_reading()
        if (
            release is None
            or not all(map(release.has, REGISTRY_TABLES))
            or release.facts["intake"] != ingestion.number
        ):
            return False
        return _get_id_type(release) == self.id_type and self.intakes.covers(
            ingestion, files
        )

    def last_reading(self) -> Version | None:
        """Return the latest version of the ingestion log. See ``IngestionLog`` for its tables."""
        return self.intakes.versions.latest()
