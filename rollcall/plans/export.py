"""Export releases to a fixed path for dashboards, which cannot resolve versions from the registry's ledger.

::

    <target>/taxpayers/part-*.parquet
    <target>/presence/part-*.parquet
    <archive>/replaced-<export>/<table>/

Both tables are staged in the archive and then renamed into place. The tables they replace move to the archive,
so the target only ever holds the two current tables, and a bad release can be rolled back manually. Expire
the archive like any other old version.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.periods import period, period_key
from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import never_broadcast
from rollcall.plans.build import REGISTRY_TABLES
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.sources.storage import Folder, ScratchFolder
from rollcall.sources.versions import Version

# Marker file that records each exported table's source release. Tables without it are not managed by this job.
_EXPORT_MARKER_FILE = "_EXPORTED_RELEASE"


def export_release(
    release: Version, target: str, upper_case: bool = False, archive: str | None = None
) -> DataFrame:
    """Export both tables of a release to ``target`` and return the ``rows`` and ``size_bytes`` of each.

    The export is idempotent: nothing is written if the target is up to date, and an interrupted run is completed
    by the next one, even if it stopped between its two renames. ``upper_case`` names the columns like the source
    headers. ``archive`` must be outside the target on the same file system, and defaults to ``<target>_replaced``.
    """
    spark, target = release.spark, target.rstrip("/")
    archive = archive or f"{target}_replaced"
    target_dir = Folder(spark, target)
    marker = f"{Folder(spark, release.folder).uri}\nupper_case={upper_case}\n"
    if f"{Folder(spark, archive).uri}/".startswith(f"{target_dir.uri}/"):
        raise ValueError(
            f"the archive {archive} lies in {target}, where dashboards would find replaced rows"
        )
    existing_tables = [table for table in REGISTRY_TABLES if target_dir.exists(table)]
    if unmanaged_tables := [
        table
        for table in existing_tables
        if not target_dir.exists(f"{table}/{_EXPORT_MARKER_FILE}")
    ]:
        raise FileExistsError(
            f"{target}/{unmanaged_tables[0]} is no earlier export, and is left as it is"
        )

    if [
        target_dir.read_text(f"{table}/{_EXPORT_MARKER_FILE}")
        for table in existing_tables
    ] != [marker] * len(REGISTRY_TABLES):
        staging_dir = ScratchFolder(spark, archive, "export")
        try:
            _write_staging_copy(
                release,
                Version(spark, release.number, staging_dir.path),
                marker,
                upper_case,
            )
            for table in REGISTRY_TABLES:
                if table in existing_tables:
                    target_dir.rename(
                        table,
                        into=Folder(spark, f"{archive}/replaced-{staging_dir.name}"),
                    )
                Folder(spark, staging_dir.path).rename(table, into=target_dir)
        finally:
            staging_dir.remove()

    report_values = ", ".join(
        f"('{table}', {spark.read.parquet(path).count()}L, {Folder(spark, path).size_bytes()}L)"
        for table, path in ((table, f"{target}/{table}") for table in REGISTRY_TABLES)
    )
    return spark.sql(f"VALUES {report_values} AS report(`table`, `rows`, size_bytes)")


def _write_staging_copy(
    release: Version, staging: Version, marker: str, upper_case: bool
) -> None:
    """Copy both tables to staging, using plain Parquet encodings for compatibility with all readers."""
    for name in REGISTRY_TABLES:
        df = release.read(name)
        staging.write(name, df.toDF(*map(str.upper, df.columns)) if upper_case else df)
        Folder(release.spark, staging.path(name)).create_text(
            _EXPORT_MARKER_FILE, marker
        )


def read_exported_taxpayers(spark: SparkSession, target: str) -> DataFrame:
    """Read an export as a dashboard would: each taxpayer with its ``presence_rows`` and ascending ``months``."""
    taxpayers, presence = (
        spark.read.parquet(f"{target}/{table}") for table in (TAXPAYERS, PRESENCE)
    )
    summary_df = presence.groupBy("niu_id").agg(
        *exprs("count(*) AS listed_rows", f"collect_set({period()}) AS periods")
    )
    return taxpayers.join(never_broadcast(summary_df), "niu_id", "left").selectExpr(
        *taxpayers.columns,
        "coalesce(listed_rows, 0) AS presence_rows",
        f"transform(sort_array(coalesce(periods, array())), each -> {period_key('each')}) AS months",
    )
