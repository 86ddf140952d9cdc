"""The command line: ``python -m rollcall COMMAND``. Once installed, ``__main__.py`` also suits ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall import jobs
from rollcall.analytics import filing, lookups, search, slicers, trends
from rollcall.functions.periods import RETENTION_YEARS, parse_period
from rollcall.models import forecast, lapse, segments
from rollcall.operators.calendar import Calendar
from rollcall.plans.build import (
    REGISTRY_TABLES,
    WorkbookRegistry,
    get_recorded_calendar,
)
from rollcall.plans.export import export_release
from rollcall.plans.incremental import IncrementalRegistry, compute_control_totals
from rollcall.plans.pending import PeriodLoader
from rollcall.plans.refresh import refresh_registry
from rollcall.plans.retention import (
    build_retention_report,
    build_retention_schedule,
    apply_release_retention,
)
from rollcall.plans.withdraw import withdraw_workbook_months, build_withdrawal_report
from rollcall.quality import identities, tables
from rollcall.schema import TAXPAYERS
from rollcall.session import get_session
from rollcall.sources.landing import Landing
from rollcall.sources.portals import HttpPortal
from rollcall.sources.tables import empty_table, read_table
from rollcall.sources.versions import Version, Versions
from rollcall.streaming import workbooks

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}

# The analyses that need nothing but a registry's own two tables.
REPORTS = {
    report.__name__: report
    for report in (
        trends.presence_heatmap,
        trends.monthly_trend,
        trends.monthly_kpis,
        trends.new_registrations,
        trends.rolling_year_active,
        trends.cohort_retention,
        filing.inactive_periods,
        filing.presence_spells,
        filing.filing_regularity,
        filing.lapsed_taxpayers,
        filing.survival_curve,
        slicers.slice_counts,
        slicers.top_activities,
        slicers.office_rollup,
        tables.audit_release,
        identities.similar_names,
        segments.segment_filing_patterns,
        lapse.predict_lapse,
        forecast.forecast_active_counts,
    )
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch new workbooks from the portals, and rebuild the registry if anything changed."""
    if args.data:
        feeds = read_table(spark, args.data, "feeds")
    else:
        feeds = _create_numbered_df(
            spark, args.base_uri, "feed_id", "base_uri"
        ).selectExpr("*", "'' AS marker")
    portal = HttpPortal(connections=args.connections)
    landing = Landing(spark, args.landing)
    return refresh_registry(
        feeds, portal, landing, args.out, args.run_date, id_type=args.id_type
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decode all landed workbooks afresh, rebuild the registry, and show the status of every file."""
    registry = WorkbookRegistry(Landing(spark, args.landing), args.out, args.id_type)
    registry.rebuild()
    return registry.last_reading().read("files")


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the rows of the workbooks that have landed since the last run."""
    landing = Landing(spark, args.landing)
    rows = workbooks.stream_snapshots(landing, args.out, take_reissues=args.reissued)
    return (
        workbooks.apply_snapshot_retention(landing, args.out, args.run_date, args.years)
        if args.trim
        else rows
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the landed months of the window that the ledger lacks, and show how each has read."""
    landing = Landing(spark, args.landing)
    loader = PeriodLoader(spark, args.out)
    ledger = (
        read_table(spark, args.data, "load_ledger")
        if args.data
        else empty_table(spark, "load_ledger")
    )
    report = loader.load(
        landing.files(), ledger, args.run_date, landing, args.years, args.reissued
    )
    if args.trim:
        loader.trim(args.run_date, args.years)
    return report


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold newly landed workbooks into a registry whose ids never change, and show the status of every file."""
    landing = Landing(spark, args.landing)
    registry = workbooks.stream_workbook_registry(
        landing, args.out, id_type=args.id_type, take_reissues=args.reissued
    )
    if args.trim:
        registry.trim(args.run_date, args.years)
    registry.publish_release()
    return workbooks.read_processed_files(landing, args.out)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take faulty months out of a refreshed or rebuilt registry, and show the taxpayers that lost some rows."""
    if workbooks.is_workbook_stream_version(Versions(spark, args.registry).latest()):
        raise SystemExit(
            f"{args.registry} is kept by a stream: take lists out of it with retract."
        )
    registry = WorkbookRegistry(Landing(spark, args.landing), args.registry)
    return build_withdrawal_report(
        withdraw_workbook_months(registry, args.month)
    ).filter("rows_withdrawn > 0")


def _retract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take faulty lists out of what follow or watch has published, and show all lists that are withdrawn."""
    landing = Landing(spark, args.landing)
    latest = _get_latest_stream_version(spark, args.out)
    faulty = Calendar(tuple(sorted(set(args.month)))).within(
        workbooks.read_processed_files(landing, args.out)
    )
    if args.feed:
        faulty = faulty.filter(faulty["feed_id"].isin(args.feed))
    withdrawn = workbooks.withdraw_lists(faulty, args.out)
    if TAXPAYERS in latest.schemas:
        IncrementalRegistry(spark, args.out).publish_release()
    return withdrawn


def _outdated(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the lists that follow or watch has taken, and whose files have since been changed or removed."""
    return workbooks.find_outdated_files(
        Landing(spark, args.landing), _get_latest_stream_version(spark, args.out).root
    )


def _trim(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the latest release of a registry again, without the years that have expired."""
    release = _get_latest_release(spark, args.registry)
    if args.dry_run:
        return build_retention_schedule(
            *map(release.read, REGISTRY_TABLES), args.run_date, args.years
        )
    growing = IncrementalRegistry(spark, args.registry)
    if (presence := growing.presence()) is None:
        return apply_release_retention(release, args.run_date, args.years)
    growing.trim(args.run_date, args.years)
    return build_retention_report(
        growing.publish_release().read(TAXPAYERS),
        presence,
        args.run_date.year - args.years,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the listings table year by year, going on where an earlier run stopped."""
    registry = IncrementalRegistry(spark, args.out, args.id_type)
    registry.backfill(read_table(spark, args.data, "listings"))
    return compute_control_totals(registry.taxpayers(), registry.presence())


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run an analysis on the latest release of a registry."""
    release = _get_latest_release(spark, args.registry)
    both = {table: release.read(table) for table in REGISTRY_TABLES}
    return _call_with_supported_args(
        REPORTS[args.name], **both, calendar=get_recorded_calendar(release)
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Put both tables of a registry's latest release under two fixed paths, in place of the earlier export."""
    return export_release(
        _get_latest_release(spark, args.registry),
        args.to,
        args.upper_case,
        args.archive,
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find taxpayers by name or acronym in the latest release of a registry."""
    find = search.fuzzy_name_search if args.fuzzy else search.search_names
    searches = _create_numbered_df(spark, args.text, "search_id", "search_text")
    return find(searches, _get_latest_release(spark, args.registry).read(TAXPAYERS))


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look taxpayer numbers up in the latest release of a registry."""
    release = _get_latest_release(spark, args.registry)
    requests = _create_numbered_df(spark, args.number, "lookup_id", "niu")
    return lookups.lookup_taxpayers(
        requests, *map(release.read, REGISTRY_TABLES), get_recorded_calendar(release)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of input tables."""
    if args.out is None and "out_dir" in inspect.signature(JOBS[args.name]).parameters:
        raise SystemExit(f"{args.name} publishes tables: say where with --out.")
    return _call_with_supported_args(
        JOBS[args.name],
        spark=spark,
        data_dir=args.data,
        out_dir=args.out,
        run_date=args.run_date,
    )


def _call_with_supported_args(
    function: Callable[..., DataFrame], **offered
) -> DataFrame:
    """Call a function with those of the arguments that it takes."""
    parameters = inspect.signature(function).parameters
    return function(
        **{name: value for name, value in offered.items() if name in parameters}
    )


def _create_numbered_df(
    spark: SparkSession, values: Sequence[str], number: str, value: str
) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(values, 1)), f"{number} BIGINT, {value} STRING"
    )


def _get_latest_release(spark: SparkSession, registry: str) -> Version:
    release = Versions(spark, f"{registry}/releases").latest()
    if release is None:
        raise SystemExit(f"Nothing has been published below {registry}.")
    return release


def _get_latest_stream_version(spark: SparkSession, out_dir: str) -> Version:
    latest = Versions(spark, out_dir).latest()
    if not workbooks.is_workbook_stream_version(latest):
        raise SystemExit(f"Neither follow nor watch has published below {out_dir}.")
    return latest


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcall",
        description="Monthly lists of taxpayers as a queryable history.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "landing": "root of the landing folders, one feed_id=<id> folder per feed",
        "out": "folder for the tables that are written",
        "data": "folder of input tables, each stored as <name>.parquet",
        "registry": "the --out folder of refresh, rebuild or follow",
        "to": "folder that dashboards load; its other files stay",
    }

    def command(
        handler: Callable, *required: str, **options
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__[1:],
            help=handler.__doc__,
            description=handler.__doc__,
            **options,
        )
        sub.set_defaults(handler=handler)
        for name in required:
            sub.add_argument(
                f"--{name}", required=True, metavar="DIR", help=folders[name]
            )
        sub.add_argument(
            "--save",
            metavar="DIR",
            help="write the result as a new Parquet table instead of showing it",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="number of rows to show (default: 50)",
        )
        return sub

    run_date = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "YYYY-MM-DD (default: today)",
    }
    refresh = command(_refresh, "landing", "out")
    feeds = refresh.add_mutually_exclusive_group(required=True)
    feeds.add_argument(
        "--base-uri",
        action="append",
        metavar="URI",
        help="a portal folder; feeds are numbered from 1",
    )
    feeds.add_argument("--data", metavar="DIR", help="folder that holds feeds.parquet")
    refresh.add_argument(
        "--connections",
        type=int,
        default=HttpPortal.connections,
        help="requests per host at once",
    )
    refresh.add_argument("--run-date", **run_date)

    rebuild, follow, watch, load = (
        command(job, "landing", "out") for job in (_rebuild, _follow, _watch, _load)
    )
    for build in (refresh, rebuild, follow, command(_backfill, "data", "out")):
        build.add_argument(
            "--id-type",
            choices=("INT", "BIGINT"),
            help="default: as before, and at first INT",
        )
    load.add_argument(
        "--data",
        metavar="DIR",
        help="folder that holds a load_ledger.parquet to start from",
    )
    load.add_argument(
        "--reissued",
        action="store_true",
        help="also load again the months whose files have changed",
    )
    command(_withdraw, "landing", "registry").add_argument(
        "month", nargs="+", type=parse_period, help="YYYY-MM"
    )
    for stream in (follow, watch):
        stream.add_argument(
            "--reissued",
            action="store_true",
            help="also take again the lists that have changed",
        )
    retract = command(_retract, "landing", "out")
    retract.add_argument("month", nargs="+", type=parse_period, help="YYYY-MM")
    retract.add_argument(
        "--feed",
        type=int,
        action="append",
        metavar="ID",
        help="only this feed's lists; repeatable",
    )
    command(_outdated, "landing", "out")
    trim = command(_trim, "registry")
    trim.add_argument(
        "--dry-run", action="store_true", help="only show what expires when"
    )
    for growing in (follow, watch, load):
        growing.add_argument(
            "--trim",
            action="store_true",
            help="then drop, for good, the years that have expired",
        )
    for windowed in (follow, watch, load, trim):
        windowed.add_argument(
            "--years",
            type=int,
            default=RETENTION_YEARS,
            help="whole years kept before the current one",
        )
        windowed.add_argument("--run-date", **run_date)
    command(_report, "registry").add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    command(_lookup, "registry").add_argument("number", nargs="+")
    export = command(_export, "registry", "to")
    export.add_argument(
        "--upper-case",
        action="store_true",
        help="name the columns like the headers of the lists",
    )
    export.add_argument(
        "--archive",
        metavar="DIR",
        help="folder for replaced tables (default: <to>_replaced)",
    )
    find = command(_search, "registry")
    find.add_argument("text", nargs="+")
    find.add_argument(
        "--fuzzy",
        action="store_true",
        help="forgive accents and one typing error per word",
    )

    catalog = "jobs:\n" + "\n".join(
        f"  {name:<27}{job.__doc__}" for name, job in JOBS.items()
    )
    run = command(
        _run,
        "data",
        epilog=catalog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("name", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--out",
        metavar="DIR",
        help=f"{folders['out']}; required for jobs that write any",
    )
    run.add_argument("--run-date", **run_date)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    result = args.handler(get_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.orderBy(*result.columns[:3]).show(args.show, truncate=False)
