"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from rollcall import jobs
from rollcall.analytics import slicers
from rollcall.cli import JOBS
from rollcall.models import forecast
from rollcall.plans.export import export_release, read_exported_taxpayers
from rollcall.plans.incremental import with_presence_row_count
from rollcall.plans.withdraw import WITHDRAWN, build_withdrawal_report
from rollcall.schema import PRESENCE, TAXPAYERS
from rollcall.session import repartition_scan
from rollcall.sources.presence import write_presence
from rollcall.sources.tables import read_table
from rollcall.sources.versions import Versions

# These jobs read raw tables and materialize no intermediate results, so a single plan covers all their work.
LAZY_JOBS = [
    "missing_periods",
    "pending_periods",
    "resolve_sources",
    "conform_sheet_rows",
    "header_drift",
    "rows_per_period",
    "attach_ids",
    "dedupe_snapshot",
    "latest_snapshot",
    "active_counts",
    "presence_heatmap",
    "monthly_trend",
    "monthly_trend_by_office",
    "monthly_kpis",
    "new_registrations",
    "rolling_year_active",
    "cohort_retention",
    "inactive_periods",
    "presence_spells",
    "filing_regularity",
    "lapsed_taxpayers",
    "survival_curve",
    "slice_counts",
    "top_activities",
    "office_rollup",
    "filter_presence",
    "filter_taxpayers",
    "filtered_kpis",
    "lookup_taxpayers",
    "status_on_date",
    "search_names",
    "attribute_history",
    "snapshot_diff",
    "regime_transitions",
    "office_counts_as_listed",
    "audit_release",
    "blank_overwrites",
    "column_completeness",
    "volume_anomalies",
    "predict_lapse",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_jobs_avoid_python_udfs_and_cartesian_joins(spark, data_dir, plan_of, name):
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop",
        plan_of(JOBS[name](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["filing_regularity", "presence_spells", "inactive_periods", "dedupe_snapshot"],
)
def test_per_taxpayer_jobs_shuffle_once(spark, data_dir, plan_of, name):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", plan_of(JOBS[name](spark, data_dir)), re.MULTILINE
            )
        )
        == 1
    )


def test_latest_month_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(period_year,\d+\)",
        plan_of(jobs.latest_snapshot(spark, data_dir)),
    )


def test_scan_prunes_unused_columns(spark, data_dir, plan_of):
    [read_schema] = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(jobs.active_counts(spark, data_dir))
    )
    assert read_schema == "period_year:smallint,period_month:smallint,niu:string"


@pytest.mark.parametrize("name", ["top_activities", "fuzzy_name_search"])
def test_rankings_apply_partial_limit_before_shuffle(spark, data_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, data_dir))
    )


@pytest.fixture(scope="module")
def dense_release(spark, tmp_path_factory):
    """Return a presence table with millions of IDs whose compressed size is below the broadcast threshold."""
    base_dir = tmp_path_factory.mktemp("dense")
    presence = spark.range(3_000_000).selectExpr(
        "id AS niu_id", "2020S AS year", "smallint(11 + id % 2) AS month"
    )
    with Versions(spark, str(base_dir / "releases")).publish() as draft:
        write_presence(draft, presence)
    assert draft.size_bytes(PRESENCE) < 1 << 20
    return draft.read(PRESENCE)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_trend_by_office",
        "approx_tenure_quantiles",
        "lookup_taxpayers",
        "lapsed_taxpayers",
        "survival_curve",
        "filter_taxpayers",
        "filtered_kpis",
        "slicer_cube",
        "forecast_active_counts",
        "apply_retention",
    ],
)
def test_per_id_presence_data_is_never_broadcast(
    spark, data_dir, dense_release, monkeypatch, name
):
    def fake_read_tables(spark, input_dir, *table_names):
        return [
            (
                dense_release
                if table == "stored_presence"
                else read_table(spark, input_dir, table)
            )
            for table in table_names
        ]

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    plans = []
    monkeypatch.setattr(jobs, "read_tables", fake_read_tables)
    for module in (forecast, slicers):
        monkeypatch.setattr(module, "stage", capture_plan, raising=False)
    monkeypatch.setattr(slicers, "publish_table", capture_plan, raising=False)
    capture_plan(JOBS[name](spark, data_dir))
    assert get_id_join_strategies("".join(plans)) == {"SortMergeJoin"}


def get_id_join_strategies(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+Join) \[niu_id#\d+L?\], \[niu_id#\d+L?\], (?:Inner|LeftOuter)", plan
        )
    )


def test_release_reports_never_broadcast_per_id_counts(
    spark, data_dir, dense_release, tmp_path
):
    with Versions(spark, str(tmp_path / "releases")).publish() as release:
        taxpayers = release.write(
            TAXPAYERS, read_table(spark, data_dir, "stored_taxpayers")
        )
        write_presence(release, dense_release)
        write_presence(release, dense_release.limit(0), WITHDRAWN)
    export_release(release, str(tmp_path / "dashboard"))
    exported = read_exported_taxpayers(spark, str(tmp_path / "dashboard"))
    for report in (
        with_presence_row_count(taxpayers, dense_release),
        build_withdrawal_report(release),
        exported,
    ):
        assert get_id_join_strategies(
            report._jdf.queryExecution().sparkPlan().toString()
        ) == {"SortMergeJoin"}


def test_single_row_group_is_repartitioned_across_all_cores(spark, data_dir):
    workbooks = repartition_scan(read_table(spark, data_dir, "workbooks"))
    assert (
        workbooks.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
