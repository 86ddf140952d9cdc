"""Tests that sketch estimates stay within their documented error bounds of the exact values."""

from rollcall import jobs
from rollcall.analytics.sketches import (
    QUANTILES,
    approx_active_counts,
    approx_placeholder_values,
    store_monthly_sketches,
)
from rollcall.operators.cleaning import valid_rows
from rollcall.sources.tables import read_table, read_tables
from tests.compare import collect_sorted_rows


def test_approx_distinct_counts_are_within_tolerance_for_every_span(
    spark, data_dir, tmp_path
):
    high_cardinality_df = spark.range(400_000).selectExpr(
        "smallint(2030) AS year",
        "smallint(id % 2 + 1) AS month",
        "string(id DIV 3) AS niu",
        "'large' AS cri",
    )
    listings = (
        read_table(spark, data_dir, "listings")
        .select(*high_cardinality_df.columns)
        .union(high_cardinality_df)
    )
    sketches = store_monthly_sketches(listings, str(tmp_path))
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000

    nius_by_group = {}
    for year, month, niu, cri in collect_sorted_rows(valid_rows(listings)):
        for span in (f"{year}-{month:02d}", str(year), "all"):
            nius_by_group.setdefault((cri, span), set()).add(niu)
    estimates = {
        (cri, span): count
        for cri, span, count in collect_sorted_rows(approx_active_counts(sketches))
    }
    assert estimates.keys() == nius_by_group.keys()
    assert all(
        abs(estimates[group] - len(nius)) <= max(0.05 * len(nius), 2)
        for group, nius in nius_by_group.items()
    )


def test_tenure_quantiles_are_within_rank_error_bound(spark, data_dir):
    taxpayers, presence = read_tables(
        spark, data_dir, "stored_taxpayers", "stored_presence"
    )
    month_counts = dict(
        collect_sorted_rows(presence.distinct().groupBy("niu_id").count())
    )
    tenures = {}
    for niu_id, regime in collect_sorted_rows(taxpayers, "niu_id", "regime"):
        tenures.setdefault(regime, []).append(month_counts.get(niu_id, 0))

    estimates = collect_sorted_rows(jobs.approx_tenure_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (regime, len(values)) for regime, values in tenures.items()
    }
    for regime, count, *quantiles in estimates:
        for probability, value in zip(QUANTILES.values(), quantiles):
            assert value in tenures[regime]
            assert (
                sum(tenure < value for tenure in tenures[regime]) / count
                <= probability + 0.01
            )
            assert (
                sum(tenure <= value for tenure in tenures[regime]) / count
                >= probability - 0.01
            )


def test_detects_placeholders_when_cardinality_exceeds_sketch_capacity(spark):
    listings = spark.range(0, 1_000_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN ' X0 ' WHEN id % 1000 = 1 THEN 'X1' ELSE string(id) END AS niu",
        "CASE WHEN id < 1000 THEN 'just enough' WHEN id > 999500 THEN 'too rare' ELSE string(id) END AS raison_sociale",
        "IF(id % 2 = 0, 'N/A', string(id)) AS sigle",
    )
    estimates = {
        (column, value): count
        for column, value, count in collect_sorted_rows(
            approx_placeholder_values(listings)
        )
    }
    exact_counts = {
        ("niu", "X0"): 333_334,
        ("niu", "X1"): 667,
        ("raison_sociale", "just enough"): 1000,
    }
    assert (
        {("niu", "X0"), ("raison_sociale", "just enough")}
        <= estimates.keys()
        <= exact_counts.keys()
    )
    assert all(
        0 <= count - exact_counts[key] <= 500 for key, count in estimates.items()
    )
