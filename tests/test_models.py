"""Model tests: accuracy on held-out data, determinism, and handling of empty or minimal input."""

import numpy as np
import pytest

from rollcall import jobs
from rollcall.models.activities import infer_activity
from rollcall.models.columns import recover_unmatched_columns, rescue_sheet_rows
from rollcall.models.forecast import forecast_active_counts
from rollcall.models.labels import harmonize_activity_labels
from rollcall.models.lapse import predict_lapse
from rollcall.models.segments import segment_filing_patterns
from rollcall.operators import skew
from rollcall.operators.calendar import Calendar
from rollcall.operators.headers import POSITIONS
from rollcall.schema import COLUMNS
from rollcall.sources.tables import read_tables
from tests.builders import (
    generate_edge_case_tables,
    make_listing,
    make_input_table,
    make_taxpayer,
    write_tables,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def release(spark, data_dir):
    return read_tables(spark, data_dir, "stored_taxpayers", "stored_presence")


def test_segments_are_compact_deterministic_and_match_centroids(release):
    presence = release[1]
    result = collect_sorted_rows(segment_filing_patterns(presence))
    assert (
        collect_sorted_rows(segment_filing_patterns(presence.repartition(5))) == result
    )

    presence_pairs = set(
        collect_sorted_rows(presence.selectExpr("niu_id", "year * 12 + month - 1"))
    )
    months = Calendar.of(presence).periods[-24:]
    ids, months_present, segments, distances = map(np.array, zip(*result))
    assert set(ids) == {niu_id for niu_id, month in presence_pairs if month in months}
    patterns = np.array(
        [[(niu_id, month) in presence_pairs for month in months] for niu_id in ids],
        float,
    )
    assert set(segments) == set(range(6)) and (months_present == patterns.sum(1)).all()

    centroids = np.array(
        [patterns[segments == segment].mean(0) for segment in range(6)]
    )
    squared_distances = ((patterns[:, None] - centroids) ** 2).sum(2)
    assert distances == pytest.approx(squared_distances[np.arange(len(ids)), segments])
    assert (distances <= squared_distances.min(1) + 1e-6).mean() >= 0.97
    assert distances.sum() <= 0.55 * ((patterns - patterns.mean(0)) ** 2).sum()


def test_each_pattern_gets_own_segment_when_fewer_patterns_than_segments(spark):
    presence = make_input_table(
        spark,
        "stored_presence",
        [(1, 2020, 1), (2, 2020, 1), (3, 2020, 2), (4, 2020, 1), (4, 2020, 2)],
    )
    (_, a), (_, b), (_, c), (_, d) = collect_sorted_rows(
        segment_filing_patterns(presence), "niu_id", "segment"
    )
    assert a == b and len({a, c, d}) == 3


def test_lapse_risk_is_predictive_without_target_leakage(release):
    presence = release[1]
    ids, risks, is_absent = map(
        np.array, zip(*collect_sorted_rows(predict_lapse(presence)))
    )
    pairwise_risk_diffs = risks[is_absent][:, None] - risks[~is_absent]
    assert (pairwise_risk_diffs > 0).mean() + (
        pairwise_risk_diffs == 0
    ).mean() / 2 >= 0.8
    assert ((risks - is_absent) ** 2).mean() <= 0.85 * is_absent.var()

    target_period = Calendar.of(presence).periods[-1]
    perturbed_presence = presence.selectExpr(
        f"IF(year * 12 + month - 1 = {target_period}, niu_id + 1, niu_id) AS niu_id",
        "year",
        "month",
    )
    assert collect_sorted_rows(
        predict_lapse(perturbed_presence), "niu_id", "risk"
    ) == list(zip(ids, risks))


def test_forecast_beats_mean_baseline_without_holdout_leakage(release):
    taxpayers, presence = release
    forecasts = collect_sorted_rows(forecast_active_counts(taxpayers, presence))
    calendar = Calendar.of(presence)
    counts = (
        presence.distinct()
        .join(taxpayers, "niu_id")
        .groupBy("cri", "year", "month")
        .count()
    )
    expected_counts = {
        (cri, year * 12 + month - 1): count
        for cri, year, month, count in collect_sorted_rows(counts)
    }
    assert len(forecasts) == 6 * taxpayers.select("cri").distinct().count()
    assert all(
        actual == expected_counts.get((cri, year * 12 + month - 1), 0)
        for cri, year, month, actual, _ in forecasts
    )

    def training_mean(cri: str) -> float:
        return np.mean(
            [expected_counts.get((cri, month), 0) for month in calendar.periods[:-6]]
        )

    assert sum(abs(row[3] - row[4]) for row in forecasts) < 0.8 * sum(
        abs(row[3] - training_mean(row[0])) for row in forecasts
    )
    downsampled = presence.filter(
        f"year * 12 + month - 1 < {calendar.periods[-6]} OR niu_id % 2 = 0"
    )
    assert [
        row[4]
        for row in collect_sorted_rows(forecast_active_counts(taxpayers, downsampled))
    ] == [row[4] for row in forecasts]


def test_forecast_extrapolates_trend_and_seasonality(spark):
    counts = {
        month: round(200 * 1.01**month * (1.5 if month % 3 == 2 else 1))
        for month in range(42)
        if month != 20
    }
    presence = make_input_table(
        spark,
        "stored_presence",
        [
            (n, 2020 + m // 12, m % 12 + 1)
            for m, count in counts.items()
            for n in range(count)
        ],
    )
    taxpayers = make_input_table(
        spark, "stored_taxpayers", [make_taxpayer(n, str(n)) for n in range(500)]
    )
    for actual, forecast in collect_sorted_rows(
        forecast_active_counts(taxpayers, presence), "actual", "forecast"
    ):
        assert forecast == pytest.approx(actual, rel=0.02)


def test_inferred_activity_beats_majority_baseline_and_uses_only_training_labels(
    release,
):
    taxpayers = release[0]
    suggestions = infer_activity(taxpayers)
    rows = collect_sorted_rows(
        suggestions.join(taxpayers, "niu_id"),
        "role",
        "activite_principale",
        "suggested",
        "raison_sociale",
        "sigle",
    )
    train_labels = [label for role, label, *_ in rows if role == "train"]
    test_pairs = [
        (label, suggested) for role, label, suggested, *_ in rows if role == "test"
    ]
    majority_label = max(set(train_labels), key=train_labels.count)
    assert (
        np.mean([a == b for a, b in test_pairs])
        >= np.mean([a == majority_label for a, _ in test_pairs]) + 0.15
    )
    assert len(rows) == taxpayers.count() and {row[2] for row in rows} <= set(
        train_labels
    )
    assert len({row[2:] for row in rows}) == len({row[3:] for row in rows})

    masked_label_expr = "IF(niu_id % 5 = 0 AND activite_principale != '', 'HIDDEN', activite_principale) AS activite_principale"
    assert collect_sorted_rows(
        infer_activity(
            taxpayers.selectExpr("* EXCEPT (activite_principale)", masked_label_expr)
        )
    ) == collect_sorted_rows(suggestions)


def test_label_variants_map_to_most_frequent_spelling(spark):
    canonical_counts = {
        "COMMERCE GÉNÉRAL": 9,
        "CONSEIL, AUDIT ET GESTION": 6,
        "PÊCHE": 5,
        "BÂTIMENT ET TRAVAUX": 5,
        "BAR": 4,
        "PLAGE": 3,
        "PLACE": 2,
    }
    variants = {
        "commerce  general.": ("respelled", "COMMERCE GÉNÉRAL"),
        "COMMERCE GNÉRAL": ("misspelled", "COMMERCE GÉNÉRAL"),
        "Travaux du bâtiment": ("reworded", "BÂTIMENT ET TRAVAUX"),
        "PÊCHE, CONSEIL, AUDIT ET GESTION; PECHE": (
            "run_on",
            "PÊCHE",
            "CONSEIL, AUDIT ET GESTION",
        ),
        "POCHE, COMMERCE GÉNÉRAL": ("run_on", "PÊCHE", "COMMERCE GÉNÉRAL"),
        "CAR": ("kept", "CAR"),
        "商店": ("kept", "商店"),
        " N/A ": ("placeholder",),
        "0": ("placeholder",),
    }
    labels = [
        label for label, count in canonical_counts.items() for _ in range(count)
    ] + list(variants)
    listings = make_input_table(
        spark,
        "listings",
        [
            make_listing("2024-01", 1, n, f"K{n}", activite_principale=label)
            for n, label in enumerate(labels)
        ],
    )
    result = collect_sorted_rows(
        harmonize_activity_labels(listings), "label", "reason", "industries", "industry"
    )
    assert {
        label: (reason, *industries) for label, reason, industries, _ in result
    } == {
        **{label: ("kept", label) for label in canonical_counts},
        **{label.strip(): expected for label, expected in variants.items()},
    }
    assert all(
        industry == (*industries, "")[0] for _, _, industries, industry in result
    )


def test_harmonization_reduces_cardinality_and_is_idempotent(spark, data_dir):
    industry_by_label = dict(
        collect_sorted_rows(
            jobs.harmonize_activity_labels(spark, data_dir), "label", "industry"
        )
    )
    canonical_labels = set(industry_by_label.values()) - {""}
    assert len(canonical_labels) < len(industry_by_label) / 2
    assert all(industry_by_label[name] == name for name in canonical_labels)


def test_masked_headers_are_recovered_from_cell_values(spark, data_dir):
    sheets, rows = read_tables(spark, data_dir, "sheets", "sheet_rows")
    populated_sheets = rows.groupBy("sheet_id").count().filter("count >= 10")
    held_out = sheets.join(populated_sheets, "sheet_id", "left_semi").filter(
        "headers IS NOT NULL AND sheet_id % 3 = 0"
    )
    expected_positions = {
        (sheet_id, column): position
        for sheet_id, positions in collect_sorted_rows(
            held_out.selectExpr("sheet_id", POSITIONS)
        )
        for column, position in zip(COLUMNS, positions)
        if position
    }
    masked_sheets = sheets.selectExpr(
        "sheet_id",
        "file_name",
        "IF(sheet_id % 3 = 0, array('LISTE'), headers) AS headers",
    )
    recovered_positions = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            recover_unmatched_columns(masked_sheets, rows),
            "sheet_id",
            "column_name",
            "position",
        )
    }
    assert len(expected_positions) > 50
    assert all(
        recovered_positions[column] in (None, position)
        for column, position in expected_positions.items()
    )
    assert (
        np.mean(
            [
                recovered_positions[column] == position
                for column, position in expected_positions.items()
            ]
        )
        >= 0.95
    )
    assert all(
        recovered_positions[column] == position
        for column, position in expected_positions.items()
        if column[1] == "niu"
    )


def test_recover_sheet_rows_uses_recovered_columns(spark):
    file_name = "FICHIER_MAI_2024.xlsx"
    sheets = make_input_table(
        spark,
        "sheets",
        [
            (1, file_name, ["NIU", "REGIME"]),
            (2, file_name, ["LISTE"]),
            (3, file_name, ["REGIME"]),
            (4, file_name, None),
        ],
    )
    cells = {
        1: [["X111A", "FORFAIT"], ["X222B", "NORMAL"]],
        2: [
            ["N°", "REGIME", "NIU"],
            ["1", "NORMAL", " X333C"],
            ["2", "FORFAIT", "X444D"],
            ["3", "NORMAL"],
            [],
        ],
        3: [["NORMAL", "12.5"]],
    }
    rows = make_input_table(
        spark,
        "sheet_rows",
        [
            (sheet_id, n, row)
            for sheet_id in cells
            for n, row in enumerate(cells[sheet_id], 1)
        ],
    )
    assert collect_sorted_rows(
        rescue_sheet_rows(sheets, rows), "sheet_id", "row_pos", "niu", "regime"
    ) == [
        (2, 2, "X333C", "NORMAL"),
        (2, 3, "X444D", "FORFAIT"),
    ]


MODEL_JOBS = [
    "segment_filing_patterns",
    "predict_lapse",
    "forecast_active_counts",
    "infer_activity",
    "harmonize_activity_labels",
    "recover_unmatched_columns",
    "approx_active_counts",
    "approx_tenure_quantiles",
    "approx_placeholder_values",
]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_jobs_handle_empty_and_edge_case_tables(spark, tmp_path_factory, name):
    job = getattr(jobs, name)
    empty_result = job(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))
    edge_case_result = job(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
        ),
    )
    assert empty_result.dtypes == edge_case_result.dtypes
    assert (
        collect_sorted_rows(empty_result) == [] != collect_sorted_rows(edge_case_result)
    )


def test_models_handle_single_taxpayer(spark):
    taxpayers = make_input_table(
        spark, "stored_taxpayers", [make_taxpayer(5, "A", activite_principale="BAR")]
    )
    presence = make_input_table(spark, "stored_presence", [(5, 2020, 1), (5, 2020, 2)])
    assert collect_sorted_rows(segment_filing_patterns(presence)) == [(5, 2, 0, 0.0)]
    assert collect_sorted_rows(predict_lapse(presence)) == [(5, 0.5, False)]
    assert collect_sorted_rows(forecast_active_counts(taxpayers, presence)) == []
    assert collect_sorted_rows(
        forecast_active_counts(taxpayers, presence, horizon=1)
    ) == [("", 2020, 2, 1, 1.0)]
    assert collect_sorted_rows(infer_activity(taxpayers)) == [(5, "test", None)]


def test_forecast_training_includes_oldest_month(release):
    taxpayers, presence = release
    year, month = divmod(Calendar.of(presence).periods[0], 12)
    downsampled = presence.filter(
        f"NOT (year = {year} AND month = {month + 1} AND niu_id % 2 = 0)"
    )
    forecasts = (
        collect_sorted_rows(forecast_active_counts(taxpayers, df), "forecast")
        for df in (presence, downsampled)
    )
    assert next(forecasts) != next(forecasts)


@pytest.mark.parametrize("name", ["recover_unmatched_columns", "rescue_sheet_rows"])
def test_column_recovery_is_unchanged_by_salted_joins(
    spark, data_dir, request, monkeypatch, name
):
    unsalted_rows = collect_sorted_rows(getattr(jobs, name)(spark, data_dir))
    request.getfixturevalue("shuffled")
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    assert collect_sorted_rows(getattr(jobs, name)(spark, data_dir)) == unsalted_rows
