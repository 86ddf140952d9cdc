"""Tests on small synthetic inputs with hand-computed expected results."""

from datetime import UTC, date, datetime

from rollcall.analytics.history import transitions
from rollcall.quality.feeds import summarize_portal_health, compute_publication_delays
from rollcall.quality.identities import mistyped_keys
from tests.builders import make_listing, make_input_table
from tests.compare import collect_sorted_rows

OFFICE_COLUMN = "centre_de_rattachement"


def test_office_transitions_skip_placeholder_values(spark):
    offices_by_key = {
        "A": ["North", "0", " N/A", "South"],
        "B": ["North", "Null", "North", "--"],
        "C": ["North", "East"],
    }
    rows = [
        make_listing(f"2024-0{month}", month, ord(key), key, **{OFFICE_COLUMN: office})
        for key in offices_by_key
        for month, office in enumerate(offices_by_key[key], 1)
    ]
    transitions_df = transitions(
        make_input_table(spark, "listings", rows),
        OFFICE_COLUMN,
        "office",
        skip_placeholders=True,
    )
    assert collect_sorted_rows(transitions_df) == [
        (2024, "North", "East", 1, 1, 0.5),
        (2024, "North", "South", 1, 1, 0.5),
    ]


def test_mistyped_keys_are_reported_with_original_spelling(spark):
    key_name_pairs = [("M1234", "Alpha")] * 6 + [
        ("m-124", "ALPHA"),
        ("M124", "Alpha"),
        ("M1235", "Beta"),
    ]
    key_name_pairs += [("P777", "Gamma")] * 2 + [("P778", "Gamma")]
    rows = [
        make_listing("2024-01", 1, pos, key, name)
        for pos, (key, name) in enumerate(key_name_pairs)
    ]
    assert collect_sorted_rows(
        mistyped_keys(make_input_table(spark, "listings", rows))
    ) == [
        ("M124", "M124", "M1234", "ALPHA", 2, 6),
        ("m-124", "M124", "M1234", "ALPHA", 2, 6),
    ]


def test_publication_delays_are_measured_from_month_end(spark):
    landing_dates = {
        "JANVIER": (3, 21),
        "FEVRIER": (3, 4),
        "Fevrier": (5, 1),
        "MARS": (4, 10),
    }
    rows = [
        (1, f"FICHIER_{name}_2024.xlsx", datetime(2024, *month_day, tzinfo=UTC), b"")
        for name, month_day in landing_dates.items()
    ]
    # Delays are 50 days for January, 4 for February and 10 for March. January arrives out of order, after February.
    assert collect_sorted_rows(
        compute_publication_delays(make_input_table(spark, "workbooks", rows))
    ) == [(1, 3, 10, 50, 1)]


def test_portal_health_counts_responses_for_candidate_urls(spark):
    attempts = [
        ("a/FICHIER%20JANVIER%202026.xlsx", 1, None),
        ("a/FICHIER%20JANVIER%202026.xlsx", 2, 200),
        ("a/FICHIER_FEVRIER_2026.xlsx", 1, 503),
        ("a/FICHIER_FEVRIER_2026.xlsx", 2, 200),
        ("a/FICHIER_MARS_2026.xlsx", 1, 200),
        ("a/FICHIER_Mars_2026.xlsx", 1, 404),
        ("a/other.xlsx", 1, 500),
    ]
    responses = make_input_table(
        spark, "portal_responses", [(*attempt, b"") for attempt in attempts]
    )
    health = summarize_portal_health(
        make_input_table(spark, "feeds", [(1, "a", None), (2, "b", None)]),
        responses,
        date(2026, 4, 15),
        0,
    )
    assert collect_sorted_rows(health) == [(1, 6, 1, 1, 3, 3), (2, 0, 0, 0, 0, None)]
