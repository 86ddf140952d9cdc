"""Test that attribute history shuffles once and gives the same result whichever keys are treated as skewed."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rollcall.analytics import history
from rollcall.analytics.history import attribute_history
from rollcall.sources.tables import read_table
from tests.builders import make_listing, make_input_table, write_tables
from tests.compare import count_plan_operators, collect_sorted_rows

VERSION_COLUMNS = (
    "niu",
    "version",
    "raison_sociale",
    "valid_from",
    "valid_to",
    "months_listed",
)


def test_plan_has_one_shuffle_and_two_sorts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"listings": [make_listing("2024-01", 1, 1, "A")]}
    )
    operator_counts = count_plan_operators(
        attribute_history(read_table(spark, input_dir, "listings"))
    )
    assert (
        operator_counts["Exchange"],
        operator_counts["Sort"],
        operator_counts["Window"],
        operator_counts["BroadcastExchange"],
    ) == (1, 2, 2, 0)


def test_skewed_key_shuffles_one_row_per_month(spark, monkeypatch):
    def observed_by_taxpayer(*args):
        return original_by_taxpayer(*args).observe(
            observation, F.count_if(F.col("niu") == "X").alias("rows")
        )

    original_by_taxpayer = history._by_taxpayer
    observation = Observation()
    monkeypatch.setattr(history, "_by_taxpayer", observed_by_taxpayer)
    rows = [
        make_listing(f"2024-0{1 + n % 2}", 1, n, f"K{n}" if n % 5 else "X", f"Name {n}")
        for n in range(6000)
    ]
    versions = collect_sorted_rows(
        attribute_history(make_input_table(spark, "listings", rows)), *VERSION_COLUMNS
    )
    assert observation.get == {"rows": 2}
    assert len(versions) == 4802
    assert versions[-2:] == [
        ("X", 1, "Name 5990", "2024-01", "2024-02", 1),
        ("X", 2, "Name 5995", "2024-02", None, 1),
    ]


@pytest.mark.parametrize("catch_all_rows", [1, 5, 1000], ids=["all", "some", "none"])
def test_handles_nulls_duplicates_and_invalid_months(
    spark, shuffled, monkeypatch, catch_all_rows
):
    # Synthetic rows covering a duplicate, null strings, missing keys, an out-of-range month and a null month.
    duplicate_row = make_listing("2024-01", 1, 2, "A", "Alpha")
    rows = [
        make_listing("2024-01", 1, 1, "A", "Overwritten"),
        duplicate_row,
        duplicate_row,
        make_listing("2024-03", 3, 1, " A", "Alpha "),
        make_listing("2024-04", 4, 1, "A", None),
        make_listing("2024-05", 5, 1, "A", "N/A"),
        make_listing("2024-06", 6, 1, "A", "Alpha"),
        make_listing("2024-01", 1, 3, None, "Nobody"),
        make_listing("2024-01", 1, 4, "", "Nobody"),
        make_listing("2023-14", 7, 1, "a", "Later"),
        make_listing("2024-01", 1, 5, "a", "Earlier"),
        make_listing("2025-01", 8, 1, "a", "Undated", period_month=None),
    ]
    monkeypatch.setattr(history, "CATCH_ALL_ROWS", catch_all_rows, raising=False)
    assert collect_sorted_rows(
        attribute_history(make_input_table(spark, "listings", rows)), *VERSION_COLUMNS
    ) == [
        ("A", 1, "Alpha", "2024-01", "2024-04", 2),
        ("A", 2, "", "2024-04", "2024-06", 2),
        ("A", 3, "Alpha", "2024-06", None, 1),
        ("a", 1, "Undated", None, "2024-01", 1),
        ("a", 2, "Earlier", "2024-01", "2024-02", 1),
        ("a", 3, "Later", "2024-02", None, 1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [make_listing("2024-01", 1, 1, None)]], ids=["no rows", "no numbers"]
)
def test_history_is_empty_without_taxpayers(spark, rows):
    assert (
        collect_sorted_rows(
            attribute_history(make_input_table(spark, "listings", rows))
        )
        == []
    )
