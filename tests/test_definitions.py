"""Test that every job expressible in plain SQL returns exactly the same rows as its reference query."""

import pytest

from rollcall import jobs
from rollcall.definitions import load_definitions
from rollcall.operators import broadcasts, components, skew
from tests.builders import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql

DEFINITIONS = load_definitions()


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(jobs, name)(spark, input_dir), DEFINITIONS[name], input_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "attach_ids",
        "build_presence",
        "merge_presence",
        "conform_sheet_rows",
        "lookup_taxpayers",
        "status_on_date",
        "repeated_keys",
        "key_variants",
        "mistyped_keys",
        "link_reregistrations",
        "search_names",
        "fuzzy_name_search",
        "filter_presence",
        "filter_taxpayers",
    ],
)
def test_job_matches_reference_sql_on_large_data_code_paths(
    spark, awkward_dir, shuffled, monkeypatch, name
):
    monkeypatch.setattr(skew, "HOT_ROWS", 2)
    monkeypatch.setattr(components, "HOT_ROWS", 2)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        getattr(jobs, name)(spark, awkward_dir), DEFINITIONS[name], awkward_dir
    )
