"""Helpers for comparing a job's output with its reference SQL query or with expected rows."""

import datetime
from collections import Counter

import duckdb

from rollcall.sources.tables import SCHEMAS

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_input_folders(df) -> set[str]:
    """Return the parent directories of the DataFrame's input files."""
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def count_plan_operators(df) -> Counter[str]:
    """Count each operator in the DataFrame's physical plan, excluding the plans behind cached relations."""
    plan = df._jdf.queryExecution().executedPlan()
    operator_counts = Counter()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        operator_counts[node.nodeName().strip()] += 1
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return operator_counts


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _DUCKDB_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())
