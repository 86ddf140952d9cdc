"""Conform and check lists delivered as decoded text in the ``sheets`` (headers) and ``sheet_rows`` tables."""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_key
from rollcall.functions.sql import exprs, string_array, sums
from rollcall.operators.cleaning import clean_columns
from rollcall.operators.headers import (
    EXPECTED_HEADERS,
    NORMALIZED_HEADERS,
    POSITIONS,
    ROW_NUMBER_HEADERS,
    conformed_column_exprs,
    drop_blank_rows,
)
from rollcall.operators.manifest import filter_snapshot_files
from rollcall.operators.skew import salted_join
from rollcall.schema import KEY


def join_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join each row to its sheet's columns, salting very large sheets to avoid skew."""
    return salted_join(rows, sheets, ["sheet_id"], spread_by=["row_pos"])


def conform_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extract and clean the seven standard columns using each sheet's ``positions``, adding ``year`` and ``month``."""
    rows_with_layout = join_sheets(
        rows, layouts.select("sheet_id", "year", "month", "positions")
    )
    return clean_columns(
        rows_with_layout.selectExpr(
            "sheet_id", "row_pos", "year", "month", *conformed_column_exprs()
        )
    )


def get_sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Return readable sheets whose file name contains a period, with the ``positions`` of the expected columns."""
    return filter_snapshot_files(sheets.filter("headers IS NOT NULL")).selectExpr(
        "*", f"{POSITIONS} AS positions"
    )


def conform_sheet_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Conform all non-blank rows to the seven-column schema, clean them and add their year and month."""
    return conform_rows(drop_blank_rows(rows), get_sheet_layouts(sheets))


def header_drift(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Report each readable sheet's missing, duplicate and extra headers, and the number of rows affected."""
    expected_headers = string_array(EXPECTED_HEADERS)
    known_headers = string_array(("", *EXPECTED_HEADERS, *ROW_NUMBER_HEADERS))
    return (
        sheets.filter("headers IS NOT NULL")
        .selectExpr("sheet_id", f"{NORMALIZED_HEADERS} AS found")
        .join(rows.groupBy("sheet_id").count(), "sheet_id", "left")
        .selectExpr(
            "sheet_id",
            f"array_except({expected_headers}, found) AS missing_columns",
            f"filter({expected_headers}, name -> size(filter(found, h -> h = name)) > 1) AS repeated_columns",
            f"filter(found, h -> NOT array_contains({known_headers}, h)) AS extra_headers",
            "coalesce(count, 0) AS sheet_row_count",
        )
    )


def rows_per_period(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count files, rows read and valid rows per month and in ``total``, including zero counts."""
    count_columns = ["files", "unreadable_files", "rows_read", "valid_rows"]
    period_key_expr = f"{period_key(period())} AS period_key"
    file_counts = (
        filter_snapshot_files(sheets)
        .groupBy(*exprs(period_key_expr))
        .agg(
            *exprs("count(*) AS files", "count_if(headers IS NULL) AS unreadable_files")
        )
    )
    row_counts = (
        conform_rows(rows, get_sheet_layouts(sheets))
        .groupBy("year", "month")
        .agg(*exprs("count(*) AS rows_read", f"count_if({KEY} != '') AS valid_rows"))
    )
    monthly_counts = file_counts.unionByName(
        row_counts.selectExpr(period_key_expr, "rows_read", "valid_rows"),
        allowMissingColumns=True,
    )
    # Roll each count up into both its month and the total. The total row is present even for empty input.
    rollup_rows = monthly_counts.selectExpr(
        "explode(array(period_key, 'total')) AS period_key", *count_columns
    )
    total_row = sheets.sparkSession.sql("SELECT 'total' AS period_key")
    return (
        rollup_rows.unionByName(total_row, allowMissingColumns=True)
        .groupBy("period_key")
        .agg(*sums(count_columns))
        .fillna(0)
    )
