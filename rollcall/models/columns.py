"""Content-based schema matching for sheets with renamed or missing headers."""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs, string_array, sums
from rollcall.functions.text import clean
from rollcall.operators.headers import POSITIONS
from rollcall.operators.skew import salted_join
from rollcall.quality.sheets import conform_rows, join_sheets, get_sheet_layouts
from rollcall.schema import COLUMNS, KEY
from rollcall.session import stage

# A column matches an expected column when its mean cell score exceeds this threshold.
MIN_CONFIDENCE = 0.5

# Replace each run of letters with A and each digit with 9, e.g. X123456789012B becomes A999999999999A.
_VALUE_PATTERN_EXPR = (
    r"regexp_replace(regexp_replace(value, r'[\p{L}\p{M}]+', 'A'), '[0-9]', '9')"
)


def recover_unmatched_columns(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Infer the position of each expected column that is missing from a sheet's header.

    Sheets with valid headers provide the training data. Each cell is scored against the expected columns
    by exact value or, for unseen values, by value pattern (``shape``). An unmatched column's score is the
    mean over its cells. ``position`` is 1-based; it and the other match fields are null if no column in
    the sheet matches.
    """
    layouts = sheets.filter("headers IS NOT NULL").selectExpr(
        "sheet_id", "headers", f"{POSITIONS} AS positions"
    )
    value_counts = stage(
        _count_cell_values(join_sheets(rows, layouts.select("sheet_id", "positions"))),
        "values",
    )
    best_matches = (
        _score_unmatched_columns(value_counts)
        .selectExpr(
            "sheet_id", "position", "cells", "posexplode(scores) AS (index, confidence)"
        )
        .filter(f"confidence > {MIN_CONFIDENCE}")
        .groupBy("sheet_id", "index")
        .agg(
            *exprs(
                "max(struct(round(confidence, 6) AS confidence, cells, position)) AS best"
            )
        )
    )
    expected = layouts.selectExpr(
        "sheet_id", "headers", "posexplode(positions) AS (index, matched)"
    )
    return (
        expected.filter("matched = 0")
        .join(best_matches, ["sheet_id", "index"], "left")
        .selectExpr(
            "sheet_id",
            f"{string_array(COLUMNS)}[index] AS column_name",
            "best.position",
            "get(headers, best.position - 1) AS header",
            "best.confidence",
            "best.cells AS cells_recovered",
        )
    )


def _count_cell_values(rows: DataFrame) -> DataFrame:
    """Count ``cells`` per value, grouped by ``meaning`` if known and otherwise by sheet and position.

    ``meaning`` is the index of an expected column. Extra columns in sheets that have all seven expected
    columns serve as negative examples, with index -1.
    """
    is_unmatched = "meaning = -1 AND array_contains(positions, 0)"
    return (
        rows.selectExpr("sheet_id", "positions", "posexplode(cells) AS (index, cell)")
        .selectExpr(
            "*",
            f"{clean('cell')} AS value",
            "int(array_position(positions, index + 1)) - 1 AS meaning",
        )
        .filter("value != ''")
        .groupBy(
            "value",
            *exprs(
                f"IF({is_unmatched}, NULL, meaning) AS meaning",
                f"IF({is_unmatched}, sheet_id, NULL) AS sheet_id",
                f"IF({is_unmatched}, index + 1, NULL) AS position",
            ),
        )
        .agg(*exprs("count(*) AS cells"))
        .selectExpr("*", f"{_VALUE_PATTERN_EXPR} AS shape")
    )


def _score_unmatched_columns(value_counts: DataFrame) -> DataFrame:
    """Return each unmatched column's cell count (``cells``) and mean score for each expected column."""
    labelled = value_counts.filter("meaning IS NOT NULL")
    unmatched = value_counts.filter("meaning IS NULL")
    value_shares = _compute_feature_shares(labelled, "value", "sum(cells)")
    # Weight shapes by distinct values, since low-cardinality columns rarely produce an unseen value.
    shape_shares = _compute_feature_shares(
        labelled, "shape", "count(*)"
    ).withColumnRenamed("shares", "shape_shares")
    score_exprs = (
        f"sum(cells * coalesce(shares, shape_shares)[{index}]) / sum(cells)"
        for index in range(len(COLUMNS))
    )
    joined = salted_join(
        unmatched, value_shares, ["value"], "left", spread_by=["sheet_id", "position"]
    )
    # Shape is a low-cardinality join key, so pre-aggregate each column's cell counts before joining on it.
    shape_counts = stage(
        joined.groupBy("sheet_id", "position", "shape", "shares").agg(*sums(["cells"])),
        "shapes",
    )
    return (
        salted_join(
            shape_counts,
            shape_shares,
            ["shape"],
            "left",
            spread_by=["sheet_id", "position"],
        )
        .groupBy("sheet_id", "position")
        .agg(
            *exprs(f"array({', '.join(score_exprs)}) AS scores", "sum(cells) AS cells")
        )
    )


def _compute_feature_shares(
    labelled: DataFrame, feature: str, weight: str
) -> DataFrame:
    """Compute, for each feature value, the fraction of its weight in each expected column."""
    share_exprs = (
        f"coalesce({weight} FILTER (WHERE meaning = {index}), 0) / {weight}"
        for index in range(len(COLUMNS))
    )
    return labelled.groupBy(feature).agg(
        *exprs(f"array({', '.join(share_exprs)}) AS shares")
    )


def rescue_sheet_rows(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return valid rows from sheets with recovered columns, conformed using the recovered positions.

    If a title row was parsed as the header, the real header appears as a data row and is filtered out.
    """
    recovered = (
        recover_unmatched_columns(sheets, rows)
        .filter("position IS NOT NULL")
        .groupBy("sheet_id")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(column_name, position))) AS recovered"
            )
        )
    )
    positions_expr = f"zip_with({string_array(COLUMNS)}, positions, (name, at) -> coalesce(try_element_at(recovered, name), at))"
    layouts = (
        get_sheet_layouts(sheets)
        .join(recovered, "sheet_id")
        .withColumn("positions", *exprs(positions_expr))
    )
    return conform_rows(rows, stage(layouts, "layouts")).filter(
        f"upper({KEY}) NOT IN ('', '{KEY.upper()}')"
    )
