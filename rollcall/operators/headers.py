"""Handle schema drift by conforming sheets to the seven expected columns.

A sheet consists of a list of ``headers`` and rows of ``cells``. Headers are resolved to ``positions``
once per sheet, so each row needs only seven array lookups.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame

from rollcall.functions.sql import string_array
from rollcall.functions.text import WHITE_SPACE, is_missing, strip
from rollcall.schema import COLUMNS, KEY

EXPECTED_HEADERS = tuple(column.upper() for column in COLUMNS)

# Header variants of the row number column.
ROW_NUMBER_HEADERS = ("N°", "N", "Nº")

NORMALIZED_HEADERS = f"transform(headers, h -> upper({strip('h')}))"

# The 1-based position of the first matching header for each expected column, or 0 if it is missing.
POSITIONS = (
    f"transform(array({NORMALIZED_HEADERS}), found -> "
    f"transform({string_array(EXPECTED_HEADERS)}, name -> int(array_position(found, name))))[0]"
)

HAS_KEY_COLUMN = f"positions[{COLUMNS.index(KEY)}] > 0"


def conformed_column_exprs() -> list[str]:
    """Return SQL that extracts the seven raw columns from ``cells`` by ``positions``. Missing columns are null."""
    return [
        f"get(cells, positions[{index}] - 1) AS {column}"
        for index, column in enumerate(COLUMNS)
    ]


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop the rows in which every cell is null or an NA token."""
    return df.filter(f"exists(cells, cell -> NOT {is_missing('cell')})")


def conform_frame(df: DataFrame) -> DataFrame:
    """Select the seven expected columns from a DataFrame with raw headers as column names, e.g. from a CSV file."""
    headers = [name.strip(WHITE_SPACE).upper() for name in df.columns]
    positional_df = df.toDF(*(f"_{index}" for index in range(len(headers))))
    source_cols = (
        f"_{headers.index(name)}" if name in headers else "NULL"
        for name in EXPECTED_HEADERS
    )
    return positional_df.selectExpr(
        *(
            f"CAST({source} AS STRING) AS {column}"
            for source, column in zip(source_cols, COLUMNS)
        )
    )


def union_snapshots(snapshots: Mapping[tuple[int, int], DataFrame]) -> DataFrame:
    """Union one DataFrame per ``(year, month)``, adding both as columns. Duplicates are preserved."""
    monthly_dfs = (
        df.selectExpr(f"smallint({year}) AS year", f"smallint({month}) AS month", "*")
        for (year, month), df in snapshots.items()
    )
    return functools.reduce(DataFrame.unionByName, monthly_dfs)
