"""Clean raw rows and filter out those without a taxpayer number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.text import NA_TOKENS, clean
from rollcall.schema import COLUMNS, KEY


def clean_columns(
    rows: DataFrame,
    columns: Sequence[str] = COLUMNS,
    na_tokens: Sequence[str] = NA_TOKENS,
) -> DataFrame:
    """Clean the given columns, skipping any not in ``rows``. Missing values become '', never null."""
    return rows.selectExpr(
        *(
            f"{clean(name, na_tokens)} AS {name}" if name in columns else f"`{name}`"
            for name in rows.columns
        )
    )


def filter_rows_with_key(cleaned_rows: DataFrame) -> DataFrame:
    """Return cleaned rows that have a taxpayer number. The number is case-sensitive; its format is not validated."""
    return cleaned_rows.filter(f"{KEY} != ''")


def valid_rows(rows: DataFrame) -> DataFrame:
    """Clean the rows and keep those with a taxpayer number."""
    return filter_rows_with_key(clean_columns(rows))


def filter_rows_without_key(rows: DataFrame) -> DataFrame:
    """Return the rows rejected by ``valid_rows``, with their raw values."""
    return rows.filter(f"{clean(KEY)} = ''")
