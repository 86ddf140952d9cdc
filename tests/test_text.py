import re
import sys
import unicodedata

from rollcall.functions.text import (
    NA_TOKENS,
    WHITE_SPACE,
    clean,
    folded_name,
    folded_words,
)
from rollcall.operators.cleaning import (
    clean_columns,
    filter_rows_without_key,
    valid_rows,
)
from rollcall.operators.headers import conform_frame, union_snapshots
from rollcall.schema import COLUMNS
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def evaluate_expression(spark, build_expr, texts) -> list:
    indexed_df = make_df(spark, "n INT, text STRING", list(enumerate(texts)))
    return [
        value
        for _, value in collect_sorted_rows(
            indexed_df.selectExpr("n", build_expr("text"))
        )
    ]


def test_clean_trims_whitespace_and_blanks_na_tokens(spark):
    examples = {
        None: "",
        "  ": "",
        "NA": "",
        "None": "",
        " nan ": "",
        " N/A ": "N/A",
        "NAN": "NAN",
        "finance": "finance",
        "a  b": "a  b",
        "007": "007",
        "\tabc\xa0": "abc",
        "\u200babc\u200b": "\u200babc\u200b",
        "É": "É",
        "~ ": "~",
    }
    assert evaluate_expression(spark, clean, examples) == list(examples.values())
    assert set(evaluate_expression(spark, clean, NA_TOKENS)) == {""}


def test_clean_strips_same_whitespace_as_python(spark):
    chars = [char for char in map(chr, range(0x3100))] + ["😀"]
    texts = [
        text for char in chars for text in (f"{char}a", f"a{char}", f"{char} {char}")
    ]
    assert len(WHITE_SPACE) == 29
    assert evaluate_expression(spark, clean, texts) == [text.strip() for text in texts]


def test_clean_columns_accepts_custom_na_tokens(spark):
    df = make_df(
        spark, "niu STRING, note STRING", [("-", " a "), ("N/A", None), ("nan", "")]
    )
    assert collect_sorted_rows(clean_columns(df, na_tokens=["-"])) == [
        ("", ""),
        ("", " a "),
        ("N/A", None),
    ]


def test_name_normalization_matches_unicode_nfd_for_all_assigned_characters(spark):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [
        "|".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    expected = [
        re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", text).upper())
        for text in texts
    ]
    assert evaluate_expression(spark, folded_name, texts) == expected


def test_tokenization_strips_accents_and_splits_on_unmapped_letters(spark):
    texts = ["Socie\u0301te\u0301 l'Été", "main-d'œuvre", "Straße 12", "店", None]
    expected = [
        ("SOCIETE", "L", "ETE"),
        ("MAIN", "D", "UVRE"),
        ("STRASSE", "12"),
        (),
        None,
    ]
    assert evaluate_expression(spark, folded_words, texts) == expected


def test_input_is_split_into_valid_and_missing_key_rows(spark):
    df = make_df(
        spark,
        "niu STRING, sigle STRING",
        [(" x1 ", "N/A"), ("NULL", " A "), (None, None)],
    )
    assert collect_sorted_rows(valid_rows(df)) == [("x1", "")]
    assert collect_sorted_rows(filter_rows_without_key(df)) == [
        (None, None),
        ("NULL", " A "),
    ]


def test_snapshots_are_conformed_to_schema_and_unioned(spark):
    november_df = spark.createDataFrame(
        [(1, "X1", "X2", "Alpha")], ["N°", " niu ", "NIU", "RAISON SOCIALE"]
    )
    december_df = spark.createDataFrame([("R1", 77)], ["Regime", "Niu"])
    unioned_df = union_snapshots(
        {(2025, 11): conform_frame(november_df), (2025, 12): conform_frame(december_df)}
    )
    assert unioned_df.columns == ["year", "month", *COLUMNS]
    assert collect_sorted_rows(valid_rows(unioned_df)) == [
        (2025, 11, "", "", "X1", "", "", "", ""),
        (2025, 12, "", "", "77", "", "R1", "", ""),
    ]
