"""Expressions for trimming, cleaning and normalizing text."""

import functools
import re
import unicodedata
from collections.abc import Sequence

from rollcall.functions.sql import quote, string_array

# ASCII whitespace, the information separators, U+0085 and the Unicode separators.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Tokens that represent missing values in spreadsheet exports.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return f"btrim({text}, {quote(WHITE_SPACE)})"


def is_missing(text: str, tokens: Sequence[str] = NA_TOKENS) -> str:
    """Check whether the text is null or exactly matches an NA token."""
    return f"({text} IS NULL OR {text} IN ({', '.join(map(quote, tokens))}))"


def clean(text: str, tokens: Sequence[str] = NA_TOKENS) -> str:
    """Strip the text, returning '' for null, an exact NA token or a whitespace-padded ``nan``.

    Tokens are matched before stripping, so a padded ``N/A`` becomes ``N/A``. Cleaning is therefore
    not idempotent and must be applied exactly once per value.
    """
    # Fast path: most values start and end with visible ASCII, and this check is three times cheaper than stripping.
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND substring(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return (
        f"CASE WHEN {is_missing(text, sorted({*tokens, 'nan'}))} THEN '' WHEN {is_trimmed} THEN {text} "
        f"ELSE coalesce(nullif({strip(text)}, 'nan'), '') END"
    )


@functools.cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters whose canonical decomposition starts with a Latin letter, and their base letters.

    Spark has no Unicode normalization; ``translate`` with this mapping yields the same A-Z letters.
    """
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x2200))
    }
    latin_mapping = {
        char: base
        for char, base in base_chars.items()
        if base != char and base.upper().isascii()
    }
    return "".join(latin_mapping), "".join(latin_mapping.values())


def normalize_text(text: str) -> str:
    """Uppercase the text and strip accents from Latin letters, in any Unicode normalization form."""
    accented_chars, base_chars = _build_accent_mapping()
    unaccented = rf"regexp_replace(translate({text}, {quote(accented_chars)}, {quote(base_chars)}), r'\p{{Mn}}', '')"
    return f"upper(IF(octet_length({text}) = length({text}), {text}, {unaccented}))"


def folded_words(text: str) -> str:
    """Normalize the text and tokenize it into runs of A-Z and 0-9."""
    return f"regexp_extract_all({normalize_text(text)}, '[A-Z0-9]+', 0)"


def folded_name(text: str) -> str:
    """Normalize the text and keep only A-Z and 0-9, so that comparisons also ignore whitespace and punctuation."""
    return f"regexp_replace({normalize_text(text)}, '[^A-Z0-9]+', '')"


def is_placeholder(text: str) -> str:
    """Check whether a label has no letters or matches an NA token, ignoring case and punctuation."""
    tokens = sorted(
        {re.sub("[^A-Z0-9]", "", token.upper()) for token in NA_TOKENS} - {""}
    )
    return rf"({text} NOT RLIKE r'\p{{L}}' OR array_contains({string_array(tokens)}, {folded_name(text)}))"
