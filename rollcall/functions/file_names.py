"""Expressions for the file names of monthly workbooks and their download URIs on the portals."""

from rollcall.functions.sql import quote, string_array

PREFIX = "FICHIER"
EXTENSION = ".xlsx"

# Month names as they appear in file names: French, without accents.
MONTH_NAMES = (
    "JANVIER",
    "FEVRIER",
    "MARS",
    "AVRIL",
    "MAI",
    "JUIN",
    "JUILLET",
    "AOUT",
    "SEPTEMBRE",
    "OCTOBRE",
    "NOVEMBRE",
    "DECEMBRE",
)

# Separators before and after the month name in a portal URI, most likely pair first.
SEPARATORS = (
    ("%20", "%20"),
    ("_", "%20"),
    ("%20", "_"),
    ("_", "_"),
    ("%20_", "%20"),
    ("_%20", "%20"),
    ("%20_", "_"),
    ("_%20", "_"),
)

_SNAPSHOT_NAME_PATTERN = quote(
    rf"\A{PREFIX}_((?i:{'|'.join(MONTH_NAMES)}))_([0-9]{{4}})\{EXTENSION}\z"
)


def looks_like_snapshot(name: str) -> str:
    """Check whether a file name has the snapshot prefix and extension, even if it cannot be parsed."""
    return f"(startswith({name}, '{PREFIX}_') AND endswith({name}, '{EXTENSION}'))"


def snapshot_year(name: str) -> str:
    """The year in a name such as FICHIER_Mars_2026.xlsx, or null for any other kind of name."""
    return f"try_cast(regexp_extract({name}, {_SNAPSHOT_NAME_PATTERN}, 2) AS SMALLINT)"


def snapshot_month(name: str) -> str:
    """Extract the month number from a file name, ignoring the month's case, or null if the name does not match."""
    month_name = f"upper(regexp_extract({name}, {_SNAPSHOT_NAME_PATTERN}, 1))"
    return f"CAST(nullif(array_position({string_array(MONTH_NAMES)}, {month_name}), 0) AS SMALLINT)"


def canonical_name(year: str = "year", month: str = "month") -> str:
    """The name under which a month is landed, such as FICHIER_MARS_2026.xlsx."""
    month_name = f"element_at({string_array(MONTH_NAMES)}, int({month}))"
    return f"concat('{PREFIX}_', {month_name}, '_', string({year}), '{EXTENSION}')"


def candidate_uris(
    base_uri: str = "base_uri", year: str = "year", month: str = "month"
) -> str:
    """Build the 16 candidate URIs for a month in priority order: uppercase month names first, then capitalized."""
    variants = [
        f"struct({quote(before)} AS before, {quote(after)} AS after, {is_upper} AS is_upper)"
        for is_upper in (True, False)
        for before, after in SEPARATORS
    ]
    upper_month, capitalized_month = (
        f"element_at({string_array(names)}, int({month}))"
        for names in (MONTH_NAMES, map(str.capitalize, MONTH_NAMES))
    )
    name_parts = f"'/{PREFIX}', s.before, IF(s.is_upper, {upper_month}, {capitalized_month}), s.after, string({year}), '{EXTENSION}'"
    return f"transform(array({', '.join(variants)}), s -> concat({base_uri}, {name_parts}))"
