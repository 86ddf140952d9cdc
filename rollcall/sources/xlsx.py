"""Read the first sheet of an xlsx file as text. Spark has no built-in data source for this format."""

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.parsers.expat import ExpatError

from rollcall.sources.plain_parts import (
    Cell,
    UnsupportedXmlError,
    parse_rows_fast,
    parse_shared_strings_fast,
)

# Zero-based index of each column from A to ZZ.
_COLUMN_INDEX_BY_LETTERS = {
    "".join(letters): index
    for index, letters in enumerate(
        [*ascii_uppercase, *itertools.product(ascii_uppercase, repeat=2)]
    )
}
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_READ_CHUNK_BYTES = 8192
# These errors trigger a fallback to the full XML parser, which either reads the part or reports why it is invalid.
_FAST_PARSE_ERRORS = (UnsupportedXmlError, ExpatError)


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and values of each non-empty row, from column A to the last non-empty cell.

    A corrupt file raises an exception, possibly after some rows have been yielded.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        [workbook_part] = (
            part
            for _, rel_type, part in _read_relationships(archive, "")
            if rel_type == "officeDocument"
        )
        rels = _read_relationships(archive, workbook_part)
        sheet = fromstring(archive.read(workbook_part)).find("{*}sheets/{*}sheet")
        prefix = sheet.tag.removesuffix("sheet")
        [sheet_rel_id] = (
            value for name, value in sheet.items() if name.endswith("}id")
        )
        [sheet_part] = (part for rel_id, _, part in rels if rel_id == sheet_rel_id)
        shared_strings = [
            _decode_utf16_escapes(text) if "_x" in text else text
            for _, rel_type, part in rels
            if rel_type == "sharedStrings"
            for text in _read_shared_strings(archive, part, prefix)
        ]
        for row_number, row in _iter_rows(archive, sheet_part, prefix):
            if values := _decode_cells(row, shared_strings):
                yield row_number, values


def _read_shared_strings(archive: zipfile.ZipFile, part: str, prefix: str) -> list[str]:
    try:
        return parse_shared_strings_fast(archive, part, prefix)
    except _FAST_PARSE_ERRORS:
        return [
            _parse_rich_text(element, prefix)
            for element in _iter_child_elements(archive, part, "{*}sst")
        ]


def _iter_rows(
    archive: zipfile.ZipFile, part: str, prefix: str
) -> Iterator[tuple[int, list[Cell]]]:
    """Yield the rows that have cells using the fast parser, resuming with the full XML parser if it fails."""
    yielded_count = 0
    try:
        for row_number, cells in parse_rows_fast(archive, part, prefix):
            if cells:
                yielded_count += 1
                yield row_number, cells
    except _FAST_PARSE_ERRORS:
        yield from itertools.islice(
            _parse_rows_fallback(archive, part, prefix), yielded_count, None
        )


def _parse_rows_fallback(
    archive: zipfile.ZipFile, part: str, prefix: str
) -> Iterator[tuple[int, list[Cell]]]:
    row_number = 0
    value_tag = prefix + "v"
    inline_tag = prefix + "is"
    for row in _iter_child_elements(archive, part, "{*}worksheet/{*}sheetData"):
        row_number = int(row.get("r") or row_number + 1)
        cells = []
        for cell in row:
            cell_type = cell.get("t", "n") or "str"
            inline_text = ""
            if cell_type == "inlineStr":
                inline_text = "".join(
                    _parse_rich_text(element, prefix)
                    for element in cell.findall(inline_tag)
                )
            cells.append(
                (
                    cell.get("r", "").rstrip(digits),
                    cell_type,
                    cell.findtext(value_tag, ""),
                    inline_text,
                )
            )
        if cells:
            yield row_number, cells


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> list[tuple[str, str, str]]:
    """Return the ID, type and target archive path of each relationship of ``part``."""
    folder, slash, name = part.rpartition("/")

    def resolve_path(target: str) -> str:
        return posixpath.normpath(
            target if target.startswith("/") else f"/{folder}{slash}{target}"
        ).lstrip("/")

    return [
        (
            rel.get("Id"),
            rel.get("Type", "").rpartition("/")[2],
            resolve_path(rel.get("Target", "")),
        )
        for rel in fromstring(archive.read(f"{folder}{slash}_rels/{name}.rels"))
    ]


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[Element]:
    """Stream the children of the element at ``path``, and check that the entire part is well-formed.

    Fully parsed children are removed from the tree as it is built. This is twice as fast as ``iterparse``,
    which emits a separate event for every cell and value.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    parent = None
    with archive.open(part) as xml_file:
        while chunk := xml_file.read(_READ_CHUNK_BYTES):
            parser.feed(chunk)
            if parent is None:
                parent = document.find(path)
            else:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _decode_cells(row: list[Cell], shared_strings: list[str]) -> list[str | None]:
    values: list[str | None] = []
    for letters, cell_type, text, inline_text in row:
        if cell_type == "inlineStr":
            text = (
                _decode_utf16_escapes(inline_text)
                if "_x" in inline_text
                else inline_text
            )
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type in ("", "n"):
            text = _format_decimal(text)
        elif text and cell_type == "b":
            text = str(text == "1")

        # A cell without a reference goes in the next column; omitted cells are filled with None.
        if not letters or _COLUMN_INDEX_BY_LETTERS.get(letters) == len(values):
            values.append(text or None)
        else:
            column_index = (
                _COLUMN_INDEX_BY_LETTERS[letters]
                if len(letters) < 3
                else _compute_column_index(letters)
            )
            values += [None] * (column_index + 1 - len(values))
            values[column_index] = text or None
    while values and values[-1] is None:
        values.pop()
    return values


def _compute_column_index(letters: str) -> int:
    """Return the zero-based index of a three-letter column (AAA onwards)."""
    return (_COLUMN_INDEX_BY_LETTERS[letters[:-1]] + 1) * 26 + _COLUMN_INDEX_BY_LETTERS[
        letters[-1]
    ]


def _parse_rich_text(element: Element, prefix: str) -> str:
    """Concatenate the text runs of a string element, excluding phonetic guides."""
    text = element.findtext(prefix + "t") or ""
    for run in element.findall(prefix + "r"):
        text += run.findtext(prefix + "t") or ""
    return text


def _decode_utf16_escapes(text: str) -> str:
    """Decode ``_xHHHH_`` escapes as UTF-16 code units, combining surrogate pairs into single characters."""
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _format_decimal(number: str) -> str:
    """Format a number as the shortest decimal string that round-trips, without scientific notation."""
    if number.isdigit():
        return str(int(number))
    return format(Decimal(repr(float(number) + 0.0)).normalize(), "f")
