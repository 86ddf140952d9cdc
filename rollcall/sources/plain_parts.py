"""Fast-path parser for rows and shared strings in the XML layout that spreadsheet applications typically write.

An element tree allocates several objects per cell, whereas a regex parses a cell in one match. Expat still checks
that the part is well-formed. Any other layout raises ``UnsupportedXmlError`` and falls back to the general parser.
"""

import itertools
import re
import zipfile
from collections.abc import Iterator
from xml.parsers.expat import ParserCreate

_READ_CHUNK_BYTES = 1 << 18
_MAX_FRAGMENT_BYTES = 1 << 22

# An optional group is written ``(?:...|)``, which matches faster than ``(?:...)?``.
_ATTRIBUTES_PATTERN = r'(?: (?!xmlns)[\w:]+="[^"<>]*")*'
_RUN_START_PATTERN = rf"<r>(?:<rPr>(?:<\w+{_ATTRIBUTES_PATTERN}/>)*</rPr>|)"
_TEXT_START_PATTERN = r'<t(?:>| xml:space="preserve">)'
_STRING_PATTERN = rf"(?:|{_RUN_START_PATTERN}){_TEXT_START_PATTERN}([^<]*)</t>(?:|</r>)"

_PROLOG_PATTERN = rb'(?:<\?xml version="1\.0" encoding="(?i:UTF-8)"[^<>]*>|)\s*(?:<[^!?][^<]*+)*?<%b(?: [^<>]*|)>'
_RUN_BOUNDARY_RE = re.compile(f"</t></r>{_RUN_START_PATTERN}{_TEXT_START_PATTERN}")
_SHARED_STRING_RE = re.compile(f"<si>{_STRING_PATTERN}")
_ROW_RE = re.compile(
    rf'(?:<row r="[0-9]+"{_ATTRIBUTES_PATTERN}/>)*<row r="([0-9]+)"{_ATTRIBUTES_PATTERN}>'
)
_CELL_RE = re.compile(
    r'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+"|)(?: t="([a-zA-Z]+)"|)'
    rf"(?:>(?:|<f>[^<]*</f>)(?:<v>([^<]*)</v>|<is>{_STRING_PATTERN}</is>)</c>|/>)|(?s:.+)"
)
_ENTITY_REFERENCE_RE = re.compile(r"&(?:#x(\w+)|#(\w+)|(\w+));")
_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

# A cell's column letters, type, stored value and inline string. Missing fields are ''.
Cell = tuple[str, str, str, str]


class UnsupportedXmlError(Exception):
    """Raised when the fast path does not support a part's XML layout. The XML may still be valid."""


def parse_shared_strings_fast(
    archive: zipfile.ZipFile, part: str, namespace_prefix: str
) -> list[str]:
    """Return the shared strings, with rich-text runs concatenated."""
    texts = []
    for fragments in _iter_xml_fragments(
        archive, part, namespace_prefix, ["sst"], "si"
    ):
        if not all(matches := list(map(_SHARED_STRING_RE.fullmatch, fragments))):
            raise UnsupportedXmlError
        texts += [match[1] for match in matches]
    return [_unescape_xml(text) if "&" in text else text for text in texts]


def parse_rows_fast(
    archive: zipfile.ZipFile, part: str, namespace_prefix: str
) -> Iterator[tuple[int, list[Cell]]]:
    """Yield the row number and cells of each sheet row. Rows without cells may be skipped."""
    for fragment in itertools.chain.from_iterable(
        _iter_xml_fragments(
            archive, part, namespace_prefix, ["worksheet", "sheetData"], "row"
        )
    ):
        if not (row_match := _ROW_RE.match(fragment)):
            raise UnsupportedXmlError
        cells = _CELL_RE.findall(fragment, row_match.end())
        # Unrecognized content hits the regex's catch-all, which consumes the rest of the row and captures no column.
        if cells and not cells[-1][0]:
            raise UnsupportedXmlError
        if "&" in fragment:
            cells = [
                (column, cell_type, _unescape_xml(value), _unescape_xml(inline))
                for column, cell_type, value, inline in cells
            ]
        yield int(row_match[1]), cells


def _iter_xml_fragments(
    archive: zipfile.ZipFile,
    part: str,
    namespace_prefix: str,
    path: list[str],
    child_tag: str,
) -> Iterator[list[str]]:
    """Yield the children of the element at ``path`` as batches of XML text, with end tags removed and runs merged."""
    parser = ParserCreate(namespace_separator="}")
    parent_tag = path[-1].encode()
    end_tag = f"</{child_tag}>"
    with archive.open(part) as stream:
        chunk = stream.read(_READ_CHUNK_BYTES)
        if (
            not (prolog := re.match(_PROLOG_PATTERN % parent_tag, chunk))
            or prolog[0].count(parent_tag) > 1
        ):
            raise UnsupportedXmlError
        # Use the elements still open after the prolog to verify the parent's path and the workbook's namespace.
        open_elements = []
        parser.StartElementHandler = lambda name, _: open_elements.append("{" + name)
        parser.EndElementHandler = lambda _: open_elements.pop()
        parser.Parse(prolog[0])
        if open_elements != [namespace_prefix + name for name in path]:
            raise UnsupportedXmlError
        parser.StartElementHandler = parser.EndElementHandler = None
        parser.Parse(buffer := chunk[prolog.end() :])
        while chunk:
            complete_elements, separator, buffer = buffer.rpartition(end_tag.encode())
            # XML parsers normalize carriage returns to line feeds, which the fast path does not do.
            if b"\r" in complete_elements or len(buffer) > _MAX_FRAGMENT_BYTES:
                raise UnsupportedXmlError
            if separator:
                yield _RUN_BOUNDARY_RE.sub("", complete_elements.decode()).split(
                    end_tag
                )
            chunk = stream.read(_READ_CHUNK_BYTES)
            parser.Parse(chunk, not chunk)
            buffer += chunk
    if not buffer.startswith(b"</%b>" % parent_tag) or buffer.count(parent_tag) > 1:
        raise UnsupportedXmlError


def _unescape_xml(text: str) -> str:
    """Decode the XML entity and character references in ``text``."""

    def decode_reference(match: re.Match) -> str:
        hexadecimal, decimal, name = match.groups()
        return (
            _ENTITIES[name]
            if name
            else chr(int(decimal) if decimal else int(hexadecimal, 16))
        )

    return _ENTITY_REFERENCE_RE.sub(decode_reference, text) if "&" in text else text
