"""Brute-force reference implementations of the workbook jobs, with an xlsx reader independent of the library's."""

import collections
import io
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from rollcall.functions.file_names import MONTH_NAMES, SEPARATORS
from rollcall.functions.text import NA_TOKENS
from rollcall.schema import COLUMNS

# The (year, month) periods covered by a run in April 2026.
WINDOW = [
    (year, month)
    for year in range(2021, 2027)
    for month in range(1, 13)
    if (year, month) <= (2026, 3)
]


def _get_node_text(node) -> str:
    return "".join(
        child.data if child.nodeType == child.TEXT_NODE else _get_node_text(child)
        for child in node.childNodes
    )


def read_sheet(content: bytes) -> dict[int, list] | None:
    """Return the first sheet's non-empty rows keyed by row number, or None if the file is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def find_elements(part: str, tag: str) -> list:
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )

        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
            for rel in relationships
        }
        has_shared_strings = "sharedStrings.xml" in targets.values()
        shared_strings = (
            [_get_node_text(item) for item in find_elements("sharedStrings.xml", "si")]
            if has_shared_strings
            else []
        )
        cells = find_elements(
            targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
        )
    except Exception:
        return None
    rows = {}
    for cell in cells:
        cell_type = cell.getAttribute("t")
        value_nodes = cell.getElementsByTagName("is") or cell.getElementsByTagName("v")
        value = _get_node_text(value_nodes[0]) if value_nodes else ""
        if value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type in ("", "n"):
            value = format(Decimal(value).normalize(), "f")
        if value:
            cell_ref = cell.getAttribute("r")
            rows.setdefault(int(cell_ref[1:]), {})[ord(cell_ref[0]) - ord("A")] = value
    return {
        row_number: [row.get(index) for index in range(max(row) + 1)]
        for row_number, row in rows.items()
    }


def clean(value: str | None) -> str:
    return (
        ""
        if value is None or value in NA_TOKENS or value.strip() == "nan"
        else value.strip()
    )


class Workbook:
    def __init__(self, feed_id: int, name: str, content: bytes, year: int, month: int):
        self.feed_id = feed_id
        self.name = name
        self.year = year
        self.month = month
        sheet = read_sheet(content)
        self.is_readable = sheet is not None
        self.headers = (sheet or {}).get(1, [])
        self.rows = {
            row_number - 1: cells
            for row_number, cells in sorted((sheet or {}).items())
            if row_number > 1
        }
        self.found = [(header or "").strip().lower() for header in self.headers]

    def status(self) -> str:
        if not self.is_readable:
            return "unreadable"
        return (
            "no_key_column"
            if "niu" not in self.found
            else "ok" if self.valid_rows() else "no_valid_rows"
        )

    def valid_rows(self) -> dict[int, dict]:
        records = {}
        for position, cells in self.rows.items():
            cells_by_header = dict(reversed(list(zip(self.found, cells))))
            records[position] = {
                column: clean(cells_by_header.get(column)) for column in COLUMNS
            }
        return {
            position: record for position, record in records.items() if record["niu"]
        }


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_snapshots(files) -> list[Workbook]:
    """Parse the monthly snapshots among ``(feed_id, name, content)`` tuples, sorted by period, feed and name."""
    workbooks = []
    for feed_id, name, content in files:
        match = re.fullmatch(r"FICHIER_([A-Za-z]+)_([0-9]{4})\.xlsx", name)
        if match and match[1].upper() in MONTH_NAMES:
            workbooks.append(
                Workbook(
                    feed_id,
                    name,
                    content,
                    int(match[2]),
                    MONTH_NAMES.index(match[1].upper()) + 1,
                )
            )
    return sorted(
        workbooks,
        key=lambda workbook: (
            workbook.year,
            workbook.month,
            workbook.feed_id,
            workbook.name,
        ),
    )


def read_landed_files(data_dir: str) -> list[tuple]:
    return [
        (row["feed_id"], row["file_name"], row["file_bytes"])
        for row in read_table(data_dir, "workbooks")
    ]


def registry(workbooks: list[Workbook]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected taxpayer rows and presence rows."""
    taxpayers, presence = {}, []
    for workbook in workbooks:
        for record in workbook.valid_rows().values():
            niu = record.pop("niu")
            niu_id = taxpayers[niu][0] if niu in taxpayers else len(taxpayers)
            is_active = (workbook.year, workbook.month) == (
                workbooks[-1].year,
                workbooks[-1].month,
            )
            taxpayers[niu] = (
                niu_id,
                niu,
                *record.values(),
                workbook.year,
                workbook.month,
                is_active,
            )
            presence.append((niu_id, workbook.year, workbook.month))
    return list(taxpayers.values()), presence


def expected_taxpayer_counts(workbooks: list[Workbook]) -> list[tuple]:
    """Return the taxpayer rows without ``niu_id``, each with its presence row count."""
    taxpayers, presence = registry(workbooks)
    counts = collections.Counter(row[0] for row in presence)
    return [(*row[1:], counts[row[0]]) for row in taxpayers]


def expected_cleaned_rows(workbooks: list[Workbook]) -> list[tuple]:
    return [
        (
            workbook.feed_id,
            workbook.name,
            position,
            workbook.year,
            workbook.month,
            *record.values(),
        )
        for workbook in workbooks
        for position, record in workbook.valid_rows().items()
    ]


def get_pending_workbooks(data_dir: str, workbooks: list[Workbook]) -> list[Workbook]:
    loaded_months = {
        (row["feed_id"], row["period_year"], row["period_month"])
        for row in read_table(data_dir, "load_ledger")
    }
    in_window = [
        workbook for workbook in workbooks if (workbook.year, workbook.month) in WINDOW
    ]
    return [
        workbook
        for workbook in in_window
        if (workbook.feed_id, workbook.year, workbook.month) not in loaded_months
    ]


def get_reloaded_workbooks(workbooks: list[Workbook]) -> list[Workbook]:
    """Return the active workbooks after loading each month from its first file by name, then from all its files."""
    workbooks_by_month = collections.defaultdict(list)
    for workbook in sorted(workbooks, key=lambda workbook: workbook.name):
        if (workbook.year, workbook.month) in WINDOW:
            workbooks_by_month[workbook.feed_id, workbook.year, workbook.month].append(
                workbook
            )
    active_workbooks = []
    for first, *rest in workbooks_by_month.values():
        is_reload_rejected = first.is_readable and not all(
            workbook.is_readable for workbook in rest
        )
        active_workbooks += [first] if is_reload_rejected else [first, *rest]
    return active_workbooks


def expected_load_report(data_dir: str, workbooks: list[Workbook]) -> list[tuple]:
    """Return one report row per feed and month processed by the first load of pending months."""
    workbooks_by_month = collections.defaultdict(list)
    report = []
    next_build_no = (
        max(row["build_no"] for row in read_table(data_dir, "load_ledger")) + 1
    )
    for workbook in get_pending_workbooks(data_dir, workbooks):
        workbooks_by_month[workbook.feed_id, workbook.year, workbook.month].append(
            workbook
        )
    for feed_month, files in workbooks_by_month.items():
        keys = [
            record["niu"]
            for workbook in files
            for record in workbook.valid_rows().values()
        ]
        unreadable_count = sum(not workbook.is_readable for workbook in files)
        report.append(
            (
                *feed_month,
                len(files),
                unreadable_count,
                len(keys),
                len(set(keys)),
                None if unreadable_count else next_build_no,
            )
        )
    return report


def _build_candidate_uris(base_uri: str, year: int, month: int) -> list[str]:
    spellings = MONTH_NAMES[month - 1], MONTH_NAMES[month - 1].capitalize()
    return [
        f"{base_uri}/FICHIER{before}{name}{after}{year}.xlsx"
        for name in spellings
        for before, after in SEPARATORS
    ]


def _download(responses: dict[tuple, dict], uris: list[str]) -> bytes | None:
    for uri in uris:
        attempt_responses = (
            responses.get((uri, attempt), {"http_status": 404})
            for attempt in range(1, 6)
        )
        final_response = next(
            (
                response
                for response in attempt_responses
                if response["http_status"] in (200, 404)
            ),
            None,
        )
        if final_response and final_response["http_status"] == 200:
            return final_response["body_bytes"] or b""
    return None


def expected_refresh_summary(data_dir: str) -> list[tuple]:
    """Return one summary row per feed after the first refresh in April 2026."""
    responses = {
        (row["uri"], row["attempt"]): row
        for row in read_table(data_dir, "portal_responses")
    }
    published_uris = {
        row["uri"] for row in responses.values() if row["http_status"] == 200
    }
    landed_files = read_landed_files(data_dir)
    runs = []
    for feed in read_table(data_dir, "feeds"):
        feed_id, marker, counts = (
            feed["feed_id"],
            (feed["marker"] or "").strip(),
            [0, 0, 0],
        )
        files, new_marker = {
            name: content
            for file_feed_id, name, content in landed_files
            if file_feed_id == feed_id
        }, marker
        if marker == "2026-03" or published_uris.isdisjoint(
            _build_candidate_uris(feed["base_uri"], 2026, 3)
        ):
            outcome = "up_to_date" if marker == "2026-03" else "unpublished"
        else:
            period_by_name = {
                f"FICHIER_{MONTH_NAMES[month - 1]}_{year}.xlsx": (year, month)
                for year, month in WINDOW
            }
            missing_names = period_by_name.keys() - files.keys()
            attempted = {
                name: _download(
                    responses,
                    _build_candidate_uris(feed["base_uri"], *period_by_name[name]),
                )
                for name in missing_names
            }
            downloaded = {
                name: body for name, body in attempted.items() if body is not None
            }
            files |= downloaded
            counts = [
                len(downloaded),
                len(period_by_name) - len(attempted),
                len(attempted) - len(downloaded),
            ]
            outcome = (
                "error"
                if counts[2] > counts[0]
                else "success" if counts[0] else "warning"
            )
            new_marker = "2026-03" if "FICHIER_MARS_2026.xlsx" in files else marker
        row_count = len(
            expected_cleaned_rows(
                parse_snapshots((feed_id, *file) for file in files.items())
            )
        )
        runs.append(((feed_id, outcome, *counts), marker, new_marker, row_count))
    is_published = any(row_count for *_, row_count in runs)
    return [
        (*run, new_marker if is_published else marker, row_count)
        for run, marker, new_marker, row_count in runs
    ]
