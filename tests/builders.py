"""Builders for small test inputs. All names, numbers and addresses are synthetic."""

import datetime
import io
import random
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.functions.file_names import MONTH_NAMES, SEPARATORS
from rollcall.schema import ATTRIBUTES, COLUMNS
from rollcall.sources.landing import Landing
from rollcall.sources.tables import SCHEMAS

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LANDED_AT = datetime.datetime(2026, 4, 1, tzinfo=datetime.UTC)


def archive(
    sheet_data: str, shared_strings: str | None = None, namespace: str = MAIN
) -> bytes:
    """Build an xlsx file from the given XML. The first sheet is stored as ``sheet2.xml``, as Excel may do."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_type}{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{namespace}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="List" r:id="worksheet1"/><sheet name="Notes" r:id="worksheet0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": "<not even well-formed",
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{namespace}"><sheetData>{sheet_data}</sheetData></worksheet>',
    }
    if shared_strings is not None:
        targets.append(("sharedStrings", "sharedStrings.xml"))
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{namespace}">{shared_strings}</sst>'
        )
    parts["xl/_rels/workbook.xml.rels"] = build_relationships_xml(*targets)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def make_sheet_xml(*rows) -> str:
    def make_cell_xml(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def make_workbook(*rows) -> bytes:
    """Build an xlsx file whose first sheet contains the given rows, starting with the header."""
    return archive(make_sheet_xml(*rows))


def make_keys_workbook(*keys: str) -> bytes:
    return make_workbook(["NIU"], *([key] for key in keys))


def write_landing_files(
    spark, root: Path, files: dict[str, bytes], feed_id: int = 1
) -> Landing:
    partition_dir = root / f"feed_id={feed_id}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (partition_dir / name).write_bytes(content)
    return Landing(spark, str(root))


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, or from dicts that may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, ddl: str, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def make_input_table(spark, name: str, rows):
    """Build an input DataFrame as ``read_table`` would return it."""
    return make_df(spark, SCHEMAS[name], rows).withColumnsRenamed(
        {"period_year": "year", "period_month": "month"}
    )


def make_listing(
    month: str,
    file_id: int,
    row_pos: int,
    niu: str | None,
    name: str | None = None,
    **overrides,
) -> dict:
    """Build one ``listings`` row. ``month`` is formatted as YYYY-MM."""
    source_fields = {
        "file_id": file_id,
        "row_pos": row_pos,
        "period_year": int(month[:4]),
        "period_month": int(month[5:]),
    }
    return {
        **source_fields,
        "landed_at": LANDED_AT,
        "niu": niu,
        "raison_sociale": name,
        **overrides,
    }


def make_taxpayer(
    niu_id: int, niu: str, name: str = "", last_seen: str = "2020-12", **overrides
) -> dict:
    """Build one ``stored_taxpayers`` row."""
    activity_fields = {
        "last_seen_year": int(last_seen[:4]),
        "last_seen_month": int(last_seen[5:]),
        "is_active": True,
    }
    return {
        **dict.fromkeys(ATTRIBUTES, ""),
        "niu_id": niu_id,
        "niu": niu,
        "raison_sociale": name,
        **activity_fields,
        **overrides,
    }


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate random tables from a small pool of edge-case values, so ties and near-duplicates are common.

    The data spans more than 64 months with gaps, includes negative and very large IDs, and has no valid key in
    the latest month.
    """
    rng = random.Random(seed)
    choice = rng.choice
    null_like_values = [None, "", " ", "N/A", " N/A ", "nan", "\u00a0nan\t", "NULL"]
    keys = [f"K{n}" for n in range(24)] + [
        "k1",
        "K-1",
        "K 2",
        "é",
        "--",
        "K\u200b3",
        "😀",
        "\uffee",
    ]
    names = [
        "SOCIÉTÉ ALPHA",
        "SOCIE\u0301TE\u0301 ALPHA",
        "société alpha",
        "SOCIETE ALPHAS",
        "SOCIETE ALPA",
        "SOCIETE ALPHB",
        "AAAAAAAA",
        "AAAAAAAAA",
        "AAAAAAA",
        "ETS 100% BIO",
        "A_B.*(C",
        "店",
        "x" * 300,
        "x" * 299 + "y",
        "B\nC",
        "ETS ET",
    ] + [f"NAME {n}" for n in range(30)]
    labels = ["", "A", "a", "B", "É", "N/A", "all"]
    months = [
        divmod(period, 12)
        for period in range(2015 * 12 + 7, 2022 * 12 + 3)
        if rng.random() < 0.9
    ]
    ids = [-(2**40), -65, -64, -1, *range(0, 40, 2), 63, 64, 65, 2**40]

    def random_dirty_value(values: list[str]) -> str | None:
        return (
            choice(null_like_values)
            if rng.random() < 0.2
            else choice(["", "", "", " ", "\u2003"])
            + choice(values)
            + choice(["", "", "\n"])
        )

    def random_file_name() -> str:
        month = choice(MONTH_NAMES[:3])
        year = choice([2020, 2021, 2026, 2030])
        standard_names = [
            f"FICHIER_{spelling}_{year}.xlsx"
            for spelling in (month, month, month.lower(), month.capitalize())
        ]
        return choice(
            [
                *standard_names,
                f"FICHIER_{month}_{year}_v2.xlsx",
                f"fichier_{month}_{year}.xlsx",
                "FICHIER_AOÛT_2021.xlsx",
                "_a b:%.txt",
            ]
        )

    def random_uri() -> str:
        before, after = choice(SEPARATORS[:4])
        feed_path = choice("ab")
        month = choice(["MARS", "Mars", "mars"])
        year = choice([2025, 2026])
        return f"https://portal.example/{feed_path}/FICHIER{before}{month}{after}{year}.xlsx"

    def random_date() -> datetime.date | None:
        return choice(
            [
                None,
                *(
                    datetime.date(rng.randint(2014, 2023), rng.randint(1, 12), 17)
                    for _ in range(3)
                ),
            ]
        )

    def random_filter_values() -> list | None:
        return choice(
            [
                None,
                None,
                [],
                rng.choices([*labels, None, "unknown"], k=4),
                rng.choices(labels, k=6),
            ]
        )

    listings = [
        {
            "file_id": choice([-1, 5, 2**40]),
            "row_pos": row_pos * choice([1, -1]),
            "period_year": year,
            "period_month": month + 1,
            "landed_at": LANDED_AT
            + datetime.timedelta(
                days=rng.randint(0, 4), microseconds=rng.randint(0, 1)
            ),
            **{column: random_dirty_value(labels) for column in COLUMNS},
            "niu": random_dirty_value(choice([keys, keys, ["K0"]])),
            "raison_sociale": choice(
                [random_dirty_value(names), None, None, None, None, None]
            ),
        }
        for row_pos, (year, month) in enumerate(rng.choices(months, k=1500), 1)
    ]
    first_month_rows = [
        row
        for row in listings
        if (row["period_year"], row["period_month"] - 1) == months[0]
    ]
    listings += [
        {**row, "file_id": 6, "period_year": 2014} for row in first_month_rows
    ] + [make_listing("2023-01", 7, 1, " ")]
    requests = [
        (
            n,
            LANDED_AT + datetime.timedelta(minutes=7 * n),
            random_dirty_value([*keys, "unknown"]),
            random_date(),
        )
        for n in range(150)
    ]
    headers = [
        *COLUMNS,
        " NIU\n",
        "Niu",
        "N°",
        "Nº",
        "RAISON SOCIALE",
        "extra",
        " ",
        None,
    ]
    return {
        "listings": listings,
        "stored_taxpayers": [
            make_taxpayer(
                niu_id,
                niu,
                choice(names[:16]),
                choice(["2016-03", "2018-01", "2022-02"]),
                is_active=rng.random() < 0.7,
                sigle=choice(["", "ALPHA", "ETS"]),
                **{column: choice(labels) for column in ATTRIBUTES[2:]},
            )
            for niu_id, niu in zip(ids[1:], ["", " K1", *rng.sample(keys, len(ids))])
        ],
        "stored_presence": [
            (niu_id, year, month + 1)
            for niu_id, start, stop, presence_rate in (
                (i, rng.randint(-20, 50), rng.randint(60, 95), rng.random())
                for i in ids[:-1]
            )
            for year, month in months[max(start, 0) : stop]
            for _ in range((rng.random() < presence_rate) * choice([1, 1, 1, 2]))
        ],
        "feeds": [
            (1, "https://portal.example/a", None),
            (2, "https://portal.example/b", " 2026-03\n"),
            (-3, "https://portal.example/a", "x"),
        ],
        "workbooks": [
            (
                feed_id,
                name,
                LANDED_AT,
                choice([b"", b"<html>", make_keys_workbook("K1", "K2")]),
            )
            for feed_id, name in sorted(
                {(choice([1, 2, 9]), random_file_name()) for _ in range(50)}
            )
        ],
        "portal_responses": [
            (
                uri,
                attempt,
                choice([200, 404, 500, 500, None, None, 403]),
                choice([None, b"body"]),
            )
            for uri, attempt in sorted(
                {(random_uri(), choice([1, 1, 2, 2, 3, 4, 5, 6])) for _ in range(260)}
            )
        ],
        "load_ledger": [
            (
                choice([1, 2, 9]),
                choice([2020, 2021, 2026]),
                rng.randint(1, 4),
                rng.randint(1, 3),
            )
            for _ in range(12)
        ],
        "sheets": [
            (
                n,
                random_file_name(),
                choice(
                    [None, *(rng.choices(headers, k=size) for size in (0, 8, 9, 9))]
                ),
            )
            for n in range(40)
        ],
        "sheet_rows": [
            (
                rng.randint(2, 44),
                n,
                [random_dirty_value(keys) for _ in range(choice([0, 1, 2, 9, 11]))],
            )
            for n in range(500)
        ],
        "lookups": requests + rng.choices(requests, k=30),
        "name_searches": list(
            enumerate(
                [
                    None,
                    "",
                    " ",
                    "a",
                    "aa",
                    "AAAAAAAA",
                    " société\t",
                    "societe alpha",
                    "alpha societe alpha",
                    "alph",
                    "lpha",
                    "%",
                    "_",
                    ".*(",
                    "店",
                    "b\nc",
                    "ALPHA ETS",
                    "ets",
                    "et",
                    "x" * 300,
                    "name 1",
                    "É",
                    "a",
                ]
            )
        ),
        "saved_filters": [
            (
                n,
                random_filter_values(),
                random_filter_values(),
                random_date(),
                random_date(),
            )
            for n in range(40)
        ],
    }
