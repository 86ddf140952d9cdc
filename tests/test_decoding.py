"""Test that decoding optimizations do not change the decoded rows. All workbooks here are synthetic."""

import pytest

from rollcall.plans.intake import quarantine_workbooks
from rollcall.sources import landing, workbooks, xlsx
from rollcall.sources.xlsx import iter_first_sheet_rows
from tests.builders import archive, make_df, make_keys_workbook
from tests.compare import collect_sorted_rows


def row(number: int, string: str = "<t>a</t>") -> str:
    return (
        f'<row r="{number}"><c r="A{number}" t="inlineStr"><is>{string}</is></c></row>'
    )


def test_standard_sheet_xml_is_parsed_without_tree_builder(monkeypatch):
    monkeypatch.delattr(xlsx, "TreeBuilder")
    rich_text_runs = '<r><rPr><b/><sz val="9"/></rPr><t>ri</t></r><r><t xml:space="preserve">ch </t></r>'
    shared_strings = (
        f"<si><t>é &amp;lt; &#10;&#x41;_x0042_</t></si><si>{rich_text_runs}</si>"
    )
    sheet_xml = (
        '<row r="1" spans="1:7"><c r="A1" t="s"><v>0</v></c><c r="B1" s="2" t="s"><v>1</v></c><c r="C1" s="2"/>'
        '<c r="E1"><f>1+1</f><v>2.0</v></c><c r="F1" t="b"><v>1</v></c><c r="G1" t="str"><v>&lt;07</v></c></row>'
        f'<row r="2"/>{row(3, rich_text_runs)}{row(4, "<t>&quot;_x000D_</t>")}'
    )
    assert list(iter_first_sheet_rows(archive(sheet_xml, shared_strings))) == [
        (1, ["é &lt; \nAB", "rich ", None, None, "2", "True", "<07"]),
        (3, ["rich "]),
        (4, ['"\r']),
    ]


@pytest.mark.parametrize(
    "odd, expected",
    [
        (f"<!-- {row(9001)} -->", []),
        (row(9001, "<t><![CDATA[</row>&amp;]]></t>"), [(9001, ["</row>&amp;"])]),
        (row(9001, "<t>x\r\ny</t>"), [(9001, ["x\ny"])]),
        (row(9001, "<t>x</t><rPh><t>guide</t></rPh>"), [(9001, ["x"])]),
        (row(9001).replace(">", ' xmlns="urn:other">', 1), []),
        ('<row r="9001"/><row><c><v>1</v></c></row>', [(9002, ["1"])]),
    ],
)
def test_unusual_xml_late_in_sheet_does_not_drop_or_duplicate_rows(odd, expected):
    sheet_xml = "".join(map(row, range(1, 9001))) + odd + row(9003)
    assert list(iter_first_sheet_rows(archive(sheet_xml))) == [
        *((n, ["a"]) for n in range(1, 9001)),
        *expected,
        (9003, ["a"]),
    ]


@pytest.mark.parametrize(
    "string", ["<t>&nbsp;</t>", "<t>\x01</t>", "<r><t>a</t>", "<t>a</t></r><r><t>b</t>"]
)
def test_malformed_rows_resembling_standard_xml_raise_syntax_error(string):
    with pytest.raises(SyntaxError):
        list(iter_first_sheet_rows(archive(row(1) + row(2, string))))


def test_small_workbooks_are_combined_into_bounded_batches():
    contents = [make_keys_workbook("A", "B")] * 1000 + [
        make_keys_workbook(*["C"] * 5000),
        b"",
    ]
    batches = list(
        workbooks._decode_files(
            ({"feed_id": feed_id}, content) for feed_id, content in enumerate(contents)
        )
    )
    chunks = [chunk for batch in batches for chunk in batch.to_pylist()]
    assert [chunk["feed_id"] for chunk in chunks] == [
        *range(1000),
        1000,
        1000,
        1000,
        1001,
    ]
    assert [len(chunk["rows"]) for chunk in chunks[:-1]] == [2] * 1000 + [
        2047,
        2048,
        905,
    ]
    assert chunks[-1]["error"] and [batch.num_rows for batch in batches] == [
        683,
        317,
        1,
        1,
        2,
    ]


def test_out_of_range_row_number_fails_only_its_own_file(spark, tmp_path):
    contents = [
        make_keys_workbook("A"),
        archive(row(1) + row(10**20)),
        make_keys_workbook("B"),
    ]
    files = [
        (feed_id, "FICHIER_MAI_2024.xlsx", content)
        for feed_id, content in enumerate(contents)
    ]
    files = make_df(
        spark, "feed_id BIGINT, file_name STRING, file_bytes BINARY", files
    ).coalesce(1)
    report_df = quarantine_workbooks(files, str(tmp_path))
    assert collect_sorted_rows(report_df, "feed_id", "status") == [
        (0, "ok"),
        (1, "unreadable"),
        (2, "ok"),
    ]


def test_decoding_partition_count_is_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    files_df = spark.range(num_cores + 1).selectExpr(
        "id", f"{landing._BYTES_PER_TASK}L AS size_bytes"
    )
    assert (
        landing.repartition_by_file_size(files_df).rdd.getNumPartitions() % num_cores
        == 0
    )
