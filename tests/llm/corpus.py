"""Small test corpora and related helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.compare import assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "size shard slot score offending position node bucket weight value host path rule verdict n_tokens n_chars "
    "count rank group bytes token row id _key _facts term item part p q total lot seat margin language form output "
    "n_units _infilled"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate random text in sentences of eight words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]
    return " ".join(word + ("." if i % 8 == 7 else "") for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, duplicates, and an ID with two texts."""
    return [
        (1, prose(1, 60), "web"),
        (1, prose(1, 60), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\n", "books"),
        (5, prose(5, 60_000), "books"),
        (6, prose(6, 40), None),
        (6, prose(7, 40), "code"),
        (None, prose(8, 30), "web"),
        (None, None, None),
        (7, prose(6, 40), "code"),
        (8, "Ünï İ 𝄞 ß\x00 two", "wéb"),
        (-9, "x" * 70_000, "web"),
    ]


def create_df_with_colliding_columns(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame from the rows, adding a dummy column for every name that could collide with an internal one."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr(
        "*",
        *(
            f"'junk' AS `{name}`"
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def run_as_stream(docs_df, operator, work_dir):
    """Apply the operator to the rows as a stream of two micro-batches and return the output."""
    spark = docs_df.sparkSession
    docs_df.repartition(2).write.parquet(f"{work_dir}/inbox")
    stream_df = (
        spark.readStream.schema(docs_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{work_dir}/inbox")
    )
    writer = operator(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        f"{work_dir}/out", "parquet", checkpointLocation=f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{work_dir}/out")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_documents_sql(df, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as a DuckDB query over the ``documents`` table."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def brute_force_connected_components(rows: list[tuple], are_linked) -> list[tuple]:
    """Pair the ID of each ``(doc_id, value)`` row with the minimum ID in its connected component."""
    components: list[list[tuple]] = []
    for row in rows:
        adjacency_flags = [
            any(are_linked(row[1], other[1]) for other in component)
            for component in components
        ]
        merged = [
            row,
            *(
                member
                for component, is_adjacent in zip(components, adjacency_flags)
                if is_adjacent
                for member in component
            ),
        ]
        components = [
            merged,
            *(
                component
                for component, is_adjacent in zip(components, adjacency_flags)
                if not is_adjacent
            ),
        ]
    return [
        (
            doc_id,
            min(
                (member_id for member_id, _ in component if member_id is not None),
                default=None,
            ),
        )
        for component in components
        for doc_id, _ in component
    ]
