import random
from fnmatch import fnmatchcase

import duckdb

from rollcall.llm import jobs
from rollcall.llm.definitions import URL_VERDICTS
from rollcall.llm.url_filter import index_rules, apply_url_rules
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df_with_colliding_columns

PAGES = "page_id BIGINT, url STRING"
RULES = "rule STRING, verdict STRING"

# Synthetic URLs, each with its expected host, path, rule and verdict.
URL_CASES = [
    ("http://A.B.Net/x?y#z", "a.b.net", "/x", "net/", "block"),
    ("https://example.net/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
    ("https://a.net", "a.net", "", None, "allow"),
    ("https://a.net:80/", "a.net:80", "/", None, "allow"),
    ("https://planet/", "planet", "/", None, "allow"),
    ("https://a.com/b.net/", "a.com", "/b.net/", None, "allow"),
    ("https://a.com?to=http://b.net/", "a.com", "", None, "allow"),
    ("https://É.net/\n", "É.net", "/\n", "net/", "block"),
    ("https://ads7.shop.com", "ads7.shop.com", "", "ads*.shop.com", "block"),
    ("https://ads7.shop.com.evil.io/", "ads7.shop.com.evil.io", "/", None, "allow"),
    (
        "https://x.io/casino/a/b.php5",
        "x.io",
        "/casino/a/b.php5",
        "*/casino/*.php",
        "block",
    ),
    ("https://x.io/a+(b)c", "x.io", "/a+(b)c", "x.io/a+(b)", "block"),
    ("https://x.io/promotions", "x.io", "/promotions", "*/promo", "block"),
    ("https://tie.io/", "tie.io", "/", "tie.io/", "block"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://a.net/" + "b/" * 100_000, "a.net", "/" + "b/" * 100_000, "net/", "block"),
]
EXTENDED_URL_RULES = [
    *jobs.URL_RULES,
    ("net/", "block"),
    ("ads*.shop.com", "block"),
    ("*/casino/*.php", "block"),
    ("*/promo", "block"),
    ("x.io/a+(b)", "block"),
    ("tie.io/", "allow"),
    ("tie.io/", "block"),
    (None, "block"),
    ("", "block"),
    ("com/", None),
]


def test_verdicts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            collect_sorted_rows(jobs.url_verdicts(spark, data_dir)),
            connection.sql(URL_VERDICTS).fetchall(),
        )


def test_longest_matching_rule_applies_with_duplicate_or_null_ids(spark, as_if_large):
    expected = [(page_id, *case) for page_id in (1, 1, None) for case in URL_CASES]
    verdicts_df = apply_url_rules(
        create_df_with_colliding_columns(spark, [row[:2] for row in expected], PAGES),
        create_df_with_colliding_columns(spark, EXTENDED_URL_RULES, RULES),
    )
    assert_same_rows(
        collect_sorted_rows(
            verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_random_wildcard_rules_match_reference_implementation(spark):
    def generate_host_and_path(wildcards: list[str]) -> tuple[str, str]:
        parts = ["a", "ab", "b", "b-1", "net", *wildcards]
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return host, "".join(
            f"/{part}" for part in rng.choices(["", *parts], k=rng.randint(0, 3))
        )

    def matches_rule(host: str, path: str, rule_host: str, rule_path: str) -> bool:
        host_matches = fnmatchcase(host, rule_host) or fnmatchcase(
            host, f"*.{rule_host}"
        )
        return host_matches and fnmatchcase(path, f"{rule_path}*")

    rng, expected = random.Random(2), []
    rules = [
        (*generate_host_and_path(["*", "a*", "*b"]), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    for page_id in range(500):
        host, path = generate_host_and_path([])
        matching_rules = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if matches_rule(host, path, h, p)
        ]
        expected.append(
            (
                page_id,
                f"http://{host}{path}",
                *max(matching_rules, default=(0, "allow", None))[1:],
            )
        )
    rules_df = create_df_with_colliding_columns(
        spark, [(host + path, verdict) for host, path, verdict in rules], RULES
    )
    verdicts_df = apply_url_rules(
        create_df_with_colliding_columns(spark, [row[:2] for row in expected], PAGES),
        rules_df,
    )
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "page_id", "url", "verdict", "rule"), expected
    )
    assert len({row[3] for row in expected}) > 10


def test_rules_are_indexed_by_least_frequent_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in ["", "net", "example"] * 2 + ["en"]], ["token"]
    )
    rules_df = spark.createDataFrame(
        [("example.net/en/", "allow"), ("*/promo", "block"), ("gone.net/", "block")],
        RULES,
    )
    assert collect_sorted_rows(index_rules(rules_df, tokens_df), "rule", "token") == [
        ("*/promo", ""),
        ("example.net/en/", "en"),
    ]


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            create_df_with_colliding_columns(spark, [], PAGES),
            create_df_with_colliding_columns(spark, EXTENDED_URL_RULES, RULES),
        ).count()
        == 0
    )
    verdicts_df = apply_url_rules(
        create_df_with_colliding_columns(spark, [(1, "http://a.net/")], PAGES),
        create_df_with_colliding_columns(spark, [], RULES),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "block")]
