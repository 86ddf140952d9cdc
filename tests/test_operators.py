"""Tests for the distributed operators, forcing their large-data code paths on small inputs."""

import itertools
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from rollcall.operators import components, skew
from rollcall.operators.components import find_connected_components
from rollcall.operators.edits import find_one_edit_pairs
from rollcall.operators.ids import AssignedIds, assign_ids
from rollcall.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_ids_are_dense_and_ordered_across_partitions(spark, shuffled):
    keys = spark.range(5000).selectExpr(
        "string(id) AS niu", "struct(id % 3 AS month, -id AS row_pos) AS first_row"
    )
    existing_ids = spark.range(0, 5000, 7).selectExpr(
        "string(id) AS niu", "id + 100000 AS niu_id"
    )
    assigned = assign_ids(keys, start=10, known=existing_ids)

    new_keys = sorted((n for n in range(5000) if n % 7), key=lambda n: (n % 3, -n))
    expected = {str(n): (n + 100000, False) for n in range(0, 5000, 7)} | {
        str(n): (i, True) for i, n in enumerate(new_keys, 10)
    }
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(assigned.keys, "niu", "niu_id", "is_new")
    } == expected
    assert assigned.next_id == 10 + len(new_keys)
    assert len(assigned.keys.inputFiles()) > 1


def test_id_type_overflow_raises():
    AssignedIds(None, 2**31).check_fit("INT")
    AssignedIds(None, 2**31 + 1).check_fit("BIGINT")
    with pytest.raises(OverflowError, match="2147483648 does not fit INT"):
        AssignedIds(None, 2**31 + 1).check_fit("INT")


def test_hot_key_is_detected_and_salted_across_partitions(spark, shuffled):
    skewed_df = spark.range(600_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    hot_keys = find_hot_keys(skewed_df, ["key"])
    exact_hot_keys = find_hot_keys_from_counts(
        skewed_df.groupBy("key").count(), ["key"], "count"
    )
    assert list(exact_hot_keys.values()) == [200_000]
    assert hot_keys == pytest.approx(exact_hot_keys, rel=0.01)

    joined = salted_join(
        skewed_df, spark.range(-1, 600_000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 100_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled, monkeypatch, how):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    left_df = spark.range(1000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id END AS key",
        "id",
    )
    right_df = make_df(
        spark,
        "key INT, value STRING",
        [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (-4, "e")],
    )
    assert len(find_hot_keys(left_df, ["key"])) == 3
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], how, spread_by=["id"])
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salt_count_is_bounded_with_many_hot_keys(spark, shuffled, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    skewed_df = spark.range(50_000).selectExpr("id % 500 AS key", "id")
    right_side_metrics = Observation()
    original_join = DataFrame.join

    def join_and_count(left, right, *args):
        return original_join(
            left, right.observe(right_side_metrics, F.count("*").alias("rows")), *args
        )

    monkeypatch.setattr(DataFrame, "join", join_and_count)
    assert (
        len(
            collect_sorted_rows(
                salted_join(
                    skewed_df, spark.range(500).toDF("key"), ["key"], spread_by=["id"]
                )
            )
        )
        == 50_000
    )
    assert right_side_metrics.get["rows"] <= 500 + 8 * skew.SALTS_PER_PARTITION


def test_connected_components_handle_long_chains_hubs_and_self_loops(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_ROWS", 50)
    monkeypatch.setattr(components, "HOT_ROWS", 50)
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(range(1000, 1100)),
        (5000, 5000),
    ]
    edges += [(2100, leaf) for leaf in range(2000, 2200)] + [
        (rng.randint(3000, 3400), rng.randint(3000, 3400)) for _ in range(250)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            find_connected_components(make_df(spark, "a INT, b INT", edges))
        )
        == expected
    )


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("ABC", repeat=size)
    ]
    words += [
        "A" * 2000,
        "A" * 1999,
        "A" * 1000 + "B" + "A" * 999,
        "B" + "A" * 1998 + "B",
    ]

    def get_deletion_variants(word: str) -> list[str]:
        return [word[:i] + word[i + 1 :] for i in range(len(word))]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return abs(len(a) - len(b)) == 1 and (
            a in get_deletion_variants(b) or b in get_deletion_variants(a)
        )

    pairs = find_one_edit_pairs(
        make_df(spark, "text STRING", [(word,) for word in words])
    )
    assert collect_sorted_rows(pairs, "a.text", "b.text") == [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]
