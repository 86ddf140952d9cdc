"""Group documents into duplicate classes from candidate buckets, without materializing a bucket's pairs.

Each task finds the connected components of a subset of members and emits one link per member. A large bucket is
hash-partitioned into blocks, and each block is compared together with one *pivot* member. This resolves a group
of near duplicates of any size in one pass. Only members not connected to the pivot are then compared with every
block, so no link is missed and no task holds more than two blocks. That step is quadratic when the unmatched
members span several blocks, so callers can supply their own ``LargeBucketLinker`` for such buckets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.frames import join_counted, filter_by_ids, exclude_by_ids
from rollcall.operators.components import find_connected_components
from rollcall.session import stage

# Target total weight of the members in one block.
BLOCK_WEIGHT = 2048

# Takes member values and returns a predicate that tests which ``others`` are linked to a given ``member``.
Comparator = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes the ``node``, ``weight``, ``value`` and ``pivot`` of all members of some buckets and returns their links.
LargeBucketLinker = Callable[[DataFrame], DataFrame]


def _block_count_expr() -> str:
    return f"least(count(*), ceil(sum(weight) / {BLOCK_WEIGHT}))"


def _spanning_links(
    count: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Link each member to the first member of its connected component. Visited members are not tested again."""
    unvisited = np.arange(count)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            neighbors, unvisited = (
                unvisited[is_neighbor].tolist(),
                unvisited[~is_neighbor],
            )
            frontier += neighbors
            yield from ((root, member) for member in neighbors)


def _link_within_tiles(
    members: DataFrame, tiles_expr: str, comparator: Comparator
) -> DataFrame:
    """Return links ``a, b`` within each tile that ``tiles_expr`` assigns members to. A pivot is always ``a``."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nodes, values = batch["members"].flatten().flatten()
            ends = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
            links = [
                (row, start + root, start + member)
                for row, (start, end) in enumerate(zip([0, *ends], ends))
                for root, member in _spanning_links(
                    end - start, comparator(values[start:end])
                )
            ]
            if links:
                columns = map(
                    pa.Array.take,
                    (batch["bucket"], nodes, nodes),
                    map(list, zip(*links)),
                )
                yield pa.record_batch(list(columns), ["bucket", "a", "b"])

    return (
        members.withColumn("tile", F.expr(f"explode({tiles_expr})"))
        .select(
            "bucket",
            "tile",
            F.expr("struct(node != pivot AS follows, node, value) AS member"),
        )
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(*exprs("sort_array(collect_list(member)) AS members"))
        .mapInArrow(
            find_links, members.selectExpr("bucket", "node AS a", "node AS b").schema
        )
    )


def _link_unmatched_members(
    members: DataFrame,
    links: DataFrame,
    comparator: Comparator,
    large_bucket_linker: LargeBucketLinker | None,
) -> DataFrame:
    """Split members that ``links`` do not connect to their pivot into blocks, and compare each with all others."""
    joined = members.join(
        links.selectExpr("bucket", "b AS node", "a").distinct(),
        ["bucket", "node"],
        "left",
    )
    members = stage(
        joined.selectExpr("* EXCEPT (a)", "node = pivot OR a <=> pivot AS is_settled"),
        "crowds",
    )
    unmatched_stats = exprs(
        f"{_block_count_expr()} AS loose_blocks", "max(members) AS all_members"
    )
    unmatched_stats = stage(
        members.filter("NOT is_settled").groupBy("bucket").agg(*unmatched_stats),
        "stragglers",
    )
    assigned = join_counted(
        members, unmatched_stats, "bucket", counted_by="all_members", spread_by=["node"]
    ).withColumn(
        "block",
        F.expr(
            "IF(is_settled, loose_blocks + block, pmod(xxhash64(node), loose_blocks))"
        ),
    )
    other_blocks_expr = "array_remove(sequence(0L, loose_blocks + IF(is_settled, 0, blocks) - 1), block)"
    block_pairs_expr = f"transform({other_blocks_expr}, other -> array(least(block, other), greatest(block, other)))"
    if (
        large_bucket_linker is None
        or unmatched_stats.filter("loose_blocks > 1").isEmpty()
    ):
        return _link_within_tiles(assigned, block_pairs_expr, comparator).drop("bucket")
    single_block_links = _link_within_tiles(
        assigned.filter("loose_blocks = 1"), block_pairs_expr, comparator
    ).drop("bucket")
    return single_block_links.union(
        large_bucket_linker(
            assigned.filter("loose_blocks > 1").select(
                "node", "weight", "value", "pivot"
            )
        )
    )


def link_within_buckets(
    buckets: DataFrame,
    comparator: Comparator,
    values: DataFrame | None = None,
    large_bucket_linker: LargeBucketLinker | None = None,
) -> DataFrame:
    """Return links ``a, b`` that give the same connected components as comparing all pairs within each bucket.

    ``buckets`` has columns ``bucket``, ``node`` and ``weight``. ``values`` holds the ``value`` to compare for each
    ``node`` and is joined only for nodes that share a bucket. If it is omitted, the nodes themselves are compared.
    """
    size_aggs = exprs("count(*) AS members", f"{_block_count_expr()} AS blocks")
    bucket_sizes = stage(
        buckets.groupBy("bucket").agg(*size_aggs).filter("members > 1"), "buckets"
    )
    members = join_counted(
        buckets, bucket_sizes, "bucket", counted_by="members", spread_by=["node"]
    )
    members = (
        members.withColumn("value", F.col("node"))
        if values is None
        else members.join(values, "node")
    )
    members = members.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    if bucket_sizes.filter("blocks > 1").isEmpty():
        return _link_within_tiles(
            members.withColumn("pivot", F.col("node")), "array(block)", comparator
        ).drop("bucket")

    members = stage(members, "members")
    pivot_aggs = exprs(
        "min_by(node, xxhash64(bucket, node)) AS pivot", "count(*) AS rows"
    )
    pivots = stage(members.groupBy("bucket").agg(*pivot_aggs), "pivots")
    members = join_counted(
        members, pivots, "bucket", counted_by="rows", spread_by=["node"]
    )
    links = stage(
        _link_within_tiles(
            members,
            "IF(node = pivot, sequence(0L, blocks - 1), array(block))",
            comparator,
        ),
        "links",
    )
    return links.drop("bucket").union(
        _link_unmatched_members(
            members.filter("blocks > 1"), links, comparator, large_bucket_linker
        )
    )


def distinct_nodes(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per ``node``, with ``first_id`` and ``copies``. The node must determine ``extra_cols``."""
    return stage(
        df.groupBy("node", *extra_cols).agg(
            *exprs("min(doc_id) AS first_id", "count(*) AS copies")
        ),
        "nodes",
    )


def with_class_ids(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the connected component of each row's ``node``."""
    node_roots = nodes.select("node", "first_id", "copies").join(
        find_connected_components(links), "node", "left"
    )
    node_roots = stage(
        node_roots.selectExpr(
            "node", "first_id", "copies", "coalesce(root, node) AS root"
        ),
        "roots",
    )
    class_ids = stage(
        node_roots.groupBy("root").agg(
            *exprs("min(first_id) AS class_id", "count(*) AS nodes")
        ),
        "firsts",
    )
    classes = join_counted(
        node_roots, class_ids, "root", counted_by="nodes", spread_by=["node"]
    )
    classes = stage(classes.select("node", "copies", "class_id"), "classes")
    return join_counted(
        df, classes, "node", counted_by="copies", spread_by=["doc_id"]
    ).drop("copies")


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is a ``class_id``, unchanged.

    Rows with the same id, including null, count as one document, and the row whose text sorts first is kept.
    """
    id_stats = classes.groupBy("doc_id").agg(
        *exprs("bool_or(doc_id <=> class_id) AS stays", "count(*) AS repeats")
    )
    excluded_ids = stage(id_stats.filter("NOT stays OR repeats > 1"), "dropped")
    unique_docs = exclude_by_ids(docs, excluded_ids)
    repeated_ids = excluded_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = filter_by_ids(docs, repeated_ids).select(
        "doc_id", F.struct("*").alias("row")
    )
    return unique_docs.union(
        repeated_rows.groupBy("doc_id")
        .agg(*exprs("min_by(row, coalesce(row.text, '')) AS row"))
        .select("row.*")
    )
