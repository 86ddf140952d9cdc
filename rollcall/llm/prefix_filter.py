"""Prefix filtering: re-bucket a large group of candidate sets by their rarest elements, keeping every similar pair.

Texts generated from one template match in many MinHash bands, yet may all be below the similarity threshold. With
shingles ordered from rarest to most common, the position of the first shingle that two texts share bounds their
overlap, and therefore the maximum size of a set that could still be similar. Template shingles rank too late to
satisfy that bound, so they generate no candidate pairs. See Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008).
"""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs
from rollcall.llm.frames import join_counted
from rollcall.operators.components import find_connected_components
from rollcall.session import stage

# Each set is replicated to all its buckets, so overlapping buckets with more members than this are merged.
SMALL_BUCKET_SIZE = 32

# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-6


def _explode_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``element`` that could be the first a set shares with a similar set of size at most ``reach``."""
    elements = sets.selectExpr(
        "node", "size(elements) AS size", "explode(elements) AS element"
    )
    frequencies = stage(
        elements.groupBy("element").agg(*exprs("count(*) AS uses")).filter("uses > 1"),
        "element-uses",
    )
    shared = join_counted(
        elements, frequencies, "element", counted_by="uses", spread_by=["node"]
    )
    ranked = shared.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY node ORDER BY uses DESC, element) AS remaining",
    )
    max_size_expr = f"floor(remaining * {(1 + threshold) / threshold}D + {_EPSILON}D) - size AS reach"
    return ranked.filter(f"remaining + {_EPSILON}D >= {threshold}D * size").selectExpr(
        "node", "element", "size", max_size_expr
    )


def prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``bucket, node`` rows such that any two sets with Jaccard similarity >= ``threshold`` share a bucket.

    ``sets`` has one row per ``node``, with its distinct ``elements``. Empty sets are not assigned to any bucket.
    """
    prefixes = stage(_explode_prefixes(sets, threshold), "prefixes")
    # Elements with identical members hash to the same bucket.
    element_aggs = exprs(
        "bit_xor(xxhash64(node)) AS bucket",
        "count(*) AS members",
        "min(node) AS hub",
        "min(size) AS smallest",
        "max(reach) AS farthest",
    )
    element_stats = stage(
        prefixes.groupBy("element")
        .agg(*element_aggs)
        .filter("members > 1 AND smallest <= farthest"),
        "rare",
    )
    members = join_counted(
        prefixes, element_stats, "element", counted_by="members", spread_by=["node"]
    )
    members = members.filter("smallest <= reach AND size <= farthest")
    components = find_connected_components(
        members.filter(f"members > {SMALL_BUCKET_SIZE}").selectExpr(
            "hub AS a", "node AS b"
        )
    )
    merged_buckets = components.selectExpr(
        "xxhash64(root) AS bucket", "explode(array(node, root)) AS node"
    )
    return (
        members.filter(f"members <= {SMALL_BUCKET_SIZE}")
        .select("bucket", "node")
        .union(merged_buckets)
        .distinct()
    )
