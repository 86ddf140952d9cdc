"""Entity resolution checks that find businesses possibly registered under several taxpayer numbers."""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs
from rollcall.functions.text import folded_name
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.components import find_connected_components
from rollcall.operators.edits import symmetrize_pairs, find_one_edit_pairs
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.schema import KEY
from rollcall.session import stage

# In shorter names, a one-letter difference is more likely a different name than a typo.
MIN_NAME_LENGTH = 8

# A key is treated as a typo of another key only if that key is listed at least this many times as often.
TYPO_FREQUENCY_RATIO = 3

_NORMALIZED_KEY_EXPR = f"upper(regexp_replace({KEY}, '[^A-Za-z0-9]+', ''))"


def _join_group_summary(
    members: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join members to their group's summary, salting large groups to avoid skew."""
    groups = stage(groups, "groups")
    hot_keys = find_hot_keys_from_counts(groups, [join_key], size_column)
    return salted_join(
        members, groups, [join_key], how, spread_by=members.columns, hot_keys=hot_keys
    )


def key_variants(listings: DataFrame) -> DataFrame:
    """Find keys that differ only by case or non-alphanumeric characters, each with its most frequent variant."""
    key_counts = (
        valid_rows(listings).groupBy(KEY).agg(*exprs("count(*) AS times_listed"))
    )
    keys = stage(
        key_counts.selectExpr("*", f"{_NORMALIZED_KEY_EXPR} AS bare_niu"), "keys"
    ).filter("bare_niu != ''")
    groups = keys.groupBy("bare_niu").agg(
        *exprs(
            f"min(struct(-times_listed, {KEY})).{KEY} AS main_niu",
            "int(count(*)) AS variants",
        )
    )
    variants = _join_group_summary(
        keys, groups.filter("variants > 1"), "bare_niu", "variants"
    )
    return variants.select(KEY, "bare_niu", "main_niu", "variants", "times_listed")


def mistyped_keys(listings: DataFrame) -> DataFrame:
    """Find keys with one character deleted, inserted or substituted, each with the likely intended key.

    Both keys must have been listed under the same name, the likely one far more often. Keys are compared
    in normalized form; use ``key_variants`` for differences in case or punctuation alone.
    The result has one row per ``niu`` as originally listed, so it can be joined back to the registry.
    """
    raw_counts = stage(
        valid_rows(listings).groupBy(KEY, "raison_sociale").count(), "spellings"
    )
    normalized_counts = raw_counts.groupBy(
        *exprs(
            f"{_NORMALIZED_KEY_EXPR} AS text",
            f"{folded_name('raison_sociale')} AS name",
        )
    ).agg(*exprs("sum(count) AS times_listed"))
    key_mapping = (
        raw_counts.select(KEY)
        .distinct()
        .selectExpr(KEY, f"{_NORMALIZED_KEY_EXPR} AS bare_niu")
    )
    candidates = stage(normalized_counts, "numbers").filter("text != '' AND name != ''")
    shared_names = candidates.groupBy("name").count().filter("count > 1")
    pairs = find_one_edit_pairs(
        stage(
            _join_group_summary(candidates, shared_names, "name", "count", "left_semi"),
            "shared",
        ),
        ["name"],
    )
    match_struct = "struct(target.times_listed, target.text, source.name, source.times_listed AS own)"
    return (
        symmetrize_pairs(pairs)
        .filter(f"target.times_listed >= {TYPO_FREQUENCY_RATIO} * source.times_listed")
        .groupBy(*exprs("source.text AS bare_niu"))
        .agg(*exprs(f"max({match_struct}) AS best"))
        .join(key_mapping, "bare_niu")
        .selectExpr(
            KEY,
            "bare_niu",
            "best.text AS likely_niu",
            "best.name AS shared_name",
            "best.own AS times_listed",
            "best.times_listed AS likely_times_listed",
        )
    )


def similar_names(taxpayers: DataFrame) -> DataFrame:
    """Find pairs of names at edit distance one, ignoring case, accents, spaces and punctuation."""
    name_counts = taxpayers.groupBy(
        *exprs(f"{folded_name('raison_sociale')} AS text")
    ).agg(*exprs("count(*) AS taxpayers"))
    return find_one_edit_pairs(
        stage(name_counts, "names").filter(f"length(text) >= {MIN_NAME_LENGTH}")
    ).selectExpr(
        "a.text AS name_a",
        "b.text AS name_b",
        "a.taxpayers AS taxpayers_a",
        "b.taxpayers AS taxpayers_b",
    )


def link_reregistrations(listings: DataFrame) -> DataFrame:
    """Group keys that were ever listed under the same name into connected components.

    Keys that share a name are linked to the smallest among them rather than pairwise, so a common
    name adds only one edge per key.
    """
    names = valid_rows(listings).select(KEY, "raison_sociale").distinct()
    names = stage(
        names.selectExpr(KEY, f"{folded_name('raison_sociale')} AS name"), "names"
    )
    non_blank_names = names.filter("name != ''")
    shared_names = (
        non_blank_names.groupBy("name")
        .agg(*exprs(f"min({KEY}) AS smallest", "count(*) AS holders"))
        .filter("holders > 1")
    )
    components = find_connected_components(
        _join_group_summary(
            non_blank_names, shared_names, "name", "holders"
        ).selectExpr(f"{KEY} AS a", "smallest AS b")
    )

    members = (
        names.select(KEY).distinct().join(components.toDF(KEY, "root"), KEY, "left")
    )
    members = members.selectExpr(KEY, f"coalesce(root, {KEY}) AS group_niu")
    group_sizes = components.groupBy(*exprs("root AS group_niu")).agg(
        *exprs("count(*) + 1 AS group_size")
    )
    grouped = _join_group_summary(
        members, group_sizes, "group_niu", "group_size", "left"
    )
    return grouped.selectExpr(KEY, "group_niu", "coalesce(group_size, 1) AS group_size")
