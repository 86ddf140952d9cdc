"""Compute pairwise divergences between the term distributions of sources in the same language.

Each (language, source) group has a smoothed share (relative frequency) for every term in its language's vocabulary,
in integer parts per billion. The divergence of two groups is their triangular discrimination: the sum of
``(p - q)^2 / (p + q)`` over all terms. All arithmetic is integer, so results do not depend on summation order.

The computation is a group x group x term cube, partitioned into cells along all three axes. A *slice*, the shares
of one group in one block of terms, is replicated to every cell that needs it. Each task sums its cell, and the
partial sums are then aggregated along the term axis. As a result, no task holds a full vocabulary or source, and
no (group, group, term) rows are materialized. The measure is symmetric, so only half the cube is computed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs, sums
from rollcall.llm.term_counts import GROUP_COLUMNS, count_terms, select_group_texts
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.session import stage

SCALE = 1_000_000_000


@dataclass(frozen=True)
class AuditRules:
    """Comparison settings and cell dimensions. The two block sizes affect only speed and memory usage."""

    # Minimum document frequency for a term to be included in a language's vocabulary.
    min_documents: int = 10
    # Additive smoothing applied to the count of every vocabulary term in every group.
    smoothing: int = 2
    top_terms: int = 10
    groups_per_block: int = 64
    terms_per_block: int = 8192


def _scaled_share(count: str, total: str, rules: AuditRules) -> str:
    """Return SQL for the smoothed share in integer parts per billion, plus one.

    Scaling a count in the billions would overflow BIGINT, so such counts use DECIMAL.
    """
    numerator = f"({count} + {rules.smoothing}L)"
    denominator = f"nullif({total} + {rules.smoothing} * vocabulary, 0)"
    as_long, as_decimal = (
        f"CAST({numerator} AS {sql_type}) * {SCALE} DIV {denominator}"
        for sql_type in ("BIGINT", "DECIMAL(20)")
    )
    return (
        f"1 + coalesce(IF({numerator} < {2**63 // SCALE}, {as_long}, {as_decimal}), 0)"
    )


def _build_group_stats(
    docs: DataFrame, counts: DataFrame, rules: AuditRules
) -> DataFrame:
    """Return each group's ``total``, its block assignment, and ``absent``, the share of a term it does not use."""
    group_sizes = counts.groupBy(*GROUP_COLUMNS).agg(
        *exprs("sum(count) AS total", "count(*) AS terms", "count_if(is_first) AS own")
    )
    groups = (
        select_group_texts(docs)
        .select(*GROUP_COLUMNS)
        .distinct()
        .join(group_sizes, GROUP_COLUMNS, "left")
        .fillna(0)
    )
    lang_window = "OVER (PARTITION BY lang)"
    return groups.selectExpr(
        *GROUP_COLUMNS,
        "total",
        "terms",
        f"sum(total) {lang_window} AS lang_total",
        f"sum(own) {lang_window} AS vocabulary",
        f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) DIV {rules.groups_per_block} AS group_block",
        f"ceil(count(*) {lang_window} / {rules.groups_per_block}) AS group_blocks",
    ).selectExpr(
        "*",
        f"greatest(ceil(vocabulary / {rules.terms_per_block}), 1) AS term_blocks",
        f"{_scaled_share('0', 'total', rules)} AS absent",
    )


def _compute_term_shares(
    counts: DataFrame, groups: DataFrame, rules: AuditRules
) -> DataFrame:
    """Join term counts to group stats and add each term's share of its group (``p``) and language (``q``)."""
    hot_groups = find_hot_keys_from_counts(groups, GROUP_COLUMNS, "terms")
    return salted_join(
        counts, groups, GROUP_COLUMNS, spread_by=["term"], hot_keys=hot_groups
    ).selectExpr(
        "*",
        f"{_scaled_share('count', 'total', rules)} AS p",
        f"{_scaled_share('lang_count', 'lang_total', rules)} AS q",
    )


def _divergence_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_cell_divergences(slices: pa.Table) -> pa.Table:
    """Compute the partial ``value`` for each pair of groups in one cell, with each pair ordered by source.

    Most terms may be absent from both groups of a pair, and they all contribute the same amount. The first term
    block therefore adds that amount for the whole vocabulary, and each cell corrects it for the terms it contains.
    """
    slices = slices.sort_by("source")
    cell = slices.drop_columns("shares").slice(0, 1).to_pylist()[0]
    shares = slices["shares"].combine_chunks()
    absent_shares = slices["absent"].to_numpy()
    terms, observed_shares = pc.list_flatten(shares).flatten()
    terms = pc.dictionary_encode(terms)
    matrix = np.repeat(absent_shares[:, None], len(terms.dictionary), axis=1)
    matrix[pc.list_parent_indices(shares).to_numpy(), terms.indices.to_numpy()] = (
        observed_shares.to_numpy()
    )
    absent_adjustment = (cell["vocabulary"] if cell["term_block"] == 0 else 0) - len(
        terms.dictionary
    )

    blocks = slices["group_block"].to_numpy()
    sources = slices["source"]
    pair_mask = (blocks[:, None] == cell["low_block"]) & (blocks == cell["high_block"])
    if cell["low_block"] == cell["high_block"]:
        pair_mask = np.triu(pair_mask, 1)
    values = np.concatenate(
        [
            _divergence_terms(matrix[group], matrix[row_mask]).sum(axis=1)
            + absent_adjustment
            * _divergence_terms(absent_shares[group], absent_shares[row_mask])
            for group, row_mask in enumerate(pair_mask)
        ]
    )
    left_indices, right_indices = np.nonzero(pair_mask)
    columns = [
        slices["lang"].take(left_indices),
        sources.take(left_indices),
        sources.take(right_indices),
        values,
    ]
    return pa.table(columns, [*GROUP_COLUMNS, "item", "value"])


def _pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    slice_cols = [*GROUP_COLUMNS, "group_block", "group_blocks", "vocabulary", "absent"]
    share_rows = shares.selectExpr(
        *slice_cols,
        "pmod(xxhash64(term), term_blocks) AS term_block",
        "struct(term, p) AS share",
    )
    # Placeholder rows give each group a slice even in blocks where it has no terms.
    placeholder_rows = groups.selectExpr(
        *slice_cols,
        "explode(sequence(0L, term_blocks - 1)) AS term_block",
        "NULL AS share",
    )
    slices = (
        share_rows.unionByName(placeholder_rows)
        .groupBy(*slice_cols, "term_block")
        .agg(*exprs("collect_list(share) AS shares"))
    )
    replicated = slices.selectExpr(
        "*", "explode(sequence(0L, group_blocks - 1)) AS other"
    ).selectExpr(
        "*",
        "least(group_block, other) AS low_block",
        "greatest(group_block, other) AS high_block",
    )
    cells = replicated.drop("group_blocks", "other").groupBy(
        "lang", "low_block", "high_block", "term_block"
    )
    partial_sums = cells.applyInArrow(
        _compute_cell_divergences,
        "lang STRING, source STRING, item STRING, value BIGINT",
    )
    symmetric_pairs = (
        "inline(array(struct(source, item), struct(item AS source, source AS item)))"
    )
    return (
        partial_sums.groupBy(*GROUP_COLUMNS, "item")
        .agg(*sums(["value"]))
        .selectExpr("lang", symmetric_pairs, "value")
    )


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    return values.selectExpr(
        *GROUP_COLUMNS, f"'{part}' AS part", "item", "value", f"{rank} AS rank"
    )


def audit_sources(docs: DataFrame, rules: AuditRules = AuditRules()) -> DataFrame:
    """Rank each source's divergence from the other sources, and its most overrepresented terms.

    Returns ``lang, source, part, item, value, rank``. Where ``part`` is ``pair``, the items are all other sources
    in the language and the value is the divergence: 0 for identical distributions, and near two billion for
    disjoint ones. Where it is ``term``, the items are the ``top_terms`` that the source overuses relative to its
    language, and the value is each term's contribution to that divergence. Ranks start at 1 in descending value
    order, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as the empty string. Every row, including duplicates, counts as a
    document, and its full text is used. A group without terms is compared using only its smoothing counts; in a
    language with an empty vocabulary, all pairs have the value 0. Empty input produces no rows.
    """
    counts = stage(count_terms(docs, rules.min_documents), "term-counts")
    groups = stage(_build_group_stats(docs, counts, rules), "groups")
    shares = _compute_term_shares(counts, groups, rules)
    overrepresented = shares.filter("p > q").selectExpr(
        *GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    top_terms = _rank_values(overrepresented, "term").filter(
        f"rank <= {rules.top_terms}"
    )
    return _rank_values(_pair_divergences(shares, groups), "pair").unionByName(
        top_terms
    )
