"""Map industry label variants to a canonical list.

A *label* is the industry value as listed in a row. Each label is parsed into one or more *phrases*, and
phrases with the same normalised text share a *spelling*. A spelling's *support* is the number of taxpayers
that use it as their full label. Low-support spellings are merged into high-support ones.
"""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs, string_array
from rollcall.functions.text import folded_words, is_placeholder
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.edits import symmetrize_pairs, find_one_edit_pairs
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.schema import KEY
from rollcall.session import stage

# French articles, prepositions and conjunctions that are ignored when comparing labels.
STOP_WORDS = (
    "A",
    "AU",
    "AUX",
    "D",
    "DE",
    "DES",
    "DU",
    "EN",
    "ET",
    "L",
    "LA",
    "LE",
    "LES",
)

# Treat a spelling as a typo if another at edit distance 1 has at least this many times its support.
TYPO_FREQUENCY_RATIO = 2
MIN_TYPO_LENGTH = 4


def harmonize_activity_labels(listings: DataFrame) -> DataFrame:
    """Map every distinct industry label in the listings to a canonical ``industry``.

    The canonical list is learned from the spellings used by the most taxpayers. ``reason`` records
    how each label was mapped:

    - ``kept``: already the canonical spelling;
    - ``respelled``: differs only in case, accents, whitespace or punctuation;
    - ``reworded``: differs only in word order, pluralisation or stop words;
    - ``misspelled``: one edit away from a much more frequent label;
    - ``run_on``: concatenates several industries. ``industries`` lists them all, and the first
      is used as the primary industry;
    - ``placeholder``: names no industry and maps to ''.
    """
    labels = (
        valid_rows(listings)
        .filter("activite_principale != ''")
        .groupBy(*exprs("activite_principale AS label"))
        .agg(*exprs(f"count(DISTINCT {KEY}) AS taxpayers", "count(*) AS times_listed"))
    )
    phrases = stage(_extract_phrases(labels), "phrases")
    spellings = stage(_aggregate_spellings(phrases), "spellings")
    hot_keys = find_hot_keys_from_counts(spellings, ["text"], "uses")
    resolved_phrases = salted_join(
        phrases,
        _resolve_canonical_labels(spellings),
        ["text"],
        "left",
        spread_by=["label"],
        hot_keys=hot_keys,
    )

    # Each label has about two phrases per part, so the collected list is proportional to the label's size.
    label_matches = resolved_phrases.groupBy(*labels.columns).agg(
        *exprs(
            "max(IF(part_no = 0, struct(text, meaning.*), NULL)) AS whole",
            "sort_array(collect_list(struct(part_no, meaning.*)) FILTER (WHERE part_no > 0)) AS parts",
        )
    )
    return (
        label_matches.selectExpr(
            "*",
            "array_distinct(filter(parts, part -> part.support > whole.support).name) AS named",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN {is_placeholder('label')} THEN 'placeholder' WHEN size(named) > 0 THEN 'run_on'
                     WHEN whole.name != label THEN whole.reason ELSE 'kept' END AS reason""",
            """CASE reason WHEN 'placeholder' THEN array() WHEN 'run_on' THEN named
                           ELSE array(coalesce(whole.name, label)) END AS industries""",
        )
        .selectExpr(
            "label",
            "coalesce(get(industries, 0), '') AS industry",
            "industries",
            "reason",
            "taxpayers",
            "times_listed",
        )
    )


def _extract_phrases(labels: DataFrame) -> DataFrame:
    """Explode each label into the full label (``part_no`` 0) and, if delimited, each part and adjacent pair.

    Adjacent pairs are included because an industry name may itself contain a comma. ``text`` is the
    normalised phrase, and ``wording`` is its singularised, sorted words with stop words removed.
    """
    full_label_expr = "array(struct(0 AS part_no, label AS phrase))"
    parts_expr = """flatten(transform(parts, (part, i) -> array(
        struct(i + 1 AS part_no, part AS phrase),
        struct(i + 1 AS part_no, concat(part, ',', get(parts, i + 1)) AS phrase))))"""
    words_expr = folded_words("regexp_replace(phrase, '[Œœ]', 'OE')")
    stems_expr = f"transform(array_except(words, {string_array(STOP_WORDS)}), word -> regexp_replace(word, '(?<=...)[SX]$', ''))"
    return (
        labels.selectExpr("*", "split(label, '[,;]') AS parts")
        .selectExpr(
            "*",
            f"inline(IF(size(parts) > 1, concat({full_label_expr}, {parts_expr}), {full_label_expr}))",
        )
        .filter("phrase IS NOT NULL")
        .selectExpr("*", f"{words_expr} AS words")
        .selectExpr(
            "*",
            "array_join(words, '') AS text",
            f"array_join(array_sort({stems_expr}), ' ') AS wording",
        )
        .drop("parts", "words")
    )


def _aggregate_spellings(phrases: DataFrame) -> DataFrame:
    """Aggregate by ``text``: total ``support``, the most frequent variant as ``name``, and its ``wording``."""
    return (
        phrases.filter("text != ''")
        .selectExpr("*", "IF(part_no = 0, taxpayers, 0) AS support")
        .groupBy("text")
        .agg(
            *exprs(
                "sum(support) AS support",
                "min(struct(-support, phrase, wording)) AS usual",
                "count(*) AS uses",
            )
        )
        .selectExpr("text", "support", "usual.phrase AS name", "usual.wording", "uses")
    )


def _resolve_canonical_labels(spellings: DataFrame) -> DataFrame:
    """Resolve each spelling to its canonical form, a ``meaning`` struct of support, name and reason."""
    entries = spellings.select("text", "support", "name")
    typos = (
        symmetrize_pairs(
            find_one_edit_pairs(entries.filter(f"length(text) >= {MIN_TYPO_LENGTH}"))
        )
        .filter(
            f"target.support >= {TYPO_FREQUENCY_RATIO} * greatest(source.support, 1)"
        )
        .selectExpr("source.text", "target", "'misspelled' AS reason")
    )
    with_wording = spellings.filter("wording != ''")
    top_spellings = (
        with_wording.filter("support > 0")
        .groupBy("wording")
        .agg(
            *exprs(
                "max_by(struct(text, support, name), struct(support, text)) AS target"
            )
        )
    )
    rewordings = with_wording.join(top_spellings, "wording").filter(
        "text != target.text"
    )
    merges = stage(
        typos.unionByName(
            rewordings.selectExpr("text", "target", "'reworded' AS reason")
        ),
        "merges",
    )

    # Prevent chained merges: a spelling that merges into another cannot also be a merge target.
    valid_merges = merges.join(
        merges.selectExpr("text AS merged"), exprs("target.text = merged"), "left_anti"
    )
    best_merges = valid_merges.groupBy("text").agg(
        *exprs("max(struct(target.support, target.name, reason)) AS merged")
    )
    return entries.join(best_merges, "text", "left").selectExpr(
        "text",
        "coalesce(merged, struct(support, name, 'respelled' AS reason)) AS meaning",
    )
