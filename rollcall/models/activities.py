"""Infer missing industries from the words in taxpayer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.functions.text import folded_words
from rollcall.operators.skew import find_hot_keys_from_counts, salted_join
from rollcall.session import stage

# Hold out every fifth id as a test set for evaluating predictions.
TEST_SPLIT_MODULUS = 5

# Added to each word's occurrence count to avoid overconfidence in rare words.
WORD_SMOOTHING = 2

_DATASET_SPLIT_EXPR = f"CASE WHEN activite_principale = '' THEN 'blank' WHEN niu_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"


def infer_activity(taxpayers: DataFrame) -> DataFrame:
    """Predict each taxpayer's industry from the words in its name and acronym.

    The model is a decision list: each word maps to its most frequent industry, and a name's most reliable
    word determines the prediction. If no word beats the majority-class baseline, the majority class is used.
    """
    examples = taxpayers.selectExpr(
        "niu_id",
        f"{_DATASET_SPLIT_EXPR} AS role",
        "activite_principale AS label",
        "concat(raison_sociale, ' ', sigle) AS name",
    )
    words = examples.selectExpr(
        "*", f"explode_outer(array_distinct({folded_words('name')})) AS word"
    )
    majority_label, majority_share = (
        _get_majority_labels(examples)
        .selectExpr("label", "coalesce(votes / seen, 0D)")
        .first()
    )
    word_labels = stage(
        _get_majority_labels(words.filter("word IS NOT NULL"), "word"), "words"
    )
    rules = word_labels.selectExpr(
        "word",
        f"struct(votes / (seen + {WORD_SMOOTHING}) AS reliability, label) AS rule",
    )

    # Give names with no words a unique, non-matching join key to avoid skew on null.
    taxpayer_words = words.selectExpr(
        "niu_id", "role", "coalesce(word, concat('#', niu_id)) AS word"
    )
    rule_matches = salted_join(
        taxpayer_words,
        rules.filter(f"rule.reliability > {majority_share!r}D"),
        ["word"],
        "left",
        spread_by=["niu_id"],
        hot_keys=find_hot_keys_from_counts(word_labels, ["word"], "seen"),
    )
    prediction = F.coalesce(
        F.expr("max(rule).label"), F.lit(majority_label).cast("string")
    )
    return rule_matches.groupBy("niu_id", "role").agg(prediction.alias("suggested"))


def _get_majority_labels(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Return each training group's most frequent ``label``, its count (``votes``) and the group size (``seen``)."""
    return (
        examples.filter("role = 'train'")
        .groupBy(*group_cols, "label")
        .count()
        .groupBy(*group_cols)
        .agg(*exprs("max(struct(count AS votes, label)) AS best", "sum(count) AS seen"))
        .select(*group_cols, "best.*", "seen")
    )
