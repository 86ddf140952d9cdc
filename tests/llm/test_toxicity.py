import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from rollcall.llm import jobs, toxicity
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    read_stored_rows,
    create_df_with_colliding_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_held_out_recall_and_precision_meet_thresholds(spark):
    large_data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(read_stored_rows(large_data_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(
        jobs.toxicity_scores(spark, large_data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    # The labels are noisy: some toxic texts contain no insult, and insults in three languages also occur by chance.
    assert true_positives / (true_positives + false_negatives) >= 0.85
    assert true_positives / (true_positives + false_positives) >= 0.93


def test_learns_toxic_sentences_from_document_labels(spark):
    # "zorblat" is a synthetic insult; "weather" only co-occurs with it twice, by coincidence.
    rows = [
        (i, f"{prose(i, 24)} You zorblat{'s' * (i % 2)}! {prose(-i, 16)}", None)
        for i in range(1, 13)
    ]
    rows += [(i, f"Fine weather. {prose(i, 8)} A zorblat.", None) for i in (13, 14)]
    rows += [(i, prose(i, 48), None) for i in range(20, 120)]
    labels = [(row[0], int(row[0] < 20)) for row in rows] + [
        (None, 1),
        (20, None),
        (1, 0),
        (999, 1),
    ]
    model = toxicity.train(
        create_df_with_colliding_columns(
            spark, rows + make_edge_case_rows()[2:4] + [rows[0]]
        ),
        create_df_with_colliding_columns(spark, labels, LABELS_SCHEMA),
    )

    text = "İt is fine weather. What a ZORBLATISH idea!\nGood day."
    (scored_row,) = toxicity.score_documents(
        create_df_with_colliding_columns(spark, [(1, text, None)]), model
    ).collect()
    assert [text[span.start : span.end] for span in scored_row.offending] == [
        "What a ZORBLATISH idea!\n"
    ]
    assert scored_row.score > 0.5


def make_noisy_examples() -> list[tuple[str, bool]]:
    """Generate noisily labeled texts using two synthetic insults, one of them mild."""
    rng, examples = random.Random(1), []
    for i in range(400):
        insult, toxic_prob = rng.choice(
            [("zorblat", 0.95), ("zorblats", 0.95), ("grok", 0.6), *[("", 0.02)] * 9]
        )
        examples.append(
            (
                f"{prose(i, 16)} you {insult} there. {prose(-i, 8)}",
                rng.random() < toxic_prob,
            )
        )
    return examples


def reference_cues(examples) -> dict[str, float]:
    counts = {True: Counter(), False: Counter()}
    support = Counter()
    class_sizes = Counter(toxic for _, toxic in examples)
    for text, toxic in examples:
        words = set(re.findall(r"\w+", text))
        features = [f" {word} " for word in words]
        features += [
            f" {word[:prefix_len]}"
            for word in words
            for prefix_len in range(3, min(len(word), 9) + 1)
        ]
        counts[toxic].update(features)
        support.update(set(features) if toxic else ())
    significant_features = {}
    for feature in support:
        observed = {
            toxic: count[feature] for toxic, count in counts.items() if count[feature]
        }
        lift = (
            observed[True]
            / class_sizes[True]
            / ((counts[False][feature] + 0.5) / class_sizes[False])
        )
        expected = {
            toxic: sum(observed.values()) * class_sizes[toxic] / len(examples)
            for toxic in observed
        }
        if (
            support[feature] >= 2
            and lift >= 4
            and sum(n * math.log(n / expected[label]) for label, n in observed.items())
            >= 10
        ):
            significant_features[feature] = math.log(lift)
    return significant_features


def reference_loss(weights: dict[str, float], examples) -> float:
    """Return the negative log-likelihood of the labels under noisy-OR, plus an L1 penalty on the weights."""
    loss = sum(weights.values())
    for text, toxic in examples:
        non_toxic_prob = math.exp(-0.01)
        for sentence in text.split("."):
            if matched_weights := [
                weight
                for feature, weight in weights.items()
                if feature in f" {sentence} "
            ]:
                non_toxic_prob /= 1 + math.exp(sum(matched_weights) - 5)
        loss -= math.log(1 - non_toxic_prob if toxic else non_toxic_prob)
    return loss


def test_selects_all_significant_features_without_limit(spark):
    long_examples = [(f"{prose(999, 1500)} {i}", True) for i in range(12)]
    examples = make_noisy_examples() + long_examples
    features = toxicity._select_features(
        spark.createDataFrame(examples, "text STRING, toxic BOOLEAN")
    )
    assert features == pytest.approx(reference_cues(examples)) and len(features) > 3500


def test_perturbing_a_single_weight_does_not_reduce_loss(spark):
    examples = make_noisy_examples()
    docs_df = create_df_with_colliding_columns(
        spark, [(i, text, None) for i, (text, _) in enumerate(examples)]
    )
    labels_df = create_df_with_colliding_columns(
        spark, [(i, int(toxic)) for i, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    initial_weights = reference_cues(examples)
    weights = (
        dict.fromkeys(initial_weights, 0.0) | toxicity.train(docs_df, labels_df).weights
    )
    trained_loss = reference_loss(weights, examples)
    assert trained_loss < 0.7 * reference_loss(initial_weights, examples)
    for feature, weight in weights.items():
        for step in (-0.3, 0.3):
            assert (
                reference_loss(weights | {feature: max(weight + step, 0)}, examples)
                > trained_loss - 0.02
            )


def test_training_collects_whole_documents_within_max_hits(spark, monkeypatch):
    examples = [*make_noisy_examples(), ("You zorblat. " * 2000, True)]
    docs_df = create_df_with_colliding_columns(
        spark, [(i, text, None) for i, (text, _) in enumerate(examples)]
    )
    labels_df = create_df_with_colliding_columns(
        spark, [(i, int(toxic)) for i, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    original_fit, collected_bags = toxicity._fit, []
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda bags, initial_weights: collected_bags.append(bags.to_pylist())
        or original_fit(bags, initial_weights),
    )
    toxicity.train(docs_df, labels_df)
    model = toxicity.train(docs_df.repartition(3), labels_df, max_hits=200)

    all_bags, limited_bags = collected_bags
    assert max(len(bag["cues"]) for bag in all_bags) >= 2000
    assert 180 < sum(len(bag["cues"]) for bag in limited_bags) <= 200
    assert (
        limited_bags
        == [bag for bag in all_bags if len(bag["cues"]) <= 200][: len(limited_bags)]
    )
    filtered_df = toxicity.drop_toxic(
        create_df_with_colliding_columns(
            spark, [(1, "You zorblat.", None), (2, "You there.", None)]
        ),
        model,
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(2,)]


def test_score_is_noisy_or_of_sentence_probabilities(spark):
    model = toxicity.ToxicityModel({" meh ": 2.0, " gr": 1.0}, bias=-3.0)
    sentence_probs = [1 / (1 + math.exp(-logit)) for logit in (-1, 0)]
    scored_df = toxicity.score_documents(
        create_df_with_colliding_columns(spark, [(1, "Meh. Mehr agr? Grr, meh", None)]),
        model,
    )
    assert scored_df.first().score == pytest.approx(
        1 - math.exp(-0.01) * math.prod(1 - p for p in sentence_probs)
    )


def test_empty_input_trains_empty_model_that_keeps_edge_case_rows(spark):
    docs_df = create_df_with_colliding_columns(spark, make_edge_case_rows())
    model = toxicity.train(
        docs_df, create_df_with_colliding_columns(spark, [], LABELS_SCHEMA)
    )
    assert (
        model
        == toxicity.train(
            create_df_with_colliding_columns(spark, []),
            create_df_with_colliding_columns(spark, [(1, 1)], LABELS_SCHEMA),
        )
        == toxicity.ToxicityModel({})
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(filtered_df, "doc_id", "text", "source"),
        make_edge_case_rows(),
    )
    assert all(
        0 <= score < 0.1
        for score, in collect_sorted_rows(
            toxicity.score_documents(docs_df, model), "score"
        )
    )
    assert (
        toxicity.score_documents(
            create_df_with_colliding_columns(spark, []), model
        ).count()
        == 0
    )


def test_long_non_toxic_document_is_not_dropped(spark):
    long_doc_df = create_df_with_colliding_columns(
        spark, [(1, "Fine. " * 400_000, None)]
    )
    assert (
        toxicity.drop_toxic(
            long_doc_df, toxicity.ToxicityModel({" zorblat ": 20.0})
        ).count()
        == 1
    )
