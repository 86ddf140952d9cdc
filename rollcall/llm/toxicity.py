"""Toxicity classifier using multiple-instance learning: trained on document labels, it scores individual sentences.

The features (cues) are words and word prefixes; prefixes let a stem match forms absent from the training data.
A sentence with cues is toxic with probability ``sigmoid(bias + sum of cue weights)``. A document is toxic if any
sentence is, so its score is the noisy-OR ``1 - prod(1 - p)``, which training fits to the labels. Sentences without
cues contribute nothing, so document length alone never raises the score.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.frames import filter_by_ids
from rollcall.llm.texts import decode, map_texts
from rollcall.session import repartition_scan, stage, temporary_stages

DEFAULT_THRESHOLD = 0.3
STEM_LENGTHS = range(3, 10)

_SENTENCE_END_PATTERN = re.compile(r"[.!?\n](?:(?<=\n)\s*|\s+)")
_NON_WORD_PATTERN = re.compile(r"[^\w ]")

# Per cue: distinct matching words summed over toxic and over clean documents, and the toxic document frequency.
_MEASURES = ("toxic", "clean", "support")
# Feature selection thresholds: number of toxic documents, frequency ratio of toxic to clean documents, and
# statistical significance as a log-likelihood ratio.
_MIN_SUPPORT = 2
_MIN_LIFT = 4.0
_MIN_SIGNIFICANCE = 10.0
_MAX_CANDIDATE_FEATURES = 300_000
# Weights are initialised to the log lift. The L1 penalty shrinks those of merely co-occurring cues to zero.
_STEPS, _STEP_SIZE, _PENALTY = 300, 0.1, 1.0
_BIAS = -5.0
# Noisy-OR leak: the probability that a document is toxic for a reason no cue captures.
_LEAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Learned cue weights. Each cue has a leading space; whole-word cues also have a trailing space."""

    weights: dict[str, float]
    bias: float = _BIAS


def _normalize_text(text: str) -> str:
    """Lowercase, replace punctuation with spaces and pad each end with a space. Offsets shift only by the padding."""
    return f" {_NON_WORD_PATTERN.sub(' ', text.replace('İ', 'I').lower())} "


def _sentence_starts(text: str) -> np.ndarray:
    ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
    return np.array([0, *ends[:-1]] if ends and ends[-1] == len(text) else [0, *ends])


def _build_feature_matcher(
    cues: Sequence[str],
) -> Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a matcher that returns a text's sentence start offsets and the sentence and cue index of each hit."""
    automaton = ahocorasick.Automaton()
    for cue_id, cue in enumerate(cues):
        automaton.add_word(cue, cue_id)
    automaton.make_automaton()

    def match_cues(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = _sentence_starts(text)
        ends, cue_ids = (
            np.array(
                list(automaton.iter(_normalize_text(text))) if cues else [], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        return (
            starts,
            np.searchsorted(starts, ends - 2, side="right").clip(1) - 1,
            cue_ids,
        )

    return match_cues


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 30_000,
    max_hits: int = 4_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model to predict the ``toxic`` column (0 or 1) of ``labels`` from document text alone.

    Up to ``max_documents`` labelled documents are sampled by id hash. Feature selection runs in Spark,
    and only the cue hits are collected to the driver to fit the weights. If there are more than
    ``max_hits`` hits, whole documents are downsampled to stay within that limit. Null ids and labels
    are ignored. Identical texts are deduplicated and count as toxic if any copy is labelled toxic.
    Without toxic examples, the model has no features and detects nothing.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *exprs("max(int(toxic)) > 0 AS toxic")
    )
    with temporary_stages():
        sample = stage(
            doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
                max_documents
            ),
            "drawn",
        )
        labelled = filter_by_ids(docs.select("doc_id", "text"), sample).join(
            sample, "doc_id"
        )
        examples = repartition_scan(
            stage(
                labelled.groupBy("text").agg(*exprs("max(toxic) AS toxic")), "examples"
            )
        )
        log_lifts = _select_features(examples)
        cues = list(log_lifts)

        def build_extractor() -> Callable[[bytes], dict]:
            match_cues = _build_feature_matcher(cues)

            def extract_hits(data: bytes) -> dict:
                _, sentence_ids, cue_ids = match_cues(decode(data))
                return {"sentences": sentence_ids, "cues": cue_ids}

            return extract_hits

        hits = map_texts(
            "text", build_extractor, "sentences ARRAY<BIGINT>, cues ARRAY<BIGINT>"
        )
        doc_hits = examples.select(
            F.xxhash64(F.lit(seed), "text").alias("lot"), "toxic", hits.alias("hits")
        )
        bags = _collect_feature_bags(
            doc_hits.select("lot", "toxic", "hits.*"), max_hits
        )
    weights = _fit(bags, np.array(list(log_lifts.values())))
    return ToxicityModel(
        {
            cue: round(float(weight), 4)
            for cue, weight in zip(cues, weights)
            if weight > 0.01
        }
    )


def _collect_feature_bags(bags: DataFrame, max_hits: int) -> pa.Table:
    """Collect documents with cue hits in sampling hash (``lot``) order, up to ``max_hits`` hits in total."""
    staged_bags = stage(bags, "bags").filter(f"size(cues) BETWEEN 1 AND {max_hits}")
    sizes = (
        staged_bags.selectExpr("lot", "bigint(size(cues)) AS hits")
        .toArrow()
        .sort_by("lot")
    )
    cutoff = np.searchsorted(sizes["hits"].to_numpy().cumsum(), max_hits, side="right")
    if cutoff < len(sizes):
        staged_bags = staged_bags.filter(F.col("lot") < sizes["lot"][cutoff].as_py())
    return staged_bags.toArrow().sort_by("lot")


def _select_features(examples: DataFrame) -> dict[str, float]:
    """Select the cues most associated with toxic documents and return the log lift of each.

    A stem counts once per distinct word form in a document, so it can reach significance with few documents.
    """
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_counts(measure: str) -> pa.RecordBatch:
            buffered, counts[measure] = counts[measure], Counter()
            columns = [
                pa.array(buffered, pa.string()),
                pa.array(buffered.values(), pa.int64()),
            ]
            return pa.record_batch(
                [*columns, pa.repeat(measure, len(buffered))],
                ["cue", "count", "measure"],
            )

        counts = {measure: Counter() for measure in _MEASURES}
        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                words = [
                    f" {word} "
                    for word in set(
                        _normalize_text(decode(text.as_py() or b"")).split()
                    )
                ]
                cues = words + [
                    word[: 1 + size]
                    for word in words
                    for size in STEM_LENGTHS
                    if size < len(word) - 1
                ]
                counts["toxic" if is_toxic else "clean"].update(cues)
                counts["support"].update(set(cues) if is_toxic else ())
                yield from (
                    flush_counts(measure)
                    for measure in _MEASURES
                    if len(counts[measure]) > _MAX_CANDIDATE_FEATURES
                )
        yield from map(flush_counts, _MEASURES)

    def log_ratio_expr(count: str, total: int) -> str:
        return f"IF({count} = 0, 0, {count} * ln({count} / (toxic + clean) * {(n_toxic + n_clean) / max(total, 1)}D))"

    significant_cues = (
        examples.selectExpr("binary(text) AS text", "toxic")
        .mapInArrow(count_cues, "cue STRING, count BIGINT, measure STRING")
        .groupBy("cue")
        .agg(
            *exprs(
                *(
                    f"sum(IF(measure = '{measure}', count, 0)) AS {measure}"
                    for measure in _MEASURES
                )
            )
        )
        .withColumn(
            "lift",
            F.expr(f"toxic / {max(n_toxic, 1)} / ((clean + 0.5D) / {max(n_clean, 1)})"),
        )
        .withColumn(
            "significance",
            F.expr(
                f"{log_ratio_expr('toxic', n_toxic)} + {log_ratio_expr('clean', n_clean)}"
            ),
        )
        .filter(
            f"support >= {_MIN_SUPPORT} AND lift >= {_MIN_LIFT} AND significance >= {_MIN_SIGNIFICANCE}"
        )
    )
    return dict(sorted(significant_cues.selectExpr("cue", "ln(lift)").collect()))


def _fit(bags: pa.Table, evidence: np.ndarray) -> np.ndarray:
    """Fit non-negative weights with Adam, starting from ``evidence``, to maximise the noisy-OR likelihood."""
    if not bags.num_rows:
        return np.zeros_like(evidence)
    is_toxic = bags["toxic"].to_numpy()
    hit_cue_ids = bags["cues"].combine_chunks().flatten().to_numpy()
    hit_bag_ids = bags["cues"].combine_chunks().value_parent_indices().to_numpy()
    hit_keys = np.stack(
        [hit_bag_ids, bags["sentences"].combine_chunks().flatten().to_numpy()], axis=1
    )
    sentence_keys, hit_sentence_ids = np.unique(hit_keys, axis=0, return_inverse=True)
    sentence_bag_ids = sentence_keys[:, 0]

    weights = evidence.copy()
    first_moment = np.zeros_like(evidence)
    second_moment = np.zeros_like(evidence)
    for step in range(1, _STEPS + 1):
        logits = _BIAS + np.bincount(hit_sentence_ids, weights[hit_cue_ids])
        # The hazard, -log(1 - score), is additive across sentences.
        sentence_hazards = np.logaddexp(0, logits)
        bag_hazards = _LEAK + np.bincount(sentence_bag_ids, sentence_hazards)
        hazard_grad = np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
        )
        logit_grad = hazard_grad[sentence_bag_ids] * -np.expm1(-sentence_hazards)
        gradient = (
            np.bincount(hit_cue_ids, logit_grad[hit_sentence_ids], len(weights))
            + _PENALTY
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(weights - _STEP_SIZE * update, 0)
    return weights


def _toxicity_column(model: ToxicityModel, threshold: float) -> Column:
    def build_scorer() -> Callable[[bytes], dict]:
        match_cues = _build_feature_matcher(list(model.weights))
        weights = np.array(list(model.weights.values()))

        def score_text(data: bytes) -> dict:
            text = decode(data)
            starts, sentence_ids, cue_ids = match_cues(text)
            weight_sums = np.bincount(sentence_ids, weights[cue_ids], len(starts))
            hazards = np.where(
                weight_sums > 0, np.logaddexp(0, model.bias + weight_sums), 0
            )
            probabilities = -np.expm1(-hazards)
            ends = np.append(starts[1:], len(text))
            toxic_indices = np.flatnonzero(probabilities >= threshold)
            toxic_spans = [
                {"start": starts[i], "end": ends[i], "score": probabilities[i]}
                for i in toxic_indices
            ]
            return {
                "score": -np.expm1(-_LEAK - hazards.sum()),
                "offending": toxic_spans,
            }

        return score_text

    return map_texts(
        "text",
        build_scorer,
        "score DOUBLE, offending ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>",
    )


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a document ``score`` (0 to 1) and the ``offending`` sentences that score at least ``threshold``.

    Sentence ``start`` and ``end`` are 0-based code point offsets. Rows are scored independently, regardless
    of id, so scoring needs no shuffle. Text without cues, including null or empty text, scores 0.01.
    """
    toxicity = _toxicity_column(model, threshold)
    return repartition_scan(docs).withColumns(
        {"score": toxicity["score"], "offending": toxicity["offending"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return repartition_scan(docs).filter(
        _toxicity_column(model, threshold)["score"] < threshold
    )
