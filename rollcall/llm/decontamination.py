"""Detect benchmark questions in a corpus, even when their numbers, names and units have been changed.

Texts are normalized to templates: lowercase words, with a typed placeholder (slot) for each number, name and unit.
Sliding windows over the templates are hashed and joined. The windows that a document shares with an item at one
alignment form a match, which counts only if its slots are substituted consistently: each name in the item must
map to one name in the document, and distinct names must remain distinct.

Names are detected by capitalization alone, so each window is hashed in several *views*: with capitalized function
words also treated as names, and with all names kept as words. This handles renamings to Will or Al, case-changed
copies, and texts in which most words are capitalized. A window of almost only numbers and units would match any
numeric table as a template, so it is matched on its literal tokens. A name or number may also be replaced by a
multi-word one, so each text gets a second tokenization with such runs collapsed (``is_joined``), and the
better-scoring tokenization is used.

A common phrase, such as "which of the following is true of the", would pair every item containing it with every
document containing it. Where such phrases cannot constitute a leak on their own, they are therefore looked up
only for candidate pairs that already share a rarer window. This does not change the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rollcall.functions.sql import exprs
from rollcall.llm.frames import join_counted, utf8_bytes, exclude_by_ids
from rollcall.llm.templates import (
    DOUBTFUL,
    KIND_BITS,
    KIND_MASK,
    NAME,
    WORD,
    Tokenizer,
    collapse_runs,
    build_templates,
    window_hashes,
)
from rollcall.llm.texts import decode
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.operators.skew import salted_join
from rollcall.session import repartition_scan, stage

# A window that occurs more than this many times in the benchmark is a common phrase.
STOCK_USES = 8

# Log2 size of the fixed bitset that discards most windows before the join. Saturation only makes it less selective.
_PREFILTER_BITS = 27
# ``length``, ``width`` and ``position`` refer to the possibly collapsed tokens; ``token`` indexes the original ones.
_WINDOW_COLUMNS = {
    "is_joined": pa.bool_(),
    "length": pa.int32(),
    "window": pa.int64(),
    "width": pa.int32(),
    "position": pa.int32(),
    "token": pa.int32(),
    "codes": pa.list_(pa.int64()),
}
_WINDOW_KEY = ["window", "width", "is_joined"]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for classifying shared windows as a leak. Lengths are in tokens."""

    window: int = 8
    # A window with fewer non-placeholder words than this is too generic as a template and must match literally.
    min_words: int = 4
    # Minimum fraction of a match's slots that must follow a single one-to-one substitution.
    min_consistency: float = 0.75
    # A leak is either a single match this long, or matches that together cover this fraction of an item.
    long_match: int = 13
    min_coverage: float = 0.6


def _token_kind(code: str) -> str:
    return f"({code} & {KIND_MASK})"


def _tokens_differ(first_code: str, second_code: str) -> str:
    """Return a SQL predicate that checks whether two tokens differ, ignoring case."""
    return f"shiftright({first_code}, {KIND_BITS}) != shiftright({second_code}, {KIND_BITS})"


def _informative_view_mask(
    templates: np.ndarray, width: int, rules: MatchRules
) -> np.ndarray:
    """Return a mask, by view and window, of the item windows that contain enough words.

    With multiple views, the last is the literal view, used where the preceding view has too few words.
    """
    is_informative = (
        sliding_window_view(templates > KIND_MASK, width, axis=1).sum(axis=2)
        >= rules.min_words
    )
    if len(is_informative) > 1:
        is_informative[-1] = ~is_informative[-2]
    return is_informative


def _extract_windows(
    texts: DataFrame,
    rules: MatchRules,
    prefilter: Broadcast | None = None,
    widths: Sequence[int] = (),
) -> DataFrame:
    """Extract informative windows and their token codes from rows with ``id`` and ``text``.

    Items use a width of ``rules.window``, or form a single window if they are shorter. Documents use all the
    item ``widths``, and only windows that pass the ``prefilter`` are emitted.
    """

    def iter_windows(
        codes: np.ndarray, is_joined: bool, bitset: np.ndarray | None
    ) -> Iterator[tuple]:
        codes, token_indices = (
            collapse_runs(codes) if is_joined else (codes, range(len(codes)))
        )
        templates = build_templates(codes, 1) if is_joined else build_templates(codes)
        for width in widths if prefilter else [min(rules.window, len(codes))]:
            if not (rules.min_words <= width <= len(codes) or 0 < width == len(codes)):
                continue
            hashes = window_hashes(templates, width)
            bit_index = (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
            mask = (
                bitset[bit_index >> 6] >> (bit_index & 63) & 1 > 0
                if prefilter
                else _informative_view_mask(templates, width, rules)
            )
            unique_windows = set(
                zip(np.nonzero(mask)[1].tolist(), hashes.view(np.int64)[mask].tolist())
            )
            for start, window_hash in sorted(unique_windows):
                window_codes = codes[start : start + width].view(np.int64)
                yield is_joined, len(codes), window_hash, width, start, token_indices[
                    start
                ], window_codes

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        bitset = prefilter.value if prefilter else None
        for batch in batches:
            windows = []
            for row_index, text in enumerate(batch["text"]):
                codes = tokenizer.codes(decode(text.as_py()))
                for is_joined in (False, True):
                    windows += [
                        (row_index, *window)
                        for window in iter_windows(codes, is_joined, bitset)
                    ]
            if windows:
                row_indices, *columns = zip(*windows)
                arrays = [
                    batch["id"].take(list(row_indices)),
                    *map(pa.array, columns, _WINDOW_COLUMNS.values()),
                ]
                yield pa.record_batch(arrays, ["id", *_WINDOW_COLUMNS])

    schema = StructType(
        [texts.schema["id"], *from_arrow_schema(pa.schema(_WINDOW_COLUMNS))]
    )
    return texts.select("id", utf8_bytes().alias("text")).mapInArrow(
        process_partition, schema
    )


def _broadcast_prefilter(item_windows: DataFrame) -> Broadcast:
    bit_index = f"shiftrightunsigned(window, {64 - _PREFILTER_BITS})"
    grouped = item_windows.groupBy(F.expr(f"shiftright({bit_index}, 6) AS word"))
    nonzero_words = grouped.agg(
        *exprs(f"bit_or(shiftleft(1L, int({bit_index} & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(1 << _PREFILTER_BITS - 6, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bitset)


def _flag_common_phrases(items: DataFrame, rules: MatchRules) -> DataFrame:
    """Add ``is_stock``, true for a common window if its item's common windows alone cannot constitute a leak."""
    window_counts = stage(
        items.groupBy("window").agg(*exprs("count(*) AS uses")), "uses"
    )
    with_counts = join_counted(
        items, window_counts, "window", counted_by="uses", spread_by=["id", "position"]
    )
    with_counts = with_counts.withColumns(
        {
            "reading": F.struct("id", "is_joined"),
            "is_common": F.col("uses") > STOCK_USES,
        }
    )
    covered_positions = "flatten(collect_set(sequence(position, position + width - 1)))"
    common_coverage = (
        with_counts.where("is_common")
        .groupBy("reading")
        .agg(
            *exprs(
                f"size(array_distinct({covered_positions})) AS covered",
                "min(length) AS shortest",
            )
        )
    )
    is_stock = f"is_common AND covered < {rules.long_match} AND covered / shortest < {rules.min_coverage}D"
    return with_counts.join(common_coverage, "reading", "left").selectExpr(
        *items.columns, f"{is_stock} AS is_stock"
    )


def _shared_windows(seen: DataFrame, items: DataFrame) -> DataFrame:
    """Join document windows (``seen``) to item windows, returning all shared windows for each candidate pair."""
    # Wrap the IDs in structs to make joins on them null-safe.
    seen = seen.selectExpr(
        "struct(id) AS doc",
        *_WINDOW_KEY,
        "position AS doc_position",
        "token",
        "codes AS doc_codes",
    )
    items = items.withColumn("item", F.struct("id")).drop("id", "token")
    rare_windows = broadcast_if_small(items.where("NOT is_stock"))
    shared = salted_join(
        seen, rare_windows, _WINDOW_KEY, spread_by=["doc", "doc_position"]
    )
    if not items.where("is_stock").isEmpty():
        shared = stage(shared, "shared-windows")
        candidate_pairs = shared.select("doc", "item").distinct()
        common_windows = salted_join(
            candidate_pairs, items.where("is_stock"), ["item"], spread_by=["doc"]
        )
        shared = shared.unionByName(common_windows.join(seen, ["doc", *_WINDOW_KEY]))
    # Replacing one function word with another is not a name substitution.
    item_code, doc_code = "code", "doc_codes[at]"
    is_swapped = f"{_token_kind(item_code)} = {DOUBTFUL} AND {_token_kind(doc_code)} = {DOUBTFUL} AND {_tokens_differ(item_code, doc_code)}"
    shared = shared.where(
        f"NOT array_contains(transform(codes, (code, at) -> {is_swapped}), true)"
    )
    return shared.withColumns({"doc_id": F.col("doc.id"), "item_id": F.col("item.id")})


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row for each ``doc_id`` and ``item_id`` pair in which the document leaks the item.

    ``coverage`` is the fraction of the item's tokens that matched, ``first_token`` is the start of the earliest
    match in the document, and ``changed_slots`` counts the numbers, names and units that differ (0 for an exact
    copy). Rows with the same ID, including null, count as one document or item. A text without tokens matches
    nothing. An item with fewer than ``rules.min_words`` tokens would occur by chance in any long text, so it
    only matches documents that consist of exactly those tokens.
    """
    item_windows = stage(
        _extract_windows(benchmark.selectExpr("item_id AS id", "text"), rules),
        "item-windows",
    )
    widths = [width for width, in item_windows.select("width").distinct().collect()]
    texts = repartition_scan(docs.selectExpr("doc_id AS id", "text"))
    doc_windows = stage(
        _extract_windows(texts, rules, _broadcast_prefilter(item_windows), widths),
        "document-windows",
    )
    shared = _shared_windows(
        doc_windows, stage(_flag_common_phrases(item_windows, rules), "items")
    )

    # A match lies within one item, so the item length bounds the size of the collected token array.
    aligned_tokens = "transform(codes, (code, at) -> struct(position + at AS at, code AS was, doc_codes[at] AS now))"
    matches = shared.groupBy(
        "doc_id", "item_id", "is_joined", F.expr("doc_position - position AS shift")
    ).agg(
        *exprs(
            f"array_distinct(flatten(collect_set({aligned_tokens}))) AS tokens",
            "min(token) AS first_token",
            "max(length) AS length",
        )
    )
    changed_tokens = (
        f"filter(tokens, token -> {_tokens_differ('token.was', 'token.now')})"
    )
    # A capitalized function word counts as a slot only if it appears on either side of a substitution.
    in_substitution = (
        "exists(changed, other -> other.was = token.was OR other.now = token.now)"
    )
    slots = f"filter(tokens, token -> {_token_kind('token.was')} NOT IN ({WORD}, {DOUBTFUL}) OR {in_substitution})"
    # Distinct numbers may map to the same value, but distinct names may not.
    is_conflict = f"""IF(other.was = slot.was, {_tokens_differ('other.now', 'slot.now')},
                   other.now = slot.now AND {_token_kind('slot.was')} IN ({NAME}, {DOUBTFUL}))"""
    num_conflicts = f"size(filter(slots, slot -> exists(slots, other -> other.at < slot.at AND {is_conflict})))"
    # Bind ``slots`` and ``changed`` via single-element arrays. As columns they would be recomputed for every token.
    is_consistent = f"exists(array({slots}), slots -> {num_conflicts} <= {1 - rules.min_consistency}D * size(slots))"
    consistent_matches = matches.where(
        f"exists(array({changed_tokens}), changed -> {is_consistent})"
    )
    match_stats = consistent_matches.groupBy("doc_id", "item_id", "is_joined").agg(
        *exprs(
            "size(array_distinct(flatten(collect_set(tokens.at)))) / max(length) AS coverage",
            "max(size(tokens)) AS longest_match",
            "min(first_token) AS first_token",
            f"size(array_distinct(flatten(collect_set({changed_tokens}.at)))) AS changed_slots",
        )
    )
    leaks = match_stats.where(
        f"longest_match >= {rules.long_match} OR coverage >= {rules.min_coverage}D"
    )
    best_stats = "max_by(struct(coverage, longest_match, first_token, changed_slots), struct(coverage, NOT is_joined))"
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(F.expr(best_stats).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that leak any benchmark item and return the rest unchanged."""
    return exclude_by_ids(
        docs,
        stage(find_leaks(docs, benchmark, rules).select("doc_id").distinct(), "leaks"),
    )
