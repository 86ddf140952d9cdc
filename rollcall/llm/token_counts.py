"""Exact token statistics from a histogram of encoded lengths.

Each text is tokenized once, and counts are pre-aggregated by length before the shuffle. The histogram is tiny
(a corpus of ``n`` tokens has fewer than ``sqrt(2n)`` distinct lengths), and its suffix sums answer any query on
totals, quantiles or context limits without rescanning the corpus.
"""

import base64
import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs, numbers
from rollcall.llm.frames import with_prefix_sums
from rollcall.llm.texts import decode, map_texts
from rollcall.session import repartition_scan

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for byte-level BPE; tiktoken rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer's lookahead overflows the stack on very long whitespace runs. Such a run is a single pre-token
# anyway (excluding a final character that belongs to the next one), so it can be encoded separately.
_MIN_LONG_WHITESPACE_RUN = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_MIN_LONG_WHITESPACE_RUN},}})(?![\S\x1c-\x1f])"
)


def _load_tiktoken_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoder, no_split_encoder = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"(?s).+")
    )

    def count(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > 10 * _MIN_LONG_WHITESPACE_RUN
            else [text]
        )
        return sum(
            len((no_split_encoder if index % 2 else encoder).encode_ordinary(part))
            for index, part in enumerate(parts)
        )

    return count


def _load_huggingface_counter(vocabulary: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each untruncated text, or 0 if the text is null or empty.

    ``vocabulary`` is the path to a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file on the submitting
    machine, and defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. The file is broadcast to the executors.
    No special tokens are added, and special-token strings in a text are encoded as ordinary text.
    """
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    load_counter = _COUNTER_LOADERS.get(os.path.splitext(path)[1])
    if load_counter is None:
        raise ValueError(f"{path} is none of {', '.join(_COUNTER_LOADERS)}")
    with open(path, "rb") as file:
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def build_counter() -> Callable[[bytes], int]:
        count = load_counter(broadcast_vocabulary.value)
        return lambda data: count(decode(data))

    return docs.withColumn("n_tokens", map_texts("text", build_counter, "BIGINT"))


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per encoded length ``n_tokens``. All rows are counted, including duplicates; ids are not read.

    ``documents`` is the number of documents of exactly that length. ``longer_documents`` and ``longer_tokens``
    are the suffix sums over greater lengths. ``quantile`` is the fraction of documents that fit in a context of
    that length, and ``truncated_tokens`` is what remains of ``total_tokens`` after truncating every document to it.
    """
    lengths = count_tokens(repartition_scan(docs.select("text")), vocabulary)
    histogram = lengths.groupBy("n_tokens").agg(*exprs("count(*) AS documents"))
    cumulative = with_prefix_sums(
        histogram,
        [F.desc("n_tokens")],
        longer_documents="documents",
        longer_tokens="documents * n_tokens",
    )
    total_documents, total_tokens = cumulative.selectExpr(
        "sum(documents)", "sum(documents * n_tokens)"
    ).first()
    with_totals = cumulative.selectExpr(
        "*",
        f"{total_documents or 0}L AS total_documents",
        f"{total_tokens or 0}L AS total_tokens",
    )
    return with_totals.selectExpr(
        "*",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, return ``cut_documents`` (the number truncated), ``kept_tokens`` and ``lost_tokens``."""
    exploded = histogram.withColumn(
        "context_limit", F.expr(f"explode(array_distinct({numbers(context_limits)}))")
    )
    # The suffix sum is largest at the first length above the limit, so max() selects that row.
    over_limit = exploded.groupBy("context_limit").agg(
        *exprs(
            "max(IF(n_tokens > context_limit, longer_documents + documents, 0)) AS cut_documents",
            "max(IF(n_tokens > context_limit, longer_tokens + documents * n_tokens, 0)) AS cut_tokens",
            "max(total_tokens) AS total_tokens",
        )
    )
    lost_tokens_sql = "(cut_tokens - context_limit * cut_documents)"
    return over_limit.selectExpr(
        "context_limit",
        "cut_documents",
        f"total_tokens - {lost_tokens_sql} AS kept_tokens",
        f"{lost_tokens_sql} AS lost_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.array(*(F.lit(float(p)) for p in probabilities)))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(*exprs("min(n_tokens) AS n_tokens"))
    )
