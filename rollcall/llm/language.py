"""Compression-based language identification.

Each language has a zstandard raw-content dictionary, built by concatenating short excerpts from many of its documents.
A text is compressed once with each dictionary, and the smallest output determines its language. If the runner-up is
nearly as small, the text is too short, mixed or in an unseen language, and the prediction is rejected.

Only lower-cased letters are compressed, so that digits, markup and noise do not bias the result. Long texts are
compressed in chunks, because matches within the text itself would otherwise soon outweigh the dictionary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.llm.texts import iter_row_ranges
from rollcall.operators.broadcasts import broadcast_if_small
from rollcall.session import repartition_scan, stage, temporary_stages

UNDETERMINED_LANGUAGE = "und"
MIN_MARGIN = 0.04
# The dictionaries are broadcast, so their combined size must stay within this limit.
MAX_MODEL_BYTES = 64 << 20

CHUNK_BYTES = 2048
# zstandard stores very short inputs uncompressed and skips matching near the end of the input. Padding avoids both.
PADDING = bytes(32)

_MODEL_SCHEMA = "rank INT, lang STRING, dictionary BINARY"
_EXCERPT_CHARS = 128
_LETTER_PATTERN = r"\p{L}"
# Any word separator that is not already a single space.
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"


@dataclass(frozen=True)
class LanguageModel:
    """The compression dictionary for each language, in tie-breaking order."""

    dictionaries: dict[str, bytes]


def create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a chunk compressor that finds matches of at least four bytes in the raw-content ``dictionary``."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=CHUNK_BYTES,
        dict_size=len(dictionary),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to lower-cased runs of letters, separated and surrounded by single spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    return pc.replace_substring_regex(padded, _NON_LETTER_PATTERN, " ")


def train(
    docs: DataFrame,
    *,
    max_documents: int = 1000,
    dictionary_bytes: int = 128 << 10,
    seed: int = 0,
) -> LanguageModel:
    """Build a dictionary of up to ``dictionary_bytes`` for each ``lang``, using only the ``text`` of its rows.

    At most ``max_documents`` texts per language are sampled by text hash, so duplicates count once and the result
    is independent of ids and row order. Rows with a null ``lang`` or no letters are ignored; if no rows remain,
    the model is empty. Ties go to the language with more rows, then by name.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), _valid_text().alias("text"))
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    labelled_df = labelled_df.withColumn("lot", F.xxhash64(F.lit(seed), "text"))
    with temporary_stages():
        # Sample the minimum hash (lot) per bucket (seat). Aggregating only numbers stays cheap under language skew.
        buckets = labelled_df.groupBy(
            "lang", F.pmod("lot", F.lit(max_documents)).alias("seat")
        )
        sampled_hashes_df = stage(
            buckets.agg(*exprs("min(lot) AS lot", "count(*) AS rows")), "drawn"
        )
        language_counts_df = (
            sampled_hashes_df.groupBy("lang")
            .sum("rows")
            .orderBy(F.desc("sum(rows)"), "lang")
        )
        max_languages = MAX_MODEL_BYTES // dictionary_bytes
        if (
            len(
                languages := [
                    row["lang"] for row in language_counts_df.take(max_languages + 1)
                ]
            )
            > max_languages
        ):
            raise ValueError(
                f"more than {max_languages} languages do not fit one model; lower dictionary_bytes"
            )
        sample_df = labelled_df.join(
            broadcast_if_small(sampled_hashes_df.select("lang", "lot")),
            ["lang", "lot"],
            "left_semi",
        )
        dictionaries = dict(
            _build_dictionaries(sample_df.distinct(), dictionary_bytes).collect()
        )
    return LanguageModel(
        {lang: dictionaries[lang].encode()[:dictionary_bytes] for lang in languages}
    )


def _build_dictionaries(sample_df: DataFrame, size: int) -> DataFrame:
    """For each ``lang``, concatenate random excerpts from its texts round-robin until they fill ``size`` bytes."""

    @F.arrow_udf("STRING")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return _normalize_texts(texts)

    excerpt_pattern = F.lit(rf"\S.{{0,{_EXCERPT_CHARS}}} |\S{{{_EXCERPT_CHARS}}}")
    excerpts = F.array_distinct(
        F.regexp_extract_all(normalize_udf("text"), excerpt_pattern, 0)
    )
    random_order_sql = "array_sort(transform(excerpts, excerpt -> struct(xxhash64(lot, excerpt), excerpt))).excerpt"
    # Cap each text at a full dictionary's worth of excerpts, which bounds the row count per language.
    capped_excerpts_sql = f"posexplode(slice({random_order_sql}, 1, {2 * size // _EXCERPT_CHARS + 1})) AS (place, excerpt)"
    cumulative_window = "PARTITION BY lang ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return (
        sample_df.select("lang", "lot", excerpts.alias("excerpts"))
        .selectExpr("lang", "lot", capped_excerpts_sql)
        .groupBy("lang", "excerpt")
        .agg(*exprs("min(struct(place, lot)) AS turn"))
        .selectExpr(
            "*",
            f"sum(octet_length(excerpt)) OVER ({cumulative_window}) - octet_length(excerpt) AS start",
        )
        .filter(f"start < {size}")
        .groupBy("lang")
        .agg(
            *exprs(
                "array_join(sort_array(collect_list(struct(turn, excerpt))).excerpt, '')"
            )
        )
    )


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new Parquet table, so that later crawls and streams can use the same dictionaries."""
    rows = [(rank, *entry) for rank, entry in enumerate(model.dictionaries.items())]
    spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_model``. A table too large to broadcast is rejected before it is collected."""
    model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
    is_valid_sql = "count(*) = count(DISTINCT lang) AND count(*) = count(dictionary)"
    total_bytes, is_valid = model_df.selectExpr(
        "coalesce(sum(length(dictionary)), 0)", is_valid_sql
    ).first()
    if not is_valid or total_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} must hold one dictionary for each language, and {MAX_MODEL_BYTES} bytes at most"
        )
    return LanguageModel(
        {
            lang: bytes(dictionary)
            for _, lang, dictionary in model_df.orderBy("rank", "lang").collect()
        }
    )


def _compressed_size(compress: Callable[[bytes], bytes], text: bytes) -> int:
    return sum(
        len(compress(text[start : start + CHUNK_BYTES] + PADDING))
        for start in range(0, len(text), CHUNK_BYTES)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    languages = list(model.dictionaries)
    if not languages:
        return F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("language"), F.lit(0.0).alias("margin")
        )
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        list(model.dictionaries.values())
    )

    @F.arrow_udf("language STRING, margin DOUBLE")
    def classify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # With only one language, compute the margin against a baseline dictionary that contains no words.
        dictionaries = (
            broadcast_dictionaries.value
            if len(languages) > 1
            else [*broadcast_dictionaries.value, PADDING]
        )
        compressors = [
            create_compressor(dictionary).compress for dictionary in dictionaries
        ]
        for texts in (
            batch[row_range]
            for batch in batches
            for row_range in iter_row_ranges(batch)
        ):
            normalized_texts = _normalize_texts(texts).cast(pa.binary()).to_pylist()
            sizes = np.array(
                [
                    [_compressed_size(compress, text) for text in normalized_texts]
                    for compress in compressors
                ]
            )
            smallest = sizes[: len(languages)].min(axis=0)
            second_smallest = np.partition(sizes, 1, axis=0)[1]
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            best_language = pc.if_else(
                has_letter,
                pc.take(languages, sizes[: len(languages)].argmin(axis=0)),
                UNDETERMINED_LANGUAGE,
            )
            margin = pc.if_else(has_letter, 1 - smallest / second_smallest, 0.0)
            yield pa.StructArray.from_arrays(
                [best_language, margin], ["language", "margin"]
            )

    return classify_udf(_valid_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``best_language``, ``margin``, ``score`` and ``language``, computed only from each row's full text.

    ``margin`` is the fraction by which the best compressed size is smaller than the runner-up. Below ``min_margin``
    the prediction is rejected: ``language`` is ``und``, and ``score``, which ranges from 0 to 1, is below 0.5.
    Ties have a margin of 0. A text that is null or has no letters gets ``und`` even as its best language, and a
    score of 0, as does every text if the model is empty. Rows are processed independently, regardless of id, so
    no shuffle is needed.
    """
    if min_margin <= 0:
        raise ValueError("min_margin must be above zero")
    prediction = _predict_language(docs, model)
    return repartition_scan(docs).withColumns(
        {
            "best_language": prediction["language"],
            "margin": prediction["margin"],
            "score": prediction["margin"] / (prediction["margin"] + min_margin),
            "language": F.when(
                prediction["margin"] >= min_margin, prediction["language"]
            ).otherwise(UNDETERMINED_LANGUAGE),
        }
    )
