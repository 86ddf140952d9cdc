import math
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollcall.llm import jobs, token_counts
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    read_stored_rows,
    create_df_with_colliding_columns,
)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(texts) -> list[int]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_histogram_statistics_match_raw_token_lengths(spark, data_dir):
    lengths = sorted(
        reference_token_counts(
            text for text, in read_stored_rows(data_dir, "documents", "text")
        )
    )
    histogram_df = jobs.token_lengths(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(
            histogram_df,
            "n_tokens",
            "documents",
            "quantile",
            "truncated_tokens",
            "total_tokens",
        ),
        [
            (
                n,
                count,
                sum(m <= n for m in lengths) / len(lengths),
                sum(min(m, n) for m in lengths),
                sum(lengths),
            )
            for n, count in Counter(lengths).items()
        ],
    )
    limits = [0, 1, 512, lengths[500], lengths[-1], 1 << 20]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert_same_rows(
        collect_sorted_rows(token_counts.truncation_report(histogram_df, limits)),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                retained_tokens[limit],
                sum(lengths) - retained_tokens[limit],
            )
            for limit in limits
        ],
    )
    quantiles = [0.001, 0.5, 0.875, 1.0]
    expected = [
        (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
        for quantile in quantiles
    ]
    assert (
        collect_sorted_rows(token_counts.length_quantiles(histogram_df, quantiles))
        == expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_full_text_tokenization(spark, name):
    rows = make_edge_case_rows() + [
        (20, "<|endoftext|> <s>", None),
        (21, "a" + " \n" * 600_000 + " b", None),
    ]
    texts = [text or "" for _, text, _ in rows]
    if name.endswith(".model"):
        lengths = map(
            len,
            SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode(
                texts, num_threads=1
            ),
        )
    else:
        lengths = reference_token_counts(texts)
    histogram_df = token_counts.length_histogram(
        create_df_with_colliding_columns(spark, rows), get_vocabulary_path(name)
    )
    assert dict(collect_sorted_rows(histogram_df, "n_tokens", "documents")) == Counter(
        lengths
    )


def test_handles_empty_input_and_rejects_unknown_vocabulary(spark):
    assert (
        token_counts.length_histogram(
            create_df_with_colliding_columns(spark, [])
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        token_counts.count_tokens(
            create_df_with_colliding_columns(spark, []), "words.txt"
        )


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        token_counts.count_tokens(create_df_with_colliding_columns(spark, []))
