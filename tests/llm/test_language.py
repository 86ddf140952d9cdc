import random
import statistics
import unicodedata
import zlib

import pytest

from rollcall.llm import jobs, language
from rollcall.llm.language import (
    PADDING,
    CHUNK_BYTES,
    LanguageModel,
    create_compressor,
    identify_languages,
    train,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    read_stored_rows,
    run_as_stream,
    create_df_with_colliding_columns,
)

DOCUMENTS_WITH_LANG_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang STRING"

# Synthetic languages. The last one is written without spaces.
SYLLABLES = {
    "aa": ["ka", "lo ", "mi", "tu ", "ren"],
    "бб": ["жи", "да ", "по", "ст", "ов "],
    "中": [*"山水火木金土日月人"],
}


def generate_text(lang: str, seed: int, length: int = 200) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=length))


def make_labelled_rows() -> list[tuple]:
    return [
        (seed, generate_text(lang, seed), "web", lang)
        for i, lang in enumerate(SYLLABLES)
        for seed in range(30 - i)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        create_df_with_colliding_columns(
            spark, make_labelled_rows(), DOCUMENTS_WITH_LANG_SCHEMA
        )
    )


def reference_detect_language(text, model: LanguageModel) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    data = f" {' '.join(letters.split())} ".encode()
    chunks = [
        data[start : start + CHUNK_BYTES] + PADDING
        for start in range(0, len(data), CHUNK_BYTES)
    ]
    compressed_sizes = {
        lang: sum(map(len, map(create_compressor(dictionary).compress, chunks)))
        for lang, dictionary in model.dictionaries.items()
    }
    smallest, second_smallest = sorted(compressed_sizes.values())[:2]
    return (
        min(compressed_sizes, key=compressed_sizes.get),
        1 - smallest / second_smallest,
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = dict(read_stored_rows(data_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.rejected == (row.score < 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        statistics.mean(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.99
    )
    assert statistics.mean(row.rejected for row in held_out) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = create_df_with_colliding_columns(
        spark, make_labelled_rows(), DOCUMENTS_WITH_LANG_SCHEMA
    )
    results = []
    relabelled_df = docs.selectExpr(
        "doc_id", "text", f"IF({jobs.LANGUAGE_HELD_OUT}, 'zz', lang) AS lang"
    )
    for name, df in (("true", docs), ("false", relabelled_df.repartition(3))):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(
            collect_sorted_rows(jobs.document_languages(spark, str(tmp_path / name)))
        )
    assert results[0] == results[1]


def test_rejects_unseen_language(spark, data_dir):
    docs = jobs.read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.filter("lang = 'es'"), train(docs.filter("lang != 'es'"))
    ).collect()
    assert statistics.mean(row.language == "und" for row in predictions) > 0.85
    assert {row.best_language for row in predictions} <= {"de", "en", "fr"}


def test_edge_cases_match_reference(spark, model):
    mixed_text = generate_text("aa", 1, 2000) + generate_text("бб", 1, 20_000)
    texts = [
        *(generate_text(lang, 99, 12) for lang in SYLLABLES),
        "KALO 7 MITU!",
        "12 + ½ …",
        "́",
        mixed_text,
    ]
    rows = make_edge_case_rows() + [
        (100 + i, text, None) for i, text in enumerate(texts)
    ]
    predictions_df = identify_languages(
        create_df_with_colliding_columns(spark, rows), model
    )
    expected = [
        (doc_id, *reference_detect_language(text, model)) for doc_id, text, _ in rows
    ]
    assert_same_rows(
        collect_sorted_rows(predictions_df, "doc_id", "best_language", "margin"),
        expected,
    )
    predicted_langs = [
        lang
        for _, lang in collect_sorted_rows(
            predictions_df.filter("doc_id >= 100"), "doc_id", "language"
        )
    ]
    assert predicted_langs == [*SYLLABLES, "aa", "und", "und", "бб"]


def test_training_sample_is_bounded_and_ignores_duplicates_and_invalid_rows(
    spark, model, as_if_large
):
    invalid_rows = [(*row, None) for row in make_edge_case_rows()] + [
        (None, None, None, "xx"),
        (1, "404", None, "xx"),
    ]
    assert (
        train(
            create_df_with_colliding_columns(
                spark,
                make_labelled_rows() + make_labelled_rows()[:1] * 500 + invalid_rows,
                DOCUMENTS_WITH_LANG_SCHEMA,
            )
        )
        == model
    )
    assert list(model.dictionaries) == list(SYLLABLES)

    rows = [(i, f"word{chr(ord('a') + i)}", None, "aa") for i in range(26)]
    assert (
        len(
            train(
                create_df_with_colliding_columns(
                    spark, rows, DOCUMENTS_WITH_LANG_SCHEMA
                ),
                max_documents=3,
            )
            .dictionaries["aa"]
            .split()
        )
        == 3
    )
    small_model = train(
        create_df_with_colliding_columns(
            spark,
            [(*row, "aa") for row in make_edge_case_rows()],
            DOCUMENTS_WITH_LANG_SCHEMA,
        ),
        dictionary_bytes=1000,
    )
    assert len(small_model.dictionaries["aa"]) == 1000


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_model = LanguageModel({"b": b" kalo mitu ", "a": b" kalo mitu "})
    predictions_df = identify_languages(
        create_df_with_colliding_columns(spark, [(1, "kalo mitu", None)]), tied_model
    )
    assert collect_sorted_rows(
        predictions_df, "best_language", "score", "language"
    ) == [("b", 0.0, "und")]


def test_single_language_model_must_beat_no_dictionary_baseline(spark, model):
    single_language_model = LanguageModel({"aa": model.dictionaries["aa"]})
    predictions_df = identify_languages(
        create_df_with_colliding_columns(
            spark,
            [(1, generate_text("aa", 99), None), (2, generate_text("бб", 99), None)],
        ),
        single_language_model,
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "best_language", "language"
    ) == [(1, "aa", "aa"), (2, "aa", "und")]


def test_handles_empty_input_and_invalid_utf8(spark, model):
    empty_model = train(
        create_df_with_colliding_columns(spark, [], DOCUMENTS_WITH_LANG_SCHEMA)
    )
    predictions_df = identify_languages(
        create_df_with_colliding_columns(spark, make_edge_case_rows()), empty_model
    )
    assert set(
        collect_sorted_rows(predictions_df, "best_language", "score", "language")
    ) == {("und", 0.0, "und")}
    assert (
        identify_languages(create_df_with_colliding_columns(spark, []), model).count()
        == 0
    )
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT string(x'ff' || binary('kalo mitu kalo ren') || x'c3') AS text, 'aa' AS lang"
    )
    assert collect_sorted_rows(
        identify_languages(malformed_df, train(malformed_df)), "language"
    ) == [("aa",)]


def test_streaming_with_saved_model_matches_batch(spark, model, tmp_path):
    language.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = language.load_model(spark, str(tmp_path / "model"))
    docs = create_df_with_colliding_columns(
        spark, make_edge_case_rows() + [row[:3] for row in make_labelled_rows()]
    )
    predictions_df = run_as_stream(
        docs, lambda stream_df: identify_languages(stream_df, loaded_model), tmp_path
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        identify_languages(docs, model)
    )


@pytest.mark.parametrize("dictionaries", [{}, {"b": b" kalo \xd0", "a": b" mitu "}])
def test_saved_model_preserves_bytes_and_tie_break_order(spark, tmp_path, dictionaries):
    language.save_model(
        spark, LanguageModel(dictionaries), path := str(tmp_path / "model")
    )
    assert list(language.load_model(spark, path).dictionaries.items()) == list(
        dictionaries.items()
    )


def test_load_model_rejects_unrelated_or_oversized_table(
    spark, model, data_dir, tmp_path, monkeypatch
):
    language.save_model(spark, model, str(tmp_path / "model"))
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 100)
    for path in (f"{data_dir}/documents.parquet", str(tmp_path / "model")):
        with pytest.raises(ValueError, match="one dictionary for each language"):
            language.load_model(spark, path)


def test_train_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 2000)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train(
            create_df_with_colliding_columns(
                spark, make_labelled_rows(), DOCUMENTS_WITH_LANG_SCHEMA
            ),
            dictionary_bytes=1000,
        )
