import random

from rollcall.llm import decontamination, jobs
from rollcall.llm.decontamination import drop_leaks, find_leaks
from rollcall.llm.templates import NAME, NUMBER, UNIT, WORD, Tokenizer
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    read_stored_rows,
    create_df_with_colliding_columns,
)
from tests.llm.plain_leaks import VOCABULARY, classify_token, compute_leak_coverage

ITEMS_SCHEMA = "item_id BIGINT, text STRING"

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {3} {4} to visit {1}, and then {0} rides with {2} for another 12 {4} before {1} turns back. "
    "How far from home is {0} when the trip with {2} ends?"
)
BENCHMARK = [
    (1, QUESTION_TEMPLATE.format("Alice", "Bob", "Carol", 3, "miles")),
    (2, "Which gas makes bread rise?"),
    (3, "Is it?"),
    (4, None),
    (5, ""),
]


def test_tokenizer_assigns_types_regardless_of_chunk_boundaries():
    tokenizer = Tokenizer()
    codes = tokenizer.codes("The Émile pays $1,250.5 for twelve KG, 3miles. ÉMILE")
    assert (codes & 3).tolist() == [
        WORD,
        NAME,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        NAME,
    ]
    assert codes[1] == codes[-1] and len(set(codes.tolist())) == 10
    assert (
        tokenizer.codes("Émile pays " * 20_000).tolist() == codes[1:3].tolist() * 20_000
    )
    assert [len(tokenizer.codes(text)) for text in ("", " ", "?", "x" * 70_000)] == [
        0,
        0,
        0,
        2,
    ]


def test_finds_injected_items_without_false_positives(spark, data_dir):
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
        for item_id, item_text in items
        if item_text in text
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(jobs.benchmark_leaks(spark, data_dir), "doc_id", "item_id"),
        expected,
    )


def test_substituted_values_are_leaks_only_if_consistent(spark, as_if_large):
    original = BENCHMARK[0][1]
    inconsistent_text = (
        "Dev walks 3 miles to visit Eli, and then Fay rides with Gus for another 12 hours before Hal turns back. "
        "How far from home is Ida when the trip with Jon ends?"
    )
    texts = {
        10: original,
        11: QUESTION_TEMPLATE.format("Priya", "Chen", "Omar", "4.5", "km").replace(
            "4.5 km", "4.5km"
        ),
        12: original.upper().replace(" ", "\n"),
        13: original.lower(),
        14: " ".join(original.split()[:16]),
        15: "so: which gas makes bread rise",
        16: QUESTION_TEMPLATE.format("Ann", "Ben", "Cy", "seven", "feet")
        + QUESTION_TEMPLATE.format("Ben", "Cy", "Ann", 1, "feet"),
        20: inconsistent_text,
        21: QUESTION_TEMPLATE.format("Sam", "Sam", "Sam", 3, "miles"),
        22: " ".join(original.split()[:9]),
        23: "Is it? Which gas is it?",
    }
    docs_df = create_df_with_colliding_columns(
        spark,
        [
            (doc_id, f"{prose(doc_id, 24)} {text} {prose(1, 9)}", None)
            for doc_id, text in texts.items()
        ],
    )
    leaks_df = find_leaks(
        docs_df, create_df_with_colliding_columns(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        leaks_df.selectExpr(
            "doc_id", "item_id", "changed_slots > 0", "coverage = 1", "first_token"
        )
    ) == [
        (10, 1, False, True, 24),
        (11, 1, True, True, 24),
        (12, 1, False, True, 24),
        (13, 1, False, True, 24),
        (14, 1, False, False, 24),
        (15, 2, False, True, 25),
        (16, 1, True, True, 24),
    ]


def test_matches_names_and_numbers_with_different_word_counts(spark):
    multiword_text = QUESTION_TEMPLATE.format(
        "Mary Jane", "Juan Carlos Ruiz", "Omar", "twenty-five", "km"
    )
    inconsistent_text = (
        "Mary Jane walks 3 km to visit Li Wei, and then Ann Lee rides with Bo Yu for another 12 km before Jo Ng "
        "turns back. How far from home is Ida Fox when the trip with Ed Roy ends?"
    )
    for item_text, leaked_text in [
        (BENCHMARK[0][1], multiword_text),
        (multiword_text, BENCHMARK[0][1]),
    ]:
        docs_df = create_df_with_colliding_columns(
            spark,
            [
                (1, f"New York City says that {leaked_text}", None),
                (2, inconsistent_text, None),
            ],
        )
        leaks_df = find_leaks(
            docs_df,
            create_df_with_colliding_columns(spark, [(7, item_text)], ITEMS_SCHEMA),
        )
        assert collect_sorted_rows(
            leaks_df, "doc_id", "item_id", "coverage", "first_token"
        ) == [(1, 7, 1.0, 5)]


def test_finds_items_with_few_words_without_flagging_unrelated_numbers(spark):
    items = [
        "What is 12 + 34 * 56 - 78 / 90 + 11?",
        "Convert 5 miles 300 yards to meters.",
        "Find the median: 3, 14, 15, 92, 65, 35, 89, 79, 32, 38, 46, 26",
        "小明有5个苹果，他给了小红2个，还剩几个？",
        "Is it?",
    ]
    substituted_texts = [
        "What is 7 + 8 * 9 - 10 / 2 + 1?",
        "他说：小明有9个苹果，他给了小红4个，还剩几个？",
    ]
    clean_texts = [
        "What is 1 2 3 4 5 6?",
        "Walk 2 km 30 feet to school.",
        f"Scores: {list(range(40))}",
        "小明很好",
    ]
    texts = [
        f"{prose(1, 16)} {text} {prose(2, 16)}"
        for text in items + substituted_texts + clean_texts
    ] + ["is it"]
    docs_df = create_df_with_colliding_columns(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    leaks_df = find_leaks(
        docs_df,
        create_df_with_colliding_columns(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(
        leaks_df.selectExpr("doc_id", "item_id", "changed_slots > 0")
    ) == [
        (0, 0, False),
        (1, 1, False),
        (2, 2, False),
        (3, 3, False),
        (5, 0, True),
        (6, 3, True),
        (11, 4, False),
    ]


def test_matches_names_that_are_also_stop_words(spark):
    texts = [
        QUESTION_TEMPLATE.format("Will", "Al", "Carol", 3, "miles"),
        QUESTION_TEMPLATE.format("Al Fox", "Will", "Bo", 9, "km"),
        BENCHMARK[0][1],
        QUESTION_TEMPLATE.format("Will", "Will", "Will", 3, "miles"),
        "This gas makes bread rise.",
    ]
    docs_df = create_df_with_colliding_columns(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    leaks_df = find_leaks(
        docs_df,
        create_df_with_colliding_columns(
            spark, [*BENCHMARK, (9, texts[0])], ITEMS_SCHEMA
        ),
    ).filter("doc_id != 1 OR item_id = 1")
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == [
        (0, 1, 1),
        (0, 9, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 9, 1),
    ]


def test_leaks_in_randomly_perturbed_items_match_brute_force(spark):
    rng = random.Random(1)
    tokens = VOCABULARY["word"] * 2 + sum(VOCABULARY.values(), [])
    names = VOCABULARY["name"] + VOCABULARY["doubtful"]

    def sample_replacement(token: str) -> str:
        token_type = classify_token(token)
        return (
            token
            if token_type == "word"
            else rng.choice(names if token in names else VOCABULARY[token_type])
        )

    def perturb_item(item: list[str]) -> list[str]:
        replace_consistently = {token: sample_replacement(token) for token in item}.get
        transform = rng.choice(
            [
                str,
                str.lower,
                str.capitalize,
                sample_replacement,
                replace_consistently,
                replace_consistently,
            ]
        )
        perturbed = [
            transform(token) if rng.random() > 0.03 else rng.choice(tokens)
            for token in item
        ]
        perturbed.insert(rng.randint(0, 3 * len(perturbed)), rng.choice(names))
        return (
            rng.choices(tokens, k=rng.choice([0, 4]))
            + perturbed[: rng.choice([-1, -1, -1, 15])]
        )

    items = [
        rng.choices(tokens, k=length)
        for length in [2, 3, 4, 5, 7, 8, 9, 12, 16, 20, 25, 30]
    ]
    documents = [perturb_item(item) for item in items * 12]
    coverages = [
        (doc_id, item_id, compute_leak_coverage(item, doc_tokens))
        for doc_id, doc_tokens in enumerate(documents)
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in coverages if row[2]]
    assert 0.3 * len(documents) < len(expected) < 0.9 * len(documents)
    docs_df = create_df_with_colliding_columns(
        spark,
        [
            (doc_id, " ".join(doc_tokens), None)
            for doc_id, doc_tokens in enumerate(documents)
        ],
    )
    leaks_df = find_leaks(
        docs_df,
        create_df_with_colliding_columns(
            spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
        ),
    )
    assert_same_rows(
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage"), expected
    )


def test_boilerplate_filter_prunes_candidate_pairs_without_changing_results(
    spark, as_if_large, monkeypatch
):
    boilerplate = "which of the following is true of the"
    items = [(i or None, f"{boilerplate} {prose(i, 12)}") for i in range(30)]
    # The boilerplate makes up most of this item, so matching it alone counts as a leak.
    items.append((30, f"{boilerplate} moon"))
    rows = [
        (100 + i, f"{prose(100 + i, 9)} {boilerplate} {prose(200 + i, 9)}", None)
        for i in range(40)
    ]
    rows += [(None, items[0][1], None), (1, " ".join(items[1][1].split()[:13]), None)]
    docs_df = create_df_with_colliding_columns(spark, rows)
    benchmark_df = create_df_with_colliding_columns(spark, items, ITEMS_SCHEMA)

    pair_counts = []
    original_shared_windows = decontamination._shared_windows

    def spy_shared_windows(*dfs):
        shared_windows_df = original_shared_windows(*dfs)
        pair_counts.append(
            shared_windows_df.select("doc_id", "item_id").distinct().count()
        )
        return shared_windows_df

    monkeypatch.setattr(decontamination, "_shared_windows", spy_shared_windows)
    leak_rows = collect_sorted_rows(find_leaks(docs_df, benchmark_df))
    monkeypatch.setattr(decontamination, "STOCK_USES", 1000)
    assert collect_sorted_rows(find_leaks(docs_df, benchmark_df)) == leak_rows
    assert {row[:3] for row in leak_rows if row[1] != 30} == {
        (None, None, 1.0),
        (1, 1, 0.65),
    }
    assert pair_counts == [42 + 2, 42 * 31]


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = create_df_with_colliding_columns(spark, make_edge_case_rows())
    benchmark_df = create_df_with_colliding_columns(
        spark,
        [*BENCHMARK, (None, prose(8, 30)), (6, prose(7, 40)), (6, prose(7, 40))],
        ITEMS_SCHEMA,
    )
    decontaminated_df = drop_leaks(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(decontaminated_df, "doc_id", "text", "source"),
        [row for row in make_edge_case_rows() if row[0] not in (None, 6)],
    )
    assert drop_leaks(
        docs_df, create_df_with_colliding_columns(spark, [], ITEMS_SCHEMA)
    ).count() == len(make_edge_case_rows())
    assert (
        find_leaks(create_df_with_colliding_columns(spark, []), benchmark_df).count()
        == 0
    )
