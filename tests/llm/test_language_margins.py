import math
import random
import statistics

import pytest

from rollcall.llm import jobs
from rollcall.llm.language import identify_languages, train
from rollcall.llm.language_margins import (
    MARGIN_STEPS,
    calibrate_margin,
    rejection_curve,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df_with_colliding_columns

PREDICTIONS_SCHEMA = "lang STRING, best_language STRING, margin DOUBLE"


def reference_margin_curve(rows) -> list[tuple]:
    labelled_rows = [row for row in rows if row[0] is not None]
    curve = {}
    for threshold in (step / MARGIN_STEPS for step in range(1, MARGIN_STEPS + 1)):
        if is_correct := [
            lang == predicted
            for lang, predicted, margin in labelled_rows
            if margin >= threshold
        ]:
            curve[len(is_correct)] = (
                threshold,
                len(is_correct),
                is_correct.count(False),
                len(is_correct) / len(labelled_rows),
                sum(is_correct) / len(is_correct),
            )
    return list(curve.values())


def test_rejection_curve_matches_exhaustive_threshold_sweep(spark):
    rng = random.Random(1)
    margins = [
        math.nextafter(step / MARGIN_STEPS, towards)
        for step in range(300)
        for towards in (0, step / MARGIN_STEPS, 1)
    ]
    rows = [
        ("aa", "aa" if rng.random() < 0.4 + 3 * margin else "bb", margin)
        for margin in margins
    ]
    rows += [("aa", "und", 0.0), (None, "aa", 0.9), *[("unlearned", "aa", 0.02)] * 400]
    predictions_df = create_df_with_colliding_columns(spark, rows, PREDICTIONS_SCHEMA)
    expected = reference_margin_curve(rows)
    assert_same_rows(collect_sorted_rows(rejection_curve(predictions_df)), expected)
    for precision in (0.9, 1):
        assert calibrate_margin(predictions_df, precision) == min(
            row[0] for row in expected if row[-1] >= precision
        )


def test_calibrated_margin_rejects_unseen_language_in_held_out_documents(
    spark, data_dir
):
    train_df, validation_df, test_df = (
        jobs.read(spark, data_dir, "documents").filter(f"doc_id % 3 = {split}")
        for split in range(3)
    )
    model = train(train_df.filter("lang != 'es'"))
    predictions_df = identify_languages(
        test_df, model, calibrate_margin(identify_languages(validation_df, model), 0.99)
    )
    predictions = collect_sorted_rows(predictions_df, "lang", "language")
    assert (
        statistics.mean(
            lang == predicted for lang, predicted in predictions if predicted != "und"
        )
        > 0.97
    )
    assert (
        statistics.mean(
            lang == predicted for lang, predicted in predictions if lang != "es"
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "rows", [[], [("aa", "bb", 0.5), ("aa", "aa", 0.0), (None, None, None)]]
)
def test_unreachable_or_out_of_range_precision_raises(spark, rows):
    with pytest.raises(ValueError, match="no margin"):
        calibrate_margin(
            create_df_with_colliding_columns(spark, rows, PREDICTIONS_SCHEMA)
        )
    with pytest.raises(ValueError, match="share"):
        calibrate_margin(
            create_df_with_colliding_columns(spark, rows, PREDICTIONS_SCHEMA), 99
        )
