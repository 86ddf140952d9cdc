"""Calibrate the margin threshold below which language predictions are rejected.

Similar languages and short texts have smaller margins than distant languages and long texts, so no default suits every
corpus. Given predictions for held-out documents, one aggregation computes the coverage and precision at each
threshold. All rows are used, but only a histogram of ``MARGIN_STEPS`` bins is shuffled.
"""

from pyspark.sql import DataFrame

from rollcall.functions.sql import exprs

MARGIN_STEPS = 1000


def rejection_curve(predictions_df: DataFrame) -> DataFrame:
    """Return ``min_margin, accepted, wrong, coverage, precision`` for each 0.001 step that accepts additional rows.

    ``predictions_df`` is the output of ``identify_languages`` with the ground-truth ``lang``; unlabelled rows are
    ignored, and duplicate rows count each time. A row in a language missing from the model is wrong whenever it is
    accepted. Ties and texts without letters are never accepted, and only lower the coverage. Empty input gives no rows.
    """
    nearest_step_sql = f"int(round(margin * {MARGIN_STEPS}))"
    # Avoid flooring the product: a margin on a bin boundary must be binned consistently with the ``>=`` comparison.
    step_sql = f"{nearest_step_sql} - int(margin < {nearest_step_sql} / {MARGIN_STEPS}D) AS step"
    histogram_df = (
        predictions_df.filter("lang IS NOT NULL")
        .groupBy(*exprs(step_sql))
        .agg(
            *exprs(
                "count(*) AS rows", "count_if(best_language != string(lang)) AS errors"
            )
        )
    )
    cumulative_window = "OVER (ORDER BY step DESC)"
    return (
        histogram_df.selectExpr(
            f"step / {MARGIN_STEPS}D AS min_margin",
            f"sum(rows) {cumulative_window} AS accepted",
            f"sum(errors) {cumulative_window} AS wrong",
            f"sum(rows) {cumulative_window} / sum(rows) OVER () AS coverage",
        )
        .filter("min_margin > 0")
        .selectExpr("*", "(accepted - wrong) / accepted AS precision")
    )


def calibrate_margin(predictions_df: DataFrame, precision: float = 0.99) -> float:
    """Return the ``min_margin`` on the ``rejection_curve`` that maximizes coverage while reaching ``precision``.

    Raises ``ValueError`` if no margin reaches it, for example when the input is empty.
    """
    if not 0 < precision <= 1:
        raise ValueError("precision is a share above 0 and up to 1")
    curve_df = rejection_curve(predictions_df)
    margin = (
        curve_df.filter(curve_df["precision"] >= precision)
        .selectExpr("min(min_margin)")
        .first()[0]
    )
    if margin is None:
        raise ValueError(f"no margin reaches a precision of {precision} on these rows")
    return margin
