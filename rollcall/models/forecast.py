"""Forecast the monthly number of listed taxpayers per region."""

import numpy as np
from pyspark.sql import DataFrame

from rollcall.analytics.trends import monthly_counts_by
from rollcall.functions.periods import year_and_month
from rollcall.operators.calendar import Calendar
from rollcall.session import stage

# Half-lives, in months, of the exponential decay weights applied to the full history.
TREND_HALF_LIFE = 18
LEVEL_HALF_LIFE = 4


def forecast_active_counts(
    taxpayers: DataFrame,
    presence: DataFrame,
    horizon: int = 6,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Backtest on the latest ``horizon`` loaded months, returning forecast and actual counts.

    Regional series are too noisy for separate seasonal models, so trend and seasonality are fitted once on
    all earlier monthly totals and scaled to each region's level. Both steps weight recent months more heavily.
    """
    calendar = calendar or Calendar.of(presence)
    train_periods = calendar.periods[:-horizon]
    test_periods = calendar.periods[-horizon:]
    series = stage(monthly_counts_by(taxpayers, presence, calendar, "cri"), "series")
    if not train_periods:
        return series.filter("false").selectExpr(
            "cri", *year_and_month(), "taxpayers AS actual", "0D AS forecast"
        )

    totals = dict(series.groupBy("period").sum("taxpayers").collect())
    curve = _fit_seasonal_trend(
        {month: totals.get(month, 0) for month in train_periods}, calendar.periods
    )
    weights = dict(
        zip(
            train_periods,
            _recency_weights(np.array(train_periods), LEVEL_HALF_LIFE).tolist(),
        )
    )
    baseline_level = sum(curve[month] * weight for month, weight in weights.items())
    level_expr = (
        f"sum(taxpayers * {_period_lookup_expr(weights)}) OVER (PARTITION BY cri)"
    )
    scale_expr = _period_lookup_expr(
        {month: curve[month] / baseline_level for month in test_periods}
    )
    return (
        series.selectExpr("*", f"{level_expr} AS level")
        .filter(f"period >= {test_periods[0]}")
        .selectExpr(
            "cri",
            *year_and_month(),
            "taxpayers AS actual",
            f"level * {scale_expr} AS forecast",
        )
    )


def _recency_weights(months: np.ndarray, half_life: int) -> np.ndarray:
    return 0.5 ** ((months.max() - months) / half_life)


def _period_lookup_expr(values: dict[int, float]) -> str:
    """Build a SQL expression that looks up the row's period in ``values``, returning null if absent."""
    return f"try_element_at(map({', '.join(f'{month}, {value!r}D' for month, value in values.items())}), period)"


def _fit_seasonal_trend(
    totals: dict[int, int], periods: tuple[int, ...]
) -> dict[int, float]:
    """Fit a log-linear trend with monthly seasonality by weighted least squares, and predict ``periods``.

    A small ridge penalty shrinks the trend and seasonal coefficients towards zero when history is short.
    """

    def build_design_matrix(months: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(months)), (months - max(totals)) / 12, np.eye(12)[months % 12]]
        )

    x_train = build_design_matrix(np.array(list(totals)))
    y_train = np.log1p(list(totals.values()))
    penalty = np.diag([0, 0.1, *[0.01] * 12])
    weighted_xt = x_train.T * _recency_weights(np.array(list(totals)), TREND_HALF_LIFE)
    coefficients = np.linalg.solve(
        weighted_xt @ x_train + penalty, weighted_xt @ y_train
    )
    log_predictions = np.clip(
        build_design_matrix(np.array(periods)) @ coefficients,
        y_train.min() - 5,
        y_train.max() + 5,
    )
    return dict(zip(periods, np.exp(log_predictions).tolist()))
