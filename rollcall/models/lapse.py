"""Predict the probability that a recently listed taxpayer is absent from the next list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.operators.calendar import Calendar
from rollcall.operators.strips import build_presence_bitmaps, count_present_expr

# Lookback window in loaded months. Only taxpayers present at least once in this window are scored.
RECENT_MONTHS = 12

# These three lags distinguish monthly, quarterly and seasonal filers.
LAG_FEATURES = ("last_month", "quarter_ago", "year_ago")
FEATURE_COLUMNS = (*LAG_FEATURES, "months_away", "frequency")

# Prior strength: the number of observations at which a group's rate and its parent's estimate have equal weight.
SMOOTHING = 10


def predict_lapse(presence: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Predict lapse risk for the latest loaded month from earlier months, alongside the actual outcome.

    Taxpayers are grouped by features of their recent presence. The risk is the group's historical absence
    rate with hierarchical smoothing: sparse groups shrink towards the rate for their lag features, which
    in turn shrinks towards the global rate.
    """
    calendar = calendar or Calendar.of(presence)
    bitmaps = build_presence_bitmaps(presence, calendar)
    target_slot = len(calendar)

    # Include the target month's feature combinations, but exclude its outcomes to avoid target leakage.
    history = _build_lapse_features(bitmaps, calendar, range(1, target_slot + 1))
    counts = history.groupBy(*FEATURE_COLUMNS).agg(
        *exprs(
            f"count_if(slot < {target_slot}) AS seen",
            f"count_if(slot < {target_slot} AND was_absent) AS absent",
        )
    )
    risk_expr = "0.5"
    for window in (
        "",
        f"PARTITION BY {', '.join(LAG_FEATURES)}",
        f"PARTITION BY {', '.join(FEATURE_COLUMNS)}",
    ):
        risk_expr = f"(sum(absent) OVER ({window}) + {SMOOTHING}D * {risk_expr}) / (sum(seen) OVER ({window}) + {SMOOTHING})"
    risks = counts.selectExpr(*FEATURE_COLUMNS, f"{risk_expr} AS risk")

    # Safe to broadcast: there are at most 2 * 3 * 3 * 7 * 4 feature combinations.
    scored = _build_lapse_features(
        bitmaps, calendar, range(target_slot, target_slot + 1)
    ).join(F.broadcast(risks), list(FEATURE_COLUMNS))
    return scored.select("niu_id", "risk", "was_absent")


def _build_lapse_features(
    bitmaps: DataFrame, calendar: Calendar, slots: range
) -> DataFrame:
    """Build features from prior months, and the ``was_absent`` label, for each recently listed id and slot."""

    def lag_expr(months: int) -> str:
        slot = calendar.slot_of(f"{calendar.period_at()} - {months}")
        return f"IF({slot} = 0, '?', substring(strip, {slot}, 1))"

    return (
        bitmaps.selectExpr(
            "niu_id",
            "strip",
            f"explode(sequence({slots.start}, {slots.stop - 1})) AS slot",
        )
        .selectExpr("*", f"right(left(strip, slot - 1), {RECENT_MONTHS}) AS recent")
        .filter("contains(recent, '1')")
        .selectExpr(
            "niu_id",
            "slot",
            "right(recent, 1) AS last_month",
            f"{lag_expr(3)} AS quarter_ago",
            f"{lag_expr(12)} AS year_ago",
            "least(instr(reverse(recent), '1'), 7) AS months_away",
            f"({count_present_expr('recent')} - 1) DIV 3 AS frequency",
            "substring(strip, slot, 1) = '0' AS was_absent",
        )
    )
