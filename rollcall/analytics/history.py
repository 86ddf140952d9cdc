"""The history of details that the taxpayer table overwrites.

Each function first reduces the listings to one state per taxpayer and month. After that even the
catch-all number has one row per month, and windows by taxpayer are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.periods import period, period_key, year_and_month
from rollcall.functions.sql import exprs, labels_where, struct
from rollcall.functions.text import is_placeholder
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.registry import get_monthly_states
from rollcall.operators.skew import find_hot_keys, is_hot_key_expr
from rollcall.schema import ATTRIBUTES, KEY, LISTING_ORDER

# A taxpayer has about a row a month. A number with this many is a catch-all, and most of its rows do not count.
CATCH_ALL_ROWS = 1000

_TAXPAYER_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY period)"
# With the same order, both windows are worked out in one pass.
_FULL_HISTORY_WINDOW = f"OVER (PARTITION BY {KEY} ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _by_taxpayer(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The rows partitioned by taxpayer. Of a catch-all number, only the last row of each month goes to its task.

    The others are sorted first, so that a taxpayer's repeated details lie together and compress in the shuffle.
    """
    rows = rows.select(KEY, *LISTING_ORDER, *attributes)
    is_catch_all = is_hot_key_expr(
        [KEY], find_hot_keys(rows, [KEY], min_rows=CATCH_ALL_ROWS)
    )
    reduced = get_monthly_states(rows.filter(is_catch_all), attributes).select(
        rows.columns
    )
    return (
        rows.filter(f"NOT {is_catch_all}")
        .sortWithinPartitions(KEY)
        .unionByName(reduced)
        .repartition(KEY)
    )


def _monthly_states(
    rows: DataFrame, attributes: Sequence[str] = ATTRIBUTES, by_taxpayer: bool = False
) -> DataFrame:
    """A state per taxpayer and period. ``by_taxpayer`` spares the windows a shuffle, for up to two more scans."""
    with_period = ("*", f"{period()} AS period")
    if by_taxpayer:
        # Grouping by the period first leaves the states in the order of the windows, so one sort serves both.
        rows = _by_taxpayer(rows, attributes).selectExpr(*with_period)
        states = get_monthly_states(rows, attributes, month=("period", "year", "month"))
    else:
        states = get_monthly_states(rows, attributes).selectExpr(*with_period)
    return states.selectExpr(KEY, "period", f"{struct(*attributes)} AS state")


def attribute_history(listings: DataFrame) -> DataFrame:
    """One dated version per change of a taxpayer's details. Absence alone starts no version."""
    starts = (
        _monthly_states(valid_rows(listings), by_taxpayer=True)
        .selectExpr(
            "*",
            f"state <=> lag(state) {_TAXPAYER_WINDOW} AS is_unchanged",
            f"int(count(*) {_FULL_HISTORY_WINDOW}) - row_number() {_TAXPAYER_WINDOW} + 1 AS months_left",
        )
        .filter("NOT is_unchanged")
    )
    return starts.selectExpr(
        "*",
        f"row_number() {_TAXPAYER_WINDOW} AS version",
        f"lead(period) {_TAXPAYER_WINDOW} AS next_period",
        f"months_left - lead(months_left, 1, 0) {_TAXPAYER_WINDOW} AS months_listed",
    ).selectExpr(
        KEY,
        "version",
        "state.*",
        f"{period_key()} AS valid_from",
        f"{period_key('next_period')} AS valid_to",
        "months_listed",
    )


def snapshot_diff(listings: DataFrame) -> DataFrame:
    """Who was ``added``, ``removed`` or ``changed`` in each loaded month, against the one before."""
    rows = valid_rows(listings)
    calendar = Calendar.of(rows)
    neighbours = (
        _monthly_states(rows)
        .selectExpr("*", f"{calendar.slot_of('period')} AS slot")
        .selectExpr(
            "*",
            f"lag(state) {_TAXPAYER_WINDOW} AS before",
            f"lag(slot, 1, 0) {_TAXPAYER_WINDOW} = slot - 1 AS was_listed",
            f"lead(slot, 1, {len(calendar) + 1}) {_TAXPAYER_WINDOW} = slot + 1 AS stays_listed",
        )
    )
    differing = labels_where(
        {name: f"state.{name} != before.{name}" for name in sorted(ATTRIBUTES)}
    )
    changes = f"""array(
        struct(slot AS at, CASE WHEN NOT was_listed THEN 'added' WHEN state != before THEN 'changed' END AS change),
        struct(slot + 1 AS at, IF(stays_listed, NULL, 'removed') AS change))"""
    return (
        neighbours.selectExpr("*", f"inline({changes})")
        .filter("change IS NOT NULL")
        .selectExpr(
            KEY,
            *year_and_month(calendar.period_at("at")),
            "change",
            f"IF(change = 'changed', {differing}, array()) AS changed_columns",
        )
    )


def transitions(
    listings: DataFrame, attribute: str, label: str, skip_placeholders: bool = False
) -> DataFrame:
    """The moves between the values of an attribute in each year, as ``from_<label>`` and ``to_<label>``.

    Months in which the attribute is blank are passed over, and on request those with a placeholder such as
    ``0`` or ``N/A``. ``share`` is the part that a destination has in all of that year's moves from the same value.
    """
    source, target = f"from_{label}", f"to_{label}"
    return (
        _monthly_states(valid_rows(listings), [attribute])
        .filter(
            f"NOT {is_placeholder(f'state.{attribute}')}"
            if skip_placeholders
            else f"state.{attribute} != ''"
        )
        .selectExpr(
            "*",
            f"lag(state.{attribute}) {_TAXPAYER_WINDOW} AS {source}",
            f"state.{attribute} AS {target}",
        )
        .filter(f"{source} != {target}")
        .selectExpr(KEY, *year_and_month(), source, target)
        .groupBy(KEY, "year", source, target)
        .count()
        .groupBy("year", source, target)
        .agg(*exprs("sum(count) AS moves", "count(*) AS taxpayers"))
        .selectExpr(
            "*", f"moves / sum(moves) OVER (PARTITION BY year, {source}) AS share"
        )
    )


def office_counts_as_listed(listings: DataFrame) -> DataFrame:
    """Monthly taxpayers per office as listed at the time, beside the count by their current office."""
    office = "centre_de_rattachement"
    offices = _monthly_states(valid_rows(listings), [office]).selectExpr(
        "period",
        f"state.{office} AS listed",
        f"first(state.{office}) OVER (PARTITION BY {KEY} ORDER BY period DESC) AS today",
    )
    return (
        offices.selectExpr(
            "*", f"explode(array_distinct(array(listed, today))) AS {office}"
        )
        .groupBy("period", office)
        .agg(
            *exprs(
                f"count_if({office} = listed) AS as_listed",
                f"count_if({office} = today) AS as_current",
                f"count_if({office} != today) AS moved_out",
            )
        )
        .selectExpr(*year_and_month(), "* EXCEPT (period)")
    )
