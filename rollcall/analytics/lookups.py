"""Batch lookups of individual taxpayers.

For small batches, the inputs are prefiltered so that only the requested taxpayers' rows are shuffled. Hot
join keys are salted.
"""

from pyspark.sql import DataFrame

from rollcall.functions.periods import format_period, period, period_key, period_of_date
from rollcall.functions.sql import exprs, string_array
from rollcall.operators.broadcasts import prefilter_by_keys
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import clean_columns, valid_rows
from rollcall.operators.registry import get_monthly_states
from rollcall.operators.skew import find_hot_keys, salted_join
from rollcall.operators.strips import with_presence_bitmaps
from rollcall.schema import ATTRIBUTES, KEY

_KEY_HASH = f"xxhash64({KEY})"


def _join_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate the cleaned requests and left-join them to ``records`` on the taxpayer number."""
    hot_keys = find_hot_keys(requests, [KEY])
    return salted_join(
        requests.distinct(),
        records,
        [KEY],
        "left",
        spread_by=["lookup_id"],
        hot_keys=hot_keys,
    )


def lookup_taxpayers(
    lookups: DataFrame,
    taxpayers: DataFrame,
    presence: DataFrame,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return each request with the taxpayer's attributes and listed months, or nulls if there is no match."""
    requests = clean_columns(lookups.select("lookup_id", KEY))
    request_count = lookups.count()
    requested_taxpayers = prefilter_by_keys(
        taxpayers.filter(f"{KEY} != ''"), requests, _KEY_HASH, request_count
    )
    calendar = calendar or Calendar.of(presence)
    records = with_presence_bitmaps(
        requested_taxpayers,
        prefilter_by_keys(
            presence, requested_taxpayers, "bigint(niu_id)", request_count
        ),
        calendar,
    )

    month_keys = (
        f"CAST({string_array(map(format_period, calendar.periods))} AS ARRAY<STRING>)"
    )
    return _join_requests(requests, records).selectExpr(
        "lookup_id",
        KEY,
        "niu_id IS NOT NULL AS found",
        "niu_id",
        *ATTRIBUTES,
        "is_active",
        f"array_compact(zip_with(split(strip, ''), {month_keys}, (mark, key) -> IF(mark = '1', key, NULL))) AS months",
    )


def status_on_date(lookups: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each taxpayer's listing status, name and regime as of the requested month.

    This is an as-of join. A taxpayer's history has at most one entry per month, so it is collected into a
    single array, from which each request selects the latest entry in or before its month.
    """
    requests = clean_columns(
        lookups.selectExpr("lookup_id", KEY, f"{period_of_date('on_date')} AS asked")
    )
    rows = valid_rows(listings)
    states = get_monthly_states(
        prefilter_by_keys(rows, requests, _KEY_HASH, lookups.count()),
        ["raison_sociale", "regime"],
    )
    histories = states.groupBy(KEY).agg(
        *exprs(
            f"sort_array(collect_list(struct({period()} AS period, raison_sociale, regime))) AS history"
        )
    )
    return (
        _join_requests(requests, histories)
        .selectExpr(
            "*",
            "try_element_at(filter(history, entry -> entry.period <= asked), -1) AS as_of",
        )
        .selectExpr(
            "lookup_id",
            f"""CASE WHEN {KEY} = '' OR asked IS NULL THEN 'invalid'
                 WHEN as_of IS NULL THEN 'not_seen'
                 WHEN as_of.period = asked THEN 'listed'
                 WHEN {Calendar.of(rows).slot_of('asked')} = 0 THEN 'unknown'
                 ELSE 'inactive' END AS status""",
            f"{period_key('as_of.period')} AS as_of_period",
            "as_of.raison_sociale",
            "as_of.regime",
        )
    )
