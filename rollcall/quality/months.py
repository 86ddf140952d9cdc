"""Checks on monthly lists: column completeness, volume anomalies, republished months and late-arriving data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.periods import period, period_key, year_and_month
from rollcall.functions.sql import exprs, sums
from rollcall.functions.text import clean
from rollcall.operators.calendar import Calendar
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.strips import build_presence_bitmaps
from rollcall.schema import COLUMNS, KEY
from rollcall.session import stage

BASELINE_MONTHS = 6


def column_completeness(listings: DataFrame) -> DataFrame:
    """Profile each column per month over all rows, including those without a key."""
    cells = listings.unpivot(["year", "month"], list(COLUMNS), "column_name", "typed")
    return (
        cells.selectExpr("*", f"{clean('typed')} AS value")
        .groupBy("year", "month", "column_name", "value")
        .agg(*exprs("count(*) AS cells", "count_if(typed != value) AS changed"))
        .groupBy("year", "month", "column_name")
        .agg(
            *exprs(
                "sum(cells) AS total",
                "sum(IF(value = '', cells, 0)) AS missing",
                "sum(IF(value = '', 0, changed)) AS altered",
                "count_if(value != '') AS distinct_values",
                "max(length(value)) AS max_length",
            )
        )
        .selectExpr("*", "(total - missing) / total AS fill_rate")
    )


def volume_anomalies(listings: DataFrame) -> DataFrame:
    """Compare each calendar month's taxpayer count with the rolling median of the preceding loaded months.

    The ``verdict`` is ``missing``, ``low`` (below half the median), ``high`` (above twice the median) or ``ok``.
    """
    median_template = "percentile(listed, 0.5) OVER (ORDER BY loaded ROWS BETWEEN {} PRECEDING AND {})"
    return (
        valid_rows(listings)
        .groupBy(*exprs(f"{period()} AS loaded"))
        .agg(*exprs(f"count(DISTINCT {KEY}) AS listed"))
        .selectExpr(
            "*",
            f"{median_template.format(BASELINE_MONTHS, '1 PRECEDING')} AS own_baseline",
            f"{median_template.format(BASELINE_MONTHS - 1, 'CURRENT ROW')} AS next_baseline",
            "coalesce(lead(loaded) OVER (ORDER BY loaded) - 1, loaded) AS until",
        )
        # Fill gaps: each loaded month also generates rows for the missing months that follow it.
        .selectExpr("*", "explode(sequence(loaded, until)) AS period")
        .selectExpr(
            *year_and_month(),
            "IF(period = loaded, listed, 0) AS taxpayers",
            "IF(period = loaded, own_baseline, next_baseline) AS baseline",
            """CASE WHEN period != loaded THEN 'missing' WHEN listed < own_baseline / 2 THEN 'low'
                    WHEN listed > own_baseline * 2 THEN 'high' ELSE 'ok' END AS verdict""",
        )
    )


def measure_late_arrival_impact(listings: DataFrame) -> DataFrame:
    """Count new registrations per month, as first reported and as restated after late-arriving months landed."""
    rows = valid_rows(listings).selectExpr(
        KEY, f"{period()} AS period", "unix_micros(landed_at) AS landed"
    )
    first_seen = rows.groupBy(KEY).agg(
        *exprs(
            "min(struct(landed, period)).period AS reported", "min(period) AS restated"
        )
    )
    registrations = (
        first_seen.selectExpr(
            "*", "explode(array_distinct(array(reported, restated))) AS period"
        )
        .groupBy("period")
        .agg(
            *exprs(
                "count_if(period = reported) AS new_as_reported",
                "count_if(period = restated) AS new_restated",
            )
        )
    )

    arrivals = stage(rows.groupBy("period", "landed").count(), "arrivals")
    later_months_window = (
        "OVER (ORDER BY period ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    late_cutoffs = (
        arrivals.groupBy("period")
        .agg(*exprs("min(landed) AS first_landed"))
        .selectExpr(
            "period", f"min(first_landed) {later_months_window} AS overtaken_at"
        )
    )
    # Both lookup tables have one row per month, so they are safe to broadcast.
    late_counts = (
        arrivals.join(F.broadcast(late_cutoffs), "period")
        .groupBy("period")
        .agg(*exprs("sum(IF(landed > overtaken_at, count, 0)) AS late_rows"))
    )
    return (
        late_counts.join(F.broadcast(registrations), "period", "left")
        .fillna(0)
        .selectExpr(*year_and_month(), "new_as_reported", "new_restated", "late_rows")
    )


def detect_republished_months(listings: DataFrame) -> DataFrame:
    """Compute the Jaccard key overlap of every pair of loaded months and flag pairs with identical records.

    Two months are identical when each one's distinct record count equals the size of their intersection.
    """
    rows = valid_rows(listings)
    calendar = Calendar.of(rows)
    bitmaps = [
        build_presence_bitmaps(rows, calendar, group_columns).selectExpr(
            f"'{kind}' AS kind", "strip"
        )
        for kind, group_columns in (("keys", [KEY]), ("records", COLUMNS))
    ]
    overlaps = _count_month_overlaps(
        bitmaps[0].union(bitmaps[1]), ["keys", "records"], len(calendar)
    )
    size_exprs = [
        f"max(IF(a = b, {kind}, 0)) OVER (PARTITION BY {side}) AS {kind}_{side}"
        for side in ("a", "b")
        for kind in ("keys", "records")
    ]
    return (
        overlaps.selectExpr("*", *size_exprs)
        .filter("a < b")
        .selectExpr(
            f"{period_key(calendar.period_at('a'))} AS earlier",
            f"{period_key(calendar.period_at('b'))} AS later",
            "keys AS common_keys",
            "keys / (keys_a + keys_b - keys) AS overlap",
            "records = records_a AND records = records_b AS same_content",
        )
    )


def _count_month_overlaps(
    bitmaps: DataFrame, kinds: Sequence[str], num_months: int
) -> DataFrame:
    """For each pair of month slots ``a <= b``, count the bitmaps of each kind that have both bits set.

    Each task stacks its bitmaps into a binary matrix ``M`` and computes ``M.T @ M``. It therefore emits one
    month-by-month co-occurrence table instead of exploding every bitmap into its pairs of months.
    """

    def count_partition_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {kind: np.zeros((num_months, num_months), np.int64) for kind in kinds}
        for batch in batches:
            for kind, total in totals.items():
                kind_bitmaps = batch["strip"].filter(pc.equal(batch["kind"], kind))
                bits = np.frombuffer(
                    "".join(kind_bitmaps.to_pylist()).encode(), np.uint8
                ) - ord("0")
                matrix = bits.reshape(len(kind_bitmaps), num_months).astype(np.float64)
                total += (matrix.T @ matrix).astype(np.int64)
        a, b = np.triu_indices(num_months)
        yield pa.record_batch(
            {
                "a": a + 1,
                "b": b + 1,
                **{kind: total[a, b] for kind, total in totals.items()},
            }
        )

    partial_counts = bitmaps.mapInArrow(
        count_partition_overlaps,
        ", ".join(f"{name} BIGINT" for name in ("a", "b", *kinds)),
    )
    return partial_counts.groupBy(*exprs("int(a) AS a", "int(b) AS b")).agg(
        *sums(kinds)
    )
