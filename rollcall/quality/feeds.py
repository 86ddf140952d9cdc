"""Feed timeliness and reliability metrics for tuning polling schedules, retries and URI priority."""

from datetime import date

from pyspark.sql import DataFrame

from rollcall.functions.periods import RETENTION_YEARS, rolling_window
from rollcall.functions.sql import exprs, sums
from rollcall.operators.manifest import (
    FEED_MONTH,
    filter_snapshot_files,
    with_candidate_uris,
    expand_feed_months,
)


def compute_publication_delays(files: DataFrame) -> DataFrame:
    """Summarize, per feed, the days from month end to first landing and the number of out-of-order months."""
    later_months_window = "PARTITION BY feed_id ORDER BY year, month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    return (
        filter_snapshot_files(files)
        .groupBy(*FEED_MONTH)
        .agg(*exprs("unix_micros(min(landed_at)) AS landed"))
        .selectExpr(
            "feed_id",
            "floor(landed / 86400e6) - unix_date(last_day(make_date(year, month, 1))) AS days",
            f"landed > min(landed) OVER ({later_months_window}) AS is_overtaken",
        )
        .groupBy("feed_id")
        .agg(
            *exprs(
                "count(*) AS months",
                "median(days) AS median_days",
                "max(days) AS longest_days",
                "count_if(is_overtaken) AS months_out_of_order",
            )
        )
    )


def summarize_portal_health(
    feeds: DataFrame, responses: DataFrame, run_date: date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Summarize each feed's HTTP responses from a crawl log, for the candidate URIs in the retention window.

    ``errors`` counts statuses other than 200 and 404. ``usual_priority`` is the index of the URI variant that
    is most often the first to exist; the higher it is, the more requests are wasted for each month.
    """
    uri_stats = responses.groupBy("uri").agg(
        *exprs(
            "count(*) AS requests",
            "count_if(http_status IS NULL) AS timeouts",
            "count_if(http_status NOT IN (200, 404)) AS errors",
            "bool_or(http_status = 200) AS is_found",
        )
    )
    count_columns = ["requests", "timeouts", "errors"]
    return (
        with_candidate_uris(expand_feed_months(feeds, rolling_window(run_date, years)))
        .selectExpr(*FEED_MONTH, "posexplode(uris) AS (priority, uri)")
        .join(uri_stats, "uri", "left")
        .groupBy(*FEED_MONTH)
        .agg(*sums(count_columns), *exprs("min(IF(is_found, priority, NULL)) AS best"))
        .groupBy("feed_id")
        .agg(
            *sums(count_columns),
            *exprs(
                "count(best) AS months_published",
                "mode() WITHIN GROUP (ORDER BY best) AS usual_priority",
            ),
        )
        .fillna(0, count_columns)
    )
