"""Repair a release whose two tables are inconsistent, when its workbooks are no longer available for a rebuild."""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import never_broadcast
from rollcall.operators.calendar import NO_PERIOD
from rollcall.schema import ATTRIBUTES, KEY, TAXPAYER_COLUMNS, TAXPAYERS
from rollcall.session import stage, temporary_stages
from rollcall.sources.presence import write_presence
from rollcall.sources.versions import Versions


@temporary_stages()
def repair_release(
    taxpayers: DataFrame, presence: DataFrame, out_dir: str
) -> DataFrame:
    """Reconcile both tables and publish them as the next version under ``out_dir``. Ids are preserved.

    Presence is the source of truth: it is deduplicated, and each taxpayer's last seen month and active flag are
    derived from it. Orphan rows, whose id has no taxpayer, go to the version's ``quarantine``. Returns the version's
    ``report``: each repaired taxpayer with its ``presence_rows``, ``repeats_removed`` and ``was_corrected``.
    """
    # Aggregate duplicates before the join to avoid skew: even the catch-all id then has only one row per month.
    monthly_counts = never_broadcast(
        presence.groupBy("niu_id", "year", "month").count()
    )
    monthly_counts = stage(
        monthly_counts.join(
            taxpayers.selectExpr("niu_id", "true AS is_known"), "niu_id", "left"
        ),
        "months",
    )
    matched = monthly_counts.filter("is_known")
    latest_period = matched.selectExpr(
        f"coalesce(max({period()}), {NO_PERIOD})"
    ).first()[0]
    presence_stats = matched.groupBy("niu_id").agg(
        *exprs(
            "max(struct(year, month)) AS last",
            "count(*) AS months",
            "sum(count - 1) AS repeats",
        )
    )
    repair_exprs = {
        "last_seen_year": "coalesce(last.year, last_seen_year)",
        "last_seen_month": "coalesce(last.month, last_seen_month)",
        "is_active": f"({period('last.year', 'last.month')} <=> {latest_period})",
    }
    report = taxpayers.join(
        never_broadcast(presence_stats), "niu_id", "left"
    ).selectExpr(
        "niu_id",
        KEY,
        *ATTRIBUTES,
        *(f"{expression} AS {name}" for name, expression in repair_exprs.items()),
        "coalesce(months, 0) AS presence_rows",
        "coalesce(repeats, 0) AS repeats_removed",
        f"{' OR '.join(f'{expression} != {name}' for name, expression in repair_exprs.items())} AS was_corrected",
    )
    orphans = monthly_counts.filter("is_known IS NULL").selectExpr(
        "*", "explode(sequence(1, count))"
    )
    with Versions(taxpayers.sparkSession, out_dir).publish() as draft:
        report = draft.write("report", report)
        draft.write(TAXPAYERS, report.select(*TAXPAYER_COLUMNS))
        write_presence(draft, matched.select("niu_id", "year", "month"))
        draft.write("quarantine", orphans.select("niu_id", "year", "month"))
    return report
