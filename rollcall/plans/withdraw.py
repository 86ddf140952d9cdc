"""Withdraw faulty monthly lists from a published release while preserving taxpayer ids.

A withdrawn month's presence rows move to the ``withdrawn`` table. Only taxpayers last seen in that month have
attributes from it, so only they are looked up in the lists again. The new release records every month withdrawn
so far, which makes the operation idempotent: withdrawing months together, separately or twice gives the same tables.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rollcall.functions.periods import format_period, period
from rollcall.functions.sql import exprs
from rollcall.operators.broadcasts import never_broadcast, prefilter_by_keys
from rollcall.operators.calendar import Calendar, get_latest_period
from rollcall.operators.cleaning import valid_rows
from rollcall.operators.registry import (
    flag_active,
    build_taxpayer_details,
    summarize_keys,
    with_presence_counts,
)
from rollcall.plans.build import WorkbookRegistry
from rollcall.plans.releases import write_release_presence, write_release_taxpayers
from rollcall.schema import KEY, LISTING_ORDER, PRESENCE, TAXPAYERS, WORKBOOK_ORDER
from rollcall.session import stage, temporary_stages
from rollcall.sources.presence import write_presence
from rollcall.sources.versions import Version, Versions

WITHDRAWN = "withdrawn"


def withdraw_months(
    release: Version, listings: DataFrame, periods: Iterable[int]
) -> Version:
    """Publish both tables of ``release`` without the given months, as the next version in the same store.

    ``listings`` are the raw lists the release was built from. Taxpayers with no remaining presence rows are
    dropped; the others keep their ids and take the attributes of their latest remaining row. A taxpayer is active
    if last seen in the latest month remaining in the lists. Withdrawing a month without rows is a no-op. If a
    required row is missing from the lists, nothing is published.
    """
    return _publish_withdrawal(
        release, valid_rows(listings), LISTING_ORDER, listings, periods
    )


def withdraw_workbook_months(
    registry: WorkbookRegistry, periods: Iterable[int]
) -> Version:
    """Withdraw months from a registry's latest release, using the rows already decoded for it.

    The source workbooks are not modified. Remove or replace them, or the next rebuild will reload their months.
    """
    if (release := registry.releases.latest()) is None or "intake" not in release.facts:
        raise ValueError(
            f"no refresh or rebuild has published a release below {registry.releases.root}"
        )
    intake_version = registry.intakes.versions.get(release.facts["intake"])
    return _publish_withdrawal(
        release,
        registry.intakes.rows(intake_version),
        WORKBOOK_ORDER,
        intake_version.read("files"),
        periods,
    )


def build_withdrawal_report(release: Version) -> DataFrame:
    """Return each remaining taxpayer with its ``presence_rows`` and cumulative ``rows_withdrawn`` counts."""
    all_presence = (
        release.read(PRESENCE)
        .selectExpr("niu_id", "true AS is_kept")
        .unionByName(release.read(WITHDRAWN).selectExpr("niu_id", "false AS is_kept"))
    )
    return with_presence_counts(
        release.read(TAXPAYERS),
        all_presence,
        presence_rows="is_kept",
        rows_withdrawn="NOT is_kept",
    )


@temporary_stages()
def _publish_withdrawal(
    release: Version,
    rows: DataFrame,
    order: Sequence[str],
    delivered: DataFrame,
    periods: Iterable[int],
) -> Version:
    """Publish the withdrawal from the valid ``rows``. ``delivered`` has every list's month, even without valid rows."""
    withdrawn_months = Calendar(
        tuple(sorted({*release.facts.get(WITHDRAWN, ()), *periods}))
    )
    is_retained = f"{withdrawn_months.slot_of(period())} = 0"
    is_unaffected = (
        f"{withdrawn_months.slot_of(period('last_seen_year', 'last_seen_month'))} = 0"
    )
    taxpayers = release.read(TAXPAYERS).drop("is_active")
    presence = release.read(PRESENCE)
    withdrawn_presence = presence.filter(f"NOT {is_retained}")
    if release.has(WITHDRAWN):
        withdrawn_presence = withdrawn_presence.unionByName(release.read(WITHDRAWN))

    with Versions(release.spark, release.root).publish() as draft:
        draft.facts.update(release.facts, withdrawn=list(withdrawn_months.periods))
        retained_presence = write_release_presence(draft, presence.filter(is_retained))
        write_presence(draft, withdrawn_presence, WITHDRAWN)
        restored = restore_taxpayer_details(
            taxpayers.filter(f"NOT {is_unaffected}"),
            retained_presence,
            rows.filter(is_retained),
            order,
        )
        latest_period = get_latest_period(delivered.filter(is_retained))
        write_release_taxpayers(
            draft,
            flag_active(
                taxpayers.filter(is_unaffected).unionByName(restored), latest_period
            ),
        )
    return draft


def restore_taxpayer_details(
    affected_taxpayers: DataFrame,
    presence: DataFrame,
    rows: DataFrame,
    order: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return the affected taxpayers still in ``presence``, with the attributes of their latest record in ``rows``."""
    last_present = presence.groupBy("niu_id").agg(
        *exprs(f"max({period()}) AS last_present")
    )
    last_rows = summarize_keys(
        prefilter_by_keys(
            rows, affected_taxpayers, f"xxhash64({KEY})", affected_taxpayers.count()
        ),
        order,
    )
    retained_taxpayers = affected_taxpayers.select("niu_id", KEY).join(
        never_broadcast(last_present), "niu_id"
    )
    joined = stage(
        retained_taxpayers.join(last_rows.select(KEY, "last_row"), KEY, "left"),
        "restored",
    )
    if mismatch := joined.filter(
        f"NOT {period('last_row.year', 'last_row.month')} <=> last_present"
    ).first():
        raise ValueError(
            f"{mismatch[KEY]} was last present in {format_period(mismatch['last_present'])}, but the lists end "
            "elsewhere for it: give the lists that the release was built from"
        )
    return build_taxpayer_details(
        joined,
        affected_taxpayers.schema["niu_id"].dataType.simpleString(),
        tie_breakers,
    )
