"""Retention for incrementally loaded tables.

Purging expired rows from a release is not enough: the next release would be built from the unpurged parts, and a
late-arriving snapshot would restore an expired month. Each version therefore records a *retention cutoff*, the first
year to keep. The cutoff only advances, later versions inherit it, and older rows are filtered out on ingestion.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from rollcall.sources.parts import inherit_parts
from rollcall.sources.versions import Version, Versions

_RETENTION_CUTOFF_KEY = "first_year"


def get_retention_cutoff(version: Version | None) -> int | None:
    """Return the first year that a version retains, or None if retention has never been applied."""
    return version.facts.get(_RETENTION_CUTOFF_KEY) if version else None


def advance_retention_cutoff(
    versions: Versions,
    run_date: date,
    years: int,
    drop_before: Callable[[Version, int], None],
) -> bool:
    """Retain the run date's year and the preceding ``years`` years. Return whether a new version was published.

    The draft inherits the previous version's parts and is passed to ``drop_before`` with the cutoff year. The cutoff
    advances once a year; other runs read no tables. This is a no-op if no version exists.
    """
    if years < 0:
        raise ValueError("the number of years kept cannot be negative")
    previous = versions.latest()
    cutoff_year = run_date.year - years
    if previous is None or cutoff_year <= (get_retention_cutoff(previous) or 0):
        return False
    with versions.publish() as draft:
        inherit_parts(draft, previous)
        drop_before(draft, cutoff_year)
        draft.facts[_RETENTION_CUTOFF_KEY] = cutoff_year
    return True


def filter_unexpired(df: DataFrame, version: Version | None) -> DataFrame:
    """Return the rows whose ``year`` is at or after the version's retention cutoff."""
    cutoff_year = get_retention_cutoff(version)
    return df if cutoff_year is None else df.filter(f"year >= {cutoff_year}")


def inherit_retention_cutoff(draft: Version, previous: Version | None) -> None:
    draft.facts[_RETENTION_CUTOFF_KEY] = get_retention_cutoff(previous)
