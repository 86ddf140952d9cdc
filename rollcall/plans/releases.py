"""Write the two tables of a release and record statistics in its ledger entry for downstream jobs."""

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.functions.sql import exprs
from rollcall.schema import TAXPAYERS
from rollcall.sources.presence import write_presence
from rollcall.sources.versions import Version


def write_release_taxpayers(draft: Version, taxpayers: DataFrame) -> DataFrame:
    """Write the taxpayer table, record the ``active`` and ``historical`` counts, and return the written table."""
    written = draft.write(TAXPAYERS, taxpayers)
    total, active = written.selectExpr("count(*)", "count_if(is_active)").first()
    draft.facts.update(total=total, active=active, historical=total - active)
    return written


def write_release_presence(draft: Version, presence: DataFrame) -> DataFrame:
    """Write the presence table, record its ``presence_rows`` and ``periods``, and return the written table."""
    written = write_presence(draft, presence)
    counts_by_period = dict(written.groupBy(*exprs(period())).count().collect())
    draft.facts.update(
        presence_rows=sum(counts_by_period.values()), periods=sorted(counts_by_period)
    )
    return written
