"""Calendar of loaded months, i.e. those with at least one row. Other months are unknown, not empty."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.functions.periods import period
from rollcall.functions.sql import numbers

# Sentinel for the latest period of an empty table. Sorts before every real period.
NO_PERIOD = -1

# Maximum span of the dense month-to-slot lookup array. Longer spans, caused by outlier years, use a linear search.
_MAX_LOOKUP_MONTHS = 1200


def get_latest_period(rows: DataFrame, year: str = "year", month: str = "month") -> int:
    """Return the latest period in ``rows``, or ``NO_PERIOD`` if there is none."""
    return rows.selectExpr(
        f"coalesce(max({period(year, month)}), {NO_PERIOD})"
    ).first()[0]


@dataclass(frozen=True)
class Calendar:
    """Loaded months in ascending order. A month's *slot* is its 1-based index.

    The calendar grows by only twelve entries a year regardless of data volume, so it is collected to the
    driver and inlined into expressions as a literal to avoid joins. Analyses accept it as an optional
    argument and otherwise derive it with a scan. Each build stores it with its release.
    """

    periods: tuple[int, ...]

    @classmethod
    def of(cls, rows: DataFrame) -> "Calendar":
        period_rows = rows.selectExpr(period()).distinct().collect()
        return cls(tuple(sorted(row[0] for row in period_rows)))

    def __len__(self) -> int:
        return len(self.periods)

    @property
    def array(self) -> str:
        """The periods as a SQL array expression."""
        return numbers(self.periods)

    def slot_of(self, period_expr: str) -> str:
        """Build a SQL expression for the slot of ``period_expr``, or 0 if that month is not loaded."""
        if not self.periods or self.periods[-1] - self.periods[0] > _MAX_LOOKUP_MONTHS:
            return f"int(coalesce(array_position({self.array}, {period_expr}), 0))"
        slots = {month: slot for slot, month in enumerate(self.periods, 1)}
        first, last = self.periods[0], self.periods[-1]
        slots_by_offset = numbers(
            slots.get(month, 0) for month in range(first, last + 1)
        )
        return f"coalesce(get({slots_by_offset}, {period_expr} - {first}), 0)"

    def holds(self, year: str = "year", month: str = "month") -> str:
        """Build a SQL predicate that checks whether a year and month are in the calendar."""
        return f"({self.slot_of(period(year, month))} > 0)"

    def period_at(self, slot: str = "slot") -> str:
        """Build a SQL expression for the period at ``slot``, or null if it is out of range."""
        return f"get({self.array}, {slot} - 1)"

    def within(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the calendar's months. The year predicate is pushed down to the scan."""
        first_year = self.periods[0] // 12 if self.periods else 0
        return rows.filter(f"year >= {first_year} AND {self.holds()}")
