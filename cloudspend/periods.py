"""Date windows used as job parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudspend.functions.columns import as_column
from cloudspend.functions.dates import utc_midnight


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateWindow:
    """A half-open date range, ``[start, end)``. It may be empty."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def month_to_date(cls, today: date) -> DateWindow:
        """Return the current month through yesterday, which is empty on the first of the month."""
        return cls(month_start(today), today)

    @classmethod
    def month_of(cls, day: date) -> DateWindow:
        """Return the full calendar month containing ``day``."""
        return cls(month_start(day), month_start(day, 1))

    @classmethod
    def days_before(cls, end: date, days: int) -> DateWindow:
        """Return a window of ``days`` days ending at ``end`` (exclusive)."""
        return cls(end - timedelta(days), end)

    @property
    def days(self) -> int:
        """The number of days in the window."""
        return (self.end - self.start).days

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the window."""
        return sorted(
            {month_start(self.start + timedelta(offset)) for offset in range(self.days)}
        )

    def holds_day(self, day: Column | str) -> Column:
        """Return a predicate for dates within the window. It evaluates to null for a null date."""
        day = as_column(day)
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))

    def holds_time(self, timestamp: Column | str) -> Column:
        """Return a predicate for timestamps whose UTC date is in the window. Supports pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= utc_midnight(F.lit(self.start))) & (
            timestamp < utc_midnight(F.lit(self.end))
        )
