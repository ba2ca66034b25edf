"""Date and timestamp expressions. Dates are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloudspend.functions.columns import as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for other formats and invalid dates.

    A cast alone would also accept ``2024-03``, ``2024-3-1`` and trailing text.
    """
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def year_and_month(day: Column | str) -> tuple[Column, Column]:
    """Extract the ``year`` and ``month`` columns from a date."""
    return F.year(day).alias("year"), F.month(day).alias("month")


def date_range_array(start: Column, end: Column) -> Column:
    """Return the dates in ``[start, end)`` as an array, or null if the range is empty."""
    return F.when(start < end, F.sequence(start, F.date_sub(end, 1)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours elapsed from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
