"""Default dates and date windows for jobs, all derived from the current UTC date."""

from datetime import date, datetime, timedelta, timezone

from cloudspend.periods import DateWindow, month_start


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def days_ago(days: int) -> date:
    """Return the date ``days`` days before today."""
    return today() - timedelta(days)


def months_ago(months: int) -> date:
    """Return the first day of the month ``months`` months before the current one."""
    return month_start(today(), -months)


def resolve_recent_months_window(
    start: date | None, end: date | None, months: int
) -> DateWindow:
    """Default ``end`` to today and ``start`` to the first of the month ``months`` before ``end``."""
    end = end or today()
    return DateWindow(start or month_start(end, -months), end)


def resolve_year_to_date_window(start: date | None, end: date | None) -> DateWindow:
    """Default ``end`` to today and ``start`` to January 1 of the year containing ``end``."""
    return resolve_recent_months_window(start, end, (end or today()).month - 1)
