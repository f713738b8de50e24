"""Default business dates. These are fixed so that results never depend on the system clock."""

from datetime import date, timedelta

ONE_DAY = timedelta(days=1)

# The reporting date and the date of the latest drop before it.
TODAY = date(2026, 6, 19)
RUN_DATE = TODAY - ONE_DAY

# The earliest feed drop, the first date covered by the load logs, and the start date for new watermarks.
FIRST_DROP_DATE = date(2025, 11, 20)
FIRST_LOGGED_DATE = date(2026, 6, 5)
FIRST_RUN_DATE = date(2026, 6, 16)

# Dates on which the master data feeds delivered full snapshots instead of incremental changes.
FULL_SNAPSHOT_DATES = (
    date(2025, 11, 20),
    date(2026, 2, 1),
    date(2026, 4, 1),
    date(2026, 6, 18),
)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date`` inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def month_before(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    previous_month_end = day.replace(day=1) - ONE_DAY
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))
