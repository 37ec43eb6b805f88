"""Date helpers that are independent of the session time zone."""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def month_of(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def quarter_of(date: str) -> str:
    """Truncate a date to the first day of its quarter."""
    return f"trunc({date}, 'quarter')"


def week_of(date: str) -> str:
    """Truncate a date to the start of its week (Monday)."""
    return f"trunc({date}, 'week')"


def month_number(date: str) -> str:
    """Return a sequential month index for calendar-month differences, ignoring the day."""
    return f"(year({date}) * 12 + month({date}))"
