"""Truncate UTC timestamps to calendar buckets. Avoids ``date_trunc``, which depends on the session time zone."""


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def truncate_to_week(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"trunc(date({timestamp}), 'week')"
