"""Block timestamp expressions. All use epoch arithmetic, so they are independent of the session time zone."""

MAX_EPOCH_SECONDS = 253_402_300_799


def block_time(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, or null outside the years 1970 to 9999."""
    return f"CASE WHEN {seconds} BETWEEN 0 AND {MAX_EPOCH_SECONDS} THEN timestamp_seconds({seconds}) END"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"
