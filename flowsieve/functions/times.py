"""UTC calendar arithmetic that ignores the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned period of ``period_seconds``."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / period_seconds) * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))
