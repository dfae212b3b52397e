"""UTC calendar arithmetic on epoch milliseconds.

These functions use integer arithmetic, so results do not depend on the session time zone, and
timestamps before 1970 map to the correct day.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
_EPOCH = date(1970, 1, 1)


def floor_to(ts_col: str, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_ms``, such as the start of the hour."""
    return col(ts_col) - pmod(col(ts_col), lit(interval_ms))


def hour_of_day(ts_col: str = "ts_ms") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (pmod(col(ts_col), lit(DAY_MS)) / HOUR_MS).cast("int")


def epoch_day(ts_col: str = "ts_ms") -> Column:
    """Return the UTC date as days since 1970-01-01."""
    return (floor_to(ts_col, DAY_MS) / DAY_MS).cast("int")


def utc_date(ts_col: str = "ts_ms") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(ts_col))


def weekday(ts_col: str = "ts_ms") -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return pmod(epoch_day(ts_col) + _EPOCH.weekday(), lit(7))


def week_start_day(ts_col: str = "ts_ms") -> Column:
    """Return the Monday that starts the UTC week, as days since 1970-01-01."""
    return epoch_day(ts_col) - weekday(ts_col)


def days_between(start_ts_col: str, end_ts_col: str) -> Column:
    """Return the difference in UTC calendar days; 23:59 to 00:01 counts as 1."""
    return epoch_day(end_ts_col) - epoch_day(start_ts_col)


def midnight_ms(day: date) -> int:
    """Return 00:00 UTC on the given date in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS
