"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

import time
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

BATCH_INTERVAL_MS = 5 * SECOND_MS


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the whole BIGINT range."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def now_ms() -> int:
    return time.time_ns() // 1_000_000


def start_ms(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def day_of_ms(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def hour_of_ms(epoch_ms: Column) -> Column:
    return F.timestamp_millis(floor_to(epoch_ms, HOUR_MS))


def day_of(timestamp: Column | str) -> Column:
    return day_of_ms(F.unix_millis(timestamp))


def hour_of(timestamp: Column | str) -> Column:
    return hour_of_ms(F.unix_millis(timestamp))


def to_epoch_minutes(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the epoch."""
    return floor_div(F.unix_millis(timestamp), MINUTE_MS)


def batch_time(
    arrived_at: Column | str, interval_ms: int = BATCH_INTERVAL_MS
) -> Column:
    """Return the first batch boundary at or after ``arrived_at``, in epoch milliseconds."""
    arrived_ms = F.unix_millis(arrived_at)
    return arrived_ms + F.pmod(-arrived_ms, F.lit(interval_ms))


def parse_timestamp_ms(timestamp_ms: Column) -> Column:
    """Parse a post's timestamp as epoch milliseconds; null unless it is 1 to 13 ASCII digits."""
    return F.when(
        timestamp_ms.rlike(r"\A[0-9]{1,13}\z"), timestamp_ms.try_cast("bigint")
    )
