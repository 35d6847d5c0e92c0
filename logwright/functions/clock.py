"""Wall-clock arithmetic on ``timestamp_ntz``.

Log timestamps have no time zone. Spark's ``date_trunc`` and ``unix_seconds`` would apply the
session time zone, so these helpers compute offsets from a fixed origin instead.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Midnight on a Monday that precedes every log timestamp, so integer division always rounds down.
_ORIGIN = datetime(1, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def utc_today() -> date:
    return utc_now().date()


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_divide_interval(interval: Column, step: timedelta) -> Column:
    """Divide ``interval`` by ``step``, truncating the result to an integer."""
    return F.call_function("div", interval, F.lit(step))


def time_bucket(timestamp: str | Column, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``. Adjacent buckets have consecutive indexes."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return floor_divide_interval(timestamp - timestamp_ntz_lit(_ORIGIN), bucket_size)


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a bucket; the inverse of ``time_bucket``."""
    return timestamp_ntz_lit(_ORIGIN) + F.lit(bucket_size) * bucket_index


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def day_number(day: str | Column) -> Column:
    """Convert a date to days since the Unix epoch, for window frames that span calendar days."""
    return F.unix_date(day)


def log_date_in(days: Collection[date]) -> Column:
    """Check whether ``log_date`` is one of ``days``."""
    return F.col("log_date").isin(
        [F.expr(f"DATE '{day.isoformat()}'") for day in sorted(days)]
    )


def logged_at_or_after(timestamp: datetime) -> Column:
    """Check ``log_time >= timestamp``, with a ``log_date`` predicate so that whole days can be pruned."""
    return (F.col("log_date") >= timestamp.date()) & (
        F.col("log_time") >= timestamp_ntz_lit(timestamp)
    )


def logged_before(timestamp: datetime) -> Column:
    """Check ``log_time < timestamp``, with a ``log_date`` predicate so that whole days can be pruned."""
    return (F.col("log_date") <= timestamp.date()) & (
        F.col("log_time") < timestamp_ntz_lit(timestamp)
    )
