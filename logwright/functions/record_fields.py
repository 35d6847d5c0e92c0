"""Parsers that convert the string fields of a raw log record to typed values. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 as loggers write it: a date, then optionally hh[:mm[:ss[.digits]]] and a UTC offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_ZONE = rf"Z|[+-]{_HOUR}:?[0-5][0-9]"
_TIME = rf"[T ]{_HOUR}(?::[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
_TIMESTAMP = rf"\A({_DATE}(?:{_TIME}|\z))({_ZONE})?\z"
_WHOLE_SECONDS_LENGTH = len("YYYY-MM-DDThh:mm:ss")

_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def log_time(text: Column) -> Column:
    """Parse the wall-clock time. Fractional seconds and the UTC offset are dropped, with no rounding or conversion."""
    without_zone = F.regexp_extract(text, _TIMESTAMP, 1)
    return F.substring(without_zone, 1, _WHOLE_SECONDS_LENGTH).try_cast("timestamp_ntz")


def parse_utc_offset_minutes(text: Column) -> Column:
    """Return the timestamp's UTC offset in minutes, or null if it has none."""
    offset = F.replace(F.regexp_extract(text, _TIMESTAMP, 2), F.lit(":"))
    hhmm = F.replace(offset, F.lit("Z"), F.lit("0")).try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def parse_rounded_int(text: Column) -> Column:
    """Parse a decimal number and round it half away from zero; null if the result overflows an int."""
    # Check the magnitude as a double first, because a decimal cast would fully expand exponents like 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    rounded = F.when(magnitude < 0.25, 0).when(
        magnitude < 1e10, text.try_cast("decimal(18,0)").try_cast("int")
    )
    return F.when(text.rlike(_NUMBER), F.coalesce(text.try_cast("int"), rounded))
