"""Repairs for unambiguous formatting errors in raw records. Nothing is guessed or dropped."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwright.functions.arrays import let
from logwright.functions.clock import SECOND, timestamp_ntz_lit, week_start
from logwright.functions.json_text import (
    get_field,
    mark_strings,
    unmark_string,
    parse_json_object,
)
from logwright.sources.tables import RECORD_KEYS

_UNIX_SECONDS = r"\A([0-9]{10})(?:\.[0-9]+)?\z"
_UNIX_MILLISECONDS = r"\A(1[0-9]{9})[0-9]{3}\z"
_UNIX_EPOCH = datetime(1970, 1, 1)
_WEEK_DATE = r"\A([0-9]{4})-?W([0-5][0-9])-?([1-7])(?![0-9])"

# Regex replacements that normalize timestamps to the ISO 8601 extended format.
_TIMESTAMP_REPLACEMENTS = {
    r"(?:z| UTC)\z": "Z",
    r"([T ][0-9:.]++[+-][0-9]{2})\z": "$1:00",
    r"\A([0-9]{4})-([0-9])-": "$1-0$2-",
    r"\A([0-9]{4}-[0-9]{2})-([0-9])(?![0-9])": "$1-0$2",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])": "$1-$2-$3",
    r"([T ][0-9]{2})([0-9]{2})([0-9]{2})": "$1:$2:$3",
    r"([T ][0-9]{2})([0-9]{2})(?!:)": "$1:$2",
}
_DAY_FIRST_REPLACEMENTS = {r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})": "$3-$2-$1"}
_DIALECT_REPLACEMENTS = {r" ?(?:UTC|GMT)\z": "Z", r"(:[0-9]{2}),(?=[0-9])": "$1."}


def repaired(text: Column, day_first: bool = False, dialects: bool = True) -> Column:
    """Normalize a record's timestamp to ISO 8601 and strip its response time unit; null unless it is a JSON object.

    Supports Unix seconds, the ISO 8601 basic and week date formats, hour-only offsets, ``z`` and
    `` UTC``, single-digit months and days, and spaces around the timestamp. ``dialects`` adds Unix
    milliseconds, ``GMT``, a decimal comma and spaces around numbers. A date like 04/01/2025 is
    ambiguous, so it is parsed only if the caller sets ``day_first``.
    """
    replacements = (
        (_DAY_FIRST_REPLACEMENTS if day_first else {})
        | (_DIALECT_REPLACEMENTS if dialects else {})
        | _TIMESTAMP_REPLACEMENTS
    )
    # Normalize only JSON strings, since the unquoted number 20250401 is not a date.
    timestamp_text = F.trim(
        unmark_string(parse_json_object(mark_strings(text), ["timestamp"])["timestamp"])
    )
    for pattern, replacement in replacements.items():
        timestamp_text = F.regexp_replace(timestamp_text, pattern, replacement)

    def repair_record(fields: Column) -> Column:
        record = {key: get_field(fields, key) for key in RECORD_KEYS}
        unix_time = record["timestamp"]
        duration = record["response_time_ms"]
        if dialects:
            unix_time = F.regexp_replace(F.trim(unix_time), _UNIX_MILLISECONDS, "$1")
            duration = F.trim(duration)
        record["timestamp"] = F.coalesce(
            _from_unix_seconds(unix_time), let(timestamp_text, _convert_iso_week_date)
        )
        record["response_time_ms"] = F.regexp_replace(duration, r" ?ms\z", "")
        return F.when(
            fields.isNotNull(),
            F.to_json(F.struct(*[value.alias(key) for key, value in record.items()])),
        )

    return let(parse_json_object(text, RECORD_KEYS), repair_record)


def _from_unix_seconds(text: Column) -> Column:
    seconds = F.regexp_extract(text, _UNIX_SECONDS, 1).try_cast("bigint")
    return (timestamp_ntz_lit(_UNIX_EPOCH) + F.lit(SECOND) * seconds).cast("string")


def _convert_iso_week_date(text: Column) -> Column:
    """Convert a leading ISO week date to a calendar date, provided the week exists in that year."""
    year, week, weekday = (
        F.regexp_extract(text, _WEEK_DATE, group).try_cast("int") for group in (1, 2, 3)
    )
    day = F.date_add(
        week_start(F.make_date(year, F.lit(1), F.lit(4))), 7 * (week - 1) + weekday - 1
    )
    converted = F.concat(day.cast("string"), F.regexp_replace(text, _WEEK_DATE, ""))
    return F.when(F.weekofyear(day) == week, converted).otherwise(text)
