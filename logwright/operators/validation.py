"""Parse raw JSON into typed log records and tag invalid ones with a rejection reason.

Both parsers add the seven record columns, ``log_date``, ``reason``, ``file_status`` and, for rejected
rows, ``raw_text``. They need no shuffle and also support streaming DataFrames.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions import json_text, record_fields
from logwright.sources.tables import (
    LENGTH_LIMITS,
    RECORD_COLUMNS,
    RECORD_KEYS,
    REQUIRED_KEYS,
)

# Rejection reasons, in order of precedence.
INVALID_JSON = "invalid_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_REQUIRED = "missing_required"
BAD_TIMESTAMP = "bad_timestamp"
NULL_REQUIRED = "null_required"
TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"
FILE_REFUSED = "file_refused"
REASONS = (
    INVALID_JSON,
    NOT_AN_OBJECT,
    MISSING_REQUIRED,
    BAD_TIMESTAMP,
    NULL_REQUIRED,
    TOO_LONG,
    BAD_NUMBER,
    FILE_REFUSED,
)

# File statuses: read successfully, or the cause of the failure.
READ = "read"
MISSING = "missing"
ROOT_NOT_LIST = "root_not_list"
FILE_ERRORS = (MISSING, INVALID_JSON, ROOT_NOT_LIST)

_NUMBER_KEYS = ("response_time_ms", "status_code")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, which must be exactly one record. Returns one row per line."""
    text, fields = F.col("raw_text"), F.col("fields")
    # Keep this second parse in a branch: as the first condition, it would run for every line.
    parse_error = F.when(json_text.is_json(text), NOT_AN_OBJECT).otherwise(INVALID_JSON)
    return _finalize_entries(
        lines.withColumnRenamed("line_text", "raw_text")
        .withColumns(
            {
                "file_status": F.lit(READ),
                "fields": json_text.parse_json_object(text, RECORD_KEYS),
            }
        )
        .withColumns(_string_columns(fields))
        .withColumns(_typed_columns(F.col))
        .withColumn("reason", _validation_error(fields, F.col))
        .withColumn(
            "reason",
            F.when(fields.isNull(), parse_error).otherwise(
                _resolve_reason(F.col("reason"), text)
            ),
        )
        .drop("fields")
    )


def parse_files(files: DataFrame, all_or_nothing: bool = False) -> DataFrame:
    """Parse ``file_text``, which must be exactly one array of records.

    Returns one row per element, with its 1-based position in ``entry_no``. A file with no elements
    produces one row with a null ``entry_no``. That row's reason is the file status, unless the file
    is a valid empty array.

    With ``all_or_nothing``, an element that violates the table's constraints rejects its entire file.
    Each file is validated before it is exploded, and is parsed again only if it has an invalid element.
    """
    text = F.col("file_text")
    objects = F.col("array.objects")
    status = F.col("file_status")

    def build_verdict(error: Column, element: Column) -> Column:
        return _as_struct(
            {"reason": _resolve_reason(error, element), "raw_text": element}
        )

    errors = F.zip_with(
        objects,
        "records",
        lambda fields, record: _validation_error(fields, record.getField),
    )
    verdicts = F.zip_with(
        "faults", json_text.get_raw_elements(text, F.col("array")), build_verdict
    )
    file_status = (
        F.when(objects.isNotNull(), READ)
        .when(text.isNull(), MISSING)
        .when(json_text.is_json(text), ROOT_NOT_LIST)
        .otherwise(INVALID_JSON)
    )
    is_file_rejected = (
        F.exists("verdicts", _rejects_whole_file) if all_or_nothing else F.lit(False)
    )
    entries = (
        files.withColumn("array", json_text.parse_json_array(text, RECORD_KEYS))
        .withColumn("records", F.transform(objects, _record_struct))
        .withColumns({"faults": errors, "file_status": file_status})
        .withColumn("verdicts", F.when(F.array_max("faults").isNotNull(), verdicts))
        .withColumn(
            "file_reason",
            F.when(status != READ, status).when(is_file_rejected, FILE_REFUSED),
        )
    )
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    zipped = F.arrays_zip(
        "records", F.coalesce("verdicts", F.array()).alias("verdicts")
    )
    entries = entries.select(
        *passthrough_cols,
        status,
        "file_reason",
        F.when(status != READ, text).alias("file_text"),
        zipped.alias("entries"),
    ).select("*", F.posexplode_outer("entries").alias("place", "entry"))
    return _finalize_entries(
        entries.select(
            *passthrough_cols,
            status,
            (F.col("place") + 1).alias("entry_no"),
            F.coalesce("entry.verdicts.raw_text", text).alias("raw_text"),
            "entry.records.*",
            F.coalesce("entry.verdicts.reason", "file_reason").alias("reason"),
        )
    )


def is_valid() -> Column:
    """Return whether a parsed row is a valid record for staging."""
    return F.col("log_time").isNotNull() & F.col("reason").isNull()


def rejection_reason() -> Column:
    """Return a parsed row's rejection reason, or null if it is a placeholder for an unreadable file."""
    return F.when(F.col("file_status") == READ, F.col("reason"))


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows through a no-op generator so Catalyst cannot inline the parsing into downstream filters."""
    return df.select(F.inline(F.array(F.struct("*"))))


def _string_columns(fields: Column) -> dict[str, Column]:
    """Extract the record columns from an entry's ``fields`` as strings."""
    return {
        name: json_text.get_field(fields, key)
        for name, key in zip(RECORD_COLUMNS, RECORD_KEYS)
    }


def _typed_columns(get_string: Callable[[str], Column]) -> dict[str, Column]:
    """Parse the timestamp and numeric record columns.

    Each uses its input several times. Unless ``get_string`` returns a plain column, the generated code is too large for the JIT.
    """
    numeric_cols = {
        key: record_fields.parse_rounded_int(get_string(key)) for key in _NUMBER_KEYS
    }
    return {"log_time": record_fields.log_time(get_string("log_time")), **numeric_cols}


def _record_struct(fields: Column) -> Column:
    string_cols = _string_columns(fields)
    return _as_struct(string_cols | _typed_columns(string_cols.get))


def _as_struct(columns: dict[str, Column]) -> Column:
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def _validation_error(fields: Column, get_column: Callable[[str], Column]) -> Column:
    """Return the first validation error detectable from an entry's ``fields`` and record columns, or null."""
    too_long = [
        F.length(get_column(name)) > limit for name, limit in LENGTH_LIMITS.items()
    ]
    not_numeric = [
        fields[key].isNotNull() & get_column(key).isNull() for key in _NUMBER_KEYS
    ]
    return (
        F.when(fields.isNull(), NOT_AN_OBJECT)
        .when(get_column("log_time").isNull(), BAD_TIMESTAMP)
        .when(
            get_column("service").isNull() | get_column("log_level").isNull(),
            NULL_REQUIRED,
        )
        .when(reduce(or_, too_long), TOO_LONG)
        .when(reduce(or_, not_numeric), BAD_NUMBER)
    )


def _resolve_reason(error: Column, text: Column) -> Column:
    """Distinguish a missing key from a null value, re-parsing ``text`` only when a required column is null."""
    is_missing_key = (
        F.size(F.array_except(F.lit(list(REQUIRED_KEYS)), F.json_object_keys(text))) > 0
    )
    needs_key_check = F.coalesce(error.isin(BAD_TIMESTAMP, NULL_REQUIRED), F.lit(False))
    return F.when(needs_key_check & is_missing_key, MISSING_REQUIRED).otherwise(error)


def _rejects_whole_file(verdict: Column) -> Column:
    """Return whether an element causes an all-or-nothing load to reject its entire file.

    Such a load skips elements that are clearly not records: strings, arrays, and objects without the
    required keys or a valid timestamp. A record that violates the table's constraints, or a bare number,
    boolean or null, indicates a faulty producer.
    """
    reason = verdict["reason"]
    is_bare_scalar = (reason == NOT_AN_OBJECT) & ~F.substring(
        verdict["raw_text"], 1, 1
    ).isin('"', "[")
    return reason.isin(NULL_REQUIRED, TOO_LONG, BAD_NUMBER) | is_bare_scalar


def _finalize_entries(entries: DataFrame) -> DataFrame:
    return with_optimizer_barrier(entries).withColumns(
        {
            "log_date": F.when(is_valid(), F.to_date("log_time")),
            "raw_text": F.when(F.col("reason").isNotNull(), F.col("raw_text")),
        }
    )
