"""Column expressions for text matching, hashing, and parsing endpoints and log messages."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers and look-behinds keep matching linear-time on 30 KB stack traces.
_NUMERIC_SEGMENT = r"(?<![^/])[0-9]++(?![^/])"
_FIRST_LINE = r"\A[^\r\n]*+"
_TOKEN_WITH_DIGIT = r"(?<!\p{Alnum})\p{Alpha}*+[0-9]\p{Alnum}*+"
_NAME_VALUE_TOKEN = r"(?<![^ \t\r\n])[A-Za-z_][A-Za-z0-9_]*+=[^ \t\r\n]*+"


def normalize_endpoint(endpoint: Column) -> Column:
    """Strip the query string and replace each numeric path segment with ``:id``."""
    return F.regexp_replace(
        F.substring_index(endpoint, "?", 1), _NUMERIC_SEGMENT, ":id"
    )


def mask_ids(text: Column) -> Column:
    """Replace each ASCII alphanumeric token that contains a digit with ``#``."""
    return F.regexp_replace(text, _TOKEN_WITH_DIGIT, "#")


def message_signature(message: Column) -> Column:
    """Return a message's first line with ids masked, omitting the stack trace, which varies between runs."""
    return mask_ids(F.regexp_extract(F.coalesce(message, F.lit("")), _FIRST_LINE, 0))


def extract_name_value_pairs(message: Column) -> Column:
    """Extract a message's ``name=value`` tokens as ``(key, value)`` structs, in order."""

    def parse_pair(token: Column) -> Column:
        value = F.substr(token, F.instr(token, "=") + 1)
        return F.struct(
            F.substring_index(token, "=", 1).alias("key"), value.alias("value")
        )

    return F.transform(
        F.regexp_extract_all(message, F.lit(_NAME_VALUE_TOKEN), 0), parse_pair
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, for use as a compact join or grouping key for long text."""
    return F.unhex(F.sha2(text, 256))


def fingerprint(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the columns. Not cryptographic, but cheap enough for every log row."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = [F.isnull(column) for column in columns]
    return F.struct(
        *[
            F.xxhash64(F.lit(half), *null_flags, *columns).alias(half)
            for half in ("high", "low")
        ]
    )


def matches_optional_filters(**filters: str | None) -> Column:
    """Check that each named column equals its filter value, ignoring filters that are ``None`` or empty."""
    return reduce(
        and_,
        [F.col(name) == value for name, value in filters.items() if value],
        F.lit(True),
    )


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(substring))
