"""Helpers built on Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside array
    functions, and parsing a string twice costs more than the rest of ingestion combined.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deduplicate_by_key(pairs: Column) -> Column:
    """Keep the last entry per key in an array of ``(key, value)`` structs. Output order is not guaranteed."""

    def keep_last_per_key(sorted_pairs: Column) -> Column:
        deduplicated = F.filter(
            sorted_pairs,
            lambda item, i: ~item["key"].eqNullSafe(F.get(sorted_pairs, i + 1)["key"]),
        )
        return deduplicated["pair"]

    def deduplicate(entries: Column) -> Column:
        indexed = F.transform(
            entries,
            lambda pair, i: F.struct(pair["key"].alias("key"), i, pair.alias("pair")),
        )
        has_duplicates = F.size(F.array_distinct(entries["key"])) < F.size(entries)
        return F.when(
            has_duplicates, let(F.sort_array(indexed), keep_last_per_key)
        ).otherwise(entries)

    return let(pairs, deduplicate)
