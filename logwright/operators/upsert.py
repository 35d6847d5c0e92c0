"""Upsert (insert or replace) rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` upserted and an ``outcome`` per row: inserted, replaced or kept.

    An update replaces the entire target row, including with nulls, and unmatched target rows are left
    unchanged. Both sides have one row per key, so the join cannot be skewed, and it reuses the
    partitioning of the aggregation that produced ``updates``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    old, new = F.col("old"), F.col("new")
    joined = target.select(*keys, F.struct(*value_cols).alias("old")).join(
        updates.select(*keys, F.struct(*value_cols).alias("new")), list(keys), "full"
    )
    outcome = (
        F.when(new.isNull(), KEPT).when(old.isNull(), INSERTED).otherwise(REPLACED)
    )
    columns = [
        name if name in keys else F.coalesce(new, old)[name].alias(name)
        for name in target.columns
    ]
    return joined.select(*columns, outcome.alias("outcome"))
