"""Exact percentiles of integers per key, computed from value counts rather than raw rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.operators.ordering import with_running_aggregates


def plan_unsplit_key_tasks(
    df: DataFrame, value_col: str, rows_per_task: int = 250_000
) -> int | None:
    """Return the task count for ``cumulative_counts`` with unsplit keys, or None if a key may not fit in one task.

    The value column's cardinality bounds the number of counts per key, so only that column is scanned.
    The cardinality estimate affects only the plan, not the result.
    """
    total_rows, distinct_count = df.agg(
        F.count(value_col), F.approx_count_distinct(value_col)
    ).first()
    if distinct_count > rows_per_task:
        return None
    return max(
        ceil(total_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, num_tasks: int | None = None
) -> DataFrame:
    """Return one row per key and value, with ``rows``, ``rows_so_far`` and ``rows_overall``.

    Equal values are pre-aggregated before the shuffle. Group the result by the keys and aggregate it
    with ``percentile``.

    By default, keys are split into chunks of values. If ``num_tasks`` is given, the counts are repartitioned
    by key instead, so neither the running count nor grouping by the keys needs another shuffle.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    if num_tasks is None:
        return with_running_aggregates(counts, keys, value_col, {"rows": F.sum})
    return with_running_aggregates(
        counts.repartition(num_tasks, *keys),
        keys,
        value_col,
        {"rows": F.sum},
        chunk_bits=None,
    )


def percentile(value_col: str, percent: int, among: Column | None = None) -> Column:
    """Build a nearest-rank percentile aggregate: rank ``ceil(percent * n / 100)`` of n ascending values."""
    reaches_rank = F.col("rows_so_far") * 100 >= F.col("rows_overall") * percent
    return F.min(
        F.when(
            reaches_rank if among is None else among & reaches_rank, F.col(value_col)
        )
    )
