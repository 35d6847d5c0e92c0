"""Find runs of consecutive rows (gaps and islands) without sorting an entire key in one task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwright.session import materialize

_CUTS_PER_PARTITION = 8


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_breaker: str,
    condition: Column,
    rows_per_task: int = 500_000,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows that satisfy ``condition``.

    The result has the keys, ``run_length``, ``started_at`` and ``ended_at``, which is the time of the
    first row after the run, or null if there is none.

    Each key is range-partitioned into slices using a bounded random sample, so a hot key spans many slices,
    even within one timestamp. Runs are found per slice, and only the two partial runs at each slice's
    boundaries are merged across slices. The sample affects only load balancing, not the result.

    Rows are counted first so that each task sorts about ``rows_per_task`` rows: the task count grows
    with the input while the task size stays the same.
    """
    spark = df.sparkSession
    num_tasks = max(
        ceil(df.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
    # Spark compares the first sort column fastest, so lead with a hash of the keys.
    hashed = df.select(
        F.xxhash64(*keys).alias("hash"),
        time_col,
        tie_breaker,
        *keys,
        condition.alias("holds"),
    )
    sort_key = F.struct(time_col, tie_breaker)
    sample_size = _CUTS_PER_PARTITION * max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sample = hashed.select(
        F.xxhash64(sort_key).alias("draw"), "hash", time_col, tie_breaker
    ).orderBy("draw")
    split_points = (
        sample.limit(sample_size)
        .groupBy("hash")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("cuts"))
    )
    sliced = _with_slice_index(
        hashed.join(F.broadcast(materialize(split_points)), "hash", "left"),
        sort_key,
        sample_size,
    )
    slice_keys = ["hash", "slice", *keys]
    single_row_runs = sliced.repartition(num_tasks, *slice_keys).withColumns(
        {
            "run_length": F.col("holds").cast("int"),
            "started_at": F.when(F.col("holds"), F.col(time_col)),
            "ended_at": F.when(~F.col("holds"), F.col(time_col)),
        }
    )
    is_unsplit_key = F.col("slice").isNull()
    partial_runs = _merge_partial_runs(
        single_row_runs,
        slice_keys,
        [time_col, tie_breaker],
        "piece",
        stands_alone=is_unsplit_key,
    )

    is_complete = is_unsplit_key | (
        (F.col("piece") > 0) & F.col("ended_at").isNotNull()
    )
    tagged = partial_runs.withColumn(
        "apart", F.when(is_complete, F.struct("slice", "piece"))
    )
    run_keys = ["hash", *keys, "apart"]
    runs = _merge_partial_runs(
        tagged.repartition(num_tasks, *run_keys),
        run_keys,
        ["slice", "piece"],
        "run",
        stands_alone=F.lit(True),
    )
    return runs.filter(F.col("run_length") > 0).select(
        *keys, "run_length", "started_at", "ended_at"
    )


def _with_slice_index(
    df: DataFrame, sort_key: Column, max_split_points: int
) -> DataFrame:
    """Add ``slice``, the number of sorted ``cuts`` below ``sort_key``, by binary search. Null if ``cuts`` is null."""
    df = df.withColumn("slice", F.when(F.col("cuts").isNotNull(), 0))
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = F.col("slice") + (1 << bit)
        df = df.withColumn(
            "slice",
            F.when(F.get("cuts", candidate - 1) < sort_key, candidate).otherwise(
                F.col("slice")
            ),
        )
    return df


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    run_id_col: str,
    stands_alone: Column,
) -> DataFrame:
    """Merge each closed partial run with the open-ended ones immediately before it.

    Most rows are empty partial runs that close nothing; they are filtered out first to keep the aggregation
    small. A group's first row may close a run from another group, unless ``stands_alone`` is true.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    may_end_run = F.coalesce(
        F.lag(F.col("ended_at").isNull()).over(window), ~stands_alone
    )
    return (
        partial_runs.withColumns(
            {
                run_id_col: F.count("ended_at").over(preceding_frame),
                "may_end_run": may_end_run,
            }
        )
        .filter(F.col("may_end_run") | (F.col("run_length") > 0))
        .groupBy(*keys, run_id_col)
        .agg(
            F.sum("run_length").alias("run_length"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )
