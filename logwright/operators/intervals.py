"""Sessionization and overlap statistics for intervals."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.functions.rollup import sum_columns

# Skewed chunks are tracked by hash bucket to bound the size of the list collected to the driver.
_BUCKETS = 2**14


def with_chain_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int | timedelta,
) -> DataFrame:
    """Sessionize intervals into chains and add ``chain_start``, the earliest start in each chain.

    An interval extends its key's chain if it starts at most ``max_gap`` after the latest preceding
    end. Each key is sorted in a single task, so pre-aggregate the intervals into fixed time buckets:
    their count then scales with the time range rather than the data volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_chain = F.coalesce(
        F.col(start_col) - prev_max_end > F.lit(max_gap), F.lit(True)
    )
    marked = intervals.withColumn("chain_start", F.when(starts_chain, F.col(start_col)))
    return marked.withColumn("chain_start", F.max("chain_start").over(window))


def compute_overlap_stats(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    chunk_bits: int = 20,
    rows_per_task: int = 125_000,
) -> DataFrame:
    """Compute overlap statistics for each key's integer intervals ``[start_col, end_col)``.

    Returns the ``interval_count``, the ``peak`` concurrency, the first position ``peak_at`` where that
    peak occurs, and the total length ``covered`` by at least one interval.

    Runs a sweep line over chunks of ``2 ** chunk_bits`` positions. Each interval is shuffled as one row to
    its start chunk, and as another to its end chunk if that differs. Only per-chunk summaries are merged,
    so no single task sweeps an entire hot key.

    Rows are first counted per chunk to target about ``rows_per_task`` rows per task. Chunks above that
    limit are read separately and pre-aggregated by position before the shuffle, so no single task receives
    all rows of a hot position either. The counts affect only the plan, not the result.
    """
    chunk_size = 2**chunk_bits
    start_chunk = F.shiftright(start_col, chunk_bits)
    end_chunk = F.shiftright(end_col, chunk_bits)
    chunk_ids = F.when(
        start_chunk < end_chunk, F.array(start_chunk, end_chunk)
    ).otherwise(F.array(start_chunk))
    offset = F.col(start_col) - F.col("chunk") * chunk_size
    length = F.col(end_col) - F.col(start_col)
    segments = intervals.withColumn("chunk", F.explode(chunk_ids)).select(
        "chunk", *keys, length.alias("length"), offset.alias("offset")
    )

    bucket = F.pmod(F.xxhash64("chunk", *keys), F.lit(_BUCKETS))
    counts = segments.groupBy("chunk", *keys).count()
    total_rows, skewed_buckets = counts.agg(
        F.sum("count"), F.collect_set(F.when(F.col("count") > rows_per_task, bucket))
    ).first()
    num_tasks = max(
        ceil((total_rows or 0) / rows_per_task),
        intervals.sparkSession.sparkContext.defaultParallelism,
    )

    unskewed = segments.filter(~bucket.isin(skewed_buckets)).repartition(
        num_tasks, "chunk", *keys
    )
    chunks = _sweep_chunks(_boundary_events(unskewed, chunk_size), keys, chunk_size)
    if skewed_buckets:
        by_position = _boundary_events(
            segments.filter(bucket.isin(skewed_buckets)), chunk_size
        ).groupBy("chunk", *keys, "at")
        events = by_position.agg(*sum_columns("change", "opened", "entered"))
        chunks = chunks.unionByName(_sweep_chunks(events, keys, chunk_size))
    return _merge_chunks(chunks, keys, chunk_size)


def _boundary_events(segments: DataFrame, chunk_size: int) -> DataFrame:
    """Emit a start and an end event for each segment, clamped to its chunk's boundaries.

    A start event sets ``opened``, and also ``entered`` if the interval started in an earlier chunk.
    """
    start = F.col("offset")
    end = F.col("offset") + F.col("length")
    opened = F.col("opened")
    endpoints = F.array(
        F.when(end > chunk_size, chunk_size).otherwise(end),
        F.when(start < 0, 0).otherwise(start),
    )
    events = segments.select("*", F.posexplode(endpoints).alias("opened", "at"))
    entered = F.when(start < 0, opened).otherwise(0)
    return events.withColumns({"change": 2 * opened - 1, "entered": entered}).drop(
        "offset", "length"
    )


def _sweep_chunks(events: DataFrame, keys: Sequence[str], chunk_size: int) -> DataFrame:
    """Summarise the intervals that start or end in each chunk. ``left`` counts those ending in a later chunk."""
    position = F.col("at")
    concurrency = F.col("level")
    window = Window.partitionBy("chunk", *keys).orderBy("at")
    next_position = F.lead(position, default=chunk_size).over(window)
    swept = events.withColumns(
        {"level": F.sum("change").over(window), "length": next_position - position}
    )
    return swept.groupBy("chunk", *keys).agg(
        *sum_columns("opened", "entered"),
        F.sum(F.when(position == chunk_size, -F.col("change")).otherwise(0)).alias(
            "left"
        ),
        F.max(concurrency).alias("high"),
        F.min_by(position, F.struct(-concurrency, position)).alias("high_at"),
        F.sum(F.least(concurrency, F.lit(1)) * F.col("length")).alias("covered"),
    )


def _merge_chunks(chunks: DataFrame, keys: Sequence[str], chunk_size: int) -> DataFrame:
    """Merge each key's chunk summaries, adding intervals that span whole chunks or the gaps between them."""
    chunk = F.col("chunk")
    window = Window.partitionBy(*keys).orderBy("chunk")
    open_after = F.sum(F.col("left") - F.col("entered")).over(window)
    spanning_count = open_after - F.col("left")
    covered_inside = F.when(spanning_count > 0, chunk_size).otherwise(F.col("covered"))
    covered_after = F.when(
        open_after > 0, (F.lead(chunk).over(window) - chunk - 1) * chunk_size
    ).otherwise(0)
    adjusted = chunks.withColumns(
        {
            "high": spanning_count + F.col("high"),
            "high_at": chunk * chunk_size + F.col("high_at"),
            "covered": covered_inside + covered_after,
        }
    )
    return adjusted.groupBy(*keys).agg(
        F.sum(F.col("opened") - F.col("entered")).alias("interval_count"),
        F.max("high").alias("peak"),
        F.min_by("high_at", F.struct(-F.col("high"), "high_at")).alias("peak_at"),
        *sum_columns("covered"),
    )
