"""Row numbers and running aggregates that avoid sorting a large window in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logwright.session import materialize_and_measure

# ``monotonically_increasing_id`` stores the row offset in the low 33 bits and the partition ID above them.
_ROW_OFFSET_BITS = 33

Aggregate = Callable[[str], Column]


def number_rows(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort rows across all executors and add a 1-based ``row_no``.

    The sorted rows are materialized, so row numbers are stable across task retries. Only one count per
    partition is collected to the driver.
    """
    partition_id = F.shiftright("row_no", _ROW_OFFSET_BITS).cast("int")
    sorted_df = df.orderBy(*order_by).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    sorted_df, metrics = materialize_and_measure(
        sorted_df, last=F.coalesce(F.max(partition_id), F.lit(0))
    )
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if metrics["last"]
        else {}
    )
    starts = accumulate(
        (partition_sizes.get(index, 0) for index in range(metrics["last"])), initial=1
    )
    start = F.expr(f"array({', '.join(f'{number}L' for number in starts)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        "row_no", start + F.col("row_no").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    )


def with_unique_ids(df: DataFrame, id_col: str, first: int) -> DataFrame:
    """Assign unique IDs starting from ``first`` in a single pass, allowing small gaps.

    IDs are interleaved across partitions, so their range is the largest partition's row count times the
    stride. The stride is four times the shuffle partition count, leaving room for Spark to split skewed ones.
    """
    stride = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return df.coalesce(stride).withColumn(
        id_col, row_offset * stride + F.spark_partition_id() + first
    )


def top_rows(df: DataFrame, limit: int, *order_by: str | Column) -> DataFrame:
    """Return the top ``limit`` rows with their ``row_no``. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, *order_by: str | Column
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``row_no``.

    Spark plans this filter as a group limit before the shuffle, so a hot group shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)
    return ranked.withColumn("row_no", F.col("row_no").cast("bigint"))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: dict[str, Aggregate],
    chunk_bits: int | None = 16,
) -> DataFrame:
    """Add running aggregates per key, up to and including each value of the integer ``position_col``.

    Each measure maps a column to ``F.sum``, ``F.min`` or ``F.max``, and adds ``<column>_so_far`` and
    ``<column>_overall``. Rows are aggregated within chunks of ``2 ** chunk_bits`` positions, padded with
    two summary rows for all preceding and following chunks. With one row per position, no task sorts
    more than one chunk of a hot key.

    With ``chunk_bits=None``, each key is a single chunk. This needs only one shuffle, and suits keys
    that are known to fit in one task.
    """
    if chunk_bits is None:
        return _accumulate(
            df, Window.partitionBy(*keys).orderBy(position_col), measures
        )

    chunked = df.withColumns(
        {"chunk": F.shiftright(position_col, chunk_bits), "side": F.lit(0)}
    )
    totals = chunked.groupBy(*keys, "chunk").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    )

    def build_summary(side: int) -> Column:
        window = Window.partitionBy(*keys).orderBy(F.col("chunk") * -side)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        aggregates = [
            agg_fn(name).over(frame).alias(name) for name, agg_fn in measures.items()
        ]
        return F.struct(
            F.lit(side).alias("side"),
            F.count("*").over(frame).alias("chunks"),
            *aggregates,
        )

    summaries = totals.select(
        *keys, "chunk", F.array(build_summary(-1), build_summary(1)).alias("both")
    )
    summaries = (
        summaries.select(*keys, "chunk", F.inline("both"))
        .filter(F.col("chunks") > 0)
        .drop("chunks")
    )

    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("side", position_col)
    padded = chunked.unionByName(summaries, allowMissingColumns=True)
    return (
        _accumulate(padded, chunk_window, measures)
        .filter(F.col("side") == 0)
        .drop("chunk", "side")
    )


def _accumulate(
    df: DataFrame, window: WindowSpec, measures: dict[str, Aggregate]
) -> DataFrame:
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running = {
        f"{name}_so_far": agg_fn(name).over(window) for name, agg_fn in measures.items()
    }
    overall = {
        f"{name}_overall": agg_fn(name).over(full_frame)
        for name, agg_fn in measures.items()
    }
    return df.withColumns(running | overall)
