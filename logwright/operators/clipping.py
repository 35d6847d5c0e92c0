"""Exact iterative sigma clipping of 32-bit integers per key: remove outliers until convergence.

Each key's values are aggregated into a histogram whose number of cells is bounded regardless of row
count: small values get a cell each, and large values share a cell with nearby values. A task clips
the histogram locally until a clipping bound falls inside a cell. In that case, Spark makes another
pass over that key's values to rebuild the histogram within the new bounds.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from logwright.operators.lookup import Lookup
from logwright.session import materialize_and_measure, materialize_as_parquet

# Values share a cell if this many leading bits match, which gives under 300,000 cells per sign.
CELL_BITS = 15

_CLIP_RESULT_SCHEMA = StructType(
    [
        *[
            StructField(name, LongType())
            for name in ("kept_count", "low", "high", "rounds")
        ],
        StructField("mean", DoubleType()),
        StructField("is_done", BooleanType()),
    ]
)


def clip_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    min_rows: int,
    deviations: int,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Iteratively remove values more than ``deviations`` standard deviations from their key's mean.

    Returns one row per key with at least ``min_rows`` rows: its ``row_count``, the ``kept_count``, ``mean``,
    ``low`` and ``high`` of the remaining values, and ``rounds``, the number of iterations that removed values.
    """
    counts = df.select(
        key, F.col(value_col).cast("bigint").alias("value"), F.lit(1).alias("count")
    )
    histograms = (
        _build_histogram_cells(counts, key, cell_bits)
        .filter(F.col("row_count") >= min_rows)
        .withColumn("earlier", F.lit(0))
    )
    converged_dfs = []
    while True:
        results = histograms.select(
            key,
            "row_count",
            "earlier",
            _clip_cells("cells", F.lit(deviations)).alias("outcome"),
        )
        results = results.select(key, "row_count", "earlier", "outcome.*")
        results = results.withColumn(
            "rounds", (F.col("earlier") + F.col("rounds")).cast("int")
        ).drop("earlier")
        results, metrics = materialize_and_measure(
            results, unfinished=F.count_if(~F.col("is_done"))
        )
        converged_dfs.append(results.filter("is_done").drop("is_done"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.unionByName, converged_dfs)

        bounds = Lookup(results.filter("NOT is_done"), key)
        counts = counts.groupBy(key, "value").agg(F.sum("count").alias("count"))
        in_bounds = bounds.join(counts, spread_by="value", how="inner").filter(
            "value BETWEEN low AND high"
        )
        counts = materialize_as_parquet(in_bounds.select(*counts.columns))
        progress = bounds.table.select(
            key, "row_count", F.col("rounds").alias("earlier")
        )
        histograms = (
            _build_histogram_cells(counts, key, cell_bits)
            .drop("row_count")
            .join(progress, key)
        )


def _build_histogram_cells(counts: DataFrame, key: str, cell_bits: int) -> DataFrame:
    """Return each key's ``row_count`` and ascending ``cells``, with sums relative to each cell's ``base``."""
    value, count = F.col("value"), F.col("count")
    width = F.pow(
        2, F.greatest(F.length(F.bin(F.abs(value))) - cell_bits, F.lit(0))
    ).cast("bigint")
    offset = F.col("offset")
    cells = (
        counts.withColumn("offset", F.pmod(value, width))
        .groupBy(key, (value - offset).alias("base"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(count).alias("count"),
            F.sum(offset * count).alias("total"),
            F.sum((offset * offset).cast("decimal(19,0)") * count).alias("squares"),
        )
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("base", "low", "high", "count", "total", "squares"))
    )
    return cells.groupBy(key).agg(
        F.sum(count).alias("row_count"), sorted_cells.alias("cells")
    )


@F.arrow_udf(_CLIP_RESULT_SCHEMA)
def _clip_cells(cells: pa.Array, deviations: pa.Array) -> pa.Array:
    """Clip a batch of histograms. Runs in Python because the comparison exceeds Spark's decimal precision."""
    bases, lows, highs, counts, offsets, squares = (
        field.to_pylist() for field in cells.flatten().flatten()
    )
    cell_sums = [
        base * count + offset for base, count, offset in zip(bases, counts, offsets)
    ]
    cell_squares = [
        base * (total + offset) + int(square)
        for base, total, offset, square in zip(bases, cell_sums, offsets, squares)
    ]
    prefix_sums = [
        [0, *accumulate(column)] for column in (counts, cell_sums, cell_squares)
    ]

    def clip(start: int, stop: int, max_deviations: int) -> dict:
        rounds = 0
        while True:
            count, total, sum_of_squares = (
                prefix[stop] - prefix[start] for prefix in prefix_sums
            )
            # Keep a value if |count * value - total| <= threshold.
            threshold = isqrt(max_deviations**2 * (count * sum_of_squares - total**2))
            low = max(-((threshold - total) // count), lows[start])
            high = min((total + threshold) // count, highs[stop - 1])
            is_done = (low, high) == (lows[start], highs[stop - 1])
            rounds += not is_done
            start, stop = bisect_left(highs, low, start, stop), bisect_right(
                lows, high, start, stop
            )
            splits_cell = lows[start] < low or highs[stop - 1] > high
            if is_done or splits_cell:
                return dict(
                    kept_count=count,
                    low=low,
                    high=high,
                    rounds=rounds,
                    mean=total / count,
                    is_done=is_done,
                )

    bounds = [0, *accumulate(cells.value_lengths().to_pylist())]
    return pa.array(map(clip, bounds, bounds[1:], deviations.to_pylist()))
