"""Pairwise set intersections.

The input has one row per ``owner`` and ``item``, and is read more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.operators.lookup import Lookup

# Approximate number of an item's owners per tile on each side of the join.
TILE_SIZE = 500


def shared_item_counts(memberships: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return ``(a, b, shared_count)`` for each pair of owners ``a < b`` that share an item.

    Items are integers, and each row holds the ``first`` and ``last`` item of its contiguous run.
    Two runs are matched once, at the start of the later one, regardless of the overlap length, so
    every generated pair contributes to the result.
    """
    members = with_popularity(memberships).withColumn(
        "member", F.struct("owner", "first", "last")
    )
    pairs = tiled_join(
        members.filter(F.col("item") == F.col("first")), members, tile_size
    )
    unique_pairs = pairs.filter(
        (F.col("b.first") < F.col("item")) | (F.col("a.owner") < F.col("b.owner"))
    )
    overlaps = unique_pairs.select(
        F.least("a.owner", "b.owner").alias("a"),
        F.greatest("a.owner", "b.owner").alias("b"),
        (F.least("a.last", "b.last") - F.col("item") + 1).alias("length"),
    )
    return overlaps.groupBy("a", "b").agg(F.sum("length").alias("shared_count"))


def with_popularity(memberships: DataFrame) -> DataFrame:
    """Add ``popularity``, the number of owners that have the item."""
    popularity = memberships.groupBy("item").agg(F.count("*").alias("popularity"))
    return Lookup(popularity, "item").join(memberships, spread_by="owner")


def tiled_join(
    left: DataFrame, right: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Join on ``item`` and ``popularity``, aliasing the left and right ``member`` as ``a`` and ``b``.

    Popular items are split into tiles that are distributed across tasks to limit skew.
    """
    join_keys = ["item", "popularity", "tile_a", "tile_b"]
    num_tiles = F.ceil(F.col("popularity") / tile_size)
    # Set the partition count explicitly: Spark sizes tasks by input, but the join output is far larger.
    num_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile = F.pmod(F.xxhash64("member"), num_tiles).alias(f"tile_{side}")
        other_tile = F.explode(
            F.sequence(F.lit(0).cast("bigint"), num_tiles - 1)
        ).alias(f"tile_{other_side}")
        shared = members.filter(F.col("popularity") > 1)
        tiled = shared.select(
            "item", "popularity", F.col("member").alias(side), own_tile, other_tile
        )
        return tiled.repartition(num_tasks, *join_keys)

    return (
        assign_tiles(left, "a", "b")
        .join(assign_tiles(right, "b", "a").hint("merge"), join_keys)
        .drop("tile_a", "tile_b")
    )
