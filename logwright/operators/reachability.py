"""All-pairs shortest paths in a directed graph, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.operators.lookup import Lookup
from logwright.session import materialize_as_parquet


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return ``(a, b, hops)`` for each pair ``a != b`` where ``b`` is reachable from ``a``, given distinct edges ``(a, b)``.

    Once all shortest paths of up to n hops are known, any longer one of up to 2n hops is an n-hop path
    followed by a known path, so each iteration doubles the search depth. Salting handles high-degree nodes.
    """
    paths = materialize_as_parquet(
        edges.filter(F.col("a") != F.col("b")).select("a", "b", F.lit(1).alias("hops"))
    )
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        path_lookup = Lookup(paths.withColumnRenamed("a", "via"), "via")
        extended = path_lookup.join(
            frontier.select("a", F.col("b").alias("via")), spread_by="a", how="inner"
        )
        extended = (
            extended.filter(F.col("a") != F.col("b"))
            .groupBy("a", "b")
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        paths = paths.union(
            materialize_as_parquet(extended.join(paths, ["a", "b"], "left_anti"))
        )
        max_hops = 2 * max_hops
    return paths
