"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). Even a long path converges in a logarithmic number of iterations.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.operators.lookup import Lookup
from logwright.session import materialize, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in the edges ``(a, b)``, labelled with its component's ``root``.

    Nodes can be numbers, strings or structs of those types. The root is the smallest node in a component
    and has no row of its own.
    """
    links = edges.select(F.col("b").alias("node"), F.col("a").alias("root")).hint(
        "rebalance", "root"
    )
    links = materialize(_contract_local_components(links).distinct())
    while not _is_star_forest(links):
        links = materialize_as_parquet(_small_star(materialize(_large_star(links))))
    return links


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Contract each batch of edges into stars with union-find, which saves the first iterations."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node: Hashable) -> Hashable:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents.clear()
            for edge in batch.to_pylist():
                endpoints = [
                    tuple(node.values()) if isinstance(node, dict) else node
                    for node in edge.values()
                ]
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parents[high] = low
            yield pa.RecordBatch.from_pydict(
                {"node": list(parents), "root": list(map(find_root, parents))},
                batch.schema,
            )

    return links.mapInArrow(contract_batches, links.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = links.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = Lookup(min_neighbours, "via").join(
        links.withColumnRenamed("root", "via"), spread_by="node"
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = Lookup(min_neighbours, "node").join(links, spread_by="root")
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one link, which points to a root."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
