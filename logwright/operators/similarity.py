"""Cluster owners by linking item sets with a Jaccard similarity of at least ``1 / one_in``.

The input has one row per ``owner`` and integer ``item``, and is read more than once. Each set is stored as
an array, so the number of distinct items must be bounded.

Each item's owners are split into tiles and compared by matrix multiplication. A pair is evaluated only at its
first shared item, and each tile pair emits one row per owner, so owner pairs are never shuffled. The comparisons
remain quadratic in the number of distinct sets that share a popular item, which exact counts require.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.functions.rollup import sum_columns
from logwright.functions.text import fingerprint
from logwright.operators.components import connected_components
from logwright.operators.lookup import Lookup
from logwright.operators.overlap import with_popularity
from logwright.session import materialize, add_package_to_worker_path


def cluster_similar_sets(
    memberships: DataFrame, one_in: int, crowd: int = 200, tile_size: int = 256
) -> DataFrame:
    """Return each ``owner`` with its ``link_count`` of similar owners and the smallest owner in its cluster as ``root``.

    The result is exact for any ``crowd`` and ``tile_size``. An item is common if more than ``crowd`` owners
    have it, and rare otherwise. Owners with the same common items and set size are peers, represented by
    the smallest one, their head. If two heads are similar on common items alone, so are all their peers,
    and a single link represents the whole block. Any other link requires a shared rare item.
    """
    owner, head = F.col("owner"), F.col("head")
    item_sets = materialize(
        _build_item_sets(memberships, crowd).withColumn(
            "kind", fingerprint("common", "size")
        )
    )
    peer_groups = item_sets.groupBy("kind").agg(
        F.min(owner).alias("head"), F.count("*").alias("peers")
    )
    item_sets = Lookup(peer_groups, "kind").join(item_sets, spread_by="owner")
    tile_links = materialize(_links_by_tile(item_sets, one_in, tile_size))

    peers_are_similar = _meets_similarity_threshold(
        F.size("common"), 2 * F.col("size"), one_in
    )
    peer_links = item_sets.filter((owner == head) & peers_are_similar).select(
        head, F.col("peers") - 1
    )
    block_counts = (
        tile_links.select(owner.alias("head"), "block_links")
        .union(peer_links)
        .filter(F.col("block_links") > 0)
    )
    block_counts = Lookup(
        block_counts.groupBy(head).agg(*sum_columns("block_links")), "head"
    )
    members = block_counts.join(item_sets.select(owner, head), spread_by="owner")

    head_links = members.filter(F.col("block_links").isNotNull()).select(
        head.alias("a"), owner.alias("b")
    )
    links = head_links.union(tile_links.select("root", owner)).filter(
        F.col("a") != F.col("b")
    )
    roots = connected_components(links).withColumnRenamed("node", "owner")
    single_counts = tile_links.groupBy(owner).agg(*sum_columns("single_links"))
    counts = members.join(single_counts, "owner", "left").fillna(
        0, ["block_links", "single_links"]
    )
    link_count = (F.col("block_links") + F.col("single_links")).alias("link_count")
    return counts.join(roots, "owner", "left").select(
        owner, F.coalesce("root", owner).alias("root"), link_count
    )


def _build_item_sets(memberships: DataFrame, crowd: int) -> DataFrame:
    """Return each owner's set ``size`` and its ``rare`` and ``common`` items, sorted by ascending popularity."""
    item = F.struct("popularity", "item")
    is_common = F.col("popularity") > crowd
    by_owner = with_popularity(memberships).groupBy("owner")
    return by_owner.agg(
        F.count("*").alias("size"),
        F.sort_array(F.collect_list(F.when(~is_common, item))).alias("rare"),
        F.sort_array(F.collect_list(F.when(is_common, item))).alias("common"),
    )


def _links_by_tile(item_sets: DataFrame, one_in: int, tile_size: int) -> DataFrame:
    """Return ``single_links``, ``block_links`` and the local ``root`` per tile pair and linked ``owner``.

    Only heads are compared on common items. Similar sets still share an item without the most popular
    ``1 / one_in`` of each, so those generate no candidates (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    is_head = F.col("owner") == F.col("head")
    prefix_length = F.greatest(
        F.size("common") - F.ceil(F.col("size") / one_in) + 1, F.lit(0)
    ).cast("int")
    prefix_items = F.concat(
        "rare", F.slice("common", 1, F.when(is_head, prefix_length).otherwise(0))
    )
    members = item_sets.select(
        "owner",
        F.when(is_head, F.col("peers")).otherwise(0).alias("stands_for"),
        F.concat("rare.item", "common.item").alias("items"),
        F.size("rare").alias("first_common"),
        F.posexplode(prefix_items).alias("place", "at"),
    ).filter(F.col("at.popularity") > 1)

    num_tiles = F.ceil(F.col("at.popularity") / tile_size)
    members = members.withColumn("tile", F.pmod(F.xxhash64("owner"), num_tiles))
    members = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), num_tiles - 1))
    )
    members = members.withColumn(
        "meeting",
        F.array("at.item", F.least("tile", "other"), F.greatest("tile", "other")),
    )
    # Set the partition count explicitly: Spark sizes tasks by input, which greatly underestimates the work.
    num_tasks = int(item_sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner_type = item_sets.schema["owner"].dataType.simpleString()
    schema = (
        f"owner {owner_type}, root {owner_type}, single_links long, block_links long"
    )
    add_package_to_worker_path(item_sets.sparkSession)
    tile_pairs = members.repartition(num_tasks, "meeting").groupBy("meeting")
    return tile_pairs.applyInArrow(lambda group: _compare_tiles(group, one_in), schema)


def _compare_tiles(members: pa.Table, one_in: int) -> pa.Table:
    """Compare members pairwise, either across two tiles or within a single tile."""
    peer_counts, first_common, prefix_position, tile, other_tile = (
        members[name].to_numpy()
        for name in ("stands_for", "first_common", "place", "tile", "other")
    )
    sizes = pc.list_value_length(members["items"]).to_numpy()
    rows = np.repeat(np.arange(len(members)), sizes)
    positions = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    items, columns = np.unique(
        pc.list_flatten(members["items"]).to_numpy(), return_inverse=True
    )

    def count_shared(mask: np.ndarray) -> np.ndarray:
        has_item = np.zeros((len(members), len(items)), np.float32)
        has_item[rows[mask], columns[mask]] = 1
        return (has_item @ has_item.T).astype(np.int64)

    is_candidate = (
        (other_tile[:, None] == tile)
        & (count_shared(positions < prefix_position[rows]) == 0)
        & ~np.eye(len(members), dtype=bool)
    )
    similar_on_common = _meets_similarity_threshold(
        count_shared(positions >= first_common[rows]), sizes[:, None] + sizes, one_in
    )
    is_single_link = (
        is_candidate
        & ~similar_on_common
        & _meets_similarity_threshold(
            count_shared(positions >= 0), sizes[:, None] + sizes, one_in
        )
    )
    is_block_link = (
        is_candidate
        & similar_on_common
        & (np.minimum(peer_counts[:, None], peer_counts) > 0)
    )
    is_linked = is_single_link | is_block_link
    result = {
        "owner": members["owner"],
        "root": members["owner"].take(_component_roots(is_linked)),
        "single_links": is_single_link.sum(axis=1),
        "block_links": is_block_link @ peer_counts,
    }
    return pa.table(result).filter(is_linked.any(axis=1))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots


def _meets_similarity_threshold(
    shared_count: Column | np.ndarray, size_sum: Column | np.ndarray, one_in: int
) -> Column | np.ndarray:
    """Return whether the Jaccard similarity is at least ``1 / one_in``. ``size_sum`` is the sum of both set sizes."""
    return shared_count * one_in >= size_sum - shared_count
