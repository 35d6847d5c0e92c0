"""Near-duplicate detection using SimHash fingerprints and exact radius search with vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A top-level tree partitions
the distinct fingerprints into shards. Each fingerprint is indexed in one shard and sent as a query to
those that its search radius overlaps. Each shard builds its own tree and streams the queries through it.
It emits only enough edges to preserve connectivity, never all pairs in a dense cluster.

Random 64-bit points lie close to every boundary, so the triangle inequality prunes about a sixth of the
work per level: in a single tree, comparisons grow as n^1.75 for n fingerprints. Inputs too large for one
task are therefore split into multiple trees by banding. Two fingerprints that differ in r bits match on
at least k of r + k bit blocks. Any k blocks form a band, and each value of each band has its own tree.
k grows with the corpus, which keeps the trees small. Banding finds exactly the same pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.addresses import AddressedRows
from logwright.llm.batches import (
    TokenizedTexts,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from logwright.llm.documents import (
    bounded_sample,
    document_key,
    unique_row_tag,
    num_salt_buckets,
    text_or_empty,
)
from logwright.llm.vantage_tree import VantagePointTree
from logwright.operators.components import connected_components
from logwright.session import add_package_to_worker_path, materialize_as_parquet

# The top-level tree is fitted on a sample of this many fingerprints per shard, capped at MAX_SAMPLE.
# The sample only affects shard balance; every fingerprint is indexed and searched.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1 << 20

_LEAF_SIZE = 128
# Sending a fingerprint to one more tree costs about as much as comparing it against this many leaves.
_DEALING_COST = 30
_VISITORS_AT_ONCE = 1 << 18
_NO_ID = (1 << 63) - 1
_DEALT_COLUMNS = ["leaf", "tree", "visiting", "doc_id", "fingerprint"]
_LINK_COLUMNS = ["a_id", "a_fingerprint", "b_id", "b_fingerprint"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, *extra_key_cols: Column
) -> DataFrame:
    """Return the ``key`` and 64-bit ``fingerprint`` of each row, appending ``extra_key_cols`` to the key.

    A bit is set if it is set in the XXH64 (seed 42) of more than half the shingles, duplicates included,
    after ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle. A text that is
    null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = (
        docs.select(document_key(), *extra_key_cols, text_or_empty().alias("text"))
        .select("key.*", "*")
        .drop("key")
    )
    key_fields = texts.columns[:-1]

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        shingle_widths = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            words.counts > 0, words.counts - shingle_widths + 1, 0
        )
        shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
        shingles = words.phrases(
            shingle_starts, shingle_starts + np.repeat(shingle_widths, shingle_counts)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)),
            np.uint64,
            len(shingle_starts),
        )
        fingerprints = _majority_bits(hashes, shingle_counts).view(np.int64)
        return {name: batch[name] for name in key_fields} | {
            "fingerprint": fingerprints
        }

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*texts.dtypes[:-1], ("fingerprint", "long")]
    )
    return map_slices(texts, fingerprint_batch, schema).select(
        F.struct(*key_fields).alias("key"), "fingerprint"
    )


def find_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is
    identified by its smallest id. Texts without words are matched like any other. The component id is null
    only if all its ids are null. Duplicate rows are preserved, and empty input returns no rows.
    """
    grouped = group_fingerprints(
        materialize_as_parquet(
            compute_fingerprints(docs, shingle_words, unique_row_tag())
        ),
        max_distance,
    )
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        F.nullif("root.doc_id", F.lit(_NO_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id from each connected component, preserving all columns."""
    addressed = AddressedRows(docs)
    grouped = group_fingerprints(
        materialize_as_parquet(
            compute_fingerprints(addressed.docs, shingle_words, addressed.address)
        ),
        max_distance,
    )
    min_id_rows = grouped.filter(
        F.coalesce("key.doc_id", F.lit(_NO_ID)) == F.col("root.doc_id")
    )
    return addressed.only(
        min_id_rows.groupBy("root").agg(F.min("key")["address"].alias("address"))
    )


def group_fingerprints(
    rows: DataFrame, max_distance: int, shard_size: int = 1 << 20
) -> DataFrame:
    """Add the component ``root``, its smallest (id, fingerprint) pair, to rows of ``key`` and ``fingerprint``.

    A task holds one shard of at most roughly ``shard_size`` fingerprints. Rows are salted to handle skewed
    fingerprints, and each root is replicated only to the salt values that occur for its fingerprint.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64("key"), F.lit(num_salt_buckets(rows.sparkSession)))
    )
    min_id = F.coalesce(F.min("key.doc_id"), F.lit(_NO_ID))
    points = materialize_as_parquet(
        salted.groupBy("fingerprint").agg(
            min_id.alias("doc_id"), F.collect_set("salt").alias("salts")
        )
    )
    components = connected_components(
        _find_spanning_edges(
            points.select("doc_id", "fingerprint"), max_distance, shard_size
        )
    )
    nodes = points.withColumn("node", F.struct("doc_id", "fingerprint")).join(
        components.hint("merge"), "node", "left"
    )
    roots = nodes.select(
        "fingerprint",
        F.explode("salts").alias("salt"),
        F.coalesce("root", "node").alias("root"),
    )
    return salted.join(roots.hint("merge"), ["fingerprint", "salt"]).drop("salt")


def cheapest_bands(radius: int, count: int) -> list[int]:
    """Return the band bit masks with the lowest estimated cost of searching ``count`` fingerprints.

    Any two fingerprints within ``radius`` match on at least one band. More blocks per band mean more bands
    but much smaller trees. A single all-zero mask corresponds to a single tree.
    """
    num_leaves = count // _LEAF_SIZE

    def build_bands(blocks_per_band: int) -> list[int]:
        width = min(
            64 // (radius + blocks_per_band), num_leaves.bit_length() // blocks_per_band
        )
        masks = [
            ((1 << width) - 1) << block * width
            for block in range(radius + blocks_per_band)
        ]
        return list(map(sum, combinations(masks, blocks_per_band)))

    def estimate_cost(bands: list[int]) -> float:
        return len(bands) * (
            _DEALING_COST + (num_leaves / 2 ** bands[0].bit_count()) ** 0.75
        )

    return min([0], *map(build_bands, (1, 2, 3)), key=estimate_cost)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half the hashes of each segment, with segment lengths in ``counts``."""
    offsets = lengths_to_offsets(counts)
    majority = np.zeros(len(counts), np.uint64)
    for bit in map(np.uint64, range(32)):
        bit_pairs = (hashes >> bit) & np.uint64(1 << 32 | 1)
        votes = segment_sums(bit_pairs, offsets).view(np.uint32).reshape(-1, 2)
        majority |= (votes > counts[:, None] // 2).astype(np.uint32).view(
            np.uint64
        ).ravel() << bit
    return majority


def _find_spanning_edges(points: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``radius``."""
    spark = points.sparkSession
    count = max(points.count(), 1)
    bands = cheapest_bands(radius, count) if count > shard_size else [0]
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    # More shards mean more cross-shard queries, so avoid spreading a small input across a large cluster.
    num_shards = max(
        -(-count // shard_size), min(num_partitions, math.isqrt(count) // 4)
    )
    sample = bounded_sample(
        points, min(num_shards * SAMPLE_PER_SHARD, MAX_SAMPLE), "fingerprint"
    )
    sample = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    top_tree = VantagePointTree(
        sample, max(1, len(sample) // num_shards), load=partial(_max_tree_size, bands)
    )

    add_package_to_worker_path(spark)
    assign_shards = partial(
        _assign_to_shards, spark.sparkContext.broadcast(top_tree), bands, radius
    )
    assignments = points.mapInArrow(
        assign_shards, ", ".join(f"{name} long" for name in _DEALT_COLUMNS)
    )
    num_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = assignments.repartition(
        num_partitions, "leaf", "tree"
    ).sortWithinPartitions("leaf", "tree", "visiting")
    edges = by_shard.mapInArrow(
        partial(_search_shards, radius),
        ", ".join(f"{name} long" for name in _LINK_COLUMNS),
    )
    endpoints = [
        F.struct(
            F.col(f"{side}_id").alias("doc_id"),
            F.col(f"{side}_fingerprint").alias("fingerprint"),
        ).alias(side)
        for side in "ab"
    ]
    return edges.select(*endpoints)


def _extract_fingerprints(points: np.ndarray) -> np.ndarray:
    """Return the fingerprint column of an array of ``(id, fingerprint)`` rows."""
    return points[:, 1].astype(np.uint64)


def _max_tree_size(bands: list[int], bits: np.ndarray) -> int:
    """Return the size of the largest band tree, so that dense near-duplicate clusters get more leaves."""
    return max(
        np.unique(bits & np.uint64(band), return_counts=True)[1].max(initial=0)
        for band in bands
    )


def _assign_to_shards(
    top_tree: Broadcast,
    bands: list[int],
    radius: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row per point for each shard that it is indexed in or queries.

    A shard is one top-level leaf of one band tree.
    """
    for batch in batches:
        points = np.column_stack([column.to_numpy() for column in batch.columns])
        primary_leaves = np.empty(len(points), np.int64)
        for leaf, members in top_tree.value.reach(_extract_fingerprints(points), 0):
            primary_leaves[members] = leaf
        for leaf, candidates in top_tree.value.reach(
            _extract_fingerprints(points), radius
        ):
            # Each pair of leaves only needs querying in one direction. Choose it by parity to balance the load.
            candidates = candidates[
                (primary_leaves[candidates] <= leaf)
                == ((primary_leaves[candidates] + leaf) % 2 == 0)
            ]
            for band_index, band in enumerate(bands):
                tree_ids = (
                    _extract_fingerprints(points[candidates]) & np.uint64(band)
                ).view(np.int64)
                columns = [
                    np.full(len(candidates), leaf * len(bands) + band_index),
                    tree_ids,
                    (primary_leaves[candidates] != leaf).astype(np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *points[candidates].T], _DEALT_COLUMNS
                )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the edges found in each shard. Input must be sorted by shard, with indexed points before queries."""
    shard = loaded_key = None
    for (*shard_key, is_query), runs in groupby(
        _iter_shard_runs(batches), lambda run: run[0]
    ):
        point_chunks = (points for _, points in runs)
        if not is_query:
            shard = _Shard(np.concatenate(list(point_chunks)), radius)
            loaded_key = shard_key
        if shard_key == loaded_key:
            for edges in filter(
                len,
                (
                    map(shard.visit, _concat_into_blocks(point_chunks))
                    if is_query
                    else [shard.own_links()]
                ),
            ):
                yield pa.RecordBatch.from_arrays(list(edges.T), _LINK_COLUMNS)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield the ``[leaf, tree, visiting]`` key and the points of each run of equal keys in a batch."""
    for batch in batches:
        rows = np.column_stack([column.to_numpy() for column in batch.columns])
        boundaries = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(rows)]):
            yield rows[start, :3].tolist(), rows[start:end, 3:]


def _concat_into_blocks(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    block, size = [], 0
    for run in runs:
        block.append(run)
        size += len(run)
        if size >= _VISITORS_AT_ONCE:
            yield np.concatenate(block)
            block, size = [], 0
    if size:
        yield np.concatenate(block)


class _Shard:
    """A vantage-point tree over a shard's points, with union-find to track their connected components."""

    def __init__(self, points: np.ndarray, radius: int):
        self._points = points[np.lexsort(points.T[::-1])]
        self._radius = radius
        self._tree = VantagePointTree(_extract_fingerprints(self._points), _LEAF_SIZE)
        self._parents = np.arange(len(points))
        for left, right in self._tree.pairs(self._tree.points, radius):
            self._unite(left, right)

    def own_links(self) -> np.ndarray:
        """Return an edge between each non-root indexed point and the root of its component."""
        non_roots = np.flatnonzero(self._parents != np.arange(len(self._points)))
        return np.hstack(
            [self._points[self._roots(non_roots)], self._points[non_roots]]
        )

    def visit(self, queries: np.ndarray) -> np.ndarray:
        """Return one edge between each query point and each component with a point within the search radius."""
        encoded_edges = [np.empty(0, np.int64)]
        for query_indices, match_indices in self._tree.pairs(
            _extract_fingerprints(queries), self._radius
        ):
            encoded_edges.append(
                np.unique(self._roots(match_indices) * len(queries) + query_indices)
            )
        roots, query_indices = np.divmod(
            np.unique(np.concatenate(encoded_edges)), len(queries)
        )
        return np.hstack([self._points[roots], queries[query_indices]])

    def _roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while ((parents := self._parents[roots]) != roots).any():
            self._parents[members] = roots = parents
        return roots

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
