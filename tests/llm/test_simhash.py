"""SimHash fingerprints and vantage-point tree searches match brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from logwright.llm import simhash
from logwright.llm.vantage_tree import VantagePointTree
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import values


def reference_fingerprint(text, shingle_words=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_components(fingerprints, radius):
    """Return the lowest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def clustered_fingerprints(rng):
    """Generate random fingerprints, chains with steps around the distance threshold, and one dense cluster."""

    def flip_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(500))]
    for _ in range(600):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([1, 3, 4, 4, 4, 4, 5]))
        )
    fingerprints += [flip_bits(fingerprints[2], rng.randint(0, 3)) for _ in range(600)]
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 4, 20])
def test_tree_pairs_match_brute_force(radius):
    points = np.unique(np.array(clustered_fingerprints(Random(3)), np.uint64))
    blocks = VantagePointTree(points, leaf_size=5).pairs(points, radius)
    actual = sorted(
        pair
        for queries, members in blocks
        for pair in zip(queries.tolist(), members.tolist())
    )
    assert actual == list(
        map(
            tuple,
            np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius).tolist(),
        )
    )


def test_tree_prunes_most_comparisons():
    points = np.random.default_rng(4).integers(1 << 64, size=8192, dtype=np.uint64)
    tree = VantagePointTree(points, leaf_size=8)
    comparison_count = sum(
        len(tree.leaves[leaf]) * len(queries) for leaf, queries in tree.reach(points, 4)
    )
    assert comparison_count < len(points) ** 2 / 4


@pytest.mark.parametrize("radius", range(5))
def test_fingerprints_within_radius_share_a_band(radius):
    flip_masks = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    for count in (10**power for power in range(0, 13, 2)):
        bands = simhash.cheapest_bands(radius, count)
        assert np.any(
            [flip_masks & np.uint64(band) == 0 for band in bands], axis=0
        ).all()
        assert count >> bands[0].bit_count() < 100_000


@pytest.mark.parametrize(
    "shard_size, bands",
    [
        pytest.param(2000, [0], id="one tree"),
        pytest.param(20, [0xF << 4 * band for band in range(5)], id="few trees"),
        pytest.param(20, simhash.cheapest_bands(4, 10**10), id="as for ten billion"),
    ],
)
def test_components_span_shards_and_transitive_links(
    spark, monkeypatch, shard_size, bands
):
    monkeypatch.setattr(simhash, "cheapest_bands", lambda radius, count: bands)
    fingerprints = clustered_fingerprints(Random(5))
    df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    grouped_df = simhash.group_fingerprints(
        df.selectExpr("struct(doc_id) AS key", "fingerprint"), 4, shard_size
    )
    assert values(grouped_df, "key.doc_id", "root.doc_id") == list(
        enumerate(reference_components(fingerprints, 4))
    )


@pytest.fixture
def rows():
    text = prose(Random(6), 3000)
    extra_rows = [
        (20, text),
        (21, text.upper()),
        (22, text.replace(" ", " \n ")),
        (23, f"{text} end"),
        (24, "a b c d e"),
    ]
    return sorted(
        edge_case_rows() + extra_rows, key=lambda row: (row[0] is None, row[0] or 0)
    )


def test_edge_case_fingerprints_and_components_match_reference(
    spark, like_a_cluster, rows
):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_components(fingerprints, 4)
    expected = [
        (row[0], signed(bits), rows[root][0])
        for row, bits, root in zip(rows, fingerprints, roots)
    ]
    assert Counter(values(simhash.find_near_copies(documents(spark, rows)))) == Counter(
        expected
    )
    assert {(2, 0, 1), (3, 0, 1)} < set(expected)


def test_dedup_keeps_one_row_per_component_with_all_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df, shingle_words=2, max_distance=3)
    roots = set(
        reference_components([reference_fingerprint(row[1], 2) for row in rows], 3)
    )
    assert Counter(values(deduped_df, "doc_id")) == Counter(
        rows[root][0] for root in roots
    )
    assert deduped_df.columns == docs_df.columns and set(values(deduped_df)) <= set(
        values(docs_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_copies(documents(spark, [])).isEmpty()
