"""Compare operators with brute-force results, using chunks small enough to split every key."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwright.operators.clipping import clip_outliers
from logwright.operators.components import connected_components
from logwright.operators.intervals import compute_overlap_stats, with_chain_start
from logwright.operators.lookup import Lookup
from logwright.operators.ordering import number_rows, with_running_aggregates
from logwright.operators.overlap import shared_item_counts
from logwright.operators.percentiles import cumulative_counts
from logwright.operators.reachability import shortest_path_lengths
from logwright.operators.runs import find_runs
from logwright.operators.similarity import cluster_similar_sets
from tests.support import CLUSTER_LIKE_SETTINGS, settings, values


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def random():
    return Random(6)


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = number_rows(spark.range(1000, numPartitions=3), F.desc("id"))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (1000 - n, n) for n in range(1, 1001)
    ]


def test_running_aggregates_accumulate_across_chunks(spark, random):
    positions = {key: sorted(random.sample(range(-60, 60), 30)) for key in (None, "a")}
    series = {
        key: {pos: random.randint(-9, 9) for pos in positions[key]} for key in positions
    }
    rows = [
        (key, pos, n, n) for key, steps in series.items() for pos, n in steps.items()
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at int, n int, low int"),
        ["key"],
        "at",
        {"n": F.sum, "low": F.min},
        3,
    )
    assert values(result, "key", "at", "n_so_far", "low_so_far", "n_overall") == [
        (key, *cumulative, sum(steps.values()))
        for key, steps in series.items()
        for cumulative in zip(
            steps, accumulate(steps.values()), accumulate(steps.values(), min)
        )
    ]


@pytest.mark.parametrize("tasks", [None, 3])
def test_cumulative_counts_match_for_split_and_unsplit_keys(spark, random, tasks):
    distinct_values = [-(2**31), -1, 0, 7, 2**16 - 1, 2**16, 2**31 - 1]
    series = {
        key: [random.randint(1, 4) for _ in distinct_values] for key in (None, "", "a")
    }
    rows = [
        (key, n)
        for key, counts in series.items()
        for n, count in zip(distinct_values, counts)
        for _ in range(count)
    ]
    result = cumulative_counts(
        spark.createDataFrame(rows, "key string, n int"), ["key"], "n", tasks
    )
    assert values(result) == [
        (key, *cumulative, sum(counts))
        for key, counts in series.items()
        for cumulative in zip(distinct_values, counts, accumulate(counts))
    ]


def test_large_lookup_join_distributes_skewed_key(spark):
    df = spark.range(3000).withColumn("key", F.least(F.col("id"), F.lit(5)))
    joined_df = Lookup(
        spark.range(1, 9).selectExpr("id AS key", "id * 2 AS twice"), "key"
    ).join(df, spread_by="id")
    assert values(joined_df, "id", "twice") == [
        (n, min(n, 5) * 2 or None) for n in range(3000)
    ]
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 2000
    )


def test_runs_span_slice_boundaries(spark, random):
    bad_rates = (0.5, 0.97, 1, 0)
    rows = [
        (key, n // 50, n, random.random() < rate)
        for key, rate in enumerate(bad_rates)
        for n in range(300)
    ]
    expected = []
    for (key, is_bad), run in groupby(rows, key=lambda row: (row[0], row[3])):
        ids = [row[2] for row in run]
        if is_bad:
            expected.append(
                (
                    key,
                    len(ids),
                    ids[0] // 50,
                    None if ids[-1] == 299 else (ids[-1] + 1) // 50,
                )
            )
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        df = spark.createDataFrame(rows, ["key", "time", "id", "bad"])
        result = find_runs(df, ["key"], "time", "id", F.col("bad"))
        assert Counter(values(result)) == Counter(expected)


@pytest.mark.parametrize("chunk_bits", [0, 3, 20])
def test_overlap_stats_match_brute_force(spark, random, chunk_bits):
    starts = {
        key: [random.randrange(-50, 150) for _ in range(key * 3)]
        for key in range(1, 15)
    }
    rows = [
        (key, pos, pos + random.choice([1, 1, 2, 5, 30]))
        for key in starts
        for pos in starts[key]
    ]
    expected = []
    for key in starts:
        depth = Counter(
            pos
            for row_key, start, end in rows
            if row_key == key
            for pos in range(start, end)
        )
        peak_at = min(depth, key=lambda pos: (-depth[pos], pos))
        expected.append((key, key * 3, depth[peak_at], peak_at, len(depth)))
    assert (
        values(
            compute_overlap_stats(
                spark.createDataFrame(rows, ["key", "a", "b"]),
                ["key"],
                "a",
                "b",
                chunk_bits,
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_task", [1, 6, 1000])
def test_overlap_stats_are_unaffected_by_skewed_chunks(spark, random, rows_per_task):
    starts = {
        key: [random.randrange(-40, 80) for _ in range(n)]
        for key, n in {None: 12, "": 4, "a": 40}.items()
    }
    rows = [
        (key, pos, pos + random.choice([0, 1, 2, 8, 30]))
        for key in starts
        for pos in starts[key]
    ]
    rows += rows[::15] * 7
    expected = []
    for key in starts:
        spans = [range(start, end) for row_key, start, end in rows if row_key == key]
        depth = Counter(pos for span in spans for pos in span)
        peak_at = min(depth, key=lambda pos: (-depth[pos], pos))
        expected.append((key, len(spans), depth[peak_at], peak_at, len(depth)))
    intervals = spark.createDataFrame(rows, "key string, a int, b int")
    assert (
        values(compute_overlap_stats(intervals, ["key"], "a", "b", 3, rows_per_task))
        == expected
    )


def test_interval_chain_continues_past_nested_interval(spark):
    intervals = spark.createDataFrame(
        [(1, 0, 20), (1, 2, 3), (1, 22, 22), (1, 25, 26)], ["key", "a", "b"]
    )
    assert values(
        with_chain_start(intervals, ["key"], "a", "b", max_gap=2), "chain_start"
    ) == [0, 0, 0, 25]


@pytest.mark.parametrize("cell_bits", [2, 15])
def test_outlier_clipping_is_exact_regardless_of_bucket_size(spark, random, cell_bits):
    samples = {
        "constant": [7] * 10,
        "exactly three deviations": [0] * 9 + [10],
        "extremes": [5] * 30 + [2**31 - 1, -(2**31)],
        "long tail": [int(random.lognormvariate(5, 1)) for _ in range(200)],
    }
    expected = []
    for key, sample in samples.items():
        iterations = 0
        while True:
            mean = Fraction(sum(sample), len(sample))
            variance = sum((value - mean) ** 2 for value in sample) / len(sample)
            inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
            if inliers == sample:
                break
            sample, iterations = inliers, iterations + 1
        expected.append((key, len(sample), float(mean), max(sample), iterations))
    df = spark.createDataFrame(
        [(key, n) for key in samples for n in samples[key]] + [("rare", 1)],
        ["key", "n"],
    )
    result = clip_outliers(
        df, "key", "n", min_rows=10, deviations=3, cell_bits=cell_bits
    )
    assert values(result, "key", "kept_count", "mean", "high", "rounds") == expected


def test_connected_components_label_long_chains_with_smallest_node(spark, random):
    nodes = random.sample(range(200), 200)
    chains = [nodes[:150], nodes[150:]]
    edges = [tuple(sorted(edge)) for chain in chains for edge in zip(chain, chain[1:])]
    result = connected_components(
        spark.createDataFrame(random.sample(edges, len(edges)), ["a", "b"])
    )
    assert values(result) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_shared_item_counts_match_pairwise_intersections(spark, random):
    sets = {
        owner: {0, *random.sample(range(30), random.randint(0, 12))}
        for owner in range(30)
    }
    rows = []
    for owner, items in sets.items():
        for _, indexed_items in groupby(
            enumerate(sorted(items)), key=lambda pair: pair[1] - pair[0]
        ):
            run = [item for _, item in indexed_items]
            rows += [(owner, item, run[0], run[-1]) for item in run]
    memberships = spark.createDataFrame(rows, ["owner", "item", "first", "last"])
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    assert values(shared_item_counts(memberships, tile_size=4)) == expected


@pytest.fixture
def sets(random):
    """Return sets of varying sizes that share a few high-frequency items."""
    return {
        owner: {
            *random.sample(range(4), random.randint(0, 2)),
            *random.sample(range(4, 150), owner % 9),
        }
        or {-owner}
        for owner in range(70)
    }


def make_memberships(spark, sets):
    return spark.createDataFrame(
        [(owner, item) for owner in sets for item in sets[owner]], ["owner", "item"]
    )


def similar_pairs(sets, one_in):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) * one_in >= len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("crowd", [0, 2, 8, 1000])
def test_similarity_clustering_matches_brute_force(spark, sets, crowd):
    pairs = similar_pairs(sets, one_in=5)
    roots = {owner: owner for owner in sets}
    for a, b in pairs * len(sets):
        roots[a] = roots[b] = min(roots[a], roots[b])
    expected = [
        (owner, roots[owner], sum(owner in pair for pair in pairs)) for owner in sets
    ]
    assert (
        values(
            cluster_similar_sets(
                make_memberships(spark, sets), one_in=5, crowd=crowd, tile_size=6
            )
        )
        == expected
    )


def test_similarity_clustering_counts_hot_item_pairs_without_materializing_them(spark):
    memberships = spark.range(50_000).selectExpr(
        "id AS owner", "explode(array(-1, id)) AS item"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        assert values(
            cluster_similar_sets(memberships, one_in=3)
            .groupBy("root", "link_count")
            .count()
        ) == [(0, 49_999, 50_000)]


def test_similarity_clustering_is_exact_for_many_sets_over_few_items(spark, random):
    sets = {owner: random.sample(range(40), 12) for owner in range(3000)}
    has_item = np.array([np.isin(range(40), items) for items in sets.values()], float)
    link_counts = (has_item @ has_item.T >= 3).sum(axis=1) - 1
    expected = [(owner, 0, count) for owner, count in enumerate(link_counts)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        assert (
            values(cluster_similar_sets(make_memberships(spark, sets), one_in=10))
            == expected
        )


def test_shortest_path_lengths_match_breadth_first_search(spark, random):
    edges = {(node, node + 1) for node in range(20)} | {
        (random.randrange(8), random.randrange(8)) for _ in range(9)
    }
    expected = []
    for start in range(21):
        visited, frontier = {start}, {start}
        for hops in range(1, 21):
            frontier = {b for a, b in edges if a in frontier} - visited
            visited |= frontier
            expected += [(start, node, hops) for node in frontier]
    assert values(
        shortest_path_lengths(spark.createDataFrame(sorted(edges), ["a", "b"]))
    ) == sorted(expected)
