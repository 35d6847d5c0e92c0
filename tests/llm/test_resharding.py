"""Test that resharding minimizes data movement without losing data."""

from collections import Counter
from itertools import permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from logwright.llm.flow import min_cost_max_flow
from logwright.llm.resharding import Shards, plan_transfers, allocate_proportionally
from tests.llm.corpus import COLUMNS, documents, edge_case_rows
from tests.support import values, write_parquet


@pytest.mark.parametrize("seed", range(10))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    random, nodes = Random(seed), range(5)
    costs = {pair: random.randrange(9) for pair in product(nodes, nodes)}
    edges = [
        (("from", src), ("to", dst), 1, cost) for (src, dst), cost in costs.items()
    ]
    edges += [
        edge
        for node in nodes
        for edge in [("source", ("from", node), 1, 0), (("to", node), "sink", 1, 0)]
    ]
    paths = min_cost_max_flow(edges, "source", "sink")
    min_cost = min(
        sum(costs[pair] for pair in enumerate(assignment))
        for assignment in permutations(nodes)
    )
    assert (
        len(paths),
        sum(costs[path[1][1], path[2][1]] * amount for path, amount in paths),
    ) == (5, min_cost)


@pytest.mark.parametrize("old, new", [(1, 7), (9, 1), (12, 12), (3000, 2000)])
def test_transfer_plan_moves_only_shard_and_site_surplus(old, new):
    random = Random(old)
    sizes = {shard: random.randrange(1000) for shard in range(old)}
    capacities = allocate_proportionally(
        sum(sizes.values()), [random.randint(1, 3) for _ in range(new)]
    )
    sites = {shard: random.choice("abc") for shard in range(max(old, new))}
    sent = Counter()
    received = Counter()
    site_net_outflow = Counter()
    transfers = plan_transfers(sizes, capacities, sites)
    for old_shard, new_shard, amount in transfers:
        sent[old_shard] += amount
        received[new_shard] += amount
        site_net_outflow[sites[old_shard]] += amount
        site_net_outflow[sites[new_shard]] -= amount
    assert (sent, received) == (Counter(sizes), Counter(dict(enumerate(capacities))))
    assert (
        sum(amount for src, dst, amount in transfers if src != dst)
        == (sent - received).total()
    )
    assert (
        sum(amount for src, dst, amount in transfers if sites[src] != sites[dst])
        == (+site_net_outflow).total()
    )


def test_rejects_infeasible_capacities():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])
    with pytest.raises(ValueError):
        allocate_proportionally(10, [0, 0])


def assert_contiguous(shards):
    slots_df = shards.read().groupBy("shard").agg(F.sort_array(F.collect_list("slot")))
    assert all(slots == list(range(len(slots))) for _, slots in slots_df.collect())


def test_rewrites_only_files_with_outgoing_rows(spark, tmp_path):
    input_dir = tmp_path / "old shards 100%"
    input_dir.mkdir()
    for name, start, end in [("a[1]", 0, 900), ("b", 900, 1200), ("c", 1200, 1300)]:
        write_parquet(
            input_dir / f"{name}.parquet",
            COLUMNS,
            [(doc_id, "é") for doc_id in range(start, end)],
        )
    old_shards = Shards.from_files(spark, str(input_dir))
    new_shards = old_shards.reshard([3, 3, 3, 4], str(tmp_path / "new"))

    assert values(new_shards.manifest.groupBy("shard").sum("bytes")) == [
        (0, 3000),
        (1, 3000),
        (2, 3000),
        (3, 4000),
    ]
    assert set(values(old_shards.manifest)) & set(values(new_shards.manifest)) == set(
        values(old_shards.manifest)[1:]
    )
    before, after = (
        values(shards.read(), "document.doc_id", "shard", "slot")
        for shards in (old_shards, new_shards)
    )
    assert [row[0] for row in after] == list(range(1300)) and len(
        set(after) - set(before)
    ) == 600
    assert_contiguous(new_shards)

    assert values(
        new_shards.reshard([3, 3, 3, 4], str(tmp_path / "same")).manifest
    ) == values(new_shards.manifest)
    merged_shards = new_shards.reshard([1, 0, 1], str(tmp_path / "merged"))
    assert values(merged_shards.read().groupBy("shard").count()) == [(0, 650), (2, 650)]
    assert_contiguous(merged_shards)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_all_rows_and_columns(spark, like_a_cluster, tmp_path, rows):
    docs = documents(spark, rows).withColumns(
        {"_metadata": F.lit(1), "Shard_": F.lit(2)}
    )
    docs.repartition(2).write.parquet(str(tmp_path / "old"))
    new_shards = Shards.from_files(spark, str(tmp_path / "old")).reshard(
        [1] * 24, str(tmp_path / "new")
    )
    assert values(new_shards.read().select("document.*")) == values(docs)
    assert_contiguous(new_shards)
