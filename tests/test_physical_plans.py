"""Test the physical plan properties that determine query cost on large tables."""

import re
from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO

import pytest
from pyspark.sql import functions as F

from logwright.analytics import (
    errors,
    incidents,
    latency,
    quality,
    sketches,
    summaries,
    traffic,
)
from logwright.functions.clock import logged_at_or_after
from logwright.jobs.ingest import ingest_array_files
from logwright.models import anomalies
from logwright.operators.intervals import compute_overlap_stats
from logwright.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from logwright.operators.percentiles import plan_unsplit_key_tasks
from logwright.operators.runs import find_runs
from logwright.operators.validation import is_valid, parse_files, parse_lines
from logwright.plans.snapshot import read
from logwright.sources.store import Transaction
from logwright.sources.tables import LOG_FILES, LOG_LINES, STAGING
from tests.support import (
    NOON,
    add_rows,
    write_landing_file,
    log_rows,
    make_logs,
    make_record,
    settings,
    values,
)


def executed_plan(df):
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def aggregate_group_counts(df):
    """Return the number of groups output by each aggregation of an already collected query."""

    def walk_plan(node):
        if node.nodeName().endswith("Aggregate"):
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def shuffle_row_counts(df):
    """Return the number of rows written by each shuffle of an already collected query, last shuffle first."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


@pytest.fixture
def logs(spark, awkward_dir):
    return read(spark, awkward_dir)


@pytest.mark.parametrize(
    "analysis",
    [
        summaries.service_health,
        errors.error_spike_days,
        incidents.service_silences,
        incidents.time_to_recovery,
        latency.latency_percentiles,
        latency.latency_histogram,
        latency.route_latency,
        quality.ingestion_lag,
        sketches.distinct_endpoints,
        traffic.health_rollup,
        traffic.hourly_load_profile,
        traffic.peak_concurrency,
        anomalies.score_hours,
    ],
)
def test_analysis_scans_once_prunes_message_and_avoids_expensive_operators(
    logs, analysis
):
    plan = executed_plan(analysis(logs))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "message|SinglePartition|CartesianProduct|NestedLoopJoin|Python", plan
    )


def test_recovery_creates_no_groups_for_healthy_rows_unless_they_end_a_failure(spark):
    hot_key_rows = [
        {"endpoint": "/cart", "log_level": "INFO" if n % 2000 else "ERROR"}
        for n in range(10_000)
    ]
    unique_key_rows = [{"endpoint": f"/item/{n}"} for n in range(10_000)]
    recovery = incidents.time_to_recovery(
        make_logs(spark, hot_key_rows + unique_key_rows)
    )
    assert recovery.collect() == [("shop", 5, 0, 1, 0.0, 0)]
    assert max(aggregate_group_counts(recovery)) < 100


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_find_runs_task_count_scales_with_row_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_tasks).withColumns(
        {"key": F.col("id") >= 0, "time": F.col("id")}
    )
    runs = find_runs(
        df, ["key"], "time", "id", F.col("id") % 50 < 30, rows_per_task=100
    )
    assert (
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", executed_plan(runs))
        == [str(num_tasks)] * 2
    )
    assert values(runs) == [
        (True, 30, start, start + 30) for start in range(0, 100 * num_tasks, 50)
    ]


def test_concurrency_shuffles_each_request_once(spark):
    requests = [
        {"log_time": NOON + timedelta(milliseconds=3 * n), "response_time_ms": 4}
        for n in range(1000)
    ]
    peaks = traffic.peak_concurrency(make_logs(spark, requests))
    assert peaks.collect() == [
        ("shop", 1000, 2, NOON + timedelta(milliseconds=3), 3001)
    ]
    assert shuffle_row_counts(peaks) == [1, 1000]


def test_overlap_stats_aggregate_skewed_position_before_shuffle(spark):
    start = F.least(F.col("id") * 16, F.lit(1600))
    df = spark.range(10_000, numPartitions=2).withColumns(
        {"key": F.col("id") >= 0, "a": start, "b": start + 5}
    )
    stats_df = compute_overlap_stats(
        df, ["key"], "a", "b", chunk_bits=4, rows_per_task=1000
    )
    assert stats_df.collect() == [(True, 10_000, 9900, 1600, 505)]
    assert max(shuffle_row_counts(stats_df)) == 101


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_overlap_stats_task_count_scales_with_row_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_tasks).selectExpr(
        "id >= 0 AS key", "id * 2 AS a", "id * 2 + 1 AS b"
    )
    stats_df = compute_overlap_stats(
        df, ["key"], "a", "b", chunk_bits=4, rows_per_task=100
    )
    assert re.findall(
        r"Exchange hashpartitioning\(chunk.*, (\d+)\)", executed_plan(stats_df)
    ) == [str(num_tasks)]


def test_percentiles_shuffle_only_value_counts(spark):
    df = spark.range(10_000, numPartitions=2)
    result = latency.latency_percentiles(
        df.selectExpr("string(id % 2) AS endpoint", "id % 100 AS response_time_ms")
    )
    assert sorted(result.collect()) == [
        ("0", 5000, 0, 48, 94, 98, 98),
        ("1", 5000, 1, 49, 95, 99, 99),
    ]
    assert shuffle_row_counts(result) == [100, 200]


def test_percentiles_split_endpoint_with_high_cardinality_values(spark):
    requests = spark.range(400_000).selectExpr(
        "string(id >= 0) AS endpoint", "id + 1 AS response_time_ms"
    )
    result = latency.latency_percentiles(requests)
    assert re.search(
        r"Exchange hashpartitioning\(endpoint#\d+, chunk#", executed_plan(result)
    )
    assert result.collect() == [
        ("true", 400_000, 1, 200_000, 380_000, 396_000, 400_000)
    ]


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_percentiles_task_count_scales_with_row_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    assert (
        plan_unsplit_key_tasks(
            spark.range(100 * num_tasks).selectExpr("id % 9 AS n"),
            "n",
            rows_per_task=100,
        )
        == num_tasks
    )


def test_staging_reads_use_partition_pruning_and_predicate_pushdown(store):
    add_rows(store, STAGING, log_rows([{"log_level": "ERROR"}]))
    plan = executed_plan(
        summaries.daily_error_counts(
            store.read(STAGING).filter(logged_at_or_after(NOON))
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*log_date#\d+ >= 2025-04-01", plan)
    assert "partial_count" in plan
    assert "EqualTo(log_level,ERROR)" in executed_plan(
        summaries.daily_error_counts(store.read(STAGING))
    )


def test_top_n_limit_is_applied_before_shuffle(logs):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(latency.slowest_requests(logs))
    )


@pytest.mark.parametrize(
    "parse, feed", [(parse_lines, LOG_LINES), (parse_files, LOG_FILES)]
)
def test_validation_filter_does_not_shuffle_or_reparse_json(
    spark, awkward_dir, parse, feed
):
    parsed_df = parse(read(spark, awkward_dir, feed))
    plan = executed_plan(parsed_df.filter(is_valid()))
    assert "Exchange" not in plan
    assert plan.count("from_json") == executed_plan(parsed_df).count("from_json")


def test_whole_file_ingest_shuffles_records_once(store, landing, monkeypatch):
    def explain_and_append(transaction, df, routes):
        plans.append(executed_plan(df))
        return append_split(transaction, df, routes)

    plans, append_split = [], Transaction.append_split
    monkeypatch.setattr(Transaction, "append_split", explain_and_append)
    write_landing_file(landing, "a.json", [make_record()])
    ingest_array_files(store, str(landing), whole_files=True)
    # Below the union of empty and non-empty files, only file names are exchanged.
    records_plan, file_names_plan = plans[0].split("Union", 1)
    assert (records_plan.count("Exchange"), file_names_plan.count("Exchange")) == (1, 1)
    assert "Window" not in plans[0]


@pytest.mark.parametrize("limit, is_broadcast", [("10000", True), ("10", False)])
def test_lookup_is_broadcast_only_within_limit(spark, logs, limit, is_broadcast):
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        joined_df = Lookup(logs.groupBy("service").count(), "service").join(
            logs, spread_by="id"
        )
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
