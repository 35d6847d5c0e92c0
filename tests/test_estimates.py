"""Sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from logwright.analytics.traffic import weighted_sample
from logwright.plans.errors import approx_frequent_errors
from logwright.plans.latency import approx_latency_percentiles
from logwright.plans.maintenance import sample_logs
from logwright.plans.traffic import approx_distinct_endpoints
from logwright.sources.tables import LOG_COLUMNS, STAGING
from tests.awkward import staging_rows
from tests.support import NOON, make_df, log_rows, values, write_parquet


@pytest.fixture(scope="module")
def rows():
    """Return the edge-case rows plus enough random rows to saturate the sketches."""
    rng = Random(7)
    random_rows = [
        {
            "id": 10**6 + i,
            "log_time": NOON + timedelta(days=i % 14),
            "log_level": rng.choice(["ERROR", "INFO"]),
            "endpoint": f"/{int(rng.paretovariate(0.1))}",
            "response_time_ms": int(rng.lognormvariate(8, 2)),
        }
        for i in range(60_000)
    ]
    return log_rows(staging_rows() + random_rows)


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("busy")
    (base_dir / "staging_logs.parquet").mkdir()
    for part in range(3):
        write_parquet(
            base_dir / "staging_logs.parquet" / f"{part}.parquet",
            LOG_COLUMNS,
            rows[part::3],
        )
    return str(base_dir)


def group_by_service_and_week(rows, column):
    groups = defaultdict(list)
    for row in rows:
        if row.get(column) is not None:
            groups[
                row["service"], row["log_date"] - timedelta(row["log_date"].weekday())
            ].append(row[column])
    return groups


def test_weekly_percentile_rank_error_is_within_one_percent(spark, rows, data_dir):
    groups = group_by_service_and_week(rows, "response_time_ms")
    for actual in approx_latency_percentiles(spark, data_dir).collect():
        latencies = sorted(groups.pop((actual.service, actual.week_start)))
        assert actual.request_count == len(latencies)
        for percentile in (50, 95, 99):
            low, high = (
                latencies[math.ceil(p * len(latencies) / 100) - 1]
                for p in (percentile - 1, percentile + 1)
            )
            assert low <= actual[f"p{percentile}_ms"] <= high
    assert not groups


def test_distinct_endpoint_counts_are_within_five_percent(spark, rows, data_dir):
    groups = group_by_service_and_week(rows, "endpoint")
    seen_endpoints = defaultdict(set)
    actual = values(approx_distinct_endpoints(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(groups)
    for service, week, request_count, weekly_estimate, cumulative_estimate in actual:
        seen_endpoints[service].update(groups[service, week])
        assert request_count == len(groups[service, week])
        assert weekly_estimate == pytest.approx(
            len(set(groups[service, week])), rel=0.05
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_endpoints[service]), rel=0.05
        )


def test_finds_all_frequent_error_endpoints(spark, rows, data_dir):
    error_counts = Counter(
        row["endpoint"]
        for row in rows
        if row["log_level"] == "ERROR" and row["endpoint"] is not None
    )
    actual = values(approx_frequent_errors(spark, data_dir))
    frequent_endpoints = {
        name
        for name, count in error_counts.items()
        if count >= error_counts.total() / 100
    }
    assert frequent_endpoints and frequent_endpoints <= {row[0] for row in actual}
    for endpoint, estimate, total in actual:
        assert total == error_counts.total()
        assert (
            error_counts[endpoint]
            >= total / 200
            >= abs(estimate - error_counts[endpoint])
        )


def test_sample_keeps_all_errors_and_deterministic_ten_percent_of_other_rows(
    spark, rows, data_dir
):
    weights = dict(values(sample_logs(spark, data_dir), "id", "sample_weight"))
    assert sorted(weights) == values(
        weighted_sample(make_df(spark, STAGING, rows[::-1]).repartition(5)), "id"
    )
    groups = defaultdict(list)
    for row in rows:
        if row["log_level"] == "ERROR":
            assert weights[row["id"]] == 1
        else:
            for group in (None, row["service"], row["log_date"]):
                groups[group].append(weights.get(row["id"]))
    for group_weights in groups.values():
        assert set(group_weights) <= {None, 10}
        assert abs(
            group_weights.count(10) - len(group_weights) / 10
        ) <= 1 + 2 * math.sqrt(len(group_weights))
