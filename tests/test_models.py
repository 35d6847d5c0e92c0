"""Test model accuracy on held-out data and detection of injected patterns."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logwright.models import (
    anomalies,
    endpoint_clusters,
    forecast,
    incident_causes,
    templates,
)
from logwright.models.log_level import LogLevelModel
from logwright.models.response_time import ResponseTimeModel
from logwright.plans import models
from logwright.sources.tables import LOG_COLUMNS
from tests.awkward import staging_rows
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    make_logs,
    settings,
    values,
    write_parquet,
)

MONDAY = datetime(2025, 3, 3)
SPLIT = datetime(2025, 4, 7)


def regular_rows():
    """Yield six weeks of logs with low weekend traffic, where endpoint predicts latency and message predicts level."""
    rng = Random(10)
    messages = {
        "INFO": "served order",
        "DEBUG": "pool size",
        "WARN": "quota near",
        "ERROR": "no answer from shard",
    }
    for day in range(42):
        for _ in range(rng.randint(450, 550) // (3 if day % 7 > 4 else 1)):
            endpoint_id = rng.randrange(30)
            level = rng.choice(list(messages))
            yield {
                "log_time": MONDAY + timedelta(day, rng.randrange(86400)),
                "service": f"service-{endpoint_id % 3}",
                "log_level": level,
                "endpoint": f"/{'abcde'[endpoint_id % 5]}/{endpoint_id}",
                "response_time_ms": int(rng.lognormvariate(2 + endpoint_id % 5, 0.3)),
                "message": f"{messages[level]} {rng.randrange(999)}",
            }


@pytest.fixture(scope="module", params=["sample", "built"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    output_dir = tmp_path_factory.mktemp("regular")
    rows = [
        {**row, "id": row_id}
        for row_id, row in enumerate([*regular_rows(), *staging_rows(100)])
    ]
    write_parquet(output_dir / "staging_logs.parquet", LOG_COLUMNS, rows)
    return str(output_dir)


@pytest.fixture(scope="module")
def earlier(data_dir):
    logs = pd.read_parquet(f"{data_dir}/staging_logs.parquet")
    return logs[logs.log_time < SPLIT]


@pytest.mark.parametrize(
    "plan, column",
    [
        (models.predict_response_time, "predicted_ms"),
        (models.infer_log_level, "inferred_level"),
        (models.cluster_endpoints, "cluster_no"),
        (models.learn_message_templates, "template"),
        (models.detect_anomalous_hours, "anomaly_score"),
        (models.rank_incident_causes, "origin_probability"),
    ],
)
def test_model_output_is_not_null_for_edge_case_rows(spark, awkward_dir, plan, column):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        outputs = pd.Series(values(plan(spark, awkward_dir), column))
    assert len(outputs) and outputs.notna().all()


def test_forecast_beats_mean_baseline(spark, data_dir, earlier):
    result = models.forecast_daily_traffic(spark, data_dir).toPandas()
    history = earlier[earlier.log_time >= MONDAY].groupby("service").log_time
    active_days = history.agg(lambda times: times.dt.date.nunique())
    assert result.groupby("service").size().to_dict() == dict.fromkeys(
        active_days.index[active_days >= 14], 7
    )
    baseline = result.service.map(history.size() / 35)
    actual = result.actual_requests
    assert (result.forecast_requests - actual).abs().sum() < 0.9 * (
        baseline - actual
    ).abs().sum()


def test_forecast_ignores_spikes_and_future_data_and_handles_new_and_retired_services(
    spark,
):
    series = {
        "stormy": [20] * 10 + [400] + [20] * 24 + [900],
        "young": [0] * 21 + [20] * 14,
        "retired": [20] * 30,
    }
    series |= {
        "steady": [200] * 35,
        "down for a day": [20] * 34,
        "too young": [0] * 22 + [20] * 20,
    }
    rows = [
        {"service": service, "log_time": MONDAY + timedelta(day)}
        for service, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    result = forecast.forecast_daily_traffic(
        make_logs(spark, rows), SPLIT.date()
    ).toPandas()
    means = result.groupby("service").forecast_requests.mean().to_dict()
    expected = {
        "stormy": 20,
        "young": 20,
        "retired": 0,
        "steady": 200,
        "down for a day": 20,
    }
    assert means == pytest.approx(expected, rel=0.05)
    assert result.actual_requests.sum() == 900


def test_response_time_model_beats_median_baseline(spark, data_dir, earlier):
    result = models.predict_response_time(spark, data_dir).toPandas()
    actual = np.log1p(result.response_time_ms)
    median = earlier.query("response_time_ms >= 0").response_time_ms.median()
    assert (result.predicted_ms >= 0).all()
    assert (np.log1p(result.predicted_ms) - actual).abs().mean() < 0.75 * (
        np.log1p(median) - actual
    ).abs().mean()


def test_response_time_model_predicts_unseen_service_from_similar_endpoints(spark):
    train = [
        {"endpoint": "/a/1/export", "response_time_ms": 5000},
        {"endpoint": "/a/ping", "response_time_ms": 5},
    ] * 200
    model = ResponseTimeModel.fit(make_logs(spark, train))
    unseen_df = make_logs(spark, [{"service": "new", "endpoint": "/b/EXPORT/?all"}])
    assert values(model.predict(unseen_df), "predicted_ms") == [
        pytest.approx(5000, rel=0.1)
    ]


def test_response_time_model_predicts_very_slow_routes(spark):
    train = [
        {"endpoint": "/backup", "response_time_ms": 1_800_000},
        {"endpoint": "/ping", "response_time_ms": 5},
    ] * 200
    predictions_df = ResponseTimeModel.fit(make_logs(spark, train)).predict(
        make_logs(spark, train[:1])
    )
    assert values(predictions_df, "predicted_ms") == [
        pytest.approx(1_800_000, rel=0.01)
    ]


def test_inferred_levels_match_holdout_labels(spark, data_dir):
    holdout = models.infer_log_level(spark, data_dir).where("is_holdout").toPandas()
    is_correct = holdout.inferred_level == holdout.log_level
    assert (
        is_correct.mean() > 0.9
        and is_correct[holdout.log_level == "ERROR"].mean() > 0.8
    )


@pytest.mark.parametrize(
    "levels, expected",
    [([], "INFO"), (["DEBUG"], "DEBUG"), (["ERROR", "WARN"], "WARN")],
)
def test_log_level_model_handles_missing_classes(spark, levels, expected):
    model = LogLevelModel.fit(
        make_logs(spark, [{"log_level": level, "message": level} for level in levels])
    )
    nonstandard_df = make_logs(spark, [{"log_level": "Warning", "message": "warn"}])
    assert values(model.predict(nonstandard_df), "inferred_level") == [expected]


def test_clusters_are_compact_and_converged(spark, data_dir):
    result = models.cluster_endpoints(spark, data_dir).toPandas()
    points = np.column_stack(
        [np.log(result.request_count), result.mean_log_ms, result.error_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(set(result.cluster_no)) == [1, 2, 3, 4, 5]
    centroids = np.array(
        [
            points[result.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(1, 6)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[result.index, result.cluster_no - 1].sum() <= (points**2).sum() / 2
    assert (distances.argmin(axis=1) + 1 == result.cluster_no).mean() >= 0.95


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_few_distinct_endpoint_profiles_get_one_cluster_each(spark, kinds):
    rows = [
        {"endpoint": f"/{n}", "response_time_ms": 10 ** min(n, kinds - 1)}
        for n in range(20)
    ] * 10
    result = endpoint_clusters.cluster_endpoints(make_logs(spark, rows))
    assert set(values(result, "cluster_no")) == set(range(1, kinds + 1))


def test_extracts_message_templates(spark):
    rng = Random(8)

    def make_word():
        return "".join(rng.choices("ghijklmnop", k=6))

    def make_stack_trace():
        return "".join(
            f"\n  at frame {make_word()} in line {rng.randrange(99)}"
            for _ in range(rng.randint(1, 300))
        )

    factories = {
        "user <*> signed in from <*> at <*>": lambda: f"User {make_word()} signed in from {make_word()} at 10.0.0.7",
        "queue <*> is full size=<*> owner=<*>": lambda: f"queue {rng.choice('wxyz')} is full size=3 owner={make_word()}",
        "job <*> crashed badly\nat frame <*> in line <*>": lambda: f"job 7f3 crashed badly{make_stack_trace()}",
        "job <*> crashed badly\nat frame <*> in line <*>\ncaused by quota": lambda: (
            f"job 1 crashed badly{make_stack_trace()}\ncaused by quota"
        ),
        "the cache is warm": lambda: " the  cache is warm",
        "the cache is cold": lambda: "the cache is cold",
        "": lambda: rng.choice([None, "", " \n"]),
    }
    expected = list(factories) * 40
    result = templates.assign_templates(
        make_logs(spark, [{"message": factories[template]()} for template in expected])
    )
    assert values(result, "id", "template") == list(enumerate(expected, 1))


def test_flags_only_injected_anomalies(spark):
    rng = Random(9)
    spike_hour, outage_hour, error_hour, slow_hour = (
        MONDAY + timedelta(days=day, hours=10) for day in (8, 16, 24, 32)
    )
    rows = [{"log_time": datetime(2000, 1, 1)}]
    for hour in (MONDAY + timedelta(hours=offset) for offset in range(35 * 24)):
        baseline = 25 if hour.weekday() < 5 and 8 <= hour.hour < 18 else 3
        for _ in range(
            {spike_hour: 200, outage_hour: 0}.get(hour, baseline + rng.randint(-2, 2))
        ):
            level = (
                "ERROR"
                if rng.random() < (0.8 if hour == error_hour else 0.02)
                else "INFO"
            )
            latency_ms = int(rng.lognormvariate(7 if hour == slow_hour else 5, 0.2))
            rows.append(
                {"log_time": hour, "log_level": level, "response_time_ms": latency_ms}
            )
    result = anomalies.score_hours(make_logs(spark, rows), now=SPLIT).where(
        "is_anomalous"
    )
    expected = [
        (spike_hour, "volume"),
        (outage_hour, "volume"),
        (error_hour, "error"),
        (slow_hour, "latency"),
    ]
    assert values(result, "hour_start", "signal") == expected


def steady_rows(service, hours):
    return [
        {"service": service, "log_time": MONDAY + timedelta(hours=hour)}
        for hour in hours
    ] * 25


def flagged_hours(spark, rows):
    scored = anomalies.score_hours(
        make_logs(spark, rows), now=MONDAY + timedelta(days=21)
    ).toPandas()
    scored["hour"] = (scored.hour_start - MONDAY) // timedelta(hours=1)
    return (
        scored,
        scored[scored.is_anomalous].groupby("service").hour.agg(sorted).to_dict(),
    )


def test_flags_long_and_ongoing_gaps_but_not_weekly_seasonality(spark):
    hours = range(21 * 24)
    gaps = {"outage": range(200, 296), "dead": hours[-48:], "retired": hours[100:]}
    rows = [
        row
        for name, gap in gaps.items()
        for row in steady_rows(name, set(hours) - set(gap))
    ]
    rows += steady_rows("weekends", [hour for hour in hours if hour // 24 % 7 > 4])
    scored, flagged = flagged_hours(spark, rows)
    assert flagged == {name: list(gap) for name, gap in gaps.items()}
    assert set(scored.service[scored.is_retired]) == {"retired"}


def test_flags_global_outage_without_gap_filling_from_outlier_timestamp(spark):
    outage_hours = [*range(200, 296), *range(19 * 24, 21 * 24)]
    outlier = datetime(2000, 1, 1)
    rows = [
        {"log_time": outlier},
        *steady_rows("shop", set(range(21 * 24)) - set(outage_hours)),
    ]
    scored, flagged = flagged_hours(spark, rows)
    assert (len(scored), flagged) == (
        1 + 21 * 24,
        {"shop": [(outlier - MONDAY) // timedelta(hours=1), *outage_hours]},
    )


def failure_rows(service, start, minutes=30):
    times = [start + timedelta(minutes=minute) for minute in range(minutes)]
    return [
        {"service": service, "log_time": time, "log_level": "ERROR"} for time in times
    ]


def test_attributes_fleet_wide_outages_to_service_that_always_fails_first(spark):
    rng = Random(11)
    starts = [MONDAY + timedelta(days=day) for day in range(4)]
    onsets = [
        (f"app-{n}", start + timedelta(seconds=rng.randint(1, 600)))
        for start in starts
        for n in range(300)
    ]
    logs = make_logs(
        spark,
        [
            row
            for onset in onsets + [("db", start) for start in starts]
            for row in failure_rows(*onset, 3)
        ],
    )
    root_causes = incident_causes.rank_incident_causes(logs, limit=1)
    assert values(root_causes, "onset_at", "service", "onset_count") == [
        (start, "db", 301) for start in starts
    ]


@pytest.mark.parametrize(
    "bystanders, always_the_same",
    [(0, False), (190, False), (210, False), (2000, False), (2000, True)],
)
def test_detects_cascade_despite_unrelated_concurrent_failures(
    spark, bystanders, always_the_same
):
    rng = Random(12)
    starts = [MONDAY + timedelta(days=day, minutes=7 * day) for day in range(6)]
    delays = {"db": 0, "api": 4, "web": 9}
    onsets = [
        (name, start + timedelta(minutes=delay))
        for start in starts
        for name, delay in delays.items()
    ]
    for start, index in product(starts, range(bystanders)):
        name = (
            f"bystander-{index}"
            if always_the_same
            else f"bystander-{index}-{start.day}"
        )
        onsets.append((name, start + timedelta(seconds=rng.randint(-600, 900))))
        if not always_the_same:
            onsets.append((name, MONDAY + timedelta(days=7, hours=len(onsets))))
    logs = make_logs(
        spark, [row for onset in onsets for row in failure_rows(*onset, 3)]
    )

    paths = values(
        incident_causes.error_propagation(logs), "leader", "follower", "spread_count"
    )
    assert paths == [("api", "web", 6), ("db", "api", 6), ("db", "web", 6)]
    root_causes = incident_causes.rank_incident_causes(logs, limit=1).where(
        "onset_count > 1"
    )
    assert values(root_causes, "service", "onset_at", "onset_count") == [
        ("db", start, 3) for start in starts
    ]


def test_detects_propagation_path_despite_many_intervening_failures(spark):
    starts = [MONDAY + timedelta(hours=12 * index) for index in range(81)]
    onsets = [("db", start) for start in starts] + [
        ("api", start + timedelta(minutes=4)) for start in starts[::40]
    ]
    paths = incident_causes.error_propagation(
        make_logs(spark, [row for onset in onsets for row in failure_rows(*onset, 3)])
    )
    assert values(paths, "leader", "follower", "spread_count") == [("db", "api", 3)]


def test_traces_cascade_to_root_cause(spark):
    starts = [MONDAY + timedelta(days=day, minutes=7 * day) for day in range(6)]
    delays = {"db": 0, "api": 4, "web": 9}
    onsets = [
        (name, start + timedelta(minutes=delay))
        for start in starts
        for name, delay in delays.items()
    ]
    rows = [row for onset in onsets for row in failure_rows(*onset)]
    logs = make_logs(
        spark, rows + failure_rows("bystander", starts[2] - timedelta(minutes=3))
    )

    paths = values(
        incident_causes.error_propagation(logs),
        "leader",
        "follower",
        "spread_count",
        "avg_lag_seconds",
    )
    assert paths == [
        ("api", "web", 6, 300),
        ("db", "api", 6, 240),
        ("db", "web", 6, 540),
    ]
    root_causes = incident_causes.rank_incident_causes(logs).where(
        F.col("cause_rank") == 1
    )
    expected = [
        ("bystander", starts[2] - timedelta(minutes=3), 1),
        *[("db", start, 3) for start in starts],
    ]
    assert values(root_causes, "service", "onset_at", "onset_count") == expected
