"""Tests for plans on small edge-case datasets with hand-computed results. Malformed inputs are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from logwright.plans import errors, latency, metrics, quality, traffic
from logwright.plans.snapshot import path
from logwright.sources import tables
from tests.support import NOON, log_rows, make_record, values, write_parquet

DAY = NOON.date()
ERROR = {"log_level": "ERROR"}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a plan on staging rows and any extra tables and returns its sorted rows."""

    def run_plan(plan, logs=(), **extra_tables):
        write_parquet(
            path(str(tmp_path), tables.STAGING), tables.LOG_COLUMNS, log_rows(logs)
        )
        for name, rows in extra_tables.items():
            table = getattr(tables, name.upper())
            write_parquet(path(str(tmp_path), table), table.columns, rows)
        return values(plan(spark, str(tmp_path)))

    return run_plan


def after_noon(**offset):
    return NOON + timedelta(**offset)


def at(**offset):
    return {"log_time": after_noon(**offset)}


def day(offset):
    return DAY + timedelta(offset)


def latency_rows(endpoint, *latencies_ms, **fields):
    return [
        {"endpoint": endpoint, "response_time_ms": latency_ms, **fields}
        for latency_ms in latencies_ms
    ]


def request_rows(metric, *param_sets):
    requests = [{"metric": metric, **params} for params in param_sets] + [
        {"metric": "another"}
    ]
    return [
        {"request_id": request_id, "requested_at": NOON, **request}
        for request_id, request in enumerate(requests)
    ]


def line_rows(*entries):
    texts = [
        entry if isinstance(entry, str) else json.dumps(entry) for entry in entries
    ]
    return [
        (line_id, "app.log", after_noon(seconds=line_id), text)
        for line_id, text in enumerate(texts)
    ]


def test_error_requests(run):
    existing_rows = [(DAY, "shop", 99), (DAY, "Shop", 2), (day(-1), "shop", 5)]
    requests = request_rows(
        "errors",
        {"service": ""},
        {"service": "shop", "min_requests": 50},
        {"start_date": day(-1), "end_date": day(-1)},
        {"start_date": DAY, "end_date": day(-1)},
        {"service": "%"},
    )
    assert run(
        metrics.answer_error_requests,
        [ERROR] * 2,
        daily_error_counts=existing_rows,
        metric_requests=requests,
    ) == [
        (0, 3, 9, DAY, "Shop", 2),
        (1, 2, 7, DAY, "shop", 2),
        (2, 1, 5, day(-1), "shop", 5),
        (3, 0, 0, None, None, None),
        (4, 0, 0, None, None, None),
    ]


def test_latency_requests(run):
    logs = latency_rows("/b", 10, 20) + latency_rows("/a", 15, None)
    existing_rows = [("/b", 1.0, 9), ("/old", 99.0, 0)]
    requests = request_rows(
        "latency",
        {},
        {"endpoint": "", "min_requests": 0},
        {"min_requests": 2},
        {"endpoint": "/b", "min_requests": 3},
        {"endpoint": "/old", "min_requests": -1},
    )
    assert run(
        metrics.answer_latency_requests,
        logs,
        endpoint_latency=existing_rows,
        metric_requests=requests,
    ) == [
        (0, 2, "/a", 15, 1),
        (1, 3, "/old", 99, 0),
        (2, 1, "/b", 15, 2),
        (3, 0, None, None, None),
        (4, 1, "/old", 99, 0),
    ]


def test_health_requests(run):
    existing_rows = [
        ("a", DAY, 10_000, 3333, 0),
        ("idle", day(1), 0, 0, 0),
        ("half up", day(2), 160, 23, 0),
    ]
    requests = request_rows(
        "health",
        {},
        {"service": "shop"},
        {"log_date": day(1)},
        {"log_date": day(2)},
        {"service": "idle"},
    )
    assert run(
        metrics.answer_health_requests,
        [ERROR, {}, {}],
        service_health=existing_rows,
        metric_requests=requests,
    ) == [
        (0, DAY, 2, "a", 33.33),
        (1, DAY, 1, "shop", 33.33),
        (2, day(1), 1, "idle", 0),
        (3, day(2), 1, "half up", 14.38),
        (4, DAY, 0, None, None),
    ]


def test_error_budgets(run):
    daily_counts = {
        0: (100, 10),
        6: (100, 0),
        7: (100, 0),
        27: (100, 0),
        28: (100, 100),
        -1: (100, 100),
    }
    existing_rows = [
        ("shop", date(2025, 4, 13) - timedelta(days_ago), *counts, 0)
        for days_ago, counts in daily_counts.items()
    ]
    existing_rows += [("past", DAY, 10, 1, 9), ("idle", DAY, 0, 0, 0)]
    expected = [("past", 10, 1, -100, None, None), ("shop", 400, 10, 50, 1, 2)]
    assert run(metrics.error_budget_burn, service_health=existing_rows) == expected


def test_rolling_error_rates(run):
    logs = [
        ERROR,
        at(days=6),
        at(days=14) | ERROR,
        *[at(days=offset) | {"service": "z"} for offset in (7, 13)],
    ]
    assert run(errors.rolling_error_rate, logs) == [
        ("shop", DAY, 1, 1, 1, 1, 100, 1),
        ("shop", day(6), 1, 0, 2, 1, 50, 1),
        ("shop", day(7), 0, 0, 1, 0, 0, -1),
        ("shop", day(13), 0, 0, 0, 0, None, -1),
        ("shop", day(14), 1, 1, 1, 1, 100, 1),
        ("z", day(7), 1, 0, 1, 0, 0, 0),
        ("z", day(13), 1, 0, 2, 0, 0, 0),
    ]


def test_error_spikes(run):
    def make_service_logs(service, baseline_days, error_count):
        rows = [at(days=-days_ago) for days_ago in baseline_days] + [
            ERROR
        ] * error_count
        return [row | {"service": service} for row in rows]

    logs = (
        make_service_logs("spike", range(8, 15), 3)
        + make_service_logs("mild", range(1, 8), 2)
        + make_service_logs("new", range(9, 16), 9)
    )
    logs += (
        make_service_logs("noisy", range(1, 9), 8)
        + [at(days=-n) | ERROR | {"service": "noisy"} for n in range(1, 5)] * 4
    )
    assert run(errors.error_spike_days, logs) == [
        ("noisy", DAY, 8, 8, 2, 2, approx(3)),
        ("spike", DAY, 3, 7, 0, 0, 3),
    ]


def test_top_failing_endpoints(run):
    logs = [
        ERROR | {"endpoint": name}
        for name in ("/z", "/z", "/b", "/a", "/B", None, None, None)
    ]
    logs += [{"endpoint": "/a"}, {"endpoint": "/a", "service": "fine"}]
    expected = [
        ("/B", 1, 1, 100, 12.5, 2),
        ("/a", 2, 1, 50, 12.5, 3),
        ("/z", 2, 2, 100, 25, 1),
    ]
    assert run(errors.top_failing_endpoints, logs) == [
        ("shop", *row) for row in expected
    ]


def test_error_signatures(run):
    cutoff = datetime(2025, 4, 6)
    before_cutoff = datetime(2025, 4, 5, 23, 59, 59)
    error_rows = [
        ("job a1b é2 \rtrace", "a", cutoff),
        ("job 7 éx9 \n", "b", cutoff),
        (None, "a", cutoff),
        ("\nx", "a", before_cutoff),
    ]
    logs = [
        ERROR | dict(zip(("message", "service", "log_time"), row)) for row in error_rows
    ] + [{"message": "fine"}]
    expected = [
        ("", 2, 1, before_cutoff, cutoff, 3, False),
        ("job # é# ", 2, 2, cutoff, cutoff, 1, True),
    ]
    assert run(errors.error_signatures, logs) == expected


def test_incident_windows(run):
    def make_window_logs(minute, error_count, non_error_rows, endpoint=None):
        return [
            at(hours=11, minutes=minute) | row
            for row in [ERROR | {"endpoint": endpoint}] * error_count + non_error_rows
        ]

    logs = make_window_logs(
        59, 2, [{"endpoint": "/fine"}] * 6, "/a"
    ) + make_window_logs(60, 2, [])
    logs += (
        make_window_logs(75, 2, [{}] * 7)
        + make_window_logs(90, 2, [])
        + make_window_logs(105, 1, [])
    )
    assert run(errors.incident_windows, logs) == [
        ("shop", datetime(2025, 4, 1, 23, 45), datetime(2025, 4, 2, 0, 15), 10, 4, 1),
        ("shop", datetime(2025, 4, 2, 0, 30), datetime(2025, 4, 2, 0, 45), 2, 2, 0),
    ]


def test_service_log_gaps(run):
    now = datetime(2025, 4, 14)
    seconds_ago = {
        seconds: now - timedelta(seconds=seconds)
        for seconds in (21601, 14400.5, 14401, 7200, 7201)
    }
    logs = [{"log_time": seconds_ago[seconds]} for seconds in (21601, 14400.5, 7200)]
    logs += [{"service": "z", "log_time": seconds_ago[7201]}]
    expected = [
        ("shop", seconds_ago[14401], seconds_ago[7200], 7201, False),
        ("z", seconds_ago[7201], now, 7201, True),
    ]
    assert run(errors.service_silences, logs) == expected


def test_service_dependencies(run):
    messages_by_service = {
        "a": "to=b,b;a B b-x",
        "b": "c:\td",
        "c": "a",
        "d": None,
        "": "d\r\n",
    }
    logs = [
        {"service": service, "message": message}
        for service, message in messages_by_service.items()
    ]
    logs += [ERROR | at(hours=1) | {"service": "a", "message": "b"}]
    direct = [(a, b, 1, 1, 0, NOON) for a, b in [("", "d"), "bc", "bd", "ca"]] + [
        ("a", "b", 1, 2, 1, after_noon(hours=1))
    ]
    indirect = [
        (a, b, int(hops), 0, 0, None)
        for a, b, hops in ("ac2", "ad2", "ba2", "cb2", "cd3")
    ]
    assert run(errors.map_service_dependencies, logs) == sorted(direct + indirect)


def test_latency_percentiles(run):
    logs = (
        latency_rows("/a", *range(1, 21))
        + latency_rows("", 2**31 - 1, -5, None)
        + latency_rows(None, 3)
    )
    expected = [
        ("", 2, -5, -5, 2**31 - 1, 2**31 - 1, 2**31 - 1),
        ("/a", 20, 1, 10, 19, 20, 20),
    ]
    assert run(latency.latency_percentiles, logs) == expected


def test_latency_percentiles_with_null_keys_duplicate_ids_or_empty_input(run):
    incomplete_logs = latency_rows(None, 1, None) + latency_rows("/b", None)
    logs = (
        incomplete_logs
        + latency_rows("/a", 0, 0, 70_000, id=7)
        + latency_rows("/A", -(2**31), service=None, log_time=None)
    )
    assert run(latency.latency_percentiles, logs) == [
        ("/A", 1, *[-(2**31)] * 5),
        ("/a", 3, 0, 0, *[70_000] * 3),
    ]
    assert (
        run(latency.latency_percentiles, incomplete_logs)
        == run(latency.latency_percentiles)
        == []
    )


def test_latency_histogram(run):
    logs = latency_rows(None, -1, 0, 1, 2, 3, 5, 2**31 - 1, None) + latency_rows(
        "/a", 4, **ERROR
    )
    expected = [
        (0, 2, 0, 25),
        (1, 1, 0, 37.5),
        (2, 1, 0, 50),
        (4, 2, 1, 75),
        (8, 1, 0, 87.5),
        (2**31, 1, 0, 100),
    ]
    assert run(latency.latency_histogram, logs) == [("shop", *row) for row in expected]


def test_latency_regressions(run):
    def make_period_logs(endpoint, baseline_ms, recent_ms):
        cutoff = datetime(2025, 4, 6)
        return latency_rows(
            endpoint, *baseline_ms, log_time=cutoff - timedelta(seconds=1)
        ) + latency_rows(endpoint, *recent_ms, log_time=cutoff)

    logs = make_period_logs("/slower", [100, 900] * 4, [150, 151]) + make_period_logs(
        "/nearly", [100] * 9, [149]
    )
    logs += (
        make_period_logs("/few", [100] * 8, [900])
        + make_period_logs("/zero", [0] * 9, [900])
        + make_period_logs("/new", [], [900] * 10)
    )
    assert run(latency.latency_regressions, logs) == [("/slower", 8, 2, 100, 150, 1.5)]


def test_route_latency(run):
    logs = (
        latency_rows("/a/1/22/b?x=/3", 10, 10)
        + latency_rows("/a/3/4/b", 40, None, **ERROR)
        + latency_rows(None, 1)
    )
    logs += latency_rows("?7", None) + latency_rows("7/1x/٣/", 5)
    expected = [
        ("", 1, 1, 0, 0, None),
        ("/a/:id/:id/b", 2, 4, 2, 3, 20),
        (":id/1x/٣/", 1, 1, 0, 1, 5),
    ]
    assert run(latency.route_latency, logs) == expected


def test_health_rollup(run):
    first_week = date(2025, 3, 31)
    second_week = date(2025, 4, 7)
    logs = latency_rows(None, 10, 10, log_time=datetime(2025, 4, 6, 23, 59, 59))
    logs += latency_rows(
        None, 40, log_time=datetime(2025, 4, 7), service="", status_code=299, **ERROR
    )
    healthy_metrics = (2, 0, 2, 10, 0)
    failing_metrics = (1, 1, 1, 40, 100)
    assert run(traffic.health_rollup, logs) == [
        ("all", None, None, 3, 1, 3, 20, 33.33),
        ("service", "", None, *failing_metrics),
        ("service", "shop", None, *healthy_metrics),
        ("service_week", "", second_week, *failing_metrics),
        ("service_week", "shop", first_week, *healthy_metrics),
        ("week", None, first_week, *healthy_metrics),
        ("week", None, second_week, *failing_metrics),
    ]


def test_status_codes(run):
    logs = [
        {"status_code": code}
        for code in (199, 200, 299, 300, 499, 499, 500, 599, 600, None, None, None)
    ]
    logs += [ERROR | {"status_code": 500}, at(days=1)]
    expected = [
        ("shop", DAY, 13, 2, 1, 2, 3, 2, 3, 2, 499),
        ("shop", day(1), 1, 0, 0, 0, 0, 0, 1, 0, None),
    ]
    assert run(traffic.status_code_breakdown, logs) == expected


def test_hourly_load(run):
    logs = [
        ERROR | {"response_time_ms": 7},
        at(seconds=59),
        at(seconds=60),
        at(days=7),
        at(days=5, hours=11),
    ]
    expected = [("shop", 2, 12, 4, 1, 7, 2, 80), ("shop", 7, 23, 1, 0, None, 1, 20)]
    assert run(traffic.hourly_load_profile, logs) == expected


def test_peak_concurrency(run):
    logs = latency_rows(None, 1000, 1000, 0, -5, None) + latency_rows(
        None, 500, 700, **at(seconds=1, microseconds=900)
    )
    logs += latency_rows(None, 2**31 - 1, service="") + latency_rows(
        None, 1, service="", **at(days=9)
    )
    logs += latency_rows(None, 0, None, service="idle")
    assert run(traffic.peak_concurrency, logs) == [
        ("", 2, 2, after_noon(days=9), 2**31 - 1),
        ("shop", 4, 2, NOON, 1700),
    ]


def test_peak_concurrency_with_null_keys_duplicate_ids_or_empty_input(run):
    logs = latency_rows(None, 5, 5, service=None, id=7) + latency_rows(
        None, 9, service=None, log_time=None
    )
    logs += latency_rows(None, 3, 4, log_time=None)
    assert run(traffic.peak_concurrency, logs) == [
        (None, 3, 2, NOON, 5),
        ("shop", 2, 0, None, None),
    ]
    assert run(traffic.peak_concurrency) == []


def test_ingestion_lag(run):
    logs = [
        {"ingestion_time": after_noon(seconds=lag)}
        for lag in (-0.5, 0.5, 86400.9, 86401)
    ] + [{}, {"service": "z"}]
    expected = [
        ("shop", 5, 1, 1, 1, 0, 86401, 86401),
        ("z", 1, 1, 0, 0, None, None, None),
    ]
    assert run(quality.ingestion_lag, logs) == expected


def test_health_restatements(run):
    logs = [
        {"service": name, "response_time_ms": 5} for name in ("same", "changed", "new")
    ]
    existing_rows = [
        ("same", DAY, 1, 0, 1, 99.0),
        ("changed", DAY, 1, 0, 0, 5.0),
        ("gone", DAY, 1, 1, 1, 5.0),
    ]
    expected = [
        ("changed", DAY, "restated", 1, 1, 0, 0, 0, 1),
        ("new", DAY, "added", None, 1, None, 0, None, 1),
    ]
    assert (
        run(quality.health_restatements, logs, service_health=existing_rows) == expected
    )


def test_outcome_overlap(run):
    rows = [
        ("ERROR", None),
        ("ERROR", 300),
        ("ERROR", 200),
        ("error", 500),
        ("error", 299),
        ("WARN", None),
    ]
    logs = [
        {"log_level": level, "status_code": code}
        for level, code in [*rows, ("DEBUG", 500), ("INFO", None)]
    ]
    assert run(quality.outcome_overlap, logs) == [("shop", 8, 2, 3, 1, 2, 2)]


def test_field_profile(run):
    duplicate_key_json = '{"level": 1, "\\u006cevel": "2"}'
    lines = line_rows(
        duplicate_key_json,
        {"level": "", "Level": {"a": 1}},
        {"level": -0.5, "x": None},
        "[{}]",
    )
    assert run(quality.raw_field_profile, log_lines=lines + lines[:1]) == [
        ("Level", "object", 1, after_noon(seconds=1), after_noon(seconds=1), False),
        ("level", "number", 1, after_noon(seconds=2), after_noon(seconds=2), True),
        ("level", "string", 3, NOON, after_noon(seconds=1), True),
        ("x", "null", 1, after_noon(seconds=2), after_noon(seconds=2), False),
    ]


def test_timezone_audit(run):
    times = [
        "",
        "T12Z",
        "T12:00:00.9-00:00",
        "T05:29+0530",
        "T05:30+05:30",
        "T23:30-00:30",
        "T24Z",
    ]
    entries = [{"service": "a", "timestamp": f"{DAY}{time}"} for time in times] + [
        make_record(service=7)
    ]
    assert run(quality.timestamp_zone_audit, log_lines=line_rows(*entries)) == [
        ("a", "+00:00", 2, 0, NOON, NOON),
        ("a", "+05:30", 2, 1, datetime(2025, 4, 1, 5, 29), datetime(2025, 4, 1, 5, 30)),
        ("a", "-00:30", 1, 1, after_noon(hours=11.5), after_noon(hours=11.5)),
        ("a", "none", 1, 0, after_noon(hours=-12), after_noon(hours=-12)),
    ]


def test_rejection_counts(run):
    lines = line_rows(make_record(), "{", make_record(level=None), "")
    expected = [(DAY, "invalid_json", 2, 1, 50), (DAY, "null_required", 1, 2, 25)]
    assert run(quality.rejection_counts, log_lines=lines) == expected


def test_redelivered_files(run):
    files = [
        (1, "a", after_noon(seconds=1.9), "x"),
        (2, "b", NOON, "x"),
        (3, "b", NOON, "x"),
        (4, "b", NOON, "x "),
    ]
    files += [
        (5, "a", NOON, None),
        (6, "a", NOON, None),
        (7, "a", NOON, ""),
        (8, "A", after_noon(days=1), ""),
    ]
    expected = [(1, 2, False, 1), (3, 2, True, 0), (8, 7, False, 86400)]
    assert run(quality.find_redelivered_files, log_files=files) == expected


def test_reconciliation(run):
    entries = [
        make_record(),
        make_record(timestamp="2025-04-01 12:00:00.7+05:00", message=None),
        make_record(message=""),
        7,
    ]
    files = [
        (1, "a", NOON, json.dumps(entries)),
        (2, "b", NOON, json.dumps(make_record())),
        (3, "c", NOON, None),
    ]
    expected = [(1, 3, 2, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert (
        run(quality.reconcile_files_with_staging, [{}] * 3, log_files=files) == expected
    )
