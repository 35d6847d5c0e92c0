"""Test the jobs that refresh summary tables from staging."""

from datetime import datetime

import pytest

from logwright.analytics.summaries import latency_from_totals
from logwright.jobs import maintenance, refresh
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    DAILY_LATENCY_SKETCHES,
    DAILY_LATENCY_TOTALS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
    STAGING,
    SUMMARIES,
)
from tests.support import NOON, add_rows, log_rows, make_logs, values

DAY = NOON.date()
NEXT_DAY = datetime(2025, 4, 2)


def test_refresh_computes_expected_summaries(store):
    rows = [
        {
            "log_level": "ERROR",
            "status_code": 200,
            "endpoint": "/pay",
            "response_time_ms": 900,
        },
        {"log_level": "ERROR", "endpoint": "/pay"},
        {"log_level": "error", "status_code": 500, "response_time_ms": 200},
        {"log_level": "DEBUG", "endpoint": "/pay", "response_time_ms": 100},
        {"service": "mail", "log_level": "WARN", "status_code": 404},
    ]
    add_rows(store, STAGING, log_rows(rows))
    refresh.refresh_summaries(store, now=NEXT_DAY)
    assert values(store.read(DAILY_ERROR_COUNTS)) == [(DAY, "shop", 2)]
    assert values(store.read(ENDPOINT_LATENCY)) == [("/pay", 500.0, 2, NEXT_DAY)]
    assert values(store.read(SERVICE_HEALTH)) == [
        ("mail", DAY, 1, 0, 0, None),
        ("shop", DAY, 4, 2, 2, 400.0),
    ]


def test_upsert_replaces_whole_rows_and_keeps_stale_keys(store):
    add_rows(
        store,
        SERVICE_HEALTH,
        [("shop", DAY, 9, 9, 9, 9.0), ("retired", DAY, 5, 0, 5, 1.0)],
    )
    add_rows(store, STAGING, log_rows([{}, {"service": "new"}]))
    expected = [
        ("new", DAY, 1, 0, 1, None),
        ("retired", DAY, 5, 0, 5, 1.0),
        ("shop", DAY, 1, 0, 1, None),
    ]
    for counts in ((1, 1, 1), (0, 2, 1)):
        assert refresh.refresh_summaries(store, [SERVICE_HEALTH]) == [
            refresh.RefreshReport("service_health", *counts)
        ]
        assert values(store.read(SERVICE_HEALTH)) == expected


def test_refresh_commits_nothing_when_last_table_fails(store, monkeypatch):
    upsert_table = refresh.upsert_table

    def fail_on_last_table(transaction, table, updates_df):
        if table is SUMMARIES[-1]:
            raise OSError("disk full")
        return upsert_table(transaction, table, updates_df)

    add_rows(store, STAGING, log_rows([{"log_level": "ERROR"}]))
    monkeypatch.setattr(refresh, "upsert_table", fail_on_last_table)
    with pytest.raises(OSError):
        refresh.refresh_summaries(store)
    assert store.read(DAILY_ERROR_COUNTS).isEmpty()


def test_incremental_refresh_recomputes_only_keys_with_late_rows(store):
    def run_refresh():
        return values(
            refresh.refresh_health_incrementally(store),
            "service",
            "total_requests",
            "recomputed",
        )

    add_rows(
        store,
        STAGING,
        log_rows([{}, {"service": "mail"}, {"service": "web", "log_time": NEXT_DAY}]),
    )
    assert run_refresh() == [("mail", 1, True), ("shop", 1, True), ("web", 1, True)]
    add_rows(store, STAGING, log_rows([{"id": 4}]))
    assert run_refresh() == [("mail", 1, False), ("shop", 2, True), ("web", 1, False)]
    assert run_refresh() == [("mail", 1, False), ("shop", 2, False), ("web", 1, False)]


@pytest.mark.parametrize(
    "job", [refresh.refresh_summaries, refresh.refresh_health_incrementally]
)
def test_late_row_adds_to_totals_of_archived_day(store, job):
    add_rows(store, STAGING, log_rows([{}] * 3))
    job(store)
    maintenance.archive_old_staging(store, retention_days=0, today=NEXT_DAY.date())
    add_rows(store, STAGING, log_rows([{"id": 4}]))
    job(store)
    assert values(store.read(SERVICE_HEALTH), "total_requests") == [4]


def test_adding_load_to_latency_totals_is_idempotent(spark, store):
    load_df = make_logs(spark, [{"endpoint": "", "response_time_ms": 2**31 - 1}] * 2)
    applied = [
        refresh.add_load_to_latency_totals(store, load_id, load_df)
        for load_id in (1, 1, 2, 1)
    ]
    assert applied == [True, False, True, False]
    assert values(store.read(DAILY_LATENCY_TOTALS)) == [("", 4, 4 * (2**31 - 1), DAY)]


def test_latency_totals_stay_in_sync_with_staging(store):
    add_rows(
        store,
        STAGING,
        log_rows(
            [{"endpoint": "/a", "response_time_ms": 10, "log_time": NEXT_DAY}] * 3
        ),
    )
    refresh.refresh_latency_totals(store)
    add_rows(
        store, STAGING, log_rows([{"id": 4, "endpoint": "/a", "response_time_ms": 50}])
    )
    assert (
        refresh.refresh_latency_totals(store),
        refresh.refresh_latency_totals(store),
    ) == (True, False)
    assert values(latency_from_totals(store.read(DAILY_LATENCY_TOTALS))) == [
        ("/a", 20.0, 4, 80, 2)
    ]


def test_sketches_are_rebuilt_only_for_days_with_new_rows(store):
    add_rows(
        store,
        STAGING,
        log_rows(
            [{"response_time_ms": 1}, {"response_time_ms": 1, "log_time": NEXT_DAY}]
        ),
    )
    refresh.refresh_latency_sketches(store)
    add_rows(store, STAGING, log_rows([{"id": 3, "response_time_ms": 1}]))
    assert refresh.refresh_latency_sketches(store) == refresh.RefreshReport(
        "daily_latency_sketches", 0, 1, 1
    )
    assert values(store.read(DAILY_LATENCY_SKETCHES), "log_date", "request_count") == [
        (DAY, 2),
        (NEXT_DAY.date(), 1),
    ]
