"""Tests that streaming output is independent of arrival order, batch boundaries, restarts and replays."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logwright.jobs import daily_run, maintenance
from logwright.jobs.refresh import refresh_summaries
from logwright.plans import snapshot
from logwright.plans.sql import load_statement
from logwright.sources.landing import stream_shipped_lines
from logwright.sources.parquet import stream_parquet
from logwright.sources.store import Transaction
from logwright.sources.tables import (
    ENDPOINT_LATENCY,
    LOG_COLUMNS,
    LOG_LINES,
    QUARANTINE,
    SERVICE_HEALTH,
    STAGING,
)
from logwright.streaming import alerts, bursts, status, summaries
from logwright.streaming.ingest import ingest_lines
from tests.support import (
    NOON,
    add_rows,
    assert_matches_sql,
    write_landing_file,
    log_rows,
    make_record,
    run_sql,
    values,
    write_parquet,
)

STREAMS = {
    "stream_daily_error_counts": (
        summaries.keep_daily_error_counts,
        STAGING,
        summaries.LIVE_ERROR_COUNTS,
    ),
    "stream_service_health": (summaries.keep_service_health, LOG_LINES, SERVICE_HEALTH),
    "stream_endpoint_latency": (
        summaries.keep_endpoint_latency,
        STAGING,
        summaries.LIVE_ENDPOINT_LATENCY,
    ),
    "stream_error_rate_alerts": (
        alerts.keep_error_rate_alerts,
        STAGING,
        alerts.ERROR_RATE_ALERTS,
    ),
    "stream_slow_request_alerts": (
        alerts.flag_slow_requests,
        STAGING,
        alerts.SLOW_REQUEST_ALERTS,
    ),
    "stream_error_bursts": (bursts.keep_error_bursts, STAGING, bursts.ERROR_BURSTS),
    "stream_service_status": (
        status.keep_service_status,
        STAGING,
        status.SERVICE_STATUS,
    ),
}


def crash_after_commit(patch):
    """Fail after the store commits a batch but before Spark checkpoints it, forcing a replay."""
    original_commit = Transaction.commit

    def commit_and_crash(transaction):
        original_commit(transaction)
        raise OSError("power cut")

    patch.setattr(Transaction, "commit", commit_and_crash)


def run_stream_job(job, store, rows):
    add_rows(store, STAGING, log_rows(rows))
    job(store.stream(STAGING), store).awaitTermination()


def error_at(log_time, **fields):
    return {"log_time": log_time, "log_level": "ERROR", "endpoint": "/a", **fields}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, store, landing, awkward_dir, monkeypatch, name
):
    job, source_table, target_table = STREAMS[name]
    daily_run.create_tables(
        store, {ENDPOINT_LATENCY: snapshot.path(awkward_dir, ENDPOINT_LATENCY)}
    )
    rows = pq.read_table(snapshot.path(awkward_dir, source_table)).to_pylist()
    Random(5).shuffle(rows)

    def run_batch(batch_index):
        write_parquet(
            landing / f"{batch_index}.parquet",
            source_table.columns,
            rows[batch_index::3],
        )
        job(stream_parquet(spark, str(landing), source_table), store).awaitTermination()

    run_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_commit(patch)
        run_batch(1)
    run_batch(2)

    columns, _ = run_sql(awkward_dir, load_statement(name))
    assert_matches_sql(
        store.read(target_table).select(*columns), awkward_dir, load_statement(name)
    )


def test_shipped_lines_are_ingested_exactly_once(spark, store, landing, monkeypatch):
    # The invalid JSON line is synthetic test data.
    recent = json.dumps(make_record())
    expired = json.dumps(make_record(timestamp="2020-01-01"))
    texts = {1: recent, 2: recent, 3: "no JSON", 4: expired}

    def write_and_ingest(name, *line_ids):
        write_landing_file(
            landing,
            name,
            "\n".join(
                json.dumps({"line_id": n, "line_text": texts[n]}) for n in line_ids
            ),
        )
        ingest_lines(
            stream_shipped_lines(spark, str(landing)), store
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_commit(patch)
        write_and_ingest("first", 1, 1, 3, 4)
    maintenance.archive_old_staging(store, today=NOON.date())
    write_and_ingest("second", 1, 2, 3, 4)
    write_and_ingest("only resends", 2, 3)
    last_commit = store.latest()
    ingest_lines(stream_shipped_lines(spark, str(landing)), store).awaitTermination()
    assert store.latest() == last_commit
    assert values(store.read(STAGING), "line_id") == [1, 2]
    assert values(store.read(QUARANTINE), "line_id", "reason") == [(3, "invalid_json")]


def test_repaired_or_deduplicated_lines_are_not_reingested(spark, store, landing):
    entries = {1: make_record(timestamp=1743508805), 2: make_record(), 3: make_record()}
    envelopes = [
        json.dumps({"line_id": line_id, "line_text": json.dumps(entry)})
        for line_id, entry in entries.items()
    ]
    change_counts = []
    for name in ("sent", "sent again"):
        write_landing_file(landing, name, "\n".join(envelopes))
        ingest_lines(
            stream_shipped_lines(spark, str(landing)), store
        ).awaitTermination()
        change_counts.append(
            (maintenance.reload_quarantine(store), maintenance.dedupe_staging(store))
        )
    assert change_counts == [(1, 1), (0, 0)]
    assert (
        values(store.read(STAGING), "copy_count"),
        store.read(QUARANTINE).count(),
    ) == ([1, 2], 0)


def test_stream_does_not_recount_attached_rows_after_rewrite(store, tmp_path):
    request = {"endpoint": "/a", "response_time_ms": 100}
    export_path = write_parquet(
        tmp_path / "export.parquet", LOG_COLUMNS, log_rows([request] * 9)
    )
    daily_run.create_tables(store, {STAGING: export_path})
    run_stream_job(
        summaries.keep_endpoint_latency,
        store,
        [{**request, "id": 10, "response_time_ms": 1100}],
    )
    maintenance.dedupe_staging(store)
    run_stream_job(summaries.keep_endpoint_latency, store, [{"id": 11}])
    assert values(
        store.read(summaries.LIVE_ENDPOINT_LATENCY),
        "avg_response_time_ms",
        "request_count",
    ) == [(200, 10)]


@pytest.mark.parametrize(
    "job, table",
    [
        (summaries.keep_endpoint_latency, summaries.LIVE_ENDPOINT_LATENCY),
        (alerts.keep_error_rate_alerts, alerts.ERROR_RATE_ALERTS),
        (status.keep_service_status, status.TRAILING_ERRORS),
    ],
)
def test_small_batch_does_not_read_or_rewrite_unrelated_files(store, job, table):
    run_stream_job(job, store, [error_at(NOON, response_time_ms=5)] * 3)
    original_files = set(store.read(table).inputFiles())
    for uri in original_files:
        Path(urlparse(uri).path).write_text(
            "made up for the test: reading this would fail"
        )
    run_stream_job(
        job,
        store,
        [error_at(NOON + timedelta(days=2), id=4, endpoint="/b", response_time_ms=5)],
    )
    assert original_files and original_files <= set(store.read(table).inputFiles())


def test_compaction_preserves_live_latency_results(spark, store):
    table = summaries.LIVE_ENDPOINT_LATENCY
    for latency_ms in (10, 30):
        run_stream_job(
            summaries.keep_endpoint_latency,
            store,
            [{"endpoint": "/a", "response_time_ms": latency_ms}],
        )
    assert maintenance.compact(store, table) == 2
    assert values(store.read(table)) == values(
        spark.read.parquet(*store.read(table).inputFiles())
    )
    assert values(store.read(table)) == [("/a", 20, 2, NOON, 40)]


def test_late_error_merges_bursts_across_midnight(store):
    midnight = datetime(2025, 4, 2)
    gap = timedelta(minutes=5)
    run_stream_job(
        bursts.keep_error_bursts,
        store,
        [error_at(midnight - gap), error_at(midnight + gap)],
    )
    assert store.read(bursts.ERROR_BURSTS).count() == 2
    run_stream_job(bursts.keep_error_bursts, store, [error_at(midnight)])
    actual = values(
        store.read(bursts.ERROR_BURSTS),
        "first_error_at",
        "last_error_at",
        "error_count",
    )
    assert actual == [(midnight - gap, midnight + gap, 3)]


def test_late_error_merges_into_burst_ending_days_later(store):
    run_stream_job(
        bursts.keep_error_bursts,
        store,
        [error_at(NOON + timedelta(minutes=5 * n)) for n in range(1500)],
    )
    run_stream_job(
        bursts.keep_error_bursts, store, [error_at(NOON - timedelta(minutes=1))]
    )
    assert values(store.read(bursts.ERROR_BURSTS), "error_count") == [1501]


def test_alert_is_retracted_when_later_rows_lower_error_rate(store):
    run_stream_job(alerts.keep_error_rate_alerts, store, [error_at(NOON)] * 3)
    assert (
        values(store.read(alerts.ERROR_RATE_ALERTS), "error_rate_percent")
        == [100.0] * 4
    )
    run_stream_job(alerts.keep_error_rate_alerts, store, [{}] * 10)
    assert store.read(alerts.ERROR_RATE_ALERTS).isEmpty()


@pytest.mark.parametrize(
    "job", [alerts.keep_error_rate_alerts, bursts.keep_error_bursts]
)
def test_stream_handles_min_and_max_timestamps(store, job):
    for _ in range(2):
        run_stream_job(job, store, [error_at(datetime.min), error_at(datetime.max)])
    assert list(store.latest().marks.values()) == [1]


def test_late_non_error_row_shortens_error_streak(store):
    run_stream_job(
        status.keep_service_status,
        store,
        [error_at(NOON, id=log_id) for log_id in (1, 2, 4)],
    )
    run_stream_job(status.keep_service_status, store, [{"id": 3}])
    assert values(
        store.read(status.SERVICE_STATUS), "last_id", "errors_in_a_row", "row_count"
    ) == [(4, 1, 4)]


def test_multi_day_error_streak_is_truncated_twice_then_reset(store):
    def process_and_get_streak(*rows):
        run_stream_job(status.keep_service_status, store, rows)
        return values(store.read(status.SERVICE_STATUS), "errors_in_a_row")[0]

    def non_error_at(hours):
        return {"log_time": NOON + timedelta(hours=hours)}

    errors = [
        error_at(NOON + timedelta(hours=hours)) for hours in (0, 24, 26, 28, 48, 72)
    ]
    streaks = [
        process_and_get_streak(*errors[:5]),
        process_and_get_streak(non_error_at(25)),
        process_and_get_streak(non_error_at(27), errors[5]),
        process_and_get_streak(non_error_at(99)),
    ]
    assert streaks == [5, 3, 3, 0] and store.read(status.TRAILING_ERRORS).isEmpty()


def test_running_stream_processes_appends_and_ignores_rewrites(store):
    daily_run.create_tables(store)
    query = summaries.keep_daily_error_counts(
        store.stream(STAGING), store, every=timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        for log_id in (1, 2):
            add_rows(store, STAGING, log_rows([error_at(NOON, id=log_id)]))
        assert maintenance.compact(store) == 2
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(summaries.LIVE_ERROR_COUNTS)) == [
        (NOON.date(), "shop", 2, 0)
    ]


def test_streams_and_refresh_run_concurrently_on_same_store(spark, store, landing):
    entry = json.dumps(make_record(level="ERROR", endpoint="/a", response_time_ms=5))
    trigger_interval = timedelta(milliseconds=200)
    daily_run.create_tables(store)
    queries = [
        ingest_lines(
            stream_shipped_lines(spark, str(landing)), store, trigger_interval
        ),
        summaries.keep_endpoint_latency(store.stream(STAGING), store, trigger_interval),
        bursts.keep_error_bursts(store.stream(STAGING), store, trigger_interval),
    ]
    try:
        for line_id in range(3):
            write_landing_file(
                landing, ".unfinished", {"line_id": line_id, "line_text": entry}
            )
            (landing / ".unfinished").rename(landing / f"{line_id}.jsonl")
            refresh_summaries(store)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(store.read(summaries.LIVE_ENDPOINT_LATENCY), "request_count") == [3]
    assert values(store.read(bursts.ERROR_BURSTS), "error_count") == [3]
