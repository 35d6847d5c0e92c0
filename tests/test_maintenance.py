"""Tests for deduplication, archiving, compaction, rollback and exports."""

import hashlib
import json
from datetime import date, datetime, timedelta

import pytest

from logwright.jobs import exports, ingest, maintenance
from logwright.jobs.refresh import refresh_summaries
from logwright.jobs.rollback import roll_back_load
from logwright.sources.tables import (
    ARCHIVE,
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    LOG_SAMPLE,
    MESSAGE_FIELDS,
    QUARANTINE,
    SERVICE_HEALTH,
    STAGING,
)
from tests.support import (
    NOON,
    add_rows,
    make_df,
    write_landing_file,
    log_rows,
    make_record,
    values,
)

LONG_AGO = datetime(2025, 1, 1)


def test_dedup_is_idempotent_and_preserves_copy_count(store):
    add_rows(
        store, STAGING, log_rows([{}, {"ingestion_time": NOON}, {}, {"message": ""}])
    )
    assert (maintenance.dedupe_staging(store), maintenance.dedupe_staging(store)) == (
        2,
        0,
    )
    assert values(store.read(STAGING), "id", "ingestion_time", "copy_count") == [
        (1, None, 3),
        (4, None, 1),
    ]


def test_dedup_affects_only_selected_partitions(store):
    add_rows(store, STAGING, log_rows([{}, {"log_time": LONG_AGO}] * 2))
    assert maintenance.dedupe_staging(store, [NOON.date()]) == 1
    assert maintenance.dedupe_staging(store, [date(2020, 1, 1)]) == 0
    assert values(store.read(STAGING), "id") == [1, 2, 4]


def test_archiving_moves_each_expired_row_once(store):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59),
        datetime(2025, 3, 2),
        datetime(2030, 1, 1),
    ]
    add_rows(
        store,
        STAGING,
        log_rows([{"log_time": ts, "message": "as it was"} for ts in timestamps]),
    )
    original_rows = values(store.read(STAGING))
    assert [
        maintenance.archive_old_staging(store, 30, NOON.date()) for _ in range(2)
    ] == [1, 0]
    assert (values(store.read(ARCHIVE)), values(store.read(STAGING))) == (
        original_rows[:1],
        original_rows[1:],
    )


def test_archived_ids_are_not_reused(store, landing):
    add_rows(store, STAGING, log_rows([{"id": 500, "log_time": LONG_AGO}]))
    maintenance.archive_old_staging(store, 30, NOON.date())
    write_landing_file(landing, "a.json", [make_record()])
    ingest.ingest_array_files(store, str(landing))
    assert values(store.read(STAGING), "id")[0] > 500


def test_compaction_rewrites_only_partitions_with_multiple_files(store):
    add_rows(store, STAGING, log_rows([{}, {"log_time": LONG_AGO}]))
    add_rows(store, STAGING, log_rows([{"id": 3}]))
    original_rows = values(store.read(STAGING))
    assert [maintenance.compact(store) for _ in range(2)] == [2, 0]
    assert (values(store.read(STAGING)), len(store.read(STAGING).inputFiles())) == (
        original_rows,
        2,
    )


def test_compaction_skips_large_files_and_preserves_concurrent_append(store):
    def append_rows(start_id, count):
        rows = [
            {"id": n, "message": hashlib.sha512(bytes(n)).hexdigest()}
            for n in range(start_id, start_id + count)
        ]
        add_rows(store, STAGING, log_rows(rows))

    append_rows(0, 1000)
    large_files = set(store.read(STAGING).inputFiles())
    append_rows(1000, 1)
    append_rows(1001, 1)
    with store.transaction() as compaction:
        assert maintenance.merge_small_files(
            compaction, STAGING, small_bytes=50_000
        ) == (2, True)
        append_rows(1002, 1)
        assert store.read(STAGING).count() == 1003
    assert values(store.read(STAGING), "id") == list(range(1003))
    assert (
        len(set(store.read(STAGING).inputFiles()) - large_files)
        == len(store.read(STAGING).inputFiles()) - 1
        == 2
    )


def test_rollback_recomputes_or_deletes_only_affected_keys(store):
    bad_row = {
        "ingestion_time": NOON,
        "log_level": "ERROR",
        "endpoint": "/a",
        "response_time_ms": 90,
    }
    end = NOON + timedelta(hours=1)
    unaffected_rows = [
        {"endpoint": "/a", "response_time_ms": 10},
        {"service": "late", "ingestion_time": end},
    ]
    add_rows(
        store, DAILY_ERROR_COUNTS, [(NOON.date(), "shop", 7), (NOON.date(), "quiet", 7)]
    )
    warn_row = {**bad_row, "service": "quiet", "log_level": "WARN", "endpoint": "/b"}
    add_rows(store, STAGING, log_rows([*unaffected_rows, bad_row, warn_row]))
    refresh_summaries(store)
    assert [roll_back_load(store, NOON, end, now=end) for _ in range(2)] == [2, 0]
    assert values(store.read(STAGING), "id") == [1, 2]
    assert values(store.read(DAILY_ERROR_COUNTS)) == [(NOON.date(), "quiet", 7)]
    assert values(store.read(ENDPOINT_LATENCY)) == [("/a", 10, 1, end)]
    assert values(store.read(SERVICE_HEALTH), "service", "total_requests") == [
        ("late", 1),
        ("shop", 1),
    ]


def test_compacts_unpartitioned_table(store):
    for line_id in range(2):
        add_rows(store, QUARANTINE, [{"line_id": line_id}])
    assert maintenance.compact(store, QUARANTINE) == 2
    assert (
        values(store.read(QUARANTINE), "line_id"),
        len(store.read(QUARANTINE).inputFiles()),
    ) == ([0, 1], 1)


@pytest.mark.parametrize(
    "job, table",
    [
        (exports.extract_message_fields, MESSAGE_FIELDS),
        (exports.sample_logs, LOG_SAMPLE),
    ],
)
def test_derived_table_loads_incrementally_and_retains_archived_rows(store, job, table):
    row = {"log_level": "ERROR", "message": "tenant=7"}
    add_rows(store, STAGING, log_rows([{**row, "log_time": LONG_AGO}, row]))
    assert (job(store), job(store)) == (2, 0)
    add_rows(store, STAGING, log_rows([{**row, "id": 3}]))
    maintenance.archive_old_staging(store, 30, NOON.date())
    assert (job(store), values(store.read(table), "id")) == (1, [1, 2, 3])


def test_exports_one_file_per_response(spark, tmp_path):
    rows = [
        (LONG_AGO.date(), "../a", 1),
        (NOON.date(), "../a", 2),
        (NOON.date(), "", 3),
    ]
    counts_df = make_df(spark, DAILY_ERROR_COUNTS, rows)
    exports.export_error_responses(counts_df, str(tmp_path / "out"), one_file_each=True)
    [response_file] = (
        tmp_path / "out" / f"service_sha256={hashlib.sha256(b'../a').hexdigest()}"
    ).glob("*.json")
    assert json.loads(response_file.read_text()) == {
        "data": [
            {"log_date": "2025-04-01", "service": "../a", "error_count": 2},
            {"log_date": "2025-01-01", "service": "../a", "error_count": 1},
        ],
        "count": 2,
    }
    assert values(
        exports.read_error_responses(spark, str(tmp_path / "out")), "service"
    ) == ["", "../a"]
