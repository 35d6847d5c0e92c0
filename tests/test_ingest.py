"""Tests for landing directory ingestion. The malformed files and lines are synthetic."""

import gzip
import json
import os
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from logwright.jobs import daily_run, ingest
from logwright.sources.store import Transaction
from logwright.sources.tables import (
    LOADED_FILES,
    LOG_COLUMNS,
    QUARANTINE,
    SERVICE_HEALTH,
    STAGING,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    NOON,
    write_landing_file,
    log_rows,
    make_record,
    settings,
    values,
    write_parquet,
)

RUN_TIME = datetime(2025, 4, 2, 6)


def test_every_entry_and_file_is_accounted_for(spark, store, landing):
    write_landing_file(
        landing,
        "mixed.json",
        [make_record(message="kept"), make_record(level=None), "note"],
    )
    write_landing_file(landing, "cut off.json", "[{")
    write_landing_file(landing, "object.json", make_record())
    write_landing_file(landing, "zero bytes.json", "")
    write_landing_file(landing, "no entries.json", [])
    manifest_df = spark.createDataFrame(
        [(f"file:{landing}/{name}.json",) for name in ("mixed", "gone")], ["file_path"]
    )

    report = ingest.ingest_array_files(
        store, str(landing), announced=manifest_df, now=RUN_TIME
    )

    assert (report.ingested_count, report.rejected_entries) == (
        1,
        {"null_required": 1, "not_an_object": 1},
    )
    assert report.rejected_files == {
        "invalid_json": 2,
        "root_not_list": 1,
        "missing": 1,
    }
    assert values(store.read(STAGING), "entry_no", "message", "ingestion_time") == [
        (1, "kept", RUN_TIME)
    ]
    assert values(store.read(QUARANTINE), "reason", "entry_no", "raw_text") == [
        ("invalid_json", None, ""),
        ("invalid_json", None, "[{"),
        ("missing", None, None),
        ("not_an_object", 3, '"note"'),
        (
            "null_required",
            2,
            json.dumps(make_record(level=None), separators=(",", ":")),
        ),
        ("root_not_list", None, json.dumps(make_record())),
    ]
    read_files_df = store.read(LOADED_FILES).filter("file_status = 'read'")
    assert values(read_files_df, "found_count", "ingested_count", "skipped_count") == [
        (0, 0, 0),
        (3, 1, 2),
    ]

    write_landing_file(landing, "next.json", [make_record()])
    assert ingest.ingest_array_files(
        store, str(landing), announced=manifest_df
    ) == ingest.LoadReport(1)


def test_whole_file_mode_loads_no_rows_from_rejected_file(store, landing):
    write_landing_file(
        landing, "fine.json", [make_record(message="kept"), {"note": "skipped"}]
    )
    write_landing_file(
        landing, "refused.json", [make_record(), make_record(status_code="OK")]
    )
    report = ingest.ingest_array_files(store, str(landing), whole_files=True)
    assert report == ingest.LoadReport(
        1, {"missing_required": 1, "bad_number": 1, "file_refused": 1}
    )
    assert values(store.read(STAGING), "message") == ["kept"]


def test_file_is_loaded_once_unless_modified_or_reloaded(store, landing):
    def load(**options):
        return ingest.ingest_array_files(store, str(landing), **options).ingested_count

    write_landing_file(landing, "a.json", [make_record()])
    assert (load(), load()) == (1, 0)
    write_landing_file(landing, "copied with an old date.json", [make_record()] * 2)
    os.utime(landing / "copied with an old date.json", (1000, 1000))
    assert load() == 2
    write_landing_file(landing, "a.json", [make_record()] * 3)
    assert (load(), load(reload=True)) == (3, 5)
    assert len(set(values(store.read(STAGING), "id"))) == 11


def test_deduplicates_files_by_identity_regardless_of_path_or_mtime(store, landing):
    def write_and_ingest(mtime, files):
        for name, content in files.items():
            write_landing_file(landing, name, content)
            os.utime(landing / name, (mtime, mtime))
        file_id = F.regexp_substr("file_path", F.lit(r"[0-9]+(?=\.json)"))
        return ingest.ingest_array_files(
            store, str(landing), identity=file_id
        ).ingested_count

    batch = {"1.json": [make_record()], "again-1.json": [make_record()], "2.json": "[{"}
    assert write_and_ingest(1000, batch) == 1
    assert write_and_ingest(2000, batch) == 0
    assert (
        write_and_ingest(
            3000,
            {
                **batch,
                "2.json": [make_record()] * 2,
                "x.json": [make_record()],
                "y.json": [make_record()],
            },
        )
        == 4
    )
    assert store.read(STAGING).count() == 5


def test_multi_partition_load_assigns_compact_id_range(spark, store, landing):
    write_landing_file(
        landing,
        "a.json",
        [make_record(timestamp=f"2025-03-{day:02}") for day in range(1, 31)] * 10,
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        ingest.ingest_array_files(store, str(landing))
    ids = values(store.read(STAGING), "id")
    assert len(set(ids)) == 300 and 0 < ids[0] < ids[-1] < 5000


def test_files_older_than_all_new_files_are_not_opened(store, landing):
    def write_old_file(content):
        (landing / "old.json.gz").write_bytes(content)
        os.utime(landing / "old.json.gz", (1000, 1000))

    write_old_file(gzip.compress(json.dumps([make_record()]).encode()))
    assert ingest.ingest_array_files(store, str(landing)) == ingest.LoadReport(1)
    write_old_file(b"would fail to decompress")
    write_landing_file(landing, "new.json", [make_record()])
    assert ingest.ingest_array_files(store, str(landing)) == ingest.LoadReport(1)


def test_corrupt_gzip_fails_load_with_file_name_in_error(store, landing):
    write_landing_file(landing, "fine.json", [make_record()])
    (landing / "damaged.json.gz").write_bytes(
        gzip.compress(json.dumps([make_record()]).encode())[:30]
    )
    with pytest.raises(Py4JJavaError, match="damaged.json.gz"):
        ingest.ingest_array_files(store, str(landing))
    assert store.read(STAGING).isEmpty()


def test_zero_byte_file_is_reported_on_next_load_and_ingested_once_populated(
    store, landing
):
    def write_and_ingest(name, content):
        write_landing_file(landing, name, content)
        return ingest.ingest_array_files(store, str(landing))

    write_and_ingest("a.json", [make_record()])
    assert write_and_ingest("b.json", "") == ingest.LoadReport()
    assert write_and_ingest("c.json", [make_record()]) == ingest.LoadReport(
        1, rejected_files={"invalid_json": 1}
    )
    assert write_and_ingest("b.json", [make_record()]) == ingest.LoadReport(1)


def test_invalid_utf8_bytes_are_replaced(store, landing):
    (landing / "a.json").write_bytes(b"\xff[]")
    ingest.ingest_array_files(store, str(landing))
    assert values(store.read(QUARANTINE), "raw_text", "reason") == [
        ("\ufffd[]", "invalid_json")
    ]


def test_load_interrupted_before_commit_leaves_tables_unchanged(
    store, landing, monkeypatch
):
    def interrupt_commit(transaction):
        raise KeyboardInterrupt

    write_landing_file(landing, "a.json", [make_record(message="a")])
    ingest.ingest_array_files(store, str(landing))
    write_landing_file(landing, "b.json", [make_record(message="b"), 7])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "commit", interrupt_commit)
        ingest.ingest_array_files(store, str(landing))
    assert (values(store.read(STAGING), "message"), store.read(QUARANTINE).count()) == (
        ["a"],
        0,
    )

    ingest.ingest_array_files(store, str(landing))
    assert (values(store.read(STAGING), "message"), store.read(QUARANTINE).count()) == (
        ["a", "b"],
        1,
    )


def test_new_ids_exceed_existing_max_id(store, landing, tmp_path):
    export_path = write_parquet(
        tmp_path / "export.parquet", LOG_COLUMNS, log_rows([{"id": 10**12}])
    )
    daily_run.create_tables(store, {STAGING: export_path})
    write_landing_file(landing, "a.json", [make_record()])
    ingest.ingest_array_files(store, str(landing / "a.json"))
    existing_row, new_row = values(store.read(STAGING), "id", "entry_no")
    assert existing_row == (10**12, None) and new_row[0] > 10**12


def test_plain_and_compressed_line_counts_reconcile_with_input(store, landing):
    lines = "\r\n".join(
        [
            json.dumps(make_record()),
            "plain text",
            json.dumps(make_record(timestamp="soon")),
        ]
    )
    write_landing_file(landing, "a.jsonl", lines)
    (landing / "b.jsonl.gz").write_bytes(gzip.compress(lines.encode()))
    report = ingest.ingest_line_files(store, str(landing))
    assert report == ingest.LoadReport(2, {"invalid_json": 2, "bad_timestamp": 2})
    assert values(store.read(LOADED_FILES), "found_count") == [3, 3]


def test_malformed_envelope_is_quarantined(store, landing):
    envelope = {
        "line_id": 5,
        "source_file": "app.log",
        "shipped_at": str(NOON),
        "line_text": json.dumps(make_record()),
    }
    write_landing_file(
        landing, "a.jsonl", json.dumps(envelope) + '\n{"line_id": 6, "line_te'
    )
    ingest.ingest_line_files(store, str(landing), shipped=True)
    assert values(store.read(STAGING), "line_id", "source_file") == [(5, "app.log")]
    assert values(store.read(QUARANTINE), "raw_text", "reason") == [
        ('{"line_id": 6, "line_te', "invalid_json")
    ]


def test_daily_run_retry_does_not_reload_after_refresh_failure(
    store, landing, monkeypatch
):
    def fail_refresh(*args, **kwargs):
        raise OSError("cluster lost")

    write_landing_file(landing, "a.json", [make_record(), make_record(level="ERROR")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_run, "refresh_summaries", fail_refresh)
        daily_run.run(store, str(landing))
    report = daily_run.run(store, str(landing))
    assert (
        report.load.ingested_count,
        [refresh.written_count for refresh in report.refreshes],
    ) == (0, [1, 0, 1])
    assert values(store.read(SERVICE_HEALTH), "total_requests", "error_count") == [
        (2, 1)
    ]
