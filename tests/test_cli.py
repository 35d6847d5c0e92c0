"""End-to-end CLI tests, from landing directory ingestion to query output."""

import inspect
import json

import pytest

from logwright.cli import main
from logwright.functions.clock import utc_today
from logwright.reports import REPORTS
from logwright.sources.tables import ENDPOINT_LATENCY, STAGING
from tests.support import add_rows, write_landing_file, log_rows, make_record


@pytest.fixture
def run(store, capsys):
    def invoke_cli(*args):
        exit_code = main(["--store", store.root, *map(str, args)])
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return invoke_cli


def test_commands_end_to_end(spark, run, landing, tmp_path):
    today = utc_today().isoformat()
    request = {"timestamp": today, "endpoint": "/pay", "response_time_ms": 30}
    write_landing_file(
        landing,
        "a.json",
        [
            make_record(**request, level="ERROR"),
            make_record(**request),
            make_record(level="ERROR"),
            7,
        ],
    )

    report = {
        "ingested_count": 3,
        "rejected_entries": {"not_an_object": 1},
        "rejected_files": {},
    }
    assert run("ingest", landing) == (0, report)
    assert run("transform", "--new-health-only") == (0, {"recomputed_count": 2})
    assert run("transform")[0] == 0

    row = {"log_date": "2025-04-01", "service": "shop", "error_count": 1, "row_no": 1}
    assert run("errors", "--service", "shop", "--end-date", "2025-04-01") == (
        0,
        {"data": [row], "count": 1},
    )
    assert run("errors", "--limit", 1) == (
        0,
        {"data": [{**row, "log_date": today}], "count": 2},
    )
    assert run("latency", "--min-requests", 3) == (0, {"data": [], "count": 0})
    assert run("health")[1]["data"][0]["error_rate_percent"] == 50.0
    assert run("search", "--level", "INFO")[1]["count"] == 1
    assert run(
        "sql", "SELECT count(timestamp) AS n FROM staging_logs WHERE level = 'ERROR'"
    )[1]["data"] == [{"n": 2}]
    assert run("report", "top-error-services", "--output", tmp_path / "top")[0] == 0
    assert [
        tuple(row) for row in spark.read.parquet(str(tmp_path / "top")).collect()
    ] == [("shop", 1, 1)]

    assert run("follow", "latency")[0] == 0
    assert run("sql", "SELECT request_count FROM live_endpoint_latency")[1]["data"] == [
        {"request_count": 2}
    ]
    assert run("derive", "latency-totals") == (0, {"latency-totals": True})
    assert run("export", tmp_path / "responses")[0] == 0
    assert run("dedupe") == (0, {"removed_count": 0})
    assert run("repair") == (0, {"ingested_count": 0})
    assert run("archive") == (0, {"moved_count": 1})
    assert run("compact")[1]["merged_files"] == 0
    assert run("rollback", "2000-01-01", "9999-01-01") == (0, {"removed_count": 2})


def test_large_result_is_printed_in_full_and_in_order(run, store):
    add_rows(store, ENDPOINT_LATENCY, [(f"/{i}", float(i), i) for i in range(1500)])
    exit_code, output = run("report", "endpoint-latency")
    assert (exit_code, output["count"]) == (0, 1500)
    assert [row["request_count"] for row in output["data"]] == list(range(1500))[::-1]


def test_backlog_is_processed_in_multiple_batches(run, store):
    for latency_ms in (10, 20, 60):
        add_rows(
            store,
            STAGING,
            log_rows([{"endpoint": "/a", "response_time_ms": latency_ms}]),
        )
    assert run("follow", "latency", "--batch-bytes", 1) == (0, {"commit": 3 + 3})
    assert run("sql", "SELECT avg_response_time_ms AS mean FROM live_endpoint_latency")[
        1
    ]["data"] == [{"mean": 30}]


def test_reports_require_only_table_argument():
    for table, report_fn in REPORTS.values():
        inspect.signature(report_fn).bind(table)


def test_ingest_fails_when_no_rows_are_loaded(run, landing):
    write_landing_file(landing, "a.json", [])
    assert run("ingest", landing) == (1, None)
    assert run("ingest", landing / "absent.json") == (1, None)


def test_transform_fails_when_refresh_fails(run, landing):
    write_landing_file(
        landing, "export.parquet", "made up for the test: not Parquet at all"
    )
    assert run("init", "--staging-logs", landing / "export.parquet")[0] == 0
    assert run("transform") == (1, None)
