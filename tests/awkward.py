"""A small edge-case snapshot with ties, boundary values, nulls, duplicates and one hot key.

All data is synthetic, including the corrupted files and lines.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from logwright.plans.snapshot import path
from logwright.sources import tables
from tests.support import make_record, write_parquet

# The two spellings of "café" differ in Unicode normalization form; the last two names sort differently in UTF-16.
EDGE_CASE_SERVICES = [
    "edge-gateway",
    "",
    " ",
    "Shop",
    "shop",
    "café",
    "café",
    "s" * 51,
    "～",
    "\U0001f4e6",
]
EDGE_CASE_LEVELS = (
    ["ERROR"] * 5
    + ["INFO"] * 4
    + ["DEBUG", "WARN", "error", "ERROR ", "", "INFORMATIONAL"]
)
EDGE_CASE_ENDPOINTS = [
    None,
    "",
    "/",
    "/a/1/2/b?x=3",
    "/a/7/8/b",
    "/a/1x/",
    "12",
    "/a/٣",
    "/a/1\n",
    "/" + "p" * 100,
    "/?/1",
]
EDGE_CASE_RESPONSE_TIMES = [
    None,
    0,
    1,
    2,
    3,
    4,
    5,
    64,
    65,
    100,
    100,
    500,
    65535,
    65536,
    900_000,
    -1,
    -(2**31),
    2**31 - 1,
]
EDGE_CASE_STATUS_CODES = [None, 0, 199, 200, 299, 300, 404, 500, 599, 600, -200]
EDGE_CASE_MESSAGES = [
    None,
    "",
    "TimeOut after 30ms",
    "tİmeout a=1 a=2\tb= 9c=1 =x _d==e",
    "first 12ab\r\nsecond timeout k=v shop,Shop;shop",
    "\nblank first line",
    "ü=1 x y=2 z=ü3",
]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2025, 3, 9, 2),
    *[datetime(2025, 3, day) for day in (10, 14, 24)],
    *[datetime(2025, 4, day) for day in (6, 7, 13, 14)],
]
SECONDS = [-7201, -1, -0.25, 0, 0, 0.5, 300, 600.5, 899, 900, 1800, 3600, 10800, 18001]
LAGS = [None, -3600, 0, 0.75, 86400, 86401, 172_799, 172_800]


def staging_rows(count: int = 900) -> list[dict]:
    choice = Random(1).choice

    def make_row(**overrides) -> dict:
        log_time = overrides.get(
            "log_time", choice(BASE_TIMESTAMPS) + timedelta(seconds=choice(SECONDS))
        )
        lag = choice(LAGS)
        record_values = [
            log_time,
            *map(
                choice,
                (
                    EDGE_CASE_SERVICES,
                    EDGE_CASE_LEVELS,
                    EDGE_CASE_ENDPOINTS,
                    EDGE_CASE_RESPONSE_TIMES,
                    EDGE_CASE_STATUS_CODES,
                    EDGE_CASE_MESSAGES,
                ),
            ),
        ]
        ingestion_time = None if lag is None else log_time + timedelta(seconds=lag)
        return {
            **dict(zip(tables.RECORD_COLUMNS, record_values)),
            "ingestion_time": ingestion_time,
            **overrides,
        }

    rows = [make_row() for _ in range(count)]
    rows += [
        make_row(service="edge-gateway", endpoint="/hot") for _ in range(count // 2)
    ]
    rows += [rows[0]] * 50 + rows[:20]
    for day in range(1, 14):
        steady_fields = {
            "service": "steady",
            "endpoint": "/slower",
            "log_time": datetime(2025, 4, day, 9),
        }
        rows += [
            make_row(
                **steady_fields,
                log_level="ERROR",
                response_time_ms=100 if day < 6 else 150,
            )
        ] * (4 if day == 12 else 1)
    rows += [
        make_row(endpoint="/tail", response_time_ms=latency_ms)
        for latency_ms in [100] * 40 + [4**power for power in range(16)]
    ]
    ids = Random(2).sample(range(-50, 10 * len(rows)), len(rows))
    return [{"id": row_id, **fields} for row_id, fields in zip(ids, rows)]


def entry_texts() -> list[str]:
    """Return valid and invalid staging rows as raw JSON records, plus records that each cover one edge case."""
    utc_offsets = ["", "Z", "-00:00", "+0530", "-05:00", "+19:00"]
    staging_records = [
        {
            **dict(zip(tables.RECORD_KEYS, map(row.get, tables.RECORD_COLUMNS))),
            "timestamp": f"{row['log_time']}{utc_offset}",
        }
        for row, utc_offset in zip(staging_rows(), utc_offsets * 30)
    ]
    edge_case_records = [
        *[
            make_record(timestamp=timestamp)
            for timestamp in (
                None,
                5,
                "2025-04-02",
                "2025-04-02T03",
                "2025-02-30",
                "2025-04-02Z",
            )
        ],
        *[
            make_record(response_time_ms=value)
            for value in (0.5, -0.5, "12", "", True, 2**31, [1])
        ],
        *[make_record(service=value) for value in (None, 7, "7", False)],
        make_record(nested={"service": 1}, tags=["a"], Level="x"),
        {"service": "shop"},
        json.dumps(make_record()),
        [make_record()],
        "7",
        7,
        None,
    ]
    return [
        *map(json.dumps, staging_records + edge_case_records),
        json.dumps(make_record(level=3))[:-1] + ', "level": "ERROR"}',
    ]


def line_rows() -> list[tuple]:
    valid_json = json.dumps(make_record())
    lines = [
        *entry_texts(),
        None,
        "",
        " ",
        valid_json + valid_json,
        valid_json[:-1],
        valid_json[:-1] + ",}",
        f" {valid_json}\t",
        valid_json,
    ]
    rows = [
        (n, f"node-{n % 3}", datetime(2025, 4, 1) + timedelta(minutes=n), line)
        for n, line in enumerate(lines)
    ]
    return rows + rows[::5] + [rows[-1]] * 100


def file_rows() -> list[tuple]:
    entries = entry_texts()
    valid_json = json.dumps(make_record())
    contents = [
        f"[{valid_json}, {', '.join(entries[start : start + 2])}]"
        for start in range(0, len(entries), 2)
    ]
    contents += [
        None,
        None,
        "",
        "",
        "[]",
        " [ ] ",
        "null",
        "5",
        valid_json,
        f"[{valid_json}",
        f"[{valid_json}][]",
        *contents[:3],
        contents[0],
    ]
    arrival_times = [
        datetime(2025, 4, 7) + timedelta(seconds=(n % 7 - 3) * 0.6)
        for n in range(len(contents))
    ]
    return [
        (n, f"inbox/{n % 2}.json", arrival_time, content)
        for n, (arrival_time, content) in enumerate(zip(arrival_times, contents))
    ]


def request_rows(days: list[date]) -> list[tuple]:
    choice = Random(3).choice
    services = [None, None, "%", "retired", *EDGE_CASE_SERVICES]
    endpoints = [None, "/gone", "/hot", "/nowhere", *EDGE_CASE_ENDPOINTS]
    thresholds = [None, -(2**31), 0, 1, 10, 80, 2**31 - 1]
    dates = [None, None, None, *days]
    column_choices = (
        BASE_TIMESTAMPS,
        ["errors", "latency", "health"],
        services,
        endpoints,
        dates,
        dates,
        dates,
        thresholds,
    )
    return [(request_id, *map(choice, column_choices)) for request_id in range(400)]


def write_snapshot(snapshot_dir: Path) -> str:
    days = [
        date(2025, 2, 23),
        date(2025, 2, 24),
        *[timestamp.date() for timestamp in BASE_TIMESTAMPS],
    ]
    keys = [
        (day, service) for day in days for service in ("edge-gateway", "retired", "")
    ]
    latency_rows = [
        ("/gone", 100.0, 10, None),
        ("/hot", 20.0, 10, BASE_TIMESTAMPS[2]),
        ("", 0.0, 99, None),
        ("/", 1.0, 9, None),
    ]
    rows_by_table = {
        tables.LOG_LINES: line_rows(),
        tables.LOG_FILES: file_rows(),
        tables.METRIC_REQUESTS: request_rows(days),
        tables.DAILY_ERROR_COUNTS: [(day, service, 3) for day, service in keys],
        tables.SERVICE_HEALTH: [(service, day, 0, 0, 0, None) for day, service in keys],
        tables.ENDPOINT_LATENCY: [*latency_rows, ("/unused", 100.0, 0, None)],
    }
    for table, table_rows in rows_by_table.items():
        write_parquet(path(str(snapshot_dir), table), table.columns, table_rows)
    write_parquet(
        path(str(snapshot_dir), tables.STAGING), tables.LOG_COLUMNS, staging_rows()
    )
    return str(snapshot_dir)
