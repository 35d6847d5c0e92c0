"""Test repairing and reloading quarantined records, using synthetic malformed input."""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from logwright.analytics.rejections import repairable_lines
from logwright.functions.repairs import repaired
from logwright.jobs import ingest, maintenance
from logwright.plans import maintenance as plans
from logwright.sources.tables import LOG_LINES, QUARANTINE, RECORD_COLUMNS, STAGING
from tests.support import (
    NOON,
    make_df,
    write_landing_file,
    make_record,
    values,
    write_parquet,
)


def make_lines(spark, entries):
    return make_df(
        spark,
        LOG_LINES,
        [
            {"line_id": n, "line_text": json.dumps(entry)}
            for n, entry in enumerate(entries)
        ],
    )


def test_repair_normalizes_format_variants_to_same_record(spark):
    original = make_record(
        timestamp="2025-04-01T12:00:05", response_time_ms=12, message='a "b" é\n'
    )
    timestamps = [
        1743508805,
        "1743508805.5",
        1743508805999,
        " 2025-04-01T12:00:05 ",
        "2025-4-1T12:00:05",
    ]
    timestamps += [
        f"2025-04-01 12:00:05{suffix}" for suffix in ("z", " UTC", ",250", "+05")
    ]
    timestamps += [
        1743508805.5,
        "20250401T120005",
        "20250401 120005.5-0330",
        "2025-W14-2T12:00:05",
        "2025W142T120005Z",
    ]
    malformed = [{**original, "timestamp": text} for text in timestamps] + [
        {**original, "response_time_ms": "12 ms"}
    ]
    repaired_df = repairable_lines(make_lines(spark, [original, *malformed]))
    expected = (
        datetime(2025, 4, 1, 12, 0, 5),
        "shop",
        "INFO",
        None,
        12,
        None,
        original["message"],
    )
    assert values(repaired_df, *RECORD_COLUMNS) == [expected] * len(malformed)
    assert values(repaired_df, "reason") == ["bad_number"] + ["bad_timestamp"] * len(
        timestamps
    )


def test_repairs_day_first_and_week_dates_with_dialects_disabled(spark):
    expected = {
        " 04/01/2025 1230-05 ": datetime(2025, 1, 4, 12, 30),
        "2025-W01-1": datetime(2024, 12, 30),
        "2020W53-7 07z": datetime(2021, 1, 3, 7),
        "20250401": datetime(2025, 4, 1),
        "9999999999.9": datetime(2286, 11, 20, 17, 46, 39),
    }
    unrepairable = [
        20250401,
        "2025-W53-1",
        "2025-W00-7",
        "30/02/2025",
        "4/1/2025",
        "2025-04-01 UTC",
        "2025-04-01T1230.5",
    ]
    dialects = [
        1743508805999,
        " 1743508805",
        "2025-04-01 12:00:05 GMT",
        "2025-04-01 12:00:05,250",
    ]
    lines = make_lines(
        spark,
        [make_record(timestamp=text) for text in (*expected, *unrepairable, *dialects)],
    )
    repaired_df = repairable_lines(
        lines, partial(repaired, day_first=True, dialects=False)
    )
    assert values(repaired_df, "line_id", "log_time") == list(
        enumerate(expected.values())
    )


def test_each_line_is_loaded_repaired_or_quarantined(spark, tmp_path):
    entries = [
        make_record(),
        make_record(timestamp="01/04/2025 12", response_time_ms="1.5 ms", message=0.10),
        make_record(level=None),
    ]
    rows = [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate([*map(json.dumps, entries), None])
    ]
    write_parquet(tmp_path / "log_lines.parquet", LOG_LINES.columns, rows * 2)
    assert values(plans.reload_quarantine(spark, str(tmp_path))) == [
        (0, "loaded", NOON, "shop", "INFO", None, None, None, None, None),
        (1, "repaired", NOON, "shop", "INFO", None, 2, None, "0.1", None),
        (2, "quarantined", *[None] * 7, rows[2]["line_text"]),
        (3, "quarantined", *[None] * 8),
    ]


def test_ambiguous_records_are_not_repaired(spark):
    ambiguous = [
        make_record(timestamp=text)
        for text in ("04/01/2025 12:00:00", 2025, "soon", None)
    ]
    ambiguous += [make_record(response_time_ms=text) for text in ("ms", "3s", "")]
    ambiguous += [make_record(service=None), {}, [make_record()], None]
    assert repairable_lines(make_lines(spark, ambiguous)).isEmpty()


def test_repaired_entries_move_to_staging_once(store, landing):
    write_landing_file(
        landing,
        "a.json",
        [make_record(timestamp=1743508805), make_record(level="INFORMATIONAL")],
    )
    ingest.ingest_array_files(store, str(landing))
    unrepairable = values(store.read(QUARANTINE).filter("entry_no = 2"))
    assert [maintenance.reload_quarantine(store) for _ in range(2)] == [1, 0]
    assert (
        values(store.read(STAGING), "entry_no"),
        values(store.read(QUARANTINE)),
    ) == ([1], unrepairable)

    assert (
        maintenance.reload_quarantine(
            store, lambda text: F.regexp_replace(text, "INFORMATIONAL", "INFO")
        )
        == 1
    )
    assert (
        len(set(values(store.read(STAGING), "id"))),
        store.read(QUARANTINE).count(),
    ) == (2, 0)


def test_records_from_rejected_file_are_not_reloaded(store, landing):
    write_landing_file(
        landing,
        "a.json",
        [make_record(), make_record(timestamp=1743508805), make_record(service=None)],
    )
    ingest.ingest_array_files(store, str(landing), whole_files=True)
    assert (maintenance.reload_quarantine(store), store.read(QUARANTINE).count()) == (
        0,
        3,
    )
