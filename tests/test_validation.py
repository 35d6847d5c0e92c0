"""Tests for parsing and validating raw records. All malformed inputs are synthetic."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from logwright.operators.validation import is_valid, parse_files, parse_lines
from logwright.sources.tables import LOG_FILES, LOG_LINES, RECORD_COLUMNS
from tests.support import make_df, make_record, values

VALID_RECORD_JSON = json.dumps(make_record())


def parsed_lines(spark, texts):
    lines_df = make_df(
        spark,
        LOG_LINES,
        [{"line_id": n, "line_text": text} for n, text in enumerate(texts)],
    )
    return sorted(parse_lines(lines_df).collect(), key=lambda row: row.line_id)


def parsed_files(spark, texts, **options):
    files_df = make_df(
        spark,
        LOG_FILES,
        [{"file_id": n, "file_text": text} for n, text in enumerate(texts)],
    )
    return parse_files(files_df, **options)


def parse_with_field_values(spark, key, field_values):
    return parsed_lines(
        spark, [json.dumps(make_record(**{key: value})) for value in field_values]
    )


def test_timezone_offset_and_fractional_seconds_are_ignored(spark):
    expected = {
        "2025-01-10T23:30:00.999999999-05:00": datetime(2025, 1, 10, 23, 30),
        "2025-01-10 14:22:31+1900": datetime(2025, 1, 10, 14, 22, 31),
        "2025-01-10T14:22Z": datetime(2025, 1, 10, 14, 22),
        "2025-01-10T14-23:59": datetime(2025, 1, 10, 14),
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
    }
    assert [
        row.log_time for row in parse_with_field_values(spark, "timestamp", expected)
    ] == list(expected.values())


def test_invalid_timestamps_are_rejected(spark):
    dates = [
        "2025",
        "2025-1-1",
        "2025-02-29",
        "0000-01-01",
        " 2025-01-10",
        "2025-01-10\n",
        "2025-01-10Z",
        "20250110",
    ]
    times = [
        f"2025-01-10T{time}"
        for time in (
            "",
            "24:00",
            "10:60",
            "10:00:60",
            "10:00.5",
            "10z",
            "10+24:00",
            "10+05",
        )
    ]
    rows = parse_with_field_values(
        spark, "timestamp", [None, 1768054951, "", *dates, *times]
    )
    assert {row.reason for row in rows} == {"bad_timestamp"}


def test_numbers_are_rounded_half_away_from_zero(spark):
    expected = {
        842.5: 843,
        -0.5: -1,
        0.49999999: 0,
        "842": 842,
        "1e3": 1000,
        2147483647.4: 2**31 - 1,
        None: None,
    }
    rows = parse_with_field_values(spark, "status_code", expected)
    assert [(row.status_code, row.reason) for row in rows] == [
        (number, None) for number in expected.values()
    ]


def test_invalid_or_out_of_range_numbers_are_rejected(spark):
    rows = parse_with_field_values(
        spark,
        "response_time_ms",
        ["", "12ms", "NaN", "0x1F", True, [1], {}, 2147483647.5, 1e300],
    )
    assert {row.reason for row in rows} == {"bad_number"}


def test_length_limits_count_code_points(spark):
    assert [
        row.reason
        for row in parse_with_field_values(
            spark, "level", ["📦" * 10, "x" * 11, 10**10]
        )
    ] == [None] + ["too_long"] * 2


def test_non_string_values_in_text_fields_are_serialized_as_json(spark):
    rows = parse_with_field_values(
        spark, "message", [5, 1.0, True, {"b": [1, None], "a": "x"}, " as is "]
    )
    assert [row.message for row in rows] == [
        "5",
        "1.0",
        "true",
        '{"b":[1,null],"a":"x"}',
        " as is ",
    ]


def parse_as_lines_and_files(spark, texts):
    """Parse the texts as lines, as a file containing only them, and in a file that requires per-element decoding."""
    file_rows = parsed_files(
        spark, [f"[{','.join(texts)}{suffix}]" for suffix in ("", ", 1.5")]
    ).collect()
    rows_by_file = [
        [row for row in file_rows if row.file_id == file_id][: len(texts)]
        for file_id in (0, 1)
    ]
    return [parsed_lines(spark, texts), *rows_by_file]


def record_with_raw_json(key, raw_json):
    return f'{VALID_RECORD_JSON[:-1]}, "{key}": {raw_json} }}'


def test_numbers_in_text_fields_preserve_original_formatting(spark):
    numbers = [
        "12345678.5",
        "0.0001",
        "1e400",
        "-0",
        "1.50E+02",
        '{"amount":12345678.90}',
        '[1.10,"2.0]",[-0.0]]',
    ]
    strings = ['a \\" 1.5, b', "1.5]", "\\\\"]
    texts = [
        record_with_raw_json("message", text)
        for text in numbers + [f'"{text}", "x": 0.5' for text in strings]
    ]
    for rows in parse_as_lines_and_files(
        spark, [*texts, record_with_raw_json("level", "12345678.5")]
    ):
        assert [row.message for row in rows[:-1]] == numbers + [
            json.loads(f'"{text}"') for text in strings
        ]
        assert (rows[-1].log_level, {row.reason for row in rows}) == (
            "12345678.5",
            {None},
        )


def test_rounding_uses_full_precision(spark):
    expected = {
        "0.49999999999999999999": 0,
        "2147483647.4999999999": 2**31 - 1,
        '"1e00003"': 1000,
        '"0e99"': 0,
    }
    expected |= {
        "-2147483648.49999999999": -(2**31),
        "5e-1": 1,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    for rows in parse_as_lines_and_files(
        spark, [record_with_raw_json("status_code", text) for text in expected]
    ):
        assert [row.status_code for row in rows] == list(expected.values())
        assert [row.reason for row in rows] == [None] * 7 + ["bad_number"]
        assert re.search(r'"status_code": ?1e999999999', rows[-1].raw_text)


def test_parses_large_file_with_decimal_in_last_record(spark):
    parsed_df = parsed_files(
        spark,
        [
            f"[{f'{VALID_RECORD_JSON},' * 30_000}{record_with_raw_json('message', '1.10')}]"
        ],
    )
    assert values(parsed_df.groupBy("message", "reason").count()) == [
        (None, None, 30_000),
        ("1.10", None, 1),
    ]


def test_injected_end_of_text_sentinel_is_rejected(spark):
    lines = [
        VALID_RECORD_JSON + ',{"timestamp":"~end-of-text~"}]} junk',
        f'1],"~end-of-text~":[{VALID_RECORD_JSON}',
    ]
    assert [row.reason for row in parsed_lines(spark, lines)] == ["invalid_json"] * 2
    assert values(
        parsed_files(spark, [f'[{VALID_RECORD_JSON}],["~end-of-text~"]']), "reason"
    ) == ["invalid_json"]


def test_reports_first_matching_rejection_reason(spark):
    expected = {
        None: "invalid_json",
        VALID_RECORD_JSON + VALID_RECORD_JSON: "invalid_json",
        f"{VALID_RECORD_JSON},{VALID_RECORD_JSON}": "invalid_json",
        VALID_RECORD_JSON + "]} tail": "invalid_json",
        VALID_RECORD_JSON.replace('"', "'"): "invalid_json",
        f"[{VALID_RECORD_JSON}]": "not_an_object",
        json.dumps(VALID_RECORD_JSON): "not_an_object",
        "null": "not_an_object",
        '{"timestamp": null, "Service": "a", "level": "b", "inner": {"service": "a"}}': "missing_required",
        json.dumps(make_record(timestamp=None, service=None)): "bad_timestamp",
        json.dumps(make_record(level=None, endpoint="x" * 101)): "null_required",
        VALID_RECORD_JSON[:-1] + ', "level": null}': "null_required",
        json.dumps(make_record(endpoint="x" * 101, status_code="OK")): "too_long",
    }
    assert {
        row.raw_text: row.reason for row in parsed_lines(spark, expected)
    } == expected


def test_unreadable_file_produces_single_row(spark):
    parsed_df = parsed_files(
        spark,
        [
            None,
            "",
            f"[{VALID_RECORD_JSON}",
            f"[{VALID_RECORD_JSON}] []",
            f"{VALID_RECORD_JSON}\n{VALID_RECORD_JSON}",
            VALID_RECORD_JSON,
            "null",
            "[]",
        ],
    )
    statuses = ["missing", *["invalid_json"] * 4, *["root_not_list"] * 2]
    expected = [(n, None, status, status) for n, status in enumerate(statuses)] + [
        (7, None, "read", None)
    ]
    assert values(parsed_df, "file_id", "entry_no", "file_status", "reason") == expected


def test_double_encoded_record_is_rejected(spark):
    parsed_df = parsed_files(spark, [json.dumps([make_record(), VALID_RECORD_JSON])])
    assert values(parsed_df, "entry_no", "reason", "raw_text") == [
        (1, None, None),
        (2, "not_an_object", json.dumps(VALID_RECORD_JSON)),
    ]


def test_all_or_nothing_rejects_file_only_for_fatal_entries(spark):
    skipped_entries = [
        "7",
        "",
        [1],
        {"level": None},
        make_record(timestamp="soon", service=None),
    ]
    fatal_entries = [
        7,
        None,
        False,
        make_record(service=None),
        make_record(level="x" * 11),
        make_record(status_code="OK"),
    ]
    file_texts = [
        json.dumps([make_record(), invalid_entry])
        for invalid_entry in skipped_entries + fatal_entries
    ]
    parsed_df = parsed_files(spark, file_texts, all_or_nothing=True)
    reasons = [
        reason
        for _, reason in values(parsed_df.filter("entry_no = 1"), "file_id", "reason")
    ]
    assert reasons == [None] * len(skipped_entries) + ["file_refused"] * len(
        fatal_entries
    )


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def by_hand(value):
    """Reference validator: return the typed fields of a decoded entry, or its rejection reason."""
    if not isinstance(value, dict):
        return "not_an_object"
    if not {"timestamp", "service", "level"} <= value.keys():
        return "missing_required"
    offset_pattern = r"Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d"
    pattern = rf"(\d\d\d\d)-(\d\d)-(\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:\.\d+)?)?)?(?:{offset_pattern})?)?"
    try:
        log_time = datetime(
            *map(int, re.fullmatch(pattern, str(value["timestamp"])).groups("0"))
        )
    except (AttributeError, ValueError):
        return "bad_timestamp"
    if value["service"] is None or value["level"] is None:
        return "null_required"
    text_values = [value.get(key) for key in ("service", "level", "endpoint")]
    if any(len(text or "") > limit for text, limit in zip(text_values, (50, 10, 100))):
        return "too_long"
    try:
        raw_numbers = [value.get(key) for key in ("response_time_ms", "status_code")]
        numbers = [
            None if n is None else int(Decimal(str(n)).quantize(1, ROUND_HALF_UP))
            for n in raw_numbers
        ]
    except ArithmeticError:
        return "bad_number"
    if any(not -(2**31) <= (number or 0) < 2**31 for number in numbers):
        return "bad_number"
    return (log_time, *text_values, *numbers, value.get("message"))


def outcome(row):
    return row.reason or tuple(row[name] for name in RECORD_COLUMNS)


def corrupt_text(text, count):
    """Yield `count` copies of `text` with a few characters randomly deleted, replaced or inserted."""
    rng = Random(4)
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(corrupted) + 1)
            insertion = rng.choice(
                ["", "", *'{}[]",:\\ \n019-.eTZ', "null", '"level":"x",', "\\u0041"]
            )
            corrupted = (
                corrupted[:position]
                + insertion
                + corrupted[position + rng.randint(0, 2) :]
            )
        yield corrupted


@pytest.fixture
def full_record():
    return make_record(
        endpoint="/a",
        response_time_ms=214748364.5,
        status_code=200,
        extra={"a": [1]},
        message='"q" \\',
    )


def test_corrupted_lines_match_reference_validator(spark, full_record):
    texts = list(corrupt_text(json.dumps(full_record), 6000))
    for text, row in zip(texts, parsed_lines(spark, texts), strict=True):
        try:
            expected = by_hand(parse_strict_json(text))
        except ValueError:
            expected = "invalid_json"
        assert outcome(row) == expected, text


def test_corrupted_files_match_reference_validator(spark, full_record):
    texts = [
        *corrupt_text(json.dumps([full_record, make_record()]), 2000),
        *corrupt_text(
            json.dumps([[make_record()], "a:", make_record(), None, [], {}, 1]), 2000
        ),
        *[
            json.dumps([make_record(), invalid_entry, make_record()])
            for invalid_entry in ("", [], [[]], [make_record()], None, 0)
        ],
    ]
    outcomes_by_file = [[] for _ in texts]
    parsed_df = parsed_files(spark, texts).filter(
        is_valid() | F.col("reason").isNotNull()
    )
    for row in sorted(parsed_df.collect(), key=lambda row: row.entry_no or 0):
        outcomes_by_file[row.file_id].append(outcome(row))
    for text, outcomes in zip(texts, outcomes_by_file):
        try:
            root = parse_strict_json(text)
            expected = (
                list(map(by_hand, root))
                if isinstance(root, list)
                else ["root_not_list"]
            )
        except ValueError:
            expected = ["invalid_json"]
        assert outcomes == expected, text
