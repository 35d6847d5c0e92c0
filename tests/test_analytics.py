"""Tests for analytics parameters and edge cases not exercised by the plans."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from logwright.analytics import messages, metrics, quality
from logwright.functions.clock import utc_today
from logwright.functions.outcomes import rounded_percent
from logwright.functions.text import fingerprint
from logwright.sources.tables import (
    DAILY_ERROR_COUNTS,
    ENDPOINT_LATENCY,
    SERVICE_HEALTH,
)
from tests.support import NOON, make_df, make_logs, values

FIRST, SECOND = date(2025, 4, 1), date(2025, 4, 2)


@pytest.mark.parametrize(
    "filters, expected",
    [
        ({}, [1, 3, 2]),
        ({"service": ""}, [1, 3, 2]),
        ({"service": "a"}, [1, 2]),
        ({"service": "%"}, []),
        ({"start_date": SECOND}, [1]),
        ({"start_date": FIRST, "end_date": FIRST}, [3, 2]),
        ({"start_date": SECOND, "end_date": FIRST}, []),
    ],
)
def test_error_filters(spark, filters, expected):
    counts_df = make_df(
        spark, DAILY_ERROR_COUNTS, [(SECOND, "a", 1), (FIRST, "a", 2), (FIRST, "A", 3)]
    )
    assert [
        row.error_count for row in metrics.error_metrics(counts_df, **filters).collect()
    ] == expected


def test_latency_filters(spark):
    latency_df = make_df(
        spark,
        ENDPOINT_LATENCY,
        [("/a", 1.0, 1, None), ("/a/", 2.0, 5, None), ("", 3.0, 0, None)],
    )
    assert values(metrics.latency_metrics(latency_df), "row_no", "endpoint") == [
        (1, "/a/"),
        (2, "/a"),
    ]
    assert values(metrics.latency_metrics(latency_df, "/a"), "endpoint") == ["/a"]
    assert metrics.latency_metrics(latency_df, "/a", min_requests=2).isEmpty()


def test_error_rate_without_requests_is_zero_in_metrics_and_null_in_report(spark):
    today = utc_today()
    health_df = make_df(
        spark,
        SERVICE_HEALTH,
        [("a", today, 0, 0, 0), ("b", today, 4, 0, 4), ("c", FIRST, 1, 1, 0)],
    )
    columns = ("row_no", "service", "error_rate_percent")
    assert values(metrics.health_metrics(health_df), *columns) == [
        (1, "a", 0.0),
        (2, "b", 0.0),
    ]
    assert values(metrics.health_report(health_df), *columns) == [
        (1, "b", 0.0),
        (2, "a", None),
    ]
    assert values(metrics.health_metrics(health_df, "c", FIRST), *columns) == [
        (1, "c", 100.0)
    ]


def test_lookback_window_includes_seventh_day_and_future_dates(spark):
    counts_df = make_df(
        spark,
        DAILY_ERROR_COUNTS,
        [(FIRST + timedelta(days), str(days), 1) for days in (-8, -7, 3)],
    )
    assert values(metrics.top_error_services(counts_df, FIRST), "service") == [
        "-7",
        "3",
    ]


def test_rates_match_decimal_half_up_rounding(spark):
    pairs_df = spark.range(1, 201).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for whole, part, rate in pairs_df.withColumn(
        "rate", rounded_percent(F.col("part"), F.col("whole"))
    ).collect():
        assert rate == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_search_is_literal_and_ignores_only_ascii_case(spark):
    logs_df = make_logs(
        spark,
        [{"message": text} for text in ("x\nA.(é\\E", "a.(É\\e", "ab(é\\e", None)],
    )
    assert values(messages.search_logs(logs_df, containing="a.(é\\e"), "id") == [1]
    assert (
        messages.search_logs(logs_df, start=NOON, service="", containing="").count()
        == 4
    )
    assert messages.search_logs(logs_df, start=datetime(2025, 1, 1), end=NOON).isEmpty()


def test_duplicate_ids_and_nulls_violate_constraints(spark):
    logs_df = make_logs(
        spark,
        [
            {"id": 7},
            {"id": 7, "service": None},
            {"id": None, "log_time": None},
            {"id": 71},
        ],
    )
    violations_df = quality.check_constraints(logs_df).filter("violation_count > 0")
    assert values(violations_df) == [
        ("id_unique", 4, 3, 7),
        ("log_time_not_null", 4, 1, None),
        ("service_not_null", 4, 1, 7),
    ]


def test_fingerprint_distinguishes_null_positions(spark):
    pairs_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)], ["x", "y"]
    )
    assert pairs_df.select(fingerprint("x", "y")).distinct().count() == 5
