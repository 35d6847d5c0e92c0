"""Test that every plan with a reference SQL query matches DuckDB's result for that query."""

import inspect

import pytest

from logwright.plans import (
    errors,
    latency,
    maintenance,
    metrics,
    quality,
    sql,
    streams,
    summaries,
    traffic,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql, settings

EXACT_PLANS = [
    plan
    for module in (
        summaries,
        metrics,
        quality,
        maintenance,
        errors,
        latency,
        traffic,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if (sql.FOLDER / f"{name}.sql").exists()
]


@pytest.mark.parametrize("plan", EXACT_PLANS)
def test_matches_sql_on_sample_tables(spark, sample_dir, plan):
    assert_matches_sql(
        plan(spark, sample_dir), sample_dir, sql.load_statement(plan.__name__)
    )


@pytest.mark.parametrize("plan", EXACT_PLANS)
def test_matches_sql_on_edge_case_rows_with_cluster_settings(spark, awkward_dir, plan):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_matches_sql(
            plan(spark, awkward_dir), awkward_dir, sql.load_statement(plan.__name__)
        )
