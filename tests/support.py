"""Helpers for building test data and comparing results."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from logwright.operators.lookup import BROADCAST_LIMIT_SETTING
from logwright.sources.store import Store
from logwright.sources.tables import STAGING, Table

NOON = datetime(2025, 4, 1, 12)

# Disable broadcasts and partition coalescing, and use a session time zone with a DST transition in the data.
CLUSTER_LIKE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(columns: dict[str, str], rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def write_parquet(
    path: Path | str, columns: dict[str, str], rows: Iterable[dict | tuple]
) -> str:
    pq.write_table(arrow_table(columns, rows), path)
    return str(path)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table.columns, rows), table.schema)


def add_rows(store: Store, table: Table, rows: Iterable[dict | tuple]) -> None:
    with store.transaction() as transaction:
        transaction.append(table, make_df(store.spark, table, rows))


def log_rows(rows: Iterable[dict]) -> list[dict]:
    """Build staging rows from partial records, filling in defaults and sequential IDs starting at 1."""
    defaults = {"log_time": NOON, "service": "shop", "log_level": "INFO"}
    filled_rows = [
        {"id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)
    ]
    return [
        {**row, "log_date": row["log_time"] and row["log_time"].date()}
        for row in filled_rows
    ]


def make_logs(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, STAGING, log_rows(rows))


def make_record(**fields) -> dict:
    """Return a valid raw record with the given field overrides."""
    return {
        "timestamp": "2025-04-01T12:00:00Z",
        "service": "shop",
        "level": "INFO",
        **fields,
    }


def write_landing_file(landing_dir: Path, name: str, content: object) -> None:
    """Write a landing file. Strings are written verbatim; other content is serialized as JSON."""
    (landing_dir / name).write_text(
        content if isinstance(content, str) else json.dumps(content), encoding="utf-8"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns (all by default)."""
    rows = sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query with each Parquet file or directory as a view, and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    actual = [tuple(row.asDict(recursive=True).values()) for row in df.collect()]
    assert df.columns == columns
    assert len(actual) == len(expected) > 0
    for row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
