"""Test that selection by row address is exact and shuffles only when the bitmaps are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from logwright.llm.addresses import AddressedRows
from logwright.operators.lookup import BROADCAST_LIMIT_SETTING
from logwright.session import materialize_as_parquet
from tests.llm.corpus import COLUMNS, documents, edge_case_rows
from tests.support import settings, values, write_parquet


def select_by_address(addressed_rows, condition):
    return addressed_rows.only(
        addressed_rows.docs.filter(condition).select(addressed_rows.address)
    )


@pytest.mark.parametrize("limit, is_shuffled", [("1000000", False), ("1000", True)])
def test_selects_rows_across_blocks_and_files(spark, tmp_path, limit, is_shuffled):
    input_dir = tmp_path / "odd name #1 100%"
    input_dir.mkdir()
    for name, ids in {"a": range(70_000), "b": range(70_000, 70_010)}.items():
        write_parquet(
            input_dir / f"{name}.parquet", COLUMNS, [(doc_id, "text") for doc_id in ids]
        )
    expected_ids = [0, 7, 8, 32_767, 32_768, 65_543, 69_999, 70_001]
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        selected_df = select_by_address(
            AddressedRows(spark.read.parquet(str(input_dir))),
            F.col("doc_id").isin(expected_ids),
        )
        assert values(selected_df, "doc_id") == expected_ids
        assert (
            "Exchange hashpartitioning"
            in selected_df._jdf.queryExecution().executedPlan().toString()
        ) == is_shuffled


def test_filtered_scan_is_not_rematerialized(spark):
    scan_df = materialize_as_parquet(
        documents(spark, edge_case_rows()).withColumns(
            {"_metadata": F.lit(1), "address": F.lit(2)}
        )
    )
    addressed_rows = AddressedRows(scan_df.filter("source = 'books'"))
    assert set(addressed_rows.docs.inputFiles()) == set(scan_df.inputFiles())
    assert values(select_by_address(addressed_rows, "doc_id = 8")) == values(
        scan_df.filter("doc_id = 8")
    )


@pytest.mark.parametrize(
    "derive",
    [
        pytest.param(
            lambda df: df.withColumn("text", F.explode(F.split("text", " "))),
            id="exploded",
        ),
        pytest.param(lambda df: df.unionByName(df), id="united"),
        pytest.param(
            lambda df: df.join(
                df.sparkSession.range(4).toDF("doc_id"), "doc_id", "right"
            ),
            id="joined",
        ),
        pytest.param(lambda df: df.distinct(), id="distinct"),
    ],
)
def test_derived_rows_get_unique_addresses(spark, derive):
    derived_df = derive(
        materialize_as_parquet(
            documents(spark, [(1, "a b a"), (2, "c")]).select("doc_id", "text")
        )
    )
    addressed_rows = AddressedRows(derived_df)
    assert (
        addressed_rows.docs.select(addressed_rows.address).distinct().count()
        == derived_df.count()
    )
    assert values(select_by_address(addressed_rows, "true")) == values(derived_df)


def test_non_parquet_input_is_materialized_first(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "b")]).select("doc_id", "text").write.json(
        str(tmp_path / "json")
    )
    assert values(
        select_by_address(
            AddressedRows(spark.read.json(str(tmp_path / "json"))), "doc_id = 2"
        )
    ) == [(2, "b")]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_empty_address_set_selects_no_rows(spark, rows):
    assert select_by_address(
        AddressedRows(documents(spark, rows)), "doc_id = 99"
    ).isEmpty()
