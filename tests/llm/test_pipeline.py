"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from logwright.session import materialize_as_parquet
from tests.llm.corpus import COLUMNS, documents, junk, edge_case_rows, prose
from tests.support import values, write_parquet

LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, str(data_dir)))
        yield docs


def test_filters_deduplicates_mixes_and_encodes_documents(spark, tmp_path, model_path):
    random = Random(1)
    clean_rows = [
        (doc_id, prose(random, 100), "en", "ab"[doc_id % 2]) for doc_id in range(90)
    ]
    low_quality_rows = [
        (doc_id, junk(random, 100), "en", "a") for doc_id in range(100, 160)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1].encode().lower().decode(), "en", "a"),
        (201, clean_rows[1][1] + "\n", "en", "b"),
    ]
    labels = [
        (row[0], int(row in clean_rows))
        for row in clean_rows[10:] + low_quality_rows[10:]
    ]
    write_parquet(tmp_path / "labels.parquet", LABELS, labels)

    filtered_df, exact_dedup_df, near_dedup_df, mixed_df, encoded_df = stage_results(
        spark,
        documents(spark, clean_rows + low_quality_rows + duplicate_rows),
        tmp_path,
    )
    assert values(filtered_df, "doc_id") == [*range(90), 200, 201]
    assert values(exact_dedup_df, "doc_id") == [*range(1, 90), 200, 201]
    assert values(near_dedup_df, "doc_id") == [*range(1, 90), 200]
    assert Counter(values(mixed_df, "source")) == {"a": 30, "b": 60}
    ordered_token_ids = [
        row.ids for row in encoded_df.orderBy("part", "place").collect()
    ]
    assert SentencePieceProcessor(model_file=model_path).decode(ordered_token_ids) == [
        row.text for row in mixed_df.collect()
    ]


def test_stages_preserve_all_columns_of_edge_case_rows(spark, tmp_path):
    write_parquet(tmp_path / "labels.parquet", LABELS, [(None, 1), (1, None)])
    docs = documents(spark, edge_case_rows())
    *stage_dfs, encoded_df = stage_results(spark, docs, tmp_path)
    assert [df.count() for df in stage_dfs[:3]] == [14, 10, 8]
    for df in stage_dfs:
        assert df.columns == docs.columns and set(values(df)) <= set(values(docs))
    assert (
        values(encoded_df.filter("round_trip"), "doc_id")
        == values(stage_dfs[-1], "doc_id")
        != []
    )


def test_in_memory_rows_are_encoded_with_null_file_position(spark):
    encoded_df = corpus_pipeline.encode(spark, documents(spark, [(None, None)] * 2), "")
    assert values(encoded_df, "part", "place", "n_tokens") == [(None, None, 0)] * 2


@pytest.mark.parametrize("rows, expected", [([], []), ([(7, "only one")], [7])])
def test_run_handles_empty_and_single_row_input(spark, tmp_path, rows, expected):
    write_parquet(tmp_path / "documents.parquet", COLUMNS, rows)
    write_parquet(tmp_path / "labels.parquet", LABELS, [])
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == expected


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_parquet(
        tmp_path / "documents.parquet",
        COLUMNS,
        [(doc_id, "text") for doc_id in range(4)],
    )

    def run_pipeline(first_filter, second_filter):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    failing_filter = F.assert_true(F.col("doc_id") < 3, "stopped").isNull()
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", failing_filter)
    assert values(run_pipeline(failing_filter, "doc_id != 2"), "doc_id") == [1, 3]
