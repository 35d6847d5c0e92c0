"""Test the predefined plans against the sample tables."""

import re
import zlib

import pandas as pd
import pytest

from logwright.llm import plans, sql
from tests.llm.test_suffix_dedup import reference_dedup
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def docs(sample_dir):
    labels_pdf = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .join(labels_pdf)
        .sort_index()
    )


def by_id(df):
    return df.toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    "plan, statement",
    [
        pytest.param(plans.license_scan, sql.LICENSE_NAMES, id="licenses"),
        pytest.param(plans.exact_dedup, sql.EXACT_DUPLICATES, id="copies"),
        pytest.param(plans.quality_outliers, sql.TEXT_STATISTICS, id="statistics"),
        pytest.param(plans.url_verdicts, sql.MATCHING_URL_RULES, id="rules"),
    ],
)
def test_exact_columns_match_reference_sql(spark, sample_dir, plan, statement):
    columns, _ = run_sql(sample_dir, statement)
    assert_matches_sql(plan(spark, sample_dir).select(*columns), sample_dir, statement)


def test_curriculum_mix_matches_cyclic_weights(spark, sample_dir, docs):
    mix_pdf = by_id(plans.curriculum_mix(spark, sample_dir))
    assert mix_pdf["size"].tolist() == [
        len(text.encode().split()) for text in docs.text
    ]
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = [i % 3 + 1 for i in range(len(source_stats))]
    assert source_stats.target.tolist() == pytest.approx(
        [mix_pdf["size"].sum() * weight / sum(weights) for weight in weights]
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (
        mix_pdf.taken <= 3 * mix_pdf["size"]
    ).all() and mix_pdf.first_step.dropna().is_unique


def test_resharding_balances_shards_and_preserves_text(spark, sample_dir, docs):
    resharded_pdf = by_id(plans.min_cost_reshard(spark, sample_dir))
    assert resharded_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    shard_sizes = resharded_pdf.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(24))
        and (shard_sizes - shard_sizes.mean()).abs().max()
        <= resharded_pdf["size"].max()
    )


def test_quality_predictions_match_held_out_labels(spark, sample_dir, docs):
    scores_pdf = by_id(plans.quality_scores(spark, sample_dir))
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.index
    ]
    assert (scores_pdf.predicted == docs.quality)[
        scores_pdf.held_out & docs.quality.notna()
    ].mean() > 0.95


def test_suffix_dedup_matches_reference_and_shuffles_text_once(spark, sample_dir, docs):
    deduplicated_df = plans.suffix_array_dedup(spark, sample_dir).drop(
        "spans", "has_repeats"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == list(
        reference_dedup(docs.text.items(), 50)
    )
    physical_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert re.findall(
        r"(\w*Exchange) [^\n]*hashpartitioning\((?:cast\()?key#", physical_plan
    ) == ["Exchange", "ReusedExchange"]


def test_all_documents_pass_parity_and_round_trip_checks(spark, sample_dir, docs):
    assert plans.sentencepiece_ids(spark, sample_dir).where(
        "parity AND round_trip"
    ).count() == len(docs)
