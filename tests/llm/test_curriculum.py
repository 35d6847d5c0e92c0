"""Test that curriculum mixing meets per-source targets and follows the weight schedules throughout training."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logwright.llm import curriculum
from logwright.llm.documents import document_struct
from logwright.llm.plans import build_cyclic_schedules
from tests.llm.corpus import documents, edge_case_rows
from tests.support import settings, values


def make_corpus(spark, sizes_by_source):
    rows = [
        ("w " * size, None, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def place_documents(docs, schedules, **options):
    schedules = [
        (source, [float(weight) for weight in weights]) for source, weights in schedules
    ]
    schedules_df = docs.sparkSession.createDataFrame(
        schedules, "source string, schedule array<double>"
    )
    return curriculum.assign_positions(
        curriculum.measure_documents(docs, F.col("doc_id")), schedules_df, **options
    )


def test_redistributes_excess_budget_from_capped_sources(spark, like_a_cluster):
    # "small" exceeds its cap only after receiving its share of the excess budget from "tiny".
    docs = make_corpus(
        spark,
        {
            "tiny": [10],
            "small": [50, 50, 0],
            None: [7] * 100,
            "big": [19] * 10,
            "unlisted": [0],
        },
    )
    positions_df = place_documents(
        docs, [("tiny", [4, 4]), ("small", [2, 2]), (None, [2, 0]), ("big", [0, 4, 0])]
    )
    source_totals_df = positions_df.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.size("positions"))
    )
    assert values(source_totals_df) == [
        (None, 700, pytest.approx(670 / 3), 224),
        ("big", 190, pytest.approx(2 * 670 / 3), 456),
        ("small", 100, 300, 300),
        ("tiny", 10, 30, 30),
        ("unlisted", 0, 0, 0),
    ]


def test_oversized_budget_repeats_every_document_max_epochs_times(spark):
    docs = make_corpus(spark, {"a": [1, 5], "b": [9]})
    positions_df = place_documents(
        docs, [("a", [1, 1]), ("b", [1, 1])], budget_share=9.0, max_epochs=2
    )
    assert values(positions_df.select(F.size("positions"))) == [(2,)] * 3


def test_cumulative_source_size_tracks_schedule_integral(spark):
    schedules = {"fading": [3, 0], "late": [0, 0, 0, 6], "pausing": [2, 0, 0, 1, 1]}
    docs = make_corpus(spark, dict.fromkeys(schedules, [10] * 200))
    ordered_pdf = curriculum.sort_by_training_order(
        place_documents(docs, schedules.items())
    ).toPandas()
    assert (
        ordered_pdf.position.is_monotonic_increasing
        and ordered_pdf.position.between(0, 1).all()
    )

    progress_grid = np.linspace(0, 1, 100_001)
    integrals = {
        name: np.interp(
            progress_grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        for name, weights in schedules.items()
    }
    scale = 6000 / sum(integral[-1] for integral in integrals.values())
    for source, source_pdf in ordered_pdf.groupby("source"):
        expected_totals = np.interp(
            source_pdf.position, progress_grid, integrals[source] * scale
        )
        assert (source_pdf["size"].cumsum() - 5).tolist() == pytest.approx(
            expected_totals, abs=0.5
        )
        assert source_pdf.epoch.is_monotonic_increasing


def test_order_is_independent_of_partitioning(spark):
    random = Random(2)
    docs = make_corpus(
        spark, {"hot": [random.randint(1, 99) for _ in range(500)], "cold": [40] * 50}
    )
    schedules = [("hot", [1, 1]), ("cold", [0, 1])]
    baseline = values(place_documents(docs, schedules))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert values(place_documents(docs.repartition(5), schedules)) == baseline


def test_spreads_duplicate_rows_across_training_regardless_of_partitioning(spark):
    rows = [(0, "again", "en", "web")] * 100 + [
        (doc_id, "once", "en", "web") for doc_id in range(1, 101)
    ]
    docs = documents(spark, rows)
    baseline, repartitioned = (
        curriculum.mix(
            docs.repartition(num_partitions), build_cyclic_schedules(docs)
        ).collect()
        for num_partitions in (1, 5)
    )
    assert baseline == repartitioned and sorted(
        map(tuple, baseline), key=lambda row: row[0]
    ) == values(docs)
    assert 35 < [row.doc_id for row in baseline[:100]].count(0) < 65


def test_mixing_preserves_all_columns_of_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    schedules_df = build_cyclic_schedules(docs)
    assert values(schedules_df) == [
        (None, [1.5, 0.5]),
        ("Web", [1.5, 0.5]),
        ("books", [2, 2]),
        ("web", [2.5, 3.5]),
    ]
    positions_df = curriculum.assign_positions(
        curriculum.measure_documents(docs, document_struct()), schedules_df
    )
    assert values(positions_df.select("document.*")) == values(docs)
    sampled_ids = values(
        curriculum.sort_by_training_order(positions_df), "document.doc_id"
    )
    assert (
        sampled_ids.count(8),
        sampled_ids.count(9),
        {1, 2, 3} & set(sampled_ids),
    ) == (6, 6, set())


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}, {"unlisted": [5]}])
def test_training_order_is_empty_without_eligible_documents(spark, sizes):
    assert curriculum.sort_by_training_order(
        place_documents(make_corpus(spark, sizes), [("a", [1, 1])])
    ).isEmpty()


@pytest.mark.parametrize(
    "schedules", [[("a", [1])], [("a", [1, -1])], [("a", [1, 1])] * 2]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(PySparkException, match="one schedule"):
        place_documents(make_corpus(spark, {"a": [1]}), schedules)
