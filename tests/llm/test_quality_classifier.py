"""Test the factorisation machine against its mathematical definition and its accuracy on held-out documents."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwright.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from logwright.llm.quality_classifier import drop_low_quality, train_quality_model
from tests.llm.corpus import documents, junk, edge_case_rows, prose
from tests.support import arrow_table, values


def make_labels(spark, rows):
    return spark.createDataFrame(
        arrow_table({"doc_id": "bigint", "label": "int"}, rows)
    )


@pytest.fixture
def machine():
    return FactorisationMachine(0.3, np.random.default_rng(1).normal(0, 0.5, (6, 4)))


def test_sum_of_squares_form_matches_pairwise_interactions(machine):
    entries = [(0, 0.5), (2, -1.0), (3, 2.0), (5, 0.25)]
    weights = machine.parameters[:, 0]
    factors = machine.parameters[:, 1:]
    interaction_term = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    logits = np.array(
        [0.3, 0.3 + sum(weights[i] * x for i, x in entries) + interaction_term, 0.3]
    )
    features = SparseRows(np.array([0, 0, 4, 4]), *map(np.array, zip(*entries)))
    assert machine.probabilities(features) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_gradient_matches_finite_differences(machine):
    features = SparseRows(np.array([0, 3]), np.arange(3), np.array([0.5, -1.0, 2.0]))
    for index, derivative in np.ndenumerate(machine.gradient(features, np.ones(1))):
        perturbed_model = FactorisationMachine(machine.bias, machine.parameters.copy())
        perturbed_model.parameters[index] += 1e-7
        assert np.log(
            machine.probabilities(features) / perturbed_model.probabilities(features)
        ) / 1e-7 == pytest.approx(derivative, abs=1e-5)


def test_interaction_factors_learn_xor():
    bits = np.random.default_rng(2).integers(2, size=(400, 2))
    features = SparseRows(np.arange(401) * 2, (bits + [0, 2]).ravel(), np.ones(800))
    labels = bits[:, 0] ^ bits[:, 1]
    model = fit_factorisation_machine(
        features, labels, np.zeros(4), rank=2, steps=200, seed=0
    )
    assert model.probabilities(features) == pytest.approx(labels, abs=0.1)


def test_classifies_held_out_documents(spark):
    random = Random(3)
    is_high_quality = [random.random() < 0.8 for _ in range(600)]
    docs = documents(
        spark,
        enumerate(
            (prose if label else junk)(random, random.randint(20, 300))
            for label in is_high_quality
        ),
    )
    noisy_labels = [
        (doc_id, int(label != (random.random() < 0.03)))
        for doc_id, label in enumerate(is_high_quality[:400])
    ]
    model = train_quality_model(
        docs, make_labels(spark, noisy_labels), max_examples=300, steps=200
    )
    retained_ids = set(values(drop_low_quality(docs, model, 0.5), "doc_id"))
    assert (
        sum(
            (doc_id in retained_ids) == is_high_quality[doc_id]
            for doc_id in range(400, 600)
        )
        >= 195
    )


@pytest.mark.parametrize("bound", [{"max_examples": 20}, {"max_entries": 20 * 12}])
def test_training_sample_size_is_bounded(spark, bound):
    docs = documents(spark, [(doc_id, "word") for doc_id in range(500)])
    model = train_quality_model(
        docs,
        make_labels(spark, [(doc_id, 1) for doc_id in range(500)]),
        steps=1,
        **bound
    )
    num_examples = np.exp(model.machine.bias) - 1
    assert num_examples == pytest.approx(20, rel=0.5)


def test_metadata_features_distinguish_identical_texts(spark):
    docs = documents(
        spark,
        [(doc_id, "the same", "en", [None, "web"][doc_id % 2]) for doc_id in range(40)],
    )
    model = train_quality_model(
        docs,
        make_labels(spark, [(n, n % 2) for n in range(20)]),
        [F.col("source")],
        steps=100,
    )
    assert values(drop_low_quality(docs, model, 0.5), "doc_id") == list(range(1, 40, 2))


def test_edge_case_scores_are_independent_of_partitioning(spark, like_a_cluster):
    docs = documents(spark, edge_case_rows())
    labels_df = make_labels(
        spark, [(1, 0), (4, None), (None, 1), (6, 1), (8, 1), (8, 0), (9, 1), (99, 0)]
    )
    baseline, repartitioned = (
        values(
            df.select(
                "doc_id", train_quality_model(df, labels_df, steps=20).score(spark)
            )
        )
        for df in (docs, docs.repartition(3))
    )
    assert baseline == repartitioned and len(baseline) == len(edge_case_rows())
    assert (
        all(0 <= score <= 1 for _, score in baseline)
        and dict(baseline)[1] == dict(baseline)[2]
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_all_rows_and_columns_without_labels(spark, rows):
    docs = documents(spark, rows)
    assert values(
        drop_low_quality(docs, train_quality_model(docs, make_labels(spark, [])), 0.5)
    ) == values(docs)
