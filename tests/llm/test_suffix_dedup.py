"""Sparse suffix array deduplication matches a brute-force sliding-window reference."""

import re
from collections import Counter
from random import Random

import pytest

from logwright.llm.suffix_dedup import remove_repeated_spans
from tests.llm.corpus import documents, edge_case_rows, words
from tests.support import settings, values


def reference_dedup(rows, min_words):
    """Yield ``(doc_id, n_words, repeated_words, removed_words, text)`` by counting every sliding window."""
    distinct_docs = sorted(
        {(row[0], row[1] or "") for row in rows},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    tokenized_docs = [
        re.findall(rb"(\S+)(\s*)", text.encode()) for _, text in distinct_docs
    ]
    windows = [
        [
            b" ".join(word for word, _ in tokens[i : i + min_words])
            for i in range(len(tokens) - min_words + 1)
        ]
        for tokens in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for (doc_id, text), tokens, doc_windows in zip(
        distinct_docs, tokenized_docs, windows
    ):
        repeated, removed = set(), set()
        for i, window in enumerate(doc_windows):
            repeated.update(
                range(i, i + min_words) if window_counts[window] > 1 else []
            )
            removed.update(range(i, i + min_words) if window in seen else [])
            seen.add(window)
        deduped = b"".join(
            word + whitespace
            for i, (word, whitespace) in enumerate(tokens)
            if i not in removed
        )
        yield doc_id, len(tokens), len(repeated), len(removed), (
            re.match(rb"\s*", text.encode())[0] + deduped
        ).decode()


@pytest.mark.parametrize(
    "min_words, anchor_words, block", [(8, 2, 5), (8, 1, 10_000), (6, 6, 40), (1, 1, 7)]
)
def test_small_vocabulary_matches_reference_across_batch_sizes(
    spark, like_a_cluster, min_words, anchor_words, block
):
    rng = Random(7)
    texts = [
        " ".join(rng.choices(["a", "a\x01", "ab"], k=rng.randrange(70)))
        for _ in range(80)
    ]
    rows = list(enumerate([*texts, "z " * 40, " p q\nr" * 20]))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block)}):
        actual = values(
            remove_repeated_spans(documents(spark, rows), min_words, anchor_words).drop(
                "spans"
            )
        )
    assert actual == list(reference_dedup(rows, min_words))


def test_default_minimum_span_is_fifty_words(spark, like_a_cluster):
    rng = Random(8)
    at_threshold = words(rng, 50)
    below_threshold = words(rng, 49)
    texts = [
        [f"a{n}"] * (n % 7) + at_threshold + [f"b{n}"] + below_threshold + [f"c{n}"]
        for n in range(60)
    ]
    result_df = remove_repeated_spans(documents(spark, enumerate(map(" ".join, texts))))
    expected = [(0, 50, [])] + [(n, 50, [(n % 7, n % 7 + 50)]) for n in range(1, 60)]
    assert values(result_df, "doc_id", "repeated_words", "spans") == expected


def test_edge_case_rows_match_reference(spark):
    actual = values(
        remove_repeated_spans(documents(spark, edge_case_rows())).drop("spans")
    )
    assert Counter(actual) == Counter(reference_dedup(edge_case_rows(), 50))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert values(remove_repeated_spans(documents(spark, rows)).drop("spans")) == list(
        reference_dedup(rows, 50)
    )
