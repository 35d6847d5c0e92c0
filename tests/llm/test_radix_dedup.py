"""Test that radix partitioning groups documents if and only if their texts are equal."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from logwright.llm.radix_dedup import drop_exact_duplicates, find_exact_duplicates
from logwright.session import materialize_as_parquet
from tests.llm.corpus import documents, edge_case_rows
from tests.support import values


def reference_groups(rows, fold_case=True):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        text_bytes = (text or "").encode()
        ids_by_text[text_bytes.lower() if fold_case else text_bytes].append(doc_id)
    return [(max(set(ids) - {None}, default=None), ids) for ids in ids_by_text.values()]


@pytest.mark.parametrize("fold_case", [True, False])
def test_duplicate_groups_match_reference(spark, like_a_cluster, fold_case):
    random = Random(2)
    # Radix digit boundaries split two-byte characters, and É differs from é only in the ASCII case bit.
    texts = [
        "x" * random.choice([0, 31, 1055]) + "".join(random.choices("aAéÉè", k=2))
        for _ in range(200)
    ]
    rows = [*edge_case_rows(), *enumerate(texts + ["the same"] * 100, 100)]
    result_df = find_exact_duplicates(
        documents(spark, rows), fold_case=fold_case, first_digit=1
    )
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in reference_groups(rows, fold_case)
        for doc_id in ids
    ]
    assert Counter(values(result_df)) == Counter(expected)


def test_keeps_one_row_per_text_with_all_columns(spark):
    rows = [*edge_case_rows(), (20, "Tie"), (20, "tie")]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(
        keep_id for keep_id, _ in reference_groups(rows)
    )
    assert deduplicated_df.columns == docs.columns and set(
        values(deduplicated_df)
    ) <= set(values(docs))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_deduplicates_lines_exploded_from_parquet_scan(spark):
    scan_df = materialize_as_parquet(documents(spark, [(1, "a\nb\na"), (2, "B\nc")]))
    lines_df = scan_df.withColumn("text", F.explode(F.split("text", "\n")))
    assert values(drop_exact_duplicates(lines_df), "doc_id", "text") == [
        (1, "a"),
        (2, "B"),
        (2, "c"),
    ]
