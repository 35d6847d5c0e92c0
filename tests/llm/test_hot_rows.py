"""Test skew handling: many identical rows, ID included, are spread across tasks like any other hot key."""

import pytest
from pyspark.sql import functions as F

from logwright.llm import curriculum, licenses, quality_rules, simhash
from logwright.llm.plans import build_cyclic_schedules
from tests.llm.corpus import documents

REPEATS = 2000


def place(docs):
    return curriculum.assign_positions(
        curriculum.measure_documents(docs, F.col("doc_id")),
        build_cyclic_schedules(docs),
    )


@pytest.mark.parametrize(
    "operator",
    [
        licenses.license_report,
        place,
        quality_rules.judge_quality,
        simhash.find_near_copies,
    ],
)
def test_duplicate_rows_are_spread_across_partitions(spark, like_a_cluster, operator):
    result_df = operator(
        documents(spark, [(None, "under the MIT license", "en", "web")] * REPEATS)
    )
    partition_ids = [
        row.task
        for row in result_df.withColumn("task", F.spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == REPEATS
        and max(map(partition_ids.count, set(partition_ids))) < 0.6 * REPEATS
    )
