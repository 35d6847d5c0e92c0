"""Tests that intermediate results are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from logwright.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
    materialize_as_parquet,
)


def cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: settings.get(SHARED_FOLDER_SETTING)
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session({}))


def test_scratch_folders_are_unique_and_under_shared_folder():
    spark = cluster_session({SHARED_FOLDER_SETTING: "hdfs://name/shared/"})
    first, second = (scratch_folder(spark, "store") for _ in range(2))
    assert first != second and first.startswith("hdfs://name/shared/logwright/store-")


def test_intermediate_results_use_reliable_storage(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
    assert all(
        "/logwright/spool-" in path
        for path in materialize_as_parquet(spark.range(3)).inputFiles()
    )
