"""Tests for the store and its atomic multi-table transactions."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from logwright.sources.store import ConflictError, Store, Transaction
from logwright.sources.tables import DAILY_ERROR_COUNTS, LOG_COLUMNS, STAGING
from tests.support import (
    NOON,
    make_df,
    log_rows,
    make_logs,
    settings,
    values,
    write_parquet,
)

DAY = NOON.date()


def counts(spark, error_count):
    return make_df(spark, DAILY_ERROR_COUNTS, [(DAY, "shop", error_count)])


def test_unwritten_table_reads_as_empty(store):
    df = store.read(STAGING)
    assert (df.dtypes, df.count()) == (list(STAGING.columns.items()), 0)


def test_reads_use_snapshot_isolation(spark, store):
    with store.transaction() as transaction:
        transaction.replace(DAILY_ERROR_COUNTS, counts(spark, 1))
    with store.transaction() as transaction:
        transaction.replace(DAILY_ERROR_COUNTS, counts(spark, 2))
        snapshot_df = store.read(DAILY_ERROR_COUNTS)
    assert values(snapshot_df, "error_count") == [1]
    assert values(store.read(DAILY_ERROR_COUNTS), "error_count") == [2]
    assert store.unused_folders() == [f"{store.root}/commit=0000000001"]


def test_failed_write_rolls_back_transaction(spark, store, tmp_path):
    failing_df = (
        counts(spark, 1)
        .repartition(1)
        .withColumn("service", F.raise_error("disk full"))
    )
    with pytest.raises(SparkRuntimeException), store.transaction() as transaction:
        transaction.append(STAGING, make_logs(spark, [{}]))
        transaction.set_mark("progress", 1)
        transaction.replace(DAILY_ERROR_COUNTS, failing_df)
    assert (store.read(STAGING).count(), store.latest().marks) == (0, {})
    assert not list((tmp_path / "store").iterdir())


def test_concurrent_appends_both_commit(spark, store):
    first_txn = Transaction(store)
    second_txn = Transaction(store)
    first_txn.append(STAGING, make_logs(spark, [{"id": 1}]))
    second_txn.append(STAGING, make_logs(spark, [{"id": 2}]))
    second_txn.commit()
    first_txn.commit()
    assert values(store.read(STAGING), "id") == [1, 2]


def test_commit_retries_with_next_number_after_losing_race(spark, store, monkeypatch):
    slow_txn = Transaction(store)
    fast_txn = Transaction(store)
    slow_txn.append(STAGING, make_logs(spark, [{"id": 1}]))
    fast_txn.append(STAGING, make_logs(spark, [{"id": 2}]))
    original_exists = store.files.exists

    def exists_with_concurrent_commit(path):
        if not path.endswith("commit=0000000001"):
            return original_exists(path)
        monkeypatch.undo()
        fast_txn.commit()
        return False

    monkeypatch.setattr(store.files, "exists", exists_with_concurrent_commit)
    slow_txn.commit()
    assert (values(store.read(STAGING), "id"), store.latest().number) == ([1, 2], 2)


def test_finds_latest_commit_without_listing_after_old_commits_are_deleted(
    spark, store, tmp_path, monkeypatch
):
    for commit_number in range(1, 14):
        with store.transaction() as transaction:
            transaction.set_mark("progress", commit_number)
    for folder in store.unused_folders():
        store.files.remove(folder)
    reopened = Store(spark, store.root)
    with monkeypatch.context() as patch:
        patch.setattr(reopened.files, "last_matching", None)
        assert reopened.latest().marks == {"progress": 13}
    # Simulate a job that claimed the next commit number but stopped before publishing it.
    (tmp_path / "store" / "_claims" / "14").mkdir()
    assert reopened.latest().number == 13


def test_concurrent_overwrite_raises_conflict_for_later_commit(spark, store):
    with pytest.raises(
        ConflictError, match="daily_error_counts"
    ), store.transaction() as slow_txn:
        slow_txn.replace(DAILY_ERROR_COUNTS, counts(spark, 1))
        with store.transaction() as fast_txn:
            fast_txn.replace(DAILY_ERROR_COUNTS, counts(spark, 2))
    assert values(store.read(DAILY_ERROR_COUNTS), "error_count") == [2]


def test_concurrent_progress_marker_updates_raise_conflict(store):
    with pytest.raises(
        ConflictError, match="progress"
    ), store.transaction() as slow_txn:
        slow_txn.set_mark("progress", 1)
        with store.transaction() as fast_txn:
            fast_txn.set_mark("progress", 1)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, store):
    with store.transaction() as transaction:
        transaction.append(
            STAGING, make_logs(spark, [{}, {"log_time": datetime(2025, 4, 2)}])
        )
    original_files = set(store.read(STAGING).inputFiles())
    with store.transaction() as transaction:
        transaction.replace_days(STAGING, {DAY}, make_logs(spark, [{"id": 3}]))
    assert values(store.read(STAGING), "id") == [2, 3]
    assert [
        "2025-04-02" in path
        for path in original_files & set(store.read(STAGING).inputFiles())
    ] == [True]
    assert [folder[-10:] for folder in store.unused_folders()] == ["2025-04-01"]


def test_attached_data_is_read_in_place_and_not_modified(store, tmp_path):
    export_path = write_parquet(
        tmp_path / "export.parquet",
        LOG_COLUMNS,
        log_rows([{}, {"log_time": datetime(1, 1, 1)}]),
    )
    original_bytes = Path(export_path).read_bytes()
    with store.transaction() as transaction:
        transaction.attach(STAGING, export_path)
    assert values(store.read(STAGING), "log_date") == [date(1, 1, 1), DAY]
    with store.transaction() as transaction:
        transaction.drop_days(STAGING, {DAY})
    assert values(store.read(STAGING), "log_date") == [date(1, 1, 1)]
    assert Path(export_path).read_bytes() == original_bytes


def test_store_and_attached_data_can_use_different_filesystems(spark, tmp_path):
    export_path = write_parquet(
        tmp_path / "export.parquet", LOG_COLUMNS, log_rows([{}])
    )
    with settings(spark, {"fs.viewfs.mounttable.logs.link./shared": tmp_path.as_uri()}):
        store = Store(spark, "viewfs://logs/shared/store")
        with store.transaction() as transaction:
            transaction.attach(STAGING, export_path)
            transaction.append(STAGING, make_logs(spark, [{"id": 2}]))
        assert values(store.read(STAGING), "id") == [1, 2]


def test_root_path_supports_spaces_and_special_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "log store é%"))
    with store.transaction() as transaction:
        transaction.append(STAGING, make_logs(spark, [{}]))
    assert values(store.read(STAGING), "id") == [1]
