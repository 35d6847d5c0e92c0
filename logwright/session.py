"""Spark session setup, parallelism helpers and shared storage for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("logwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    import_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and import_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, import_root])


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, a local session uses a temporary one; other sessions raise an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="logwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/logwright/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs. Wait for all of them before raising any error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is more efficient for data with one row per log record.

    Iterative algorithms also need this: a checkpoint retains its plan's size estimate, which every join
    multiplies until query planning spends minutes computing it.
    """
    output_dir = scratch_folder(rows.sparkSession, "spool")
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
