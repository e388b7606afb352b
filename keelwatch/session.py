"""Spark session setup and shared storage for intermediate results that survive executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARALLEL_JOBS = 5
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE = "keelwatch-sources.zip"
_SET_UP = threading.RLock()

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings keep generated code cached across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI. The library itself works with any session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode. On a cluster, omitting it raises an error
    because executors cannot access a directory that is local to the driver.
    """
    sc = spark.sparkContext
    with _SET_UP:
        if sc.getCheckpointDir() is None:
            root = spark.conf.get(CHECKPOINT_SETTING, None)
            if not root and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="keelwatch-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/keelwatch-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to this application's Python workers so they need not install it.

    Skipped if the library was imported from an archive, as ``--py-files`` has already shipped it.
    """
    package_dir = Path(__file__).parent
    with _SET_UP:
        is_shipped = any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        if is_shipped or not package_dir.is_dir():
            return
        archive_path = f"{get_shared_dir(spark)}/{_ARCHIVE}"
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        files.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation on repeated reads."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Round-trip ``rows`` through Parquet in the shared directory for accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a long chain
    of joins, the estimate has so many digits that planning takes longer than execution.
    """
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action for DataFrames created inside the block.

    Spark otherwise keeps shuffle files until garbage collection, so a chain of materialized steps
    needs disk space for all its shuffles at once. An explicit session setting is not overridden.
    Select the final result outside the block so the caller's actions can reuse shuffle output.
    """
    with _SET_UP:
        is_unset = spark.conf.get(_CLEANUP_SETTING, None) is None
        if is_unset:
            spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_CLEANUP_SETTING)


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition input rows to the default parallelism, unless they already have more partitions.

    Parsing costs far more than reading, and a single highly compressed file would otherwise use
    only one core. Without a ``unique_key``, partitioning is round-robin, which costs a local
    sort but also avoids skew from heavily duplicated rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism, *unique_key)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Call ``job`` on each argument in a thread pool so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]
