"""Session helpers: a local session for tools and tests, and staging of intermediate tables.

Staging writes an intermediate DataFrame as Parquet under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and reads it back. That cuts the lineage, so a lost executor
does not force the raw input to be parsed again, and it lets a later join check the real row
count of a derived side before deciding to broadcast it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "spcflow", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured as the jobs expect: UTC clock, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


_STAGED: dict[str, list[str | DataFrame]] = {}
_SCOPE: ContextVar[list[str | DataFrame] | None] = ContextVar("staged_in_block", default=None)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` once and return a DataFrame reading the materialised rows.

    With a checkpoint folder the rows are written as Parquet under it (a reliable, lineage-free
    copy that survives executor loss). Without one the rows are persisted to memory and disk,
    which Spark recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    scope = _SCOPE.get()
    staged = scope if scope is not None else _STAGED.setdefault(
        spark.sparkContext.applicationId, [])
    if root is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        staged.append(kept)
        kept.count()
        return kept
    path = f"{root}/spcflow-stage/{label}-{uuid.uuid4().hex}"
    staged.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staged_for_block(spark: SparkSession) -> Iterator[None]:
    """Release whatever ``stage`` materialises inside the block when it ends, also after an error.

    For work that repeats, such as micro-batches: results must be written before the block ends.
    Blocks of other threads are not affected.
    """
    made: list[str | DataFrame] = []
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        _release(spark, made)


def release_staged(spark: SparkSession) -> int:
    """Delete the staged tables this process made for the session's application, and only
    those, once the DataFrames reading them are no longer needed. Returns how many were
    removed. Uses the Hadoop file system of each path, so shared storage works too."""
    return _release(spark, _STAGED.pop(spark.sparkContext.applicationId, []))


def _release(spark: SparkSession, staged: list[str | DataFrame]) -> int:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for path in staged:
        if isinstance(path, DataFrame):
            path.unpersist()
            removed += 1
            continue
        target = jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(hadoop_conf).delete(target, True):
            removed += 1
    return removed


_SHIPPED_ATTR = "_spcflow_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``spcflow`` importable by the Python workers of this session's executors.

    Jobs whose tasks run Python (the isolation forest) pickle functions of this package; the
    workers import it. The package is zipped once per SparkContext and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    holder = tempfile.mkdtemp(prefix="spcflow-pkg-")
    archive = shutil.make_archive(os.path.join(holder, "spcflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="spcflow")
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)


def table_location(spark: SparkSession, label: str) -> str:
    """A new folder for a table a job writes when the caller names none: under the shared
    checkpoint folder, or else under the session's warehouse folder (where Spark keeps its
    managed tables)."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/spcflow-tables/{label}-{uuid.uuid4().hex}"
