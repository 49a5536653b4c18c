"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for TIMESTAMP_NTZ rendering, adaptive execution
# for skew splitting and partition coalescing, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Partitioned writes keep a few files open at a time instead of sorting all rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Plans here are built from hundreds of expressions; skip per-call call-site capture.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python processes import it; once per application.

    ``build_session`` does so.  Call it for a session made otherwise, unless the package is installed on
    all machines.
    """
    package = Path(__file__).parent
    archive = f"{package.name}.zip"
    if archive not in spark.sparkContext._python_includes:
        made = shutil.make_archive(f"{tempfile.mkdtemp(prefix='ledgerlens-')}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(made)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def unsorted_writes(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Within this block, partitioned writes keep up to ``folders`` files open a task instead of sorting all rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    return _setting(spark, name, str(max(int(spark.conf.get(name)), folders)))


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, the shuffle files of a query are removed when it ends, not when the driver collects its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made under ``scratch_path``, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep checkpoints, stream state and intermediate tables there so that a lost executor
    never loses committed work.  When the session names no folder (a local run or a test), a
    fresh private one is created and registered; a configured folder is never replaced.  On a
    cluster without a configured folder this is an error, as executors share no local one.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder path under the shared folder for one run of one job."""
    import uuid

    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
