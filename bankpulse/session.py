"""Session helpers: the shared work folder and the recommended Spark settings."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured sizes, turns
# a small side into a broadcast, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

#: Rows that a Python task holds at a time: a few MB of documents.
TEXTS_PER_BATCH = "1000"

#: Applications whose executors have been given this package.
_SHIPPED: set[str] = set()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A folder already registered with the context is used as it is. On a local master
    with no folder configured, a fresh temporary folder is made and registered with
    the context (the setting itself cannot change once the session runs); on a
    cluster an unset folder is an error, because a machine-local path would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="bankpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder for one run of a job."""
    return os.path.join(shared_work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file that says a step is complete; nothing happens if it is there already."""
    fs, p = _fs_path(spark, path)
    fs.createNewFile(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def ship_package(spark: SparkSession) -> None:
    """Give Python tasks this package, once per application, wherever they run.

    Needed by jobs with Python functions, unless the executors have the package installed.
    Such jobs work on whole texts, so that batches of rows for Python are kept small.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="bankpulse-code-")
    archive = shutil.make_archive(
        os.path.join(folder, "bankpulse_code"), "zip", os.path.dirname(package), os.path.basename(package)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
