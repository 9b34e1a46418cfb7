"""Session settings the library reads: the shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in spark.checkpoint.dir.

    It must be on storage every executor can reach. Only a local-mode session
    with no setting gets a fresh temporary folder, since there the driver and
    executors share one machine; the session keeps it for later calls.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geoheat-"))
        d = spark.sparkContext.getCheckpointDir()
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared folder; return that folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name` under the shared folder."""
    return os.path.join(shared_dir(spark), "geoheat", name, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on any file system Hadoop can reach (local, HDFS, object stores)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
