"""Where jobs keep published tables and streaming state.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``.  A
local session without that setting gets a fresh temporary folder, which is
then registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder for published tables and streaming checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="basketlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Path of a published table; ``root`` overrides the shared folder."""
    base = root.rstrip("/") if root else shared_dir(spark) + "/published"
    return f"{base}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a streaming job and its checkpoints."""
    base = shared_dir(spark) + "/runs"
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid

        return f"{base}/{name}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=base)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def work_table(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for an intermediate table."""
    import uuid

    return f"{shared_dir(spark)}/work/{name}-{uuid.uuid4().hex}"


def drop_work_table(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that this run wrote with ``work_table``."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
