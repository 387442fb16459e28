"""Loading stored tables and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    Nothing is read eagerly: Catalyst prunes columns and pushes filters of the
    calling query into the Parquet scan.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. When it
    is unset and Spark runs in local mode, a fresh folder under the system
    temporary directory is created and registered, so tests and single-machine
    runs work; on a cluster an unset value is an error.
    """
    conf = spark.sparkContext.getConf()
    root = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tabscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job's files."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
