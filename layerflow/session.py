"""Where jobs keep their intermediate tables.

Intermediate results that cut lineage or stage a rewrite go under the shared
folder the cluster names in ``spark.checkpoint.dir``, so they survive the loss
of an executor.  Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one job's intermediate or output tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/layerflow-work/{name}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return the written rows, so that several readers compute it once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
