"""Session helpers: the shared work folder and lineage cuts.

Jobs that write tables (staging, history, audit) write them under the folder the cluster names in
``spark.checkpoint.dir``, one fresh sub-folder per job, so every executor sees the same files and a
lost executor only costs a task retry.  On a single machine (``local`` master) with no checkpoint
folder configured, a private temporary folder is used instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one job's tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later stages then read the written files instead of recomputing ``df``, and Spark knows
    their size, so joins with a small result can be broadcast under the usual size check.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
