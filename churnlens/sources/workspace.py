"""Working folders in the cluster's shared storage.

Jobs that write intermediate tables, models or streaming checkpoints place
them under the folder the session names in ``spark.checkpoint.dir``: a
location every executor and the driver can reach (HDFS, S3, ABFS, ...), so a
lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/churnlens/{label}-{uuid.uuid4().hex[:16]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` as read back from a compressed copy in a new working folder, so that its own source can be replaced."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
