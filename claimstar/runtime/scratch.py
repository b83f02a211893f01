"""Scratch storage in the cluster's shared checkpoint directory.

Each application writes its scratch data under ``<spark.checkpoint.dir>/claimstar/<application
id>``, which can be cleaned up once the application has ended.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory."""
    return (
        f"{get_checkpoint_folder(spark)}/claimstar/{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique scratch path."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    The result is computed once, survives executor loss and has a known size, so Spark
    broadcasts it in a join only if it is actually small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
