"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by the driver and all executors.

    It must be configured on a cluster. Only local mode, which runs on one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillmark-")


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under a per-application parent to allow bulk cleanup."""
    return f"{get_shared_folder(spark)}/tillmark-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = generate_folder_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Materialize a sorted DataFrame as a checkpoint, preserving its row order.

    The Parquet scan used by `materialize` does not preserve order, so every reader would have to sort
    again. A checkpoint is read back partition by partition, as written. If no checkpoint directory
    is configured yet, this sets it to the shared folder.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
