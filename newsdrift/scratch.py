"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in the warehouse.

    Raises ValueError on a cluster that names none and whose warehouse is a folder of one machine.
    """
    sc = spark.sparkContext
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if (
        not checkpoint_dir
        and warehouse_dir.startswith("file:")
        and not sc.master.startswith("local")
    ):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    checkpoint_dir = checkpoint_dir or f"{warehouse_dir}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that a plan can reuse it without recomputing it."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
