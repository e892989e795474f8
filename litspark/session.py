"""Session-level helpers: shared work folder, partition sizing and table loading."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder under the cluster's shared checkpoint directory.

    The folder lives under ``spark.checkpoint.dir`` (read from the session), so it
    is visible to every executor and survives the loss of any one of them.  Each
    call returns a new sub-folder, so concurrent jobs never share state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return os.path.join(base.rstrip("/"), "litspark", purpose, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the SparkContext so ``checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir is not set")
        spark.sparkContext.setCheckpointDir(base)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a job fixes its own fan-out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
