"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_configured(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.conf.get("spark.checkpoint.dir", None)
                or spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", ""))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below this folder,
    so that work survives the loss of an executor.  The setting is read from
    the session; it is an error when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/labelscope/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
