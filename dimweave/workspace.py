"""Where jobs put intermediate and output data when the caller names no path.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder, so they
survive the loss of an executor and every executor can read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one run."""
    return f"{shared_root(spark)}/dimweave/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts the lineage: later stages read the written files instead of
    recomputing (and possibly renumbering) the rows after a lost executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
