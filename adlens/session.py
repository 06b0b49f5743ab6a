"""Session helpers: where jobs may write checkpoints and their own output.

Jobs never pick a machine-local folder on a cluster. They read the shared
folder that the cluster names in ``spark.checkpoint.dir`` and create a fresh
sub-folder per use. Only a local-mode session with no such setting gets a
temporary folder of its own, which is what tests and laptops need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later steps read the written files, so a lost
    executor costs a re-read rather than a recomputation from scratch, and
    iterative jobs keep short plans. The plan runs once (a reliable RDD
    checkpoint would run it twice), and the read-back carries real file
    sizes for adaptive execution. All files of an application lie in one
    folder under the shared one; remove it, or let the storage expire it, once
    the application has ended.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
