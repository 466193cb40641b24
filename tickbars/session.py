"""Shared working folders for jobs that write intermediate layers.

Streaming checkpoints, staged layers and lineage cuts go under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate data, read from the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach; "
            "jobs keep checkpoints and staged layers there"
        )
    root = tempfile.mkdtemp(prefix="tickbars-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where a costly input feeds several branches of one plan; the written
    copy survives the loss of an executor and cuts the lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
