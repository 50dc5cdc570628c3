"""The shared checkpoint folder, and reliable materialisation into it."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own;
    a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="smogline-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used where a reduced intermediate feeds several branches: each branch then
    reads the same stored rows, and a lost executor re-reads them instead of
    recomputing the upstream shuffles.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
