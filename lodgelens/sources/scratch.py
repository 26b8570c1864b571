"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, configuring it for `DataFrame.checkpoint` if needed.

    The setting is optional only in local mode, which falls back to a temporary directory that is removed at exit.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="lodgelens-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path for the outputs of one run."""
    return f"{ensure_checkpoint_dir(spark)}/lodgelens_{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` and return a DataFrame that reads from the checkpoint."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
