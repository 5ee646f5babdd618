"""Where jobs keep what they write when the caller names no location.

The root is the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session, so every executor sees the same files. Each run gets
its own sub-folder, so runs never see each other's output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() write under the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/starling-checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/starling/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
