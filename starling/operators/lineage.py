"""Materialising intermediate results in the shared checkpoint folder.

A reliable checkpoint survives the loss of executors, unlike a cached or
locally checkpointed result, and it fixes nondeterministic steps (such as
partition-dependent ids) so that every later use sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.workspace import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release(df: DataFrame) -> None:
    """Delete the files behind a result of ``cut_lineage`` that nothing will read
    again. Spark would keep them until the application ends."""
    file = df._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(df.sparkSession._jsparkSession.sparkContext().hadoopConfiguration()).delete(path, True)
