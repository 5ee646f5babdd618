"""Dealing a table's rows out to tasks evenly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 100_000


def spread_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, *by: str) -> DataFrame:
    """The same rows in equal partitions of about ``rows_per_task`` rows, for work that
    reads them again and again or holds a partition in memory. With ``by``, partitions
    are ranges of these columns, so that alike rows lie together.

    Partitions that follow file sizes hold millions of rows where text compresses
    well, and leave cores idle. A table that fits one task stays as it is. The rows
    are counted first, which reads as few columns as that takes."""
    rows = df.count()
    if rows <= rows_per_task:
        return df
    parts = math.ceil(rows / rows_per_task)
    return df.repartitionByRange(parts, *by) if by else df.repartition(parts)
