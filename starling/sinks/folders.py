"""Removing folders, but only those that this process made.

Sinks note each folder they create. What earlier runs left is never removed
here: callers get its paths, so that whoever owns the storage can remove it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_made: set[str] = set()


def note_made(folder: str) -> str:
    """Remember that this process creates ``folder``; returns it."""
    _made.add(folder)
    return folder


def find_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath()) for found in system.globStatus(path) or [])


def remove_made(spark: SparkSession, base: str, folders: list[str]) -> list[str]:
    """Remove those ``folders`` (given below ``base``) that this process made or that
    lie in one it made; the others are returned."""
    left = []
    for folder in folders:
        full = f"{base}/{folder}"
        if any(full == made or full.startswith(f"{made}/") for made in _made):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        else:
            left.append(full)
    return left
