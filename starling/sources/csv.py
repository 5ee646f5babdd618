"""Reading raw extracts from CSV files, as they land from the source system.

Every column is read as text by header name; nothing is inferred, so ids
and categories keep leading zeros and exact spelling. Malformed lines fail
the read. ``src_file`` and ``src_line`` (the line number, header = 1) keep
file order: rows are numbered by (file, split start, position in split),
captured at the scan and fixed by a checkpoint before numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.keys import number_in_order
from starling.sources.tables import select_raw_columns


def read_csv_extract(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The 21 raw columns (as text) plus ``src_file`` and ``src_line``.

    ``multi_line`` allows quoted line breaks inside fields; it stops Spark
    from splitting a file across tasks, so leave it off for large files
    that do not need it."""
    df = (spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
          .option("multiLine", multi_line).option("enforceSchema", False).csv(path))
    raw = select_raw_columns(df)
    located = raw.select(
        "*", F.col("_metadata.file_path").alias("src_file"),
        F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"),
                 F.monotonically_increasing_id().alias("m")).alias("_order"))
    numbered = number_in_order(located, "_order", "_pos")
    firsts = numbered.groupBy("src_file").agg(F.min("_pos").alias("_first"))
    lines = numbered.join(firsts, "src_file")
    return lines.select(*raw.columns, "src_file", (F.col("_pos") - F.col("_first") + 2).alias("src_line"))
