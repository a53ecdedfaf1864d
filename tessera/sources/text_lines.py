"""Numbered lines of text files, without a global window.

Spark's text reader splits large files into several input splits. The files are
read once and stored with each row's split and its ``monotonically_increasing_id``
(contiguous within a split). The offset of a split is the line count of the earlier
splits of its file, for which only those two columns of the stored table are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir


def read_numbered_lines(spark: SparkSession, path: str, file_col: str = "file") -> DataFrame:
    """``(file_col, line_no, line)`` for every line of the text files at ``path``; line_no is 1-based.

    Copies the lines to the shared checkpoint folder when it is called.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    folder = new_work_dir(spark, "lines")
    raw.write.parquet(folder)
    raw = spark.read.schema(raw.schema).parquet(folder)
    splits = raw.groupBy(file_col, "_block").agg(F.min("_mono").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, [file_col, "_block"]).select(
        file_col,
        (F.col("_mono") - F.col("_first") + F.col("_before") + F.lit(1)).alias("line_no"),
        "line",
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` over the files at ``path`` read in file-name order, as one text.

    Used for text written as ordered part files: line numbers continue across
    files in ascending path order.
    """
    numbered = read_numbered_lines(spark, path, file_col="_file")
    per_file = numbered.groupBy("_file").agg(F.max("line_no").alias("_lines"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return numbered.join(per_file, "_file").select(
        (F.col("line_no") + F.col("_offset")).alias("line_no"), "line"
    )
