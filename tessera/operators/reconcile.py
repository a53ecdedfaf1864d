"""Bring delivered rating files and the rating log together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import path_exists

CELL = ["user_id", "item_id"]
#: What tells the rows of the training data apart: log rows have an event, file rows a line.
ORIGIN = ["event_id", "file", "line_no"]


def compared_with_log(file_ratings: DataFrame, log: DataFrame) -> DataFrame:
    """``(file, line_no, user_id, item_id, rating, status)``, one row for each row of ``file_ratings``.

    ``status`` is ``in_log`` if ``log`` has the same user, item and rating, ``other_rating`` if it
    has only other ratings of that user and item, and ``missing`` if it has none. The log is
    reduced to its distinct ratings first, so a cell that was rated often joins once per value.
    """
    rated = log.select(*CELL, "rating").distinct().withColumn("_same", F.lit(True))
    cells = log.select(*CELL).distinct().withColumn("_cell", F.lit(True))
    joined = file_ratings.join(rated, [*CELL, "rating"], "left").join(cells, CELL, "left")
    status = F.when(F.col("_same"), "in_log").when(F.col("_cell"), "other_rating").otherwise("missing")
    return joined.select("file", "line_no", *CELL, "rating", status.alias("status"))


def add_missing(log: DataFrame, compared: DataFrame, path: str) -> None:
    """Append the log's rows and the ``missing`` rows of ``compared`` to the ratings at ``path``, each only once.

    Rows are ``(user_id, item_id, rating, event_id, file, line_no)``. Those that ``path`` holds
    already, from an earlier call, are not added again.
    """
    from_log = log.select(*CELL, "rating", "event_id", F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no"))
    from_files = compared.where("status = 'missing'").select(
        *CELL, "rating", F.lit(None).cast("bigint").alias("event_id"), "file", "line_no"
    )
    rows = from_log.unionByName(from_files)
    spark = log.sparkSession
    if path_exists(spark, path):
        held = spark.read.parquet(path).select(*[F.col(c).alias(f"_{c}") for c in ORIGIN])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORIGIN]
        rows = rows.join(held, same, "left_anti")
    rows.write.mode("append").parquet(path)
