"""Dense factor matrices stored as text.

The user matrix ``W`` has one line per user id (line ``r`` is user ``r``) holding
the ``k`` factor values. The item matrix ``H`` has one line per factor; field
``c`` of line ``f`` is factor ``f`` of item ``c``. Values must parse exactly;
``nan`` reads as NaN. A malformed value fails the job (ANSI casts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import trim_ascii
from tessera.sources.text_lines import read_ordered_lines


def _values(line_col: str):
    return F.transform(F.split(F.col(line_col), ","), lambda x: trim_ascii(x).cast("double"))


def user_matrix_from_lines(lines: DataFrame, line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """``(id, features)``: id = line number, features = the parsed values of the line."""
    return lines.select(F.col(line_no_col).cast("bigint").alias("id"), _values(line_col).alias("features"))


def item_matrix_from_lines(lines: DataFrame, factor_col: str = "factor_no", line_col: str = "line") -> DataFrame:
    """``(id, features)``: id = column number c, features = column c of every factor line in order.

    Lines of unequal field counts fail the job: then some item misses a value of
    some line, which each item's group checks against the number of lines. Each
    line is exploded by its own task; no task sees more than one whole line.
    """
    fields = lines.select(
        F.col(factor_col).cast("int").alias("factor_no"), F.split(F.col(line_col), ",").alias("_fields")
    )
    # One row: the number of factor lines, joined to every item on a constant key.
    n_lines = lines.agg(F.count("*").alias("_k")).withColumn("_one", F.lit(1))
    cells = fields.repartition("factor_no").select(
        "factor_no", F.posexplode("_fields").alias("_pos", "_v")
    ).select(
        "factor_no",
        (F.col("_pos") + F.lit(1)).cast("bigint").alias("id"),
        trim_ascii("_v").cast("double").alias("value"),
    )
    items = cells.groupBy("id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("factor_no", "value"))), lambda x: x["value"]
        ).alias("features")
    )
    checked = items.withColumn("_one", F.lit(1)).join(F.broadcast(n_lines), "_one")
    return checked.select(
        "id",
        F.when(F.size("features") == F.col("_k"), F.col("features"))
        .otherwise(F.raise_error(F.lit("item matrix lines have unequal field counts")))
        .alias("features"),
    )


def read_user_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a dense user-factor text matrix (ordered part files or one file)."""
    return user_matrix_from_lines(read_ordered_lines(spark, path))


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a dense factor-by-item text matrix (ordered part files or one file)."""
    lines = read_ordered_lines(spark, path).withColumnRenamed("line_no", "factor_no")
    return item_matrix_from_lines(lines)


def model_from_dense(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Side-keyed factor table; all-zero vectors mark absent ids and are dropped, NaN vectors stay."""
    def keep(df: DataFrame, side: str) -> DataFrame:
        nonzero = ~F.forall("features", lambda x: x == F.lit(0.0))
        return df.where(nonzero).select(F.lit(side).alias("side"), "id", "features")

    return keep(user_factors, "u").unionByName(keep(item_factors, "i"))
