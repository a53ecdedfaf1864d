"""Dense text export of factor tables.

``W`` is written as one line per user id ``1..max`` and ``H`` as one line per
factor holding every item id ``1..max``; ids without a vector get zeros and ids
below 1 are not written. Numbers are written in Spark's round-trip decimal form,
so parsing a line back gives exactly the stored doubles.

The dense layout grows with the largest id, not with the number of vectors. Long
``H`` lines are assembled in two levels: contiguous id segments are joined in parallel, and a
factor's line only concatenates its ordered segments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import vector_to_text
from tessera.session import move_only_file, path_exists

SEGMENT = 65536


def _largest_id(factors: DataFrame) -> int:
    row = factors.agg(F.max("id").alias("m")).collect()[0]
    return int(row["m"] or 0)


def fill_id_gaps(factors: DataFrame, rank: int) -> DataFrame:
    """``(id, features)`` for every id in ``1..max(id)``; missing ids get the zero vector."""
    spark = factors.sparkSession
    largest = _largest_id(factors)
    ids = spark.range(1, largest + 1)
    present = factors.where(F.col("id") >= 1).select("id", F.col("features").alias("_f"))
    return ids.join(present, "id", "left").select(
        "id", F.coalesce("_f", F.array_repeat(F.lit(0.0), rank)).alias("features")
    )


def fill_model_gaps(model: DataFrame, rank: int) -> DataFrame:
    """Both sides of a ``(side, id, features)`` model padded to ``1..max id`` of the side."""
    u = fill_id_gaps(model.where(F.col("side") == "u").select("id", "features"), rank)
    i = fill_id_gaps(model.where(F.col("side") == "i").select("id", "features"), rank)
    return u.select(F.lit("u").alias("side"), "id", "features").unionByName(
        i.select(F.lit("i").alias("side"), "id", "features")
    )


def _segments(padded: DataFrame) -> DataFrame:
    """``(factor_no, seg, values)``: each factor's values over one contiguous id segment, in id order."""
    cells = padded.select(
        "id", F.floor((F.col("id") - F.lit(1)) / F.lit(SEGMENT)).alias("seg"), F.posexplode("features")
    ).select((F.col("pos") + F.lit(1)).cast("int").alias("factor_no"), "seg", "id", F.col("col").alias("v"))
    return cells.groupBy("factor_no", "seg").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "v"))), lambda x: x["v"]).alias("values")
    )


def transpose_factors(item_factors: DataFrame, rank: int) -> DataFrame:
    """``(factor_no, values)``: element ``c`` of ``values`` is factor ``factor_no`` of item ``c`` (zeros padded)."""
    segs = _segments(fill_id_gaps(item_factors, rank))
    return segs.groupBy("factor_no").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("seg", "values"))), lambda x: x["values"])
        ).alias("values")
    )


def user_matrix_lines(user_factors: DataFrame, rank: int) -> DataFrame:
    """``(line_no, line)``: line ``r`` holds user ``r``'s values, comma-separated."""
    padded = fill_id_gaps(user_factors, rank)
    return padded.select(F.col("id").alias("line_no"), vector_to_text("features").alias("line"))


def item_matrix_lines(item_factors: DataFrame, rank: int) -> DataFrame:
    """``(line_no, line)``: line ``f`` holds factor ``f`` of items ``1..max``, comma-separated."""
    segs = _segments(fill_id_gaps(item_factors, rank)).select(
        "factor_no", "seg", vector_to_text("values").alias("text")
    )
    lines = segs.groupBy("factor_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seg", "text"))), lambda x: x["text"]), ","
        ).alias("line")
    )
    return lines.select(F.col("factor_no").cast("bigint").alias("line_no"), "line")


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``(line_no, line)`` as headerless text: part files in ascending line order.

    With ``single_file`` the result is one plain file at ``path``, for tools that can't read a
    folder; ``path`` must not exist yet. One task then sorts and writes all lines. It spills
    what doesn't fit in memory, but takes as long as one disk needs, so use it for small models.
    """
    if not single_file:
        ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
        ordered.write.mode("overwrite").text(path)
        return
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    folder = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex[:12]}"
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(folder)
    move_only_file(spark, folder, path)


def write_user_matrix(user_factors: DataFrame, path: str, rank: int, single_file: bool = False) -> None:
    write_lines(user_matrix_lines(user_factors, rank), path, single_file)


def write_item_matrix(item_factors: DataFrame, path: str, rank: int, single_file: bool = False) -> None:
    write_lines(item_matrix_lines(item_factors, rank), path, single_file)


def write_model(model: DataFrame, w_path: str, h_path: str, rank: int, single_file: bool = False) -> None:
    """Write a ``(side, id, features)`` model as the dense ``W`` and ``H`` text matrices."""
    if w_path == h_path:
        raise ValueError("the W and H paths must differ")
    write_user_matrix(model.where(F.col("side") == "u").select("id", "features"), w_path, rank, single_file)
    write_item_matrix(model.where(F.col("side") == "i").select("id", "features"), h_path, rank, single_file)
