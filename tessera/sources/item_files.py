"""One-file-per-item rating dumps (``mv_0000123.txt``).

The item id is the file's base name less its first three and last four
characters. Lines that are blank or a header (``123:``) are skipped; the others
are ``user_id,rating[,date]``. A line is valid when it has at least two fields,
the user is a 64-bit integer and the rating a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    HEADER_PATTERN,
    file_base_name,
    is_blank,
    split_fields,
    strict_double,
    strict_long,
)
from tessera.sources.text_lines import read_numbered_lines

ITEM_FILE_NAME_PATTERN = r"^mv_[0-9]+\.txt$"


def item_id_from_path(path_col) -> Column:
    """The integer between the 3-character prefix and the 4-character suffix of the base name."""
    base = file_base_name(path_col)
    middle = F.when(F.length(base) > 7, base.substr(F.lit(4), F.length(base) - F.lit(7)))
    return strict_long(middle)


def _reason() -> Column:
    return (
        F.when(F.col("item_id").isNull(), F.lit("file_name"))
        .when(F.size("_f") < 2, F.lit("fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
    )


def judge_item_lines(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Every line with ``skip`` (blank or header), ``reason`` (null when valid) and the typed fields."""
    parsed = (
        lines.withColumn("_f", split_fields(line_col, 3))
        .withColumn("item_id", item_id_from_path(path_col))
        .withColumn("user_id", strict_long(F.col("_f")[0]))
        .withColumn("rating", F.when(F.size("_f") >= 2, strict_double(F.col("_f")[1])))
    )
    skip = is_blank(line_col) | F.col(line_col).rlike(HEADER_PATTERN)
    return parsed.select(
        F.col(path_col),
        F.col("line_no"),
        F.col(line_col),
        skip.alias("skip"),
        F.when(~skip, _reason()).alias("reason"),
        "item_id",
        "user_id",
        "rating",
    )


def parse_item_lines(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Valid rating lines as ``(path, line_no, item_id, user_id, rating)``."""
    judged = judge_item_lines(lines, path_col, line_col)
    return judged.where(~F.col("skip") & F.col("reason").isNull()).select(
        path_col, "line_no", "item_id", "user_id", "rating"
    )


def quarantine_item_lines(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """Invalid rating lines (not blank, not a header) with the first failing rule as ``reason``."""
    judged = judge_item_lines(lines, path_col, line_col)
    return judged.where(~F.col("skip") & F.col("reason").isNotNull()).select(
        path_col, "line_no", line_col, "reason"
    )


def read_item_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of per-item files into ``(path, line_no, item_id, user_id, rating)``."""
    return parse_item_lines(read_numbered_lines(spark, path, file_col="path"))
