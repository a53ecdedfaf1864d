"""Headerless ``user,item,rating`` text files.

Each line is split on commas and every field trimmed of ASCII white space.
A line is a rating when it has at least three fields, the first two are
64-bit integers and the third is a finite decimal number; further fields,
such as a date or a note, are ignored. Blank lines are skipped; every other
invalid line is quarantined with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import is_blank, split_fields, strict_double, strict_long
from tessera.sources.text_lines import read_numbered_lines

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


def _parsed(lines: DataFrame, line_col: str) -> DataFrame:
    fields = split_fields(line_col, 4)
    return (
        lines.withColumn("_f", fields)
        .withColumn("user_id", strict_long(F.col("_f")[0]))
        .withColumn("item_id", F.when(F.size("_f") >= 2, strict_long(F.col("_f")[1])))
        .withColumn("rating", F.when(F.size("_f") >= 3, strict_double(F.col("_f")[2])))
    )


def _reason() -> Column:
    return (
        F.when(F.size("_f") < 3, F.lit("fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("item_id"))
        .when(F.col("rating").isNull(), F.lit("rating"))
    )


def judge_triple_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Every line with its parse: ``blank``, ``reason`` (null when valid) and the typed fields."""
    parsed = _parsed(lines, line_col)
    return parsed.select(
        F.col(file_col),
        F.col("line_no"),
        F.col(line_col),
        is_blank(line_col).alias("blank"),
        F.when(~is_blank(line_col), _reason()).alias("reason"),
        "user_id",
        "item_id",
        "rating",
    )


def parse_triple_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Valid rating lines as ``(file, line_no, user_id, item_id, rating)``."""
    judged = judge_triple_lines(lines, file_col, line_col)
    return judged.where(~F.col("blank") & F.col("reason").isNull()).select(
        file_col, "line_no", "user_id", "item_id", "rating"
    )


def quarantine_triple_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Invalid, non-blank lines with the first failing rule as ``reason``."""
    judged = judge_triple_lines(lines, file_col, line_col)
    return judged.where(~F.col("blank") & F.col("reason").isNotNull()).select(
        file_col, "line_no", line_col, "reason"
    )


def read_rating_triples(spark: SparkSession, path: str) -> DataFrame:
    """Read triples text files at ``path`` into ``(file_name, line_no, user_id, item_id, rating)``."""
    return parse_triple_lines(read_numbered_lines(spark, path, file_col="file_name"))
