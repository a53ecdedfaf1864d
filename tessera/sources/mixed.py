"""One entry point for rating files of either layout, given or chosen per file by name.

By name, a file whose base name is ``mv_<digits>.txt`` is a per-item dump; every
other file is a triples CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import file_base_name
from tessera.sources.item_files import ITEM_FILE_NAME_PATTERN, parse_item_lines, quarantine_item_lines
from tessera.sources.text_lines import read_numbered_lines
from tessera.sources.triples import parse_triple_lines, quarantine_triple_lines


def is_item_file(file_col: str = "file"):
    return file_base_name(file_col).rlike(ITEM_FILE_NAME_PATTERN)


def parse_rating_lines(
    lines: DataFrame, file_col: str = "file", line_col: str = "line", format: str = "auto"
) -> DataFrame:
    """Valid rating lines of both layouts: ``(file, line_no, user_id, item_id, rating, layout)``."""
    by_format = {"auto": is_item_file(file_col), "item_files": F.lit(True), "triples": F.lit(False)}
    if format not in by_format:
        raise ValueError(f"format must be one of {', '.join(by_format)}")
    item_lines = lines.where(by_format[format])
    triple_lines = lines.where(~by_format[format])
    items = parse_item_lines(item_lines, file_col, line_col).select(
        file_col, "line_no", "user_id", "item_id", "rating", F.lit("item_files").alias("layout")
    )
    triples = parse_triple_lines(triple_lines, file_col, line_col).select(
        file_col, "line_no", "user_id", "item_id", "rating", F.lit("triples").alias("layout")
    )
    return items.unionByName(triples)


def quarantine_rating_lines(lines: DataFrame, file_col: str = "file", line_col: str = "line") -> DataFrame:
    """Invalid lines of both layouts with their layout's reason."""
    item_q = quarantine_item_lines(lines.where(is_item_file(file_col)), file_col, line_col)
    triple_q = quarantine_triple_lines(lines.where(~is_item_file(file_col)), file_col, line_col)
    return item_q.unionByName(triple_q)


def read_ratings(spark: SparkSession, path: str, format: str = "auto") -> DataFrame:
    """Read every file under ``path`` as ``'triples'``, as ``'item_files'`` or, with ``'auto'``, by its name."""
    return parse_rating_lines(read_numbered_lines(spark, path, file_col="file"), format=format)
