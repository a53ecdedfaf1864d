"""Jobs over raw rating files: parsing, validation with quarantine, and layout detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reconcile import add_missing, compared_with_log
from tessera.plans.inputs import clean_ratings
from tessera.session import load_table, new_work_dir
from tessera.sources.item_files import judge_item_lines, parse_item_lines
from tessera.sources.mixed import parse_rating_lines
from tessera.sources.triples import judge_triple_lines, parse_triple_lines


def triple_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "triple_lines")


def item_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "item_file_lines")


def all_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every stored rating file of either layout as ``(file, line_no, line)``."""
    t = triple_lines(spark, data_dir).select(F.col("file_name").alias("file"), "line_no", "line")
    i = item_file_lines(spark, data_dir).select(F.col("path").alias("file"), "line_no", "line")
    return t.unionByName(i)


def read_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_triple_lines(triple_lines(spark, data_dir))


def read_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_item_lines(item_file_lines(spark, data_dir))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(all_rating_lines(spark, data_dir))


def _ingest(judged: DataFrame, keep, key: str, line: str, out_dir: str, rating_cols: list) -> dict:
    """Write valid rows and quarantined rows of one judged pass; return their paths and line counts."""
    spark = judged.sparkSession
    judged = judged.withColumn(
        "_class", F.when(keep, F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")).otherwise("skipped")
    )
    judged.write.mode("overwrite").partitionBy("_class").parquet(f"{out_dir}/judged")
    base = spark.read.parquet(f"{out_dir}/judged")
    base.where(F.col("_class") == "valid").select(*rating_cols).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    base.where(F.col("_class") == "quarantined").select(key, "line_no", line, "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    counts = {r["_class"]: r["count"] for r in base.groupBy("_class").count().collect()}
    return {
        "ratings": f"{out_dir}/ratings",
        "quarantine": f"{out_dir}/quarantine",
        "n_valid": counts.get("valid", 0),
        "n_quarantined": counts.get("quarantined", 0),
        "n_skipped": counts.get("skipped", 0),
    }


def _with_counts(spark: SparkSession, report: dict, out_dir: str) -> dict:
    """Write the counts of ``report`` as a table ``(name, n)`` next to the ratings."""
    counts = [(name, n) for name, n in report.items() if name.startswith("n_")]
    spark.createDataFrame(counts, "name string, n bigint").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return report | {"counts": f"{out_dir}/counts"}


def ingest_triples(lines: DataFrame, out_dir: str) -> dict:
    """Validate triples lines; write the ratings, the quarantine and the counts of valid, quarantined and blank lines."""
    judged = judge_triple_lines(lines)
    report = _ingest(judged, ~F.col("blank"), "file_name", "line", out_dir,
                     ["file_name", "line_no", "user_id", "item_id", "rating"])
    report["n_blank"] = report.pop("n_skipped")
    return _with_counts(lines.sparkSession, report, out_dir)


def ingest_items(lines: DataFrame, out_dir: str) -> dict:
    """Validate per-item lines; write the ratings, the quarantine and the counts of files and lines."""
    judged = judge_item_lines(lines)
    report = _ingest(judged, ~F.col("skip"), "path", "line", out_dir,
                     ["path", "line_no", "item_id", "user_id", "rating"])
    report["n_files"] = lines.select("path").distinct().count()
    return _with_counts(lines.sparkSession, report, out_dir)


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the triples files; return the quarantine."""
    report = ingest_triples(triple_lines(spark, data_dir), out_dir or new_work_dir(spark, "ingest_triples"))
    return spark.read.parquet(report["quarantine"])


def ingest_item_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the per-item files; return the quarantine."""
    report = ingest_items(item_file_lines(spark, data_dir), out_dir or new_work_dir(spark, "ingest_items"))
    return spark.read.parquet(report["quarantine"])


def reconcile_file_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare every delivered rating with the rating log, and add those that the log lacks to the training data.

    Writes ``ratings`` (the training data), ``compared`` (the result) and ``counts`` (rows per
    status) under ``out_dir``. Running it again on the same folder adds nothing.
    """
    out_dir = out_dir or new_work_dir(spark, "reconcile")
    log = clean_ratings(spark, data_dir)
    compared_with_log(read_ratings(spark, data_dir), log).write.mode("overwrite").parquet(f"{out_dir}/compared")
    compared = spark.read.parquet(f"{out_dir}/compared")
    add_missing(log, compared, f"{out_dir}/ratings")
    compared.groupBy("status").agg(F.count("*").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return compared
