"""Turn raw documents into a training mixture, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` with ``docs`` holding the columns of the
documents table. Its result is written and read again before the next stage, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, ngram_join, quality, secrets
from tessera.llm.groups import stored
from tessera.llm.queries import LANGUAGE_WEIGHTS, LEAST_QUALITY
from tessera.session import load_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, stored so that it stays the same; ids may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(quality.labelled_documents(docs, load_table(spark, data_dir, "labels")))
    return quality.with_quality(docs, model, "_score").where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles.

    One without id is kept only if no document of its group has one.
    """
    rows = _with_row_key(docs)
    classes = ngram_join.ngram_join(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = classes.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc_id", F.xxhash64("text").alias("_text")), "_row")
    # Blank texts link with nothing; those given twice under one id are still copies.
    alone = (F.col("n_links") == 0) & F.col("doc_id").isNotNull()
    group = F.when(alone, F.concat_ws(" ", "doc_id", "_text")).otherwise(F.col("class_id").cast("string"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = members.groupBy(group.alias("_group")).agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, whether they have an id or not."""
    rows = _with_row_key(docs)
    found = decontamination.find_passages(rows.select(F.col("_row").alias("doc_id"), "text"), load_table(spark, data_dir, "benchmark"))
    leaked = found.where(F.size("matches") > 0).select(F.col("doc_id").alias("_row"))
    return rows.join(leaked, "_row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts by a mark."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add how often to read each document so that the languages reach their wanted shares of tokens."""
    docs = stored(mixing.measured(docs), "measures")
    return mixing.with_rates(docs, mixing.fit(docs, F.col("lang"), LANGUAGE_WEIGHTS))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "documents")
    return docs
