"""A folder of published model versions on top of a base model.

Publishing takes two writes. The rows of a version go to a folder of their own,
which nobody reads yet. A single decision row that names this folder then makes
them part of the model; Spark commits that row as a whole or not at all. A job that
stops in between leaves the served model as it was, and its rows are never read.
Decisions also record versions that were turned down, with the errors of both models.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists

DECISION = "model_version int, rows_path string, error_before double, error_after double, published boolean, decided_at timestamp"


def decisions(spark: SparkSession, store: str) -> DataFrame:
    """Every decision on a new version, published or not."""
    path = f"{store}/decisions"
    return spark.read.schema(DECISION).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DECISION)


def published_rows(spark: SparkSession, store: str) -> DataFrame | None:
    """``(model_version, side, id, features, written_at)`` of all published versions, or None."""
    paths = [r["rows_path"] for r in decisions(spark, store).where("published").select("rows_path").collect()]
    return spark.read.parquet(*paths) if paths else None


def decide(
    store: str, rows: DataFrame, version: int, error_before: float | None, error_after: float | None, publish: bool,
) -> None:
    """Record the decision on ``version``; if it is to be published, write its ``rows`` (side, id, features) first."""
    spark = rows.sparkSession
    path = None
    if publish:
        path = f"{store}/rows/version_{version}_{uuid.uuid4().hex[:12]}"
        rows.select(
            F.lit(version).cast("int").alias("model_version"), "side", "id", "features", F.current_timestamp().alias("written_at")
        ).write.parquet(path)
    decision = spark.createDataFrame([(version, path, error_before, error_after, publish)], DECISION.rsplit(",", 1)[0])
    decision.withColumn("decided_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store}/decisions")
