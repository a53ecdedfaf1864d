"""The standard inputs of the jobs: clean ratings R and the current model M."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.model import model_vectors
from tessera.session import load_table
from tessera.sources.rating_log import usable_ratings


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: usable rating events, one row per event_id."""
    return usable_ratings(load_table(spark, data_dir, "rating_events"))


def current_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """M: the newest valid vector of every user and item, as ``(side, id, features)``."""
    return model_vectors(load_table(spark, data_dir, "factor_snapshots"))
