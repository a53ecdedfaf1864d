"""Customer-by-part ratings derived from the shared order tables, and the flagship fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scoring import reconstruction_error_pair
from tessera.operators.training import TrainingParams, fit
from tessera.session import load_table


def order_ratings(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One rating per (customer + 1, part + 1) cell: the largest ``ceil(quantity / 10)`` of its order lines."""
    joined = lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"])
    rated = joined.select(
        (F.col("o_custkey") + F.lit(1)).alias("user_id"),
        (F.col("l_partkey") + F.lit(1)).alias("item_id"),
        F.ceil(F.col("l_quantity") / F.lit(10)).cast("double").alias("rating"),
    ).dropna()
    return rated.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def derive_order_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ratings(load_table(spark, data_dir, "lineitem"), load_table(spark, data_dir, "orders"))


FLAGSHIP = TrainingParams(rank=4, num_blocks=4, epochs=3, beta=0.6, lam=0.1, seed=42)


def fit_order_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does a rank-4 model fit the customer-by-part ratings? ``(n, mse_before, mse_after)``."""
    ratings = derive_order_ratings(spark, data_dir)
    result = fit(ratings, FLAGSHIP)
    return reconstruction_error_pair(ratings, result.state_after_epoch(0), result.factors())
