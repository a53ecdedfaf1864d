"""Stratified blocking of the rating matrix.

With ``B`` blocks, users are assigned to row blocks by their dense index modulo
``B`` and items to column blocks by contiguous index ranges. Stratum ``s``
holds the blocks with ``col_block = (row_block + s) mod B``: its ``B`` blocks share
no user and no item, so they can be trained in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.prepare import position_within, rank_ids_within


def blocked_sides(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """``(side, id, n, idx, n_ids, blk)`` for every user (side ``u``) and item (side ``i``).

    Both sides are counted and numbered in one pass (ids are ranked within their
    side), then blocked: users by ``idx mod B``, items by contiguous index ranges.
    """
    counts = ratings.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("n")).select(
        F.lit("u").alias("side"), "id", "n"
    ).unionByName(
        ratings.groupBy(F.col("item_id").alias("id")).agg(F.count("*").alias("n")).select(
            F.lit("i").alias("side"), "id", "n"
        )
    )
    ranked = rank_ids_within(counts, "side", "id")
    B = int(num_blocks)
    blk = F.when(F.col("side") == "u", F.pmod(F.col("idx"), F.lit(B))).otherwise(F.expr(f"(idx * {B}) div n_ids"))
    return ranked.withColumn("blk", blk.cast("int"))


def block_columns(num_blocks: int):
    return F.pmod(F.col("col_block") - F.col("row_block"), F.lit(num_blocks)).cast("int").alias("stratum")


def assign_blocks_with(ratings: DataFrame, users: DataFrame, items: DataFrame, num_blocks: int) -> DataFrame:
    """Ratings with ``row_block``, ``col_block`` and ``stratum`` from blocked side tables."""
    u = users.select(F.col("id").alias("user_id"), F.col("blk").alias("row_block"))
    i = items.select(F.col("id").alias("item_id"), F.col("blk").alias("col_block"))
    joined = ratings.join(u, "user_id").join(i, "item_id")
    return joined.select(*ratings.columns, "row_block", "col_block", block_columns(num_blocks))


def assign_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Label every rating with its row block, column block and stratum."""
    sides = blocked_sides(ratings, num_blocks)
    users = sides.where(F.col("side") == "u")
    items = sides.where(F.col("side") == "i")
    return assign_blocks_with(ratings, users, items, num_blocks)


def select_stratum(blocked: DataFrame, t: int, num_blocks: int) -> DataFrame:
    """Ratings of the diagonal stratum visited at sub-epoch ``t``."""
    return blocked.where(F.col("stratum") == F.lit(t % num_blocks))


def stratum_sizes(blocked: DataFrame, num_blocks: int) -> DataFrame:
    """``(stratum, n, n_before)`` for every stratum ``0..B-1``, empty ones included."""
    spark = blocked.sparkSession
    all_strata = spark.range(num_blocks).select(F.col("id").cast("int").alias("stratum"))
    counts = blocked.groupBy("stratum").agg(F.count("*").alias("n"))
    sized = all_strata.join(counts, "stratum", "left").select("stratum", F.coalesce("n", F.lit(0)).alias("n"))
    earlier = Window.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    return sized.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def step_sizes(blocked: DataFrame, num_blocks: int, epoch: int, beta: float, order: list[str]) -> DataFrame:
    """Step number and learning rate of every rating in ``epoch`` (1-based).

    ``position`` is the rank of the rating inside its block in ``order``;
    ``step = (epoch-1)·nnz + n_before(stratum) + position`` and
    ``epsilon = (100 + step)^-beta``.
    """
    sizes = stratum_sizes(blocked, num_blocks)
    nnz = F.sum("n").over(Window.partitionBy())
    sizes = sizes.withColumn("nnz", nnz)
    # Positions are numbered over range partitions, so a large block is not sorted by one task.
    ranked = position_within(blocked, ["stratum", "row_block"], order)
    # ``sizes`` has one row per stratum, so the broadcast is bounded by B.
    step = F.lit(epoch - 1) * F.col("nnz") + F.col("n_before") + F.col("position")
    return ranked.join(F.broadcast(sizes.select("stratum", "n_before", "nnz")), "stratum").select(
        *blocked.columns,
        step.cast("bigint").alias("step"),
        F.pow(F.lit(100.0) + step, -F.lit(float(beta))).alias("epsilon"),
    )


def block_load(blocked: DataFrame, num_blocks: int) -> DataFrame:
    """Per block: stratum, ratings, distinct users and items; all ``B×B`` blocks, empty ones as zeros."""
    spark: SparkSession = blocked.sparkSession
    grid = spark.range(num_blocks * num_blocks).select(
        (F.col("id") / F.lit(num_blocks)).cast("int").alias("row_block"),
        F.pmod(F.col("id"), F.lit(num_blocks)).cast("int").alias("col_block"),
    )
    loads = blocked.groupBy("row_block", "col_block").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    full = grid.join(loads, ["row_block", "col_block"], "left")
    return full.select(
        "row_block",
        "col_block",
        F.pmod(F.col("col_block") - F.col("row_block"), F.lit(num_blocks)).cast("int").alias("stratum"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_ratings", "n_users", "n_items")],
    )
