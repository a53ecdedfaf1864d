"""How well recommendation lists foresee what users turn out to like.

An item is relevant to a user who later rated it highly and hadn't rated it before.
Lists are the first ``k`` items of an order, leaving out what the user had rated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.prepare import rank_ids
from tessera.operators.products import block_product
from tessera.session import checkpointed


def relevant_items(train: DataFrame, test: DataFrame, least_rating: float) -> DataFrame:
    """Distinct ``(user_id, item_id)`` rated ``least_rating`` or more in ``test`` and unrated in ``train``.

    Users without a row in ``train`` are left out. Items without one stay, although no list can hold them.
    """
    liked = test.where(F.col("rating") >= least_rating).select("user_id", "item_id").distinct()
    unseen = liked.join(train.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    return unseen.join(train.select("user_id").distinct(), "user_id", "left_semi")


def popular_hits(train: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """``(user_id, item_id, rank)`` of relevant items among the ``k`` most rated items new to the user.

    A relevant item's place in the user's list is its place among all items less the
    number of more popular items that the user had rated. So each user is only
    matched with the items they had rated or like, never with all items.
    """
    counts = train.groupBy("item_id").agg(F.count("*").alias("n"))
    ranked = rank_ids(counts.select(F.struct((-F.col("n")).alias("less"), "item_id").alias("id")))
    place = ranked.select(F.col("id.item_id").alias("item_id"), (F.col("idx") + 1).alias("place"))
    rated = train.select("user_id", "item_id").distinct().join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    both = rated.withColumn("rated", F.lit(1)).unionByName(relevant.select("user_id", "item_id").withColumn("rated", F.lit(0)))
    before = F.sum("rated").over(Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    placed = both.join(place, "item_id").withColumn("rank", F.col("place") - before)
    return placed.where((F.col("rated") == 0) & (F.col("rank") <= k)).select("user_id", "item_id", F.col("rank").cast("int").alias("rank"))


def model_hits(train: DataFrame, relevant: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """``(user_id, item_id, rank)`` of relevant items among the ``k`` new ones that ``model`` rates highest for the user."""
    wanted = relevant.select(F.col("user_id").alias("id")).distinct()
    users = model.where("side = 'u'").select("id", "features").join(wanted, "id", "left_semi")
    items = model.where("side = 'i'").select("id", "features").join(train.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
    rated = train.select(F.col("user_id").alias("row_id"), F.col("item_id").alias("col_id")).distinct()
    rated = rated.join(wanted.withColumnRenamed("id", "row_id"), "row_id", "left_semi")
    top = block_product(users, items, k=k, exclude=rated)
    lists = top.select(F.col("row_id").alias("user_id"), F.col("col_id").alias("item_id"), F.col("rank").cast("int").alias("rank"))
    return lists.join(relevant, ["user_id", "item_id"], "left_semi")


def ranking_measures(hits: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """One row ``(n_users, hit_rate, recall, ndcg)``: means over the users with a relevant item, null without any.

    ``ndcg`` weighs a relevant item at rank r by ``1 / log2(r + 1)`` and divides by the best possible sum.
    """
    best = [0.0]
    for rank in range(1, k + 1):
        best.append(best[-1] + 1 / math.log2(rank + 1))
    wanted = relevant.groupBy("user_id").agg(F.count("*").alias("n"))
    found = hits.groupBy("user_id").agg(F.count("*").alias("found"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"))
    users = wanted.join(found, "user_id", "left").fillna(0, ["found", "gain"])
    top = F.element_at(F.array(*[F.lit(b) for b in best]), F.least(F.col("n"), F.lit(k)).cast("int") + 1)
    return users.agg(
        F.count("*").alias("n_users"), F.avg((F.col("found") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("found") / F.col("n")).alias("recall"), F.avg(F.col("gain") / top).alias("ndcg"),
    )


def compare_rankings(train: DataFrame, test: DataFrame, model: DataFrame, k: int = 10, least_rating: float = 4.0) -> DataFrame:
    """``(method, n_users, hit_rate, recall, ndcg)`` of the lists of ``model`` and of the most popular items."""
    relevant = checkpointed(relevant_items(train, test, least_rating))
    methods = {"model": model_hits(train, relevant, model, k), "popular": popular_hits(train, relevant, k)}
    rows = [ranking_measures(hits, relevant, k).select(F.lit(name).alias("method"), "*") for name, hits in methods.items()]
    return rows[0].unionByName(rows[1])
