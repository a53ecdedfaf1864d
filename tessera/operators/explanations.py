"""Reasons for recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import dot, squared_norm


def most_similar_liked(recommended: DataFrame, liked: DataFrame, items: DataFrame) -> DataFrame:
    """``recommended`` (user_id, rank, item_id) with the item the user liked that resembles each most.

    ``liked`` is (user_id, item_id) and ``items`` (id, features). Adds ``because_item_id`` and
    ``similarity``, the cosine of the two vectors; ties go to the smaller id. Both are null if
    the user liked nothing or a vector is missing or all zeros.

    A user's few recommendations travel together as one row, which meets the user's liked
    items one by one. The merge join hands them on user by user, so the best can be kept
    without sorting or storing any pairs, and a user may have liked any number of items.
    """
    length = F.sqrt(squared_norm("features"))
    vectors = items.select(F.col("id").alias("item_id"), "features", length.alias("length")).where("length > 0")
    wanted = recommended.join(vectors, "item_id").groupBy("user_id").agg(
        F.collect_list(F.struct("rank", "features", "length")).alias("_wanted")
    )
    most = recommended.groupBy("user_id").count().agg(F.max("count")).first()[0] or 1

    def best_liked(place: int) -> Column:
        r = F.get("_wanted", F.lit(place))
        cosine = dot("features", r["features"]) / (F.col("length") * r["length"])
        return F.max(F.when(r.isNotNull(), F.struct(cosine.alias("similarity"), (-F.col("item_id")).alias("_less"), r["rank"].alias("rank"))))

    met = liked.join(vectors, "item_id").join(wanted.hint("merge"), "user_id")
    found = met.groupBy("user_id").agg(F.array(*[best_liked(place) for place in range(most)]).alias("_found"))
    best = found.select("user_id", F.explode("_found").alias("_best")).select("user_id", "_best.rank", "_best")
    return recommended.join(best, ["user_id", "rank"], "left").select(
        *recommended.columns, (-F.col("_best._less")).alias("because_item_id"), F.col("_best.similarity").alias("similarity")
    )
