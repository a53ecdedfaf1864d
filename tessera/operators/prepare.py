"""Operators that prepare the rating matrix for training.

Ratings are DataFrames ``(user_id, item_id, rating, ...)``. Degrees count every
rating row (duplicates and zeros included); indexes number distinct ids densely
from 0 in ascending order without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import seeded_vector
from tessera.session import checkpointed


def range_numbered(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``keys``, with ``_part`` and ``_mono`` (row order) added.

    The result is checkpointed in the shared folder. Range bounds come from a
    random sample, so two evaluations of the same range partitioning can split
    the data differently; the numbering functions read the partition counts and
    the rows from this one materialized copy so that both agree.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    return checkpointed(ranged)


def rank_ids(
    ids: DataFrame, col: str = "id", num_partitions: int | None = None, with_total: bool = False
) -> DataFrame:
    """Add ``idx`` = number of smaller values of ``col``; ``ids`` must hold distinct values.

    With ``with_total`` the number of ids is added as ``n_ids``.

    The ids are range-partitioned and sorted inside each partition, so a row's
    position in its partition comes from ``monotonically_increasing_id``. The
    per-partition counts (one row per partition) give each partition's offset.
    """
    ranged = range_numbered(ids, [col], num_partitions)
    parts = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy())
    )
    # One row per partition: a size fixed by the partition count.
    ranked = ranged.join(F.broadcast(parts), "_part").select(
        *[c for c in ids.columns],
        (F.col("_mono") - F.col("_first") + F.col("_offset")).alias("idx"),
        F.col("_total").alias("n_ids"),
    )
    return ranked if with_total else ranked.drop("n_ids")


def rank_ids_within(ids: DataFrame, by: str, col: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Add ``idx`` = number of smaller ``col`` values with the same ``by`` value, and ``n_ids`` per ``by``.

    The grouped form of :func:`rank_ids`: ids are range-partitioned on ``(by, col)``;
    a group may span partitions, so offsets accumulate per group over partitions.
    """
    ranged = range_numbered(ids, [by, col], num_partitions)
    parts = ranged.groupBy("_part", by).agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumn(
        "n_ids", F.sum("_n").over(Window.partitionBy(by))
    )
    # At most one row per (partition, group): bounded by partitions times groups.
    return ranged.join(F.broadcast(parts), ["_part", by]).select(
        *ids.columns, (F.col("_mono") - F.col("_first") + F.col("_offset")).alias("idx"), "n_ids"
    )


def position_within(
    df: DataFrame, by: list[str], order: list[str], name: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 0-based rank of each row inside its ``by`` group in ``order`` (ties broken by row order).

    Like :func:`rank_ids_within` but for several grouping and ordering columns:
    a large group is spread over several range partitions instead of one task.
    """
    ranged = range_numbered(df, [*by, *order], num_partitions)
    parts = ranged.groupBy("_part", *by).agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # At most one row per (partition, group).
    return ranged.join(F.broadcast(parts), ["_part", *by]).select(
        *df.columns, (F.col("_mono") - F.col("_first") + F.col("_offset")).alias(name)
    )


def index_ids(ratings: DataFrame, col: str) -> DataFrame:
    """``(id, idx)`` for the distinct values of ``col``."""
    return rank_ids(ratings.select(F.col(col).alias("id")).distinct())


def degrees(ratings: DataFrame, col: str) -> DataFrame:
    """``(id, n)``: rating rows per distinct value of ``col``."""
    return ratings.groupBy(F.col(col).alias("id")).agg(F.count("*").alias("n"))


def user_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.count("*").alias("n"))


def item_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count("*").alias("n"))


def encode_ids(ratings: DataFrame, user_index: DataFrame, item_index: DataFrame) -> DataFrame:
    """Replace ``user_id``/``item_id`` by ``user_idx``/``item_idx`` (inner joins on the indexes)."""
    u = user_index.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    i = item_index.select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    rest = [c for c in ratings.columns if c not in ("user_id", "item_id")]
    return ratings.join(u, "user_id").join(i, "item_id").select("user_idx", "item_idx", *rest)


def decode_ids(encoded: DataFrame, user_index: DataFrame, item_index: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_ids`: map dense indexes back to raw ids."""
    u = user_index.select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id"))
    i = item_index.select(F.col("idx").alias("item_idx"), F.col("id").alias("item_id"))
    rest = [c for c in encoded.columns if c not in ("user_idx", "item_idx")]
    return encoded.join(u, "user_idx").join(i, "item_idx").select("user_id", "item_id", *rest)


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """One row: distinct users and items, largest ids, and the number of rating rows."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
        F.count("*").alias("nnz"),
    )


def sum_duplicates(ratings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per cell: the sum of its ratings and the number of rating rows, as a sparse-matrix build does.

    With ``num_partitions`` the cells are dealt out to so many tasks, else as Spark is set up.
    """
    if num_partitions:
        ratings = ratings.repartition(num_partitions, "user_id", "item_id")
    return ratings.groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("rating"), F.count("*").alias("n_lines")
    )


def init_factors(ratings: DataFrame, rank: int, seed: int = 42) -> DataFrame:
    """Seeded starting vectors ``(side, id, features)`` for every user ('u') and item ('i') with a rating."""
    users = ratings.select(F.lit("u").alias("side"), F.col("user_id").alias("id")).distinct()
    items = ratings.select(F.lit("i").alias("side"), F.col("item_id").alias("id")).distinct()
    ids = users.unionByName(items)
    return ids.select("side", "id", seeded_vector(seed, F.col("side"), F.col("id"), rank).alias("features"))
