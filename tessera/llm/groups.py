"""Connected components of link tables, and tiles in which the members of a group meet pairwise."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed, load_table, new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read back, which cuts its lineage."""
    folder = new_work_dir(df.sparkSession, "llm")
    df.write.parquet(f"{folder}/{name}.parquet")
    return load_table(df.sparkSession, folder, name)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node that its links reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until
    the links form one star for each component. A node's neighbours are only
    aggregated or joined, never gathered, so a node may have any number of them.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = checkpointed(_small_star(_large_star(links)))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def in_tiles(members: DataFrame, chunk: int) -> DataFrame:
    """``members`` (group, member, ...) dealt to tiles so that any two members of a group meet in exactly one.

    A group of more than ``chunk`` members is split into chunks by hash. Each pair
    of chunks is a tile of its own (``crossing`` is true and only members of
    different ``part`` are to be compared), and so is each chunk with itself.
    Smaller groups share tiles. No tile holds much more than two chunks.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    parts = F.ceil(F.col("_n") / chunk).cast("int")
    dealt = members.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("member"), parts).cast("int"))
    shared = F.concat(F.lit("shared "), F.pmod(F.xxhash64("group"), F.lit(total // chunk + 1)).cast("string"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    tile = F.concat_ws(" ", "group", F.least("part", "_other"), F.greatest("part", "_other"))
    return dealt.select(
        F.when(parts == 1, shared).otherwise(tile).alias("tile"), (F.col("part") != F.col("_other")).alias("crossing"),
        "part", *members.columns,
    )


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place that the links ``a[i]``-``b[i]`` reach."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        if np.array_equal(root, before):
            break
    return root
