"""Approximate nearest items by cosine: an inverted-file index over k-means clusters.

Unit item vectors are clustered with MLlib k-means. Each item probes its
``n_probe`` nearest cluster centres, and the next nearest ones until their clusters
hold at least ``k`` other items. It is compared exactly only with the members of
those clusters, so the work is about ``n_probe / n_clusters`` of the exact
all-pairs product. Clusters larger than ``block_rows`` are split into hashed
sub-blocks, and a probing item visits each of them, so no single group grows
with a hot cluster. Returned similarities are exact cosines.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.operators.products import keyed_product


def unit_vectors(items: DataFrame) -> DataFrame:
    norm = F.sqrt(dot("features", "features"))
    return items.select("id", F.transform("features", lambda x: x / norm).alias("features"))


def approx_similar(
    items: DataFrame, k: int = 10, n_clusters: int | None = None, n_probe: int = 4, block_rows: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """``(row_id, col_id, score, rank)``: about the ``k`` most cosine-similar other items of every item.

    Every item gets ``k`` rows, or as many as there are other items.
    """
    units = unit_vectors(items).cache()
    n = units.count()
    clusters = n_clusters or max(1, round(math.sqrt(n) / 2))
    probes = min(n_probe, clusters)
    model = KMeans(k=clusters, seed=seed, maxIter=20, featuresCol="v").fit(
        units.select(array_to_vector("features").alias("v"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    centre_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    # Distances to the few centres are computed in place, centres being a fixed small literal.
    scored = units.withColumn(
        "_d", F.transform(centre_col, lambda c, j: F.struct(
            F.aggregate(F.zip_with("features", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x).alias("d"),
            j.alias("c"),
        ))
    ).withColumn("_d", F.array_sort("_d"))
    sizes = {r["cluster"]: r["count"] for r in scored.groupBy(F.col("_d")[0]["c"].alias("cluster")).count().collect()}
    size_col = F.array(*[F.lit(sizes.get(c, 0)).cast("bigint") for c in range(len(centres))])
    # The nearest clusters that together hold the item itself and k others.
    enough = F.aggregate(
        "_d", F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("items")),
        lambda seen, x: F.when(seen["items"] > k, seen).otherwise(
            F.struct((seen["n"] + 1).alias("n"), (seen["items"] + F.get(size_col, x["c"])).alias("items"))
        ),
        lambda seen: seen["n"],
    )
    assigned = scored.select(
        "id", "features", F.col("_d")[0]["c"].alias("cluster"),
        F.transform(F.slice("_d", F.lit(1), F.greatest(F.lit(probes), enough)), lambda x: x["c"]).alias("_near"),
    ).cache()
    subs = {c: max(1, math.ceil(m / block_rows)) for c, m in sizes.items()}
    sub_count = F.element_at(
        F.create_map(*[x for c, m in subs.items() for x in (F.lit(c), F.lit(m))]).cast("map<int,int>"), F.col("cluster")
    ) if subs else F.lit(1)
    width = max(subs.values()) if subs else 1
    members = assigned.select(
        (F.col("cluster").cast("bigint") * F.lit(width) + F.pmod(F.xxhash64("id"), sub_count)).alias("key"), "id", "features"
    )
    probing = assigned.select("id", "features", F.explode("_near").alias("cluster")).withColumn(
        "_sub", F.explode(F.sequence(F.lit(0), F.coalesce(sub_count, F.lit(1)) - F.lit(1)))
    ).select((F.col("cluster").cast("bigint") * F.lit(width) + F.col("_sub")).alias("key"), "id", "features")
    return keyed_product(probing, members, k=k, exclude_self=True, cosine=True)
