"""Find near-duplicate embeddings with int8 products whose error is bounded, and exact cosines where it matters.

Every vector is scaled to unit length and rounded to 8-bit steps. By the
Cauchy-Schwarz inequality the product of two rounded vectors is off by at most
``|rounding error of u| + |rounded u| * |rounding error of v|``, so a pair whose rounded
product plus that bound stays below the threshold cannot be a link. Only the
others are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import components, in_tiles, local_roots, stored
from tessera.session import ship_package

#: 8-bit products sum exactly in single precision up to this many dimensions.
_EXACT_DIMENSIONS = 1024
_ROWS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their step, and the lengths of the rounded vector and of its error."""
    step = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / step[:, None]).astype(np.int8)
    rounded = codes * step[:, None]
    return codes, step, np.sqrt((rounded**2).sum(axis=1)), np.sqrt(((unit - rounded) ** 2).sum(axis=1))


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``(i, j)`` of all rows of ``left`` and ``right`` whose cosine is at least ``threshold``, block by block."""
    lengths = [np.sqrt((x**2).sum(axis=1)) for x in (left, right)]
    (codes, step, size, error), (codes2, step2, _, error2) = (quantised(x / n[:, None]) for x, n in zip((left, right), lengths))
    for low in range(0, len(left), _ROWS):
        rows = slice(low, low + _ROWS)
        product = np.zeros((len(codes[rows]), len(right)), np.float64 if left.shape[1] > _EXACT_DIMENSIONS else np.float32)
        for d in range(0, left.shape[1], _EXACT_DIMENSIONS):
            dims = slice(d, d + _EXACT_DIMENSIONS)
            product += codes[rows, dims].astype(np.float32) @ codes2[:, dims].astype(np.float32).T
        # 1e-6 covers the rounding of the single-precision scaling below.
        reach = product * step[rows, None].astype(np.float32) * step2[None, :].astype(np.float32)
        reach += (error[rows, None] + 1e-6).astype(np.float32) + size[rows, None].astype(np.float32) * error2[None, :].astype(np.float32)
        i, j = np.nonzero(reach >= threshold - 1e-6)
        for part in range(0, len(i), 100_000):
            a, b = i[part : part + 100_000] + low, j[part : part + 100_000]
            cosine = np.einsum("ij,ij->i", left[a], right[b]) / (lengths[0][a] * lengths[1][b])
            yield a[cosine >= threshold], b[cosine >= threshold]


def _tile(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        members = table["member"].to_numpy()
        copies, part = table["copies"].to_numpy(), table["part"].to_numpy()
        crossing = table["crossing"].to_numpy(zero_copy_only=False)
        groups = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        vectors = table["embedding"].combine_chunks()
        counts, roots = np.zeros(len(members), np.int64), np.arange(len(members))
        order = np.argsort(groups, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            values = vectors.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(len(own), -1)
            if crossing[own[0]]:
                first = part[own] == part[own].min()
                left, right = np.flatnonzero(first), np.flatnonzero(~first)
            else:
                left = right = np.arange(len(own))
            if not len(left) or not len(right):
                continue
            local = np.arange(len(own))
            for a, b in linked_pairs(values[left], values[right], threshold):
                a, b = left[a], right[b]
                a, b = a[a != b], b[a != b]
                np.add.at(counts, own[a], copies[own[b]])
                if crossing[own[0]]:
                    np.add.at(counts, own[b], copies[own[a]])
                local = local_roots(len(own), np.concatenate([np.arange(len(own)), a]), np.concatenate([local, b]))
            roots[own] = own[local]
        linked = counts > 0
        return pa.table({"member": members[linked], "root": members[roots[linked]], "n": counts[linked]})

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, chunk: int = 4096) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` holds vec_id, embedding and label. One row per distinct input row
    comes back: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether that is
    the vector itself). Vectors without id or label, of length zero, or with null
    or non-finite components link with nothing, nor do vectors of unequal size.
    An exact repetition of a row counts once; rows that share an id but differ are
    vectors of their own that belong together.

    Equal vectors of a label are compared as one, so thousands of copies cost no
    more than one vector, and a large label is split into tiles.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label").distinct()
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    comparable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    usable = vectors.where(comparable)
    same = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies")), "distinct")
    # Two different vectors may have the same smallest id, so members are numbered by label and content.
    same = same.withColumn("key", F.xxhash64("label", "embedding", "member"))
    group = F.concat_ws(" ", "label", F.size("embedding"))
    tiles = in_tiles(same.select(group.alias("group"), F.col("key").alias("member"), "copies", "embedding"), chunk)
    found = stored(tiles.groupBy("tile").applyInArrow(_tile(threshold), "member bigint, root bigint, n bigint"), "links")
    counts = found.groupBy(F.col("member").alias("key")).agg(F.sum("n").alias("n"))

    rows = usable.join(same.select("label", "embedding", "copies", "key"), ["label", "embedding"]).join(counts, "key", "left")
    rows = stored(rows.select("vec_id", "label", "key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")), "rows")
    reach = components(found.select(F.col("member").alias("a"), F.col("root").alias("b")).unionByName(_shared_ids(rows)))
    owner = F.coalesce("component", "key")
    rows = rows.join(reach.withColumnRenamed("node", "key"), "key", "left").withColumn("owner", owner)
    lowest = rows.groupBy("owner").agg(F.min("vec_id").alias("component_id"))
    linked = rows.join(lowest, "owner").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~comparable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _shared_ids(rows: DataFrame) -> DataFrame:
    """Links between different vectors that carry the same id."""
    keys = rows.groupBy("vec_id").agg(F.min("key").alias("b"), F.max("key").alias("_high")).where("b != _high")
    return rows.join(keys, "vec_id").select(F.col("key").alias("a"), "b")
