"""Join documents whose word n-grams overlap, by MinHash banding and a check on the full n-gram sets.

Each text gets MinHash values of its n-grams. They are cut into bands so that two
texts at the similarity threshold share a band with the wanted probability;
texts with equal bands become candidates. Equal texts are compared as one. The
candidates' full n-gram sets are then intersected in tiles, so a large group of
near copies is spread over tasks and never written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import components, in_tiles, local_roots, stored
from tessera.llm.words import in_parts, mixed, shingles_of, words_of
from tessera.session import ship_package

_SLICE = 1 << 15
_COLUMNS = 4096


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values each with which texts at ``threshold`` share one with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def minhashes(shingles: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each text that has shingles; zeros for the others."""
    rng = np.random.PCG64(77)
    scale, shift = rng.random_raw(count).astype(np.uint32) | np.uint32(1), rng.random_raw(count).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, count), np.uint32)
    first = 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE, side="right")) - 1)
        filled = np.flatnonzero(np.diff(bounds[first : last + 1])) + first
        if len(filled):
            own = shingles[bounds[first] : bounds[last]]
            low, high, starts = own.astype(np.uint32), (own >> np.uint64(32)).astype(np.uint32), bounds[filled] - bounds[first]
            for k in range(count):
                # Multiply-add on one half, then the other half decides among its high bits.
                value = (low * scale[k] + shift[k]) ^ high
                value *= np.uint32(0x9E3779B1)
                out[filled, k] = np.minimum.reduceat(value, starts)
        first = last
    return out


def text_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key per text, equal for texts with the same shingles the same number of times."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)


def _signatures(n: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            shingles, bounds = shingles_of(words_of(batch.column(1)), n)
            values = minhashes(shingles, bounds, bands * rows).astype(np.uint64)
            hashes = np.zeros((batch.num_rows, bands), np.uint64)
            for k in range(rows):
                hashes = mixed(hashes + values[:, k::rows] + np.uint64(k + 1))
            hashes = mixed(hashes + np.arange(bands, dtype=np.uint64)).astype(np.int64)
            filled = pa.array(np.diff(bounds) > 0)
            lists = pa.ListArray.from_arrays(np.arange(0, hashes.size + 1, bands, dtype=np.int32), pa.array(hashes.ravel()))
            keys = pa.array(text_keys(shingles, bounds))
            keys = pc.if_else(filled, keys, pa.scalar(None, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, lists], names=["doc_id", "text_key", "bands"])

    return run


def _sets(n: int):
    """Rows (text_key, wanted, shingles): the sorted distinct shingles of each text as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 0):
            shingles, bounds = shingles_of(words_of(batch.column(0)), n)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_keys(shingles, bounds)), *batch.columns[1:], pa.array(sets, pa.binary())],
                names=["text_key", *batch.schema.names[1:], "shingles"],
            )

    return run


def similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` with ``i`` in ``left``, ``j`` in ``right`` whose sets have a Jaccard similarity of ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    both = np.concatenate([left, right]) if left is not right else left
    owner = np.repeat(np.arange(len(both)), sizes[both])
    values, column, times = np.unique(np.concatenate([sets[i] for i in both]), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one text alone adds to no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + _COLUMNS]))
        holds = np.zeros((len(both), _COLUMNS), np.float32)
        holds[owner[part], column[part] - low] = 1
        common += holds[: len(left)] @ holds[len(both) - len(right) :].T
    union = sizes[left][:, None] + sizes[right][None, :] - common.astype(np.float64)
    i, j = np.nonzero(common / union >= threshold)
    return left[i], right[j]


def _verified(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        keys, groups, part, copies = (table[c].to_numpy() for c in ("member", "group", "part", "copies"))
        crossing = table["crossing"].to_numpy(zero_copy_only=False)
        order = np.lexsort([keys, part, groups])
        # Several documents can stand for one text; one of them is enough.
        order = order[np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(groups[order]) != 0)][: len(order)]]
        blobs = table["shingles"].combine_chunks()
        counts, roots = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            sets = [np.frombuffer(blobs[int(i)].as_py(), np.uint64) for i in own]
            left = right = np.arange(len(own))
            if crossing[own[0]]:
                first = part[own] == part[own].min()
                left, right = np.flatnonzero(first), np.flatnonzero(~first)
            if not len(left) or not len(right):
                continue
            a, b = similar(sets, left, right, threshold)
            a, b = a[a != b], b[a != b]
            np.add.at(counts, own[a], copies[own[b]])
            if crossing[own[0]]:
                np.add.at(counts, own[b], copies[own[a]])
            roots[own] = own[local_roots(len(own), a, b)]
        linked = counts > 0
        return pa.table({"member": keys[linked], "root": keys[roots[linked]], "n": counts[linked]})

    return run


def ngram_join(
    documents: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, rows: int = 4, chunk: int = 1024
) -> DataFrame:
    """Link documents (doc_id, text) whose sets of ``n``-word shingles have a Jaccard similarity of ``threshold`` or more.

    One row per input row: doc_id, class_id (the smallest doc_id reachable by
    links, itself included) and n_links (other rows linked directly, copies
    included). A text of fewer than ``n`` words is one shingle. Null, empty and
    blank texts link with nothing. Rows that share an id are rows of their own.
    Words are split at white space and otherwise taken as they are.
    """
    ship_package(documents.sparkSession)
    bands = bands_for(threshold, recall, rows)
    documents = documents.select("doc_id", "text")
    signed = stored(
        documents.mapInArrow(_signatures(n, bands, rows), "doc_id bigint, text_key bigint, bands array<bigint>"), "signatures"
    )
    texts = signed.where("text_key is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")
    )
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low != high")
    candidates = components(banded.join(buckets, "band").select(F.col("text_key").alias("a"), F.col("low").alias("b")))

    wanted = candidates.withColumnRenamed("node", "text_key").join(texts.drop("bands"), "text_key")
    wanted = wanted.select("first_id", F.col("text_key").alias("wanted"), F.col("component").alias("group"), "copies")
    chosen = documents.join(wanted, documents.doc_id.eqNullSafe(wanted.first_id)).select("text", "wanted", "group", "copies")
    sets = chosen.mapInArrow(_sets(n), "text_key bigint, wanted bigint, group bigint, copies bigint, shingles binary")
    sets = stored(sets.where("text_key = wanted").select("group", F.col("wanted").alias("member"), "copies", "shingles"), "sets")
    found = in_tiles(sets, chunk).groupBy("tile").applyInArrow(_verified(threshold), "member bigint, root bigint, n bigint")
    found = stored(found, "links")

    counts = found.groupBy(F.col("member").alias("text_key")).agg(F.sum("n").alias("n"))
    reach = components(found.select(F.col("member").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "text_key")
    classes = texts.drop("bands").join(reach, "text_key", "left").join(counts, "text_key", "left")
    classes = classes.withColumn("component", F.coalesce("component", "text_key"))
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = classes.join(lowest, "component").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    return signed.join(classes, "text_key", "left").select(
        "doc_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
