"""Corpus-wide questions about billions of fingerprints, asked and answered in packed arrays.

Documents are dealt to blocks of bounded size. A block asks about its distinct
fingerprints: it sorts them and sends each range of values, packed in one row, to
the bucket that owns the range. A bucket sees all askers of a value together and
sends back one answer per fingerprint in the order asked. Blocks compute their
fingerprints again in the next round, so only the answers are kept. A value that
occurs in a third of all documents reaches its bucket once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKETS = "bucket int, block int, turn int, keys binary, extra binary"
ANSWERS = "block int, turn int, bucket int, data binary"


def in_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``documents`` (doc_id, text) with ``block`` and a hash of the text, and the number of blocks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return found.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks)).cast("int")), blocks


def shrunk(numbers: np.ndarray) -> bytes:
    """Numbers that are mostly small or equal, compressed."""
    return pa.compress(numbers.tobytes(), codec="zstd", asbytes=True) + len(numbers.tobytes()).to_bytes(8, "little")


def grown(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`shrunk` compressed."""
    return np.frombuffer(pa.decompress(data[:-8], int.from_bytes(data[-8:], "little"), codec="zstd"), kind)


def _key_bytes(keys: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each key: 4, 6 or 8."""
    if width == 8:
        return keys.tobytes()
    high = (keys >> np.uint64(32)).astype(np.uint16).tobytes() if width == 6 else b""
    return keys.astype(np.uint32).tobytes() + high


def _keys(data: bytes, width: int) -> np.ndarray:
    if width == 8:
        return np.frombuffer(data, np.uint64)
    n = len(data) // width
    low = np.frombuffer(data, np.uint32, n)
    return low if width == 4 else low | np.frombuffer(data, np.uint16, n, 4 * n).astype(np.uint64) << np.uint64(32)


def packed(block: int, turn: int, buckets: int, keys: np.ndarray, width: int, extra: np.ndarray | None = None) -> pa.Table:
    """Rows that carry the ascending ``keys`` to their buckets, with the numbers in ``extra``.

    A bucket owns a range of values and holds a bounded number of them however large
    the corpus is, so the low 6 bytes of a key tell it from the others there. With
    4 bytes about one key in a thousand is taken for another, with 8 none.
    """
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    filled = np.flatnonzero(np.diff(bounds))
    cut = lambda values, how: pa.array([how(values[bounds[b] : bounds[b + 1]]) for b in filled], pa.binary())
    same = lambda value: pa.array(np.full(len(filled), value, np.int32))
    extras = cut(extra, shrunk) if extra is not None else pa.nulls(len(filled), pa.binary())
    return pa.table(
        {"bucket": pa.array(filled.astype(np.int32)), "block": same(block), "turn": same(turn), "keys": cut(keys, lambda part: _key_bytes(part, width)), "extra": extras}
    )


def unpacked(answers: pa.Table, turn: int, kind: type) -> np.ndarray:
    """All answers of a turn in the order of the keys that were asked."""
    own = answers.filter(pc.equal(answers["turn"], turn)).sort_by("bucket")
    return np.concatenate([np.empty(0, kind), *(grown(data, kind) for data in own["data"].to_pylist())])


def ask(blocked: DataFrame, answers: DataFrame | None, question: Callable[[pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Run ``question`` on each block's documents and the answers that the block has so far."""
    if answers is None:
        return blocked.groupBy("block").applyInArrow(lambda table: question(table, None), schema)
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(question, schema)


def answer(packets: DataFrame, rule: Callable[[np.ndarray, np.ndarray, pa.Table], np.ndarray], width: int) -> DataFrame:
    """Let each bucket answer its packets: ``rule`` gets all keys, the place of each one's packet, and the packets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = [_keys(k, width) for k in table["keys"].to_pylist()]
        ends = np.cumsum([len(k) for k in keys])
        found = rule(np.concatenate(keys), np.repeat(np.arange(len(keys)), [len(k) for k in keys]), table)
        data = pa.array([shrunk(found[e - len(k) : e]) for e, k in zip(ends, keys)], pa.binary())
        return pa.table({"block": table["block"], "turn": table["turn"], "bucket": table["bucket"], "data": data})

    return packets.groupBy("bucket").applyInArrow(run, ANSWERS)
