"""Remove word sequences that occur earlier in the corpus, found by recompression.

Rounds of recompression name neighbouring words, then neighbouring names: a pair
is joined when a bit of the left name is 0 and that of the right name is 1. A
name is a fingerprint of what it stands for, so it is the same all over the
corpus, and whether a pair is joined depends on the pair alone. Equal passages
therefore get equal names everywhere but for a few words at their ends. (Equal
neighbours never join, so that a run of one word keeps bounded names.)

Stretches of several names that occur only once rule out all windows around
them. Only the remaining windows, about as many as are really repeated, are
compared word by word through their own fingerprints, and the earliest
occurrence of each in the corpus stays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.blocks import PACKETS, answer, ask, grown, in_blocks, packed, unpacked
from tessera.llm.words import Words, mixed, runs_of, words_of
from tessera.session import ship_package

ROUNDS = 2
#: Names in a stretch; after two rounds it covers 4 to 16 words.
STRETCH = 4
#: Words at either end of a passage whose names may depend on the words around it: 1 + 2.
EDGE = 3


def stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``STRETCH`` names inside a text, with their first word and end."""
    names, begins = words.hashes, np.arange(len(words.hashes))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for turn in range(ROUNDS):
        bit = (names >> np.uint64(40 + turn)) & np.uint64(1) == 1
        pair = ~bit[:-1] & bit[1:] & (text[:-1] == text[1:])
        joined = names.copy()
        left = np.flatnonzero(pair)
        joined[left] = mixed(names[left] * np.uint64(0xC2B2AE3D27D4EB4F) + names[left + 1])
        keep = np.ones(len(names), bool)
        keep[left + 1] = False
        names, begins, text = joined[keep], begins[keep], text[keep]
    ends = np.append(begins[1:], len(words.hashes))
    n = max(0, len(names) - STRETCH + 1)
    inside = text[:n] == text[len(text) - n :]
    return runs_of(names, STRETCH)[inside], begins[:n][inside], ends[len(ends) - n :][inside]


def _ordered(documents: pa.Table) -> pa.Table:
    """Documents of a block by id, those without id last; the text's hash decides between equal ids."""
    return documents.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _windows(documents: pa.Table, answers: pa.Table, size: int):
    """Windows that may be repeated: their places, their distinct fingerprints, each one's first place, and the way back."""
    words = words_of(documents["text"])
    keys, begins, ends = stretches(words)
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    alone = (times == 1) & (unpacked(answers, 1, np.uint8) == 0)
    n = len(words.hashes)
    out = np.zeros(n + 1, np.int64)
    low, high = np.maximum(ends - size + EDGE, 0), begins - EDGE + 1  # windows that hold the stretch well inside
    ruled = alone[back] & (low < high)
    np.add.at(out, low[ruled], 1)
    np.add.at(out, high[ruled], -1)
    fits = np.zeros(n, bool)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        fits[a : max(a, b - size + 1)] = True
    places = np.flatnonzero(fits & (np.cumsum(out[:-1]) == 0))
    distinct, first, way = np.unique(runs_of(words.hashes, size)[places], return_index=True, return_inverse=True)
    return words, places, distinct, first, way


def _shared_by_blocks(keys: np.ndarray, asker: np.ndarray, packets: pa.Table) -> np.ndarray:
    """Does another block hold this key too?"""
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    return (times[back] > 1).astype(np.uint8)


def _occurs_earlier(keys: np.ndarray, asker: np.ndarray, packets: pa.Table) -> np.ndarray:
    """Does this key occur in a document that comes before the asker's?"""
    ids = np.concatenate([grown(x, np.int64) for x in packets["extra"].to_pylist()])
    order = np.lexsort([packets["block"].to_numpy()[asker], ids, keys])
    later = np.zeros(len(keys), np.uint8)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def remove_repeats(documents: DataFrame, window: int = 20, block_bytes: int = 16 << 20) -> DataFrame:
    """Remove each word of ``documents`` (doc_id, text) inside a window that also starts earlier in the corpus.

    A window is ``window`` consecutive words of one text, and words are runs of
    anything but ASCII white space. Earlier means a smaller doc_id, or an earlier
    start in the same document. Windows are judged on the input, not on what is left.

    One row per input row: doc_id, text (the kept words joined by single spaces),
    n_words and n_removed. A null text has no words. Documents without id come
    last. A row that repeats another's id and text is the same document and gets
    the same result; rows that only share the id are ordered among themselves.
    """
    if window < 2 * EDGE + 4:
        raise ValueError(f"window must be at least {2 * EDGE + 4} words")
    ship_package(documents.sparkSession)
    blocked, buckets = in_blocks(documents, block_bytes)

    def ask_stretches(docs: pa.Table, _: pa.Table | None) -> pa.Table:
        keys = np.unique(stretches(words_of(_ordered(docs)["text"]))[0])
        return packed(docs["block"][0].as_py(), 1, buckets, keys, 4)

    def ask_windows(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _distinct(_ordered(docs))
        words, places, distinct, first, _ = _windows(docs, answers, window)
        ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        owner = ids[np.searchsorted(words.bounds, places[first], side="right") - 1]
        return packed(docs["block"][0].as_py(), 2, buckets, distinct, 8, owner)

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        every = _ordered(docs)
        docs = _distinct(every)
        words, places, distinct, first, way = _windows(docs, answers, window)
        earlier = unpacked(answers, 2, np.uint8).astype(bool)
        repeated = np.ones(len(places), bool)
        repeated[first] = earlier
        reach = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(reach, places[repeated], 1)
        np.add.at(reach, places[repeated] + window, -1)
        keep = np.cumsum(reach[:-1]) == 0
        texts, removed = [], []
        for text, a, b in zip(docs["text"], words.bounds[:-1], words.bounds[1:]):
            own = (text.as_py() or "").encode().split()
            texts.append(b" ".join(compress(own, keep[a:b].tolist())).decode())
            removed.append(b - a - int(keep[a:b].sum()))
        result = pa.table(
            {"doc_id": docs["doc_id"], "text": pa.array(texts, pa.string()), "n_words": np.diff(words.bounds), "n_removed": pa.array(removed, pa.int64())}
        )
        return result.take(pa.array(_same_as(every)))

    shared = answer(ask(blocked, None, ask_stretches, PACKETS), _shared_by_blocks, 4)
    earlier = answer(ask(blocked, shared, ask_windows, PACKETS), _occurs_earlier, 8)
    return ask(blocked, shared.unionByName(earlier), remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def _same_as(ordered: pa.Table) -> np.ndarray:
    """For each document the place of its first copy among the distinct ones."""
    ids, hashes = ordered["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), ordered["text_hash"].to_numpy()
    return np.cumsum(np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])][: len(ids)]) - 1


def _distinct(ordered: pa.Table) -> pa.Table:
    place = _same_as(ordered)
    return ordered.take(pa.array(np.flatnonzero(np.r_[True, np.diff(place) > 0][: len(place)])))
