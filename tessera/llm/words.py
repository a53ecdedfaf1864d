"""Words of whole texts as 64-bit fingerprints, computed over Arrow string buffers with numpy.

A word's fingerprint depends only on its bytes, so equal words have equal
fingerprints in every task and no dictionary has to be shared. Texts are never
cut: the buffer is hashed in slices that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of a batch of texts in order; text ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def byte_codes(separators: set[int], fold_case: bool) -> bytes:
    """A translation table: 0 for separators, else a number for the byte, the same for both cases if folded."""
    codes = [0 if b in separators else min(b + 1, 255) for b in range(256)]  # UTF-8 has no bytes above 0xF7
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return bytes(codes)


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes({0x20, *range(0x09, 0x0E)}, fold_case=False)
#: Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
FOLDED = byte_codes({b for b in range(128) if not chr(b).isalnum()}, fold_case=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, _SLICE_BYTES)
_BACKWARD = _powers(pow(_BASE, -1, 1 << 64), _SLICE_BYTES)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole number."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(_MULTIPLIER)
    h ^= h >> np.uint64(29)
    return h


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def in_parts(batches: Iterator[pa.RecordBatch], column: int, part_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts in ``column`` hold about ``part_bytes``, to bound a task's memory."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + part_bytes, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def words_of(texts: pa.Array | pa.ChunkedArray, codes: bytes = SPACED) -> Words:
    """All words of ``texts``, split where ``codes`` is 0."""
    data, offsets = text_buffer(texts)
    parts, first = [], 0
    while first < len(offsets) - 1:  # a few texts at a time, so that the work stays in the CPU's cache
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1)
        parts.append(_hashed(data[offsets[first] : offsets[last]], offsets[first : last + 1], codes))
        first = last
    if not parts:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def _hashed(data: np.ndarray, offsets: np.ndarray, codes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, starts and ends of the words of adjoining texts."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    coded = np.frombuffer(data.tobytes().translate(codes), np.uint8)
    edges = np.zeros(len(data) + 1, bool)  # where one byte is in a word and the next is not, or the other way round
    inside = coded != 0
    np.not_equal(inside[1:], inside[:-1], out=edges[1:-1])
    edges[:1], edges[-1:] = inside[:1], inside[-1:]
    cuts = np.unique(offsets[1:-1] - offsets[0])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # texts that touch: one word ends and another starts
    at = np.flatnonzero(edges)
    if len(cuts):
        at = np.sort(np.concatenate([at, cuts, cuts]), kind="stable")
    starts, ends = at[::2], at[1::2]

    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SLICE_BYTES, side="right")))
        size = int(ends[last - 1] - low)
        forward, backward = _FORWARD, _BACKWARD
        if size > _SLICE_BYTES:  # one word longer than a slice
            forward, backward = _powers(_BASE, size), _BACKWARD[:1]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(coded[low : low + size] * forward[:size], out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[begin]) * backward[begin]
        first = last
    return mixed(hashes), starts + offsets[0], ends + offsets[0]


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of every ``k`` consecutive entries; they are not cut at text bounds."""
    n = max(0, len(hashes) - k + 1)
    total, done, part, size = None, 0, hashes, 1
    while True:
        if k & size:
            scale = np.uint64(pow(_MULTIPLIER, size, 1 << 64))
            total = part[:n].copy() if total is None else total * scale + part[done : done + n]
            done += size
        if size * 2 > k:
            return mixed(total)
        part = part[:-size] * np.uint64(pow(_MULTIPLIER, size, 1 << 64)) + part[size:]
        size *= 2


def shingles_of(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the ``k``-word shingles of every text, and each text's bounds in them.

    A text of fewer than ``k`` words, but not none, is one shingle.
    """
    counts = np.diff(words.bounds)
    sizes = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(words.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    out = runs_of(padded, k)[at]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        low, high = words.bounds[i], words.bounds[i + 1]
        alone = np.concatenate([words.hashes[low:high], np.zeros(k - (high - low), np.uint64)])
        out[bounds[i]] = runs_of(alone, k)[0]
    return out, bounds
