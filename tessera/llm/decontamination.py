"""Find benchmark passages in training documents with a positional inverted index.

The index is partitioned by document: every row covers a batch of whole
documents and stores, for each distinct term, the ascending list of its
positions. A query phrase is answered inside each row by starting from its
rarest term there and intersecting the offset-adjusted position lists of the
others, rarest first. Nothing but the query set travels, so a hot source or a
passage repeated in many documents costs only its own occurrences.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import FOLDED, in_parts, words_of
from tessera.session import ship_package

INDEX_SCHEMA = (
    "doc_ids array<bigint>, bounds array<bigint>, terms binary, firsts binary, positions binary, "
    "matches array<struct<doc:int, item_id:bigint, start:int, end:int>>"
)
RESULT_SCHEMA = "doc_id bigint, n_words bigint, matches array<struct<item_id:bigint, start:int, end:int>>"
_MATCHES = pa.list_(pa.struct([("doc", pa.int32()), ("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
_CANDIDATES = 1 << 20


def build_index(documents: DataFrame) -> DataFrame:
    """The positional inverted index of ``documents`` (doc_id, text); null texts have no terms.

    It can be written as a table and searched again for other benchmarks.
    """
    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(_index_batches, INDEX_SCHEMA)


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 1):
        words = words_of(batch.column(1), FOLDED)
        order = np.argsort(words.hashes, kind="stable")
        ordered = words.hashes[order]
        firsts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                pa.array([words.bounds]),
                pa.array([ordered[firsts].tobytes()], pa.binary()),
                pa.array([np.r_[firsts, len(ordered)].astype(np.int64).tobytes()], pa.binary()),
                pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([[]], _MATCHES),
            ],
            names=["doc_ids", "bounds", "terms", "firsts", "positions", "matches"],
        )


def phrases(benchmark: DataFrame, words: int, block_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Word fingerprints of the items of ``benchmark`` (item_id, text) in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        hashes = words_of(pa.array([text], pa.string()), FOLDED).hashes
        if len(hashes):
            # A long item is cut into pieces that together hold each of its windows once.
            for low in range(0, max(1, len(hashes) - words + 1), block_words):
                block.append((item_id, hashes[low : low + block_words + words - 1]))
                size += len(block[-1][1])
                if size >= block_words:
                    yield block
                    block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, words: int = 10, slop: int = 0, block_words: int = 2_000_000
) -> DataFrame:
    """One row per document with its ``matches``: stretches of words that an item's windows cover.

    A window is ``words`` consecutive words of an item; an item with fewer, but
    not none, is one window. With ``slop`` 0 a match is the exact phrase. With a
    larger ``slop`` every term may lie up to that many words off its place in the
    phrase, which also finds reordered or slightly edited passages.

    The query set is shipped to the tasks in blocks of ``block_words`` words, so
    its size is bounded whatever the size of ``benchmark``. Repeated documents
    each give a row; repeated items give repeated matches; a match of an item
    without id carries a null ``item_id``.
    """
    return search(build_index(documents), benchmark, words, slop, block_words)


def search(
    index: DataFrame, benchmark: DataFrame, words: int = 10, slop: int = 0, block_words: int = 2_000_000
) -> DataFrame:
    """:func:`find_passages` over an index made by :func:`build_index`."""
    blocks = phrases(benchmark, words, block_words)
    block = next(blocks, [])
    while (following := next(blocks, None)) is not None:
        index = index.mapInArrow(_searcher(block, words, slop, last=False), INDEX_SCHEMA)
        block = following
    return index.mapInArrow(_searcher(block, words, slop, last=True), RESULT_SCHEMA)


def _windows(block: list[tuple[int, np.ndarray]], words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(place of the item in the block, terms)`` of all windows, by window length."""
    by_length: dict[int, tuple[list, list]] = {}
    for i, (_, hashes) in enumerate(block):
        length = min(words, len(hashes))
        items, terms = by_length.setdefault(length, ([], []))
        view = np.lib.stride_tricks.sliding_window_view(hashes, length)
        items.append(np.full(len(view), i))
        terms.append(view)
    return [(np.concatenate(items), np.concatenate(terms)) for items, terms in by_length.values()]


def _searcher(block: list[tuple[int, np.ndarray]], words: int, slop: int, last: bool):
    ids = [item_id for item_id, _ in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(block, words)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, bounds, terms, firsts, positions, matches = (column[row] for column in batch.columns)
                bounds = bounds.values.to_numpy()
                found = _search(
                    windows, slop, bounds, np.frombuffer(terms.as_py(), np.uint64),
                    np.frombuffer(firsts.as_py(), np.int64), np.frombuffer(positions.as_py(), np.uint32),
                )
                found = [(int(d), ids[i], int(a - bounds[d]), int(b - bounds[d])) for d, i, a, b in found]
                fields = ("doc", "item_id", "start", "end")
                found = matches.as_py() + [dict(zip(fields, match)) for match in found]
                if last:
                    yield _per_document(doc_ids.values, bounds, found)
                else:
                    columns = [*batch.slice(row, 1).columns[:-1], pa.array([found], _MATCHES)]
                    yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def _per_document(doc_ids: pa.Array, bounds: np.ndarray, found: list[dict]) -> pa.RecordBatch:
    matches: list[list] = [[] for _ in range(len(doc_ids))]
    for match in found:
        matches[match.pop("doc")].append(match)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(bounds)), pa.array(matches, kind)], names=["doc_id", "n_words", "matches"]
    )


def _search(windows, slop, bounds, terms, firsts, positions) -> list[tuple[int, int, int, int]]:
    """``(document, item, first word, end)`` of the stretches that windows cover in one index row."""
    if not len(terms):
        return []
    # Sorted (term, position) keys: one search answers "does this term occur between these positions?".
    postings = np.repeat(np.arange(len(terms), dtype=np.uint64) << np.uint64(32), np.diff(firsts)) | positions
    hits = []
    for items, window_terms in windows:
        place = np.minimum(np.searchsorted(terms, window_terms), len(terms) - 1)
        known = (terms[place] == window_terms).all(axis=1)
        items, place = items[known], place[known]
        counts = (firsts[place + 1] - firsts[place]).astype(np.int64)
        rarest_first = np.argsort(counts, axis=1, kind="stable")
        totals = np.cumsum(counts.min(axis=1)) if len(counts) else np.empty(0, np.int64)
        low = 0
        while low < len(items):  # windows whose rarest lists together hold a bounded number of postings
            base = totals[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(totals, base + _CANDIDATES, side="right")))
            part = slice(low, high)
            hits.append(_intersect(items[part], place[part], rarest_first[part], slop, bounds, firsts, positions, postings))
            low = high
    return _merged(np.concatenate(hits)) if hits else []


def _intersect(items, place, rarest_first, slop, bounds, firsts, positions, postings) -> np.ndarray:
    rows, length = np.arange(len(items)), place.shape[1]
    rarest = place[rows, rarest_first[:, 0]]
    counts = firsts[rarest + 1] - firsts[rarest]
    window = np.repeat(rows, counts)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchor = positions[firsts[rarest][window] + nth].astype(np.int64)
    start = anchor - rarest_first[window, 0]
    doc = np.searchsorted(bounds, anchor, side="right") - 1
    fits = (start + slop >= bounds[doc]) & (start + length - slop <= bounds[doc + 1])
    window, start, doc = window[fits], start[fits], doc[fits]
    for nth in range(1, length):
        offset = rarest_first[window, nth]
        from_, to = np.maximum(start + offset - slop, bounds[doc]), np.minimum(start + offset + slop, bounds[doc + 1] - 1)
        term = place[window, offset].astype(np.uint64) << np.uint64(32)
        at = np.minimum(np.searchsorted(postings, term | from_.astype(np.uint64)), len(postings) - 1)
        both = (postings[at] >= term | from_.astype(np.uint64)) & (postings[at] <= term | to.astype(np.uint64)) & (from_ <= to)
        window, start, doc = window[both], start[both], doc[both]
    end = np.minimum(start + length, bounds[doc + 1])
    return np.stack([doc, items[window], np.maximum(start, bounds[doc]), end], axis=1)


def _merged(hits: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Join overlapping or adjoining stretches of the same document and item."""
    out: list[list[int]] = []
    for doc, item, start, end in hits[np.lexsort(hits.T[[3, 2, 1, 0]])].tolist():
        if out and out[-1][:2] == [doc, item] and start <= out[-1][3]:
            out[-1][3] = max(end, out[-1][3])
        else:
            out.append([doc, item, start, end])
    return [tuple(x) for x in out]


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Per document: its words, the words inside a benchmark phrase, and the items found.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids sorted
    as strings and joined by commas), contaminated, matches.
    """
    found = find_passages(documents, benchmark, words)
    stretches = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    covered = F.aggregate(
        stretches,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda acc, m: F.struct(
            (acc["n"] + F.greatest(m["end"] - F.greatest(m["start"], acc["reach"]), F.lit(0))).alias("n"),
            F.greatest(m["end"], acc["reach"]).alias("reach"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"].cast("string")))))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )
