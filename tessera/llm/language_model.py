"""Score documents with a stupid-backoff n-gram model counted on the whole corpus.

Counts of word n-grams live in tables partitioned by fingerprint. Documents are
joined to them order by order: an n-gram is looked up only if both n-grams of one
word less within it occur more than once, as no other can. The score of a word is
its relative frequency after the longest history that was seen with it more than
once; every step down to a shorter history costs a factor of 0.4.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import PACKETS, answer, ask, grown, in_blocks, packed, unpacked
from tessera.llm.groups import stored
from tessera.llm.words import Words, runs_of, words_of
from tessera.session import ship_package

BACKOFF = 0.4


def _ngrams(words: Words, order: int, shorter: np.ndarray | None):
    """N-grams that can occur twice: their places, distinct fingerprints, times in the block, and the way back."""
    n = max(0, len(words.hashes) - order + 1)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    fits = text[:n] == text[len(text) - n :]
    if shorter is not None:
        fits &= (shorter[:n] > 1) & (shorter[1 : n + 1] > 1)
    places = np.flatnonzero(fits)
    return places, *np.unique(runs_of(words.hashes, order)[places], return_counts=True, return_inverse=True)


def _counts(words: Words, order: int, answers: pa.Table | None) -> list[np.ndarray]:
    """For every word the corpus counts of the n-grams that start there, for each order up to ``order``."""
    found: list[np.ndarray] = []
    for turn in range(1, order + 1):
        places, _, way, _ = _ngrams(words, turn, found[-1] if found else None)
        counts = np.zeros(len(words.hashes), np.int64)
        counts[places] = unpacked(answers, turn, np.int64)[way]
        found.append(counts)
    return found


def _add_up(keys: np.ndarray, asker: np.ndarray, packets: pa.Table) -> np.ndarray:
    """The sum over all blocks of the times that each key occurs."""
    _, back = np.unique(keys, return_inverse=True)
    times = np.concatenate([grown(x, np.uint32) for x in packets["extra"].to_pylist()])
    return np.bincount(back, weights=times).astype(np.int64)[back]


def backoff_scores(documents: DataFrame, order: int = 3, block_bytes: int = 16 << 20) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with an n-gram model of ``order`` counted on all of them.

    Returns doc_id, n_words, log_score (the sum of the natural logarithms of its
    words' scores) and mean_log_score. Words are runs of anything but ASCII white
    space. A null or empty text has no words, a log_score of 0 and a null mean.
    Repeated rows count, and are scored, as often as they occur.

    An n-gram of two or more words needs a count of 2 to be used. The scored texts
    are the counted ones, so with a least count of 1 every n-gram would be known
    and no word would ever back off.
    """
    ship_package(documents.sparkSession)
    blocked, buckets = in_blocks(documents, block_bytes)

    def question(turn: int):
        def run(docs: pa.Table, answers: pa.Table | None) -> pa.Table:
            words = words_of(docs["text"])
            shorter = _counts(words, turn - 1, answers)[-1] if turn > 1 else None
            _, distinct, _, times = _ngrams(words, turn, shorter)
            return packed(docs["block"][0].as_py(), turn, buckets, distinct, 6, times.astype(np.uint32))

        return run

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(docs["text"])
        counts = _counts(words, order, answers)
        n = len(words.hashes)
        logs, unsettled, penalty = np.zeros(n), np.ones(n, bool), np.zeros(n)
        place = np.arange(n) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
        for k in range(order, 1, -1):  # the k-gram that ends at word i starts at i - k + 1
            known = np.zeros(n, bool)
            known[k - 1 :] = counts[k - 1][: n - k + 1] > 1
            now = np.flatnonzero(unsettled & known)
            logs[now] = np.log(counts[k - 1][now - k + 1] / counts[k - 2][now - k + 1]) + penalty[now]
            unsettled[now] = False
            penalty[unsettled & (place >= k - 1)] += np.log(BACKOFF)
        logs[unsettled] = np.log(counts[0][unsettled]) + penalty[unsettled]
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.bounds])
        return pa.table(
            {"doc_id": docs["doc_id"], "n_words": np.diff(words.bounds), "partial": sums(logs), "unigrams": sums(unsettled.astype(np.int64))}
        )

    answers = None
    for turn in range(1, order + 1):
        new = answer(ask(blocked, answers, question(turn), PACKETS), _add_up, 6)
        answers = new if answers is None else answers.unionByName(new)
    scored = stored(ask(blocked, answers, score, "doc_id bigint, n_words bigint, partial double, unigrams bigint"), "scores")
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("partial") - F.col("unigrams") * F.log(F.lit(float(total)))
    return scored.select("doc_id", "n_words", log_score.alias("log_score")).withColumn(
        "mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    )
