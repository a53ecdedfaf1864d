"""Scores equal those of a plain dictionary-based model over made-up texts."""

import math
import random
from collections import Counter

import pytest

from tessera.llm.language_model import backoff_scores

SCHEMA = "doc_id bigint, text string, n_words int"


def brute(rows, order=3):
    texts = [(r[0], (r[1] or "").split()) for r in rows]
    counts = Counter(tuple(w[i : i + k]) for _, w in texts for k in range(1, order + 1) for i in range(len(w) - k + 1))
    total = sum(len(w) for _, w in texts)

    def word(history, w):
        gram = (*history, w)
        if not history:
            return math.log(counts[gram] / total)
        return math.log(counts[gram] / counts[history]) if counts[gram] > 1 else math.log(0.4) + word(history[1:], w)

    return sorted(((d, len(w), sum(word(tuple(w[max(0, i - order + 1) : i]), w[i]) for i in range(len(w)))) for d, w in texts), key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 1500])
def test_matches_plain_model(spark, block_bytes):
    rng = random.Random(4)
    rows = [(i, " ".join(str(min(rng.randrange(40), rng.randrange(400))) for _ in range(rng.randrange(0, 80))), 0) for i in range(80)]
    rows += [rows[3], (None, "3 4 5", 0), (90, None, 0), (91, "", 0), (92, "1 2 " * 20_000, 0), (93, "only-here", 0)]
    got = backoff_scores(spark.createDataFrame(rows, SCHEMA).coalesce(2), block_bytes=block_bytes).collect()
    got = sorted(((r.doc_id, r.n_words, r.log_score) for r in got), key=str)
    for a, b in zip(got, brute(rows), strict=True):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], abs=1e-6)


def test_no_documents(spark):
    assert backoff_scores(spark.createDataFrame([], SCHEMA)).count() == 0
