"""Removed words equal those of a brute-force search over made-up texts with planted repeats."""

import random
import re

import pytest

from tessera.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id bigint, text string, block int, turn string"


def brute(rows, k=20):
    order = lambda r: (r[0] is None, r[0] or 0)
    docs = {}
    for doc_id, text, *_ in sorted(rows, key=order):
        docs.setdefault((doc_id, text), re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    seen, out = set(), {}
    for key, words in docs.items():
        gone = set()
        for i in range(len(words) - k + 1):
            window = tuple(words[i : i + k])
            gone |= set(range(i, i + k)) if window in seen else set()
            seen.add(window)
        out[key] = (key[0], " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return sorted((out[r[0], r[1]] for r in rows), key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(9)
    make = lambda n, v=3000: " ".join(str(rng.randrange(v)) for _ in range(n))
    passages = [make(n) for n in (19, 20, 21, 45, 120)] + ["la " * 30, "so la " * 14]
    rows = []
    for i in rng.sample(range(1000), 120):
        parts = [make(rng.randrange(0, 60))] + [rng.choice(passages) + "\n" + make(rng.randrange(0, 5), 5) for _ in range(rng.randrange(0, 3))]
        rows.append((i, " \t".join(parts), 1, "x"))
    rows += [(2000 + i, rows[i][1], 1, "x") for i in range(10)]
    rows += [rows[5], rows[5], (3000, None, None, None), (3001, "", 1, "x"), (None, passages[4] + " end é", 1, "x"), (3002, "w " * 60_000, 1, "x")]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).coalesce(2), block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
