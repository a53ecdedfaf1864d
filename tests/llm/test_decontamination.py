"""Benchmark passages found by the index equal those of a plain search. All texts are made up for the test."""

import hashlib
import random
import re

import pytest

from tessera.llm.decontamination import contamination, find_passages

DOCS, ITEMS = "doc_id bigint, source string, text string, matches int", "item_id bigint, text string"


def plain_words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items, k=10):
    windows = {}
    for item_id, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - k + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + k]), set()).add(item_id)
    out = []
    for doc_id, _, text, _ in docs:
        w, hit, found = plain_words(text), set(), set()
        for i in range(len(w)):
            for n in {len(x) for x in windows}:
                if len(w[i : i + n]) == n and tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        ids = ",".join(sorted(str(x) for x in found if x is not None))
        out.append((doc_id, len(w), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Été", "b2", "x", "yes", "no", "hm"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 10, 14, 30])))) for i in range(12)]
    items += [(12, None), (13, "..."), (None, "a null id item of four"), (3, items[3][1]), (14, "yes yes yes yes yes yes yes yes yes yes yes")]
    docs = []
    for d in range(60):
        text = " ".join(word() for _ in range(rng.randrange(0, 40)))
        if d % 3 == 0:
            text += " - " + rng.choice(items[:12])[1].upper() + "! " + word()
        docs.append((d, "s", text, 0))
    docs += [(7, "s", docs[0][2], 0), (None, None, docs[0][2], None), (60, "s", None, 1), (61, "s", "", 1), (62, "s", "yes " * 40_000, 1)]
    return docs, items


@pytest.mark.parametrize("block_words", [2_000_000, 25])
def test_matches_plain_search(spark, tables, block_words):
    docs, items = tables
    benchmark = spark.createDataFrame(items, ITEMS)
    got = contamination(spark.createDataFrame(docs, DOCS), benchmark).drop("matches").collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, items)
    many = find_passages(spark.createDataFrame(docs, DOCS), benchmark, block_words=block_words)
    assert {(r.doc_id, m.item_id) for r in many.collect() for m in r.matches} == {
        (r.doc_id, m.item_id) for r in find_passages(spark.createDataFrame(docs, DOCS), benchmark).collect() for m in r.matches
    }


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "s", "aa bb dd cc ee", 0), (2, "s", "aa bb cc dd ee", 0), (3, "s", "aa bb x y z cc dd ee", 0)], DOCS)
    items = spark.createDataFrame([(9, "aa bb cc dd ee")], ITEMS)
    found = lambda slop: sorted(r.doc_id for r in find_passages(docs, items, 5, slop).collect() if r.matches)
    assert found(0) == [2]
    assert found(1) == [1, 2]


def test_empty_tables(spark, tables):
    docs, items = tables
    none, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert contamination(none, spark.createDataFrame(items, ITEMS)).count() == 0
    assert {r.n_hit for r in contamination(spark.createDataFrame(docs, DOCS), no_items).collect()} == {0}
