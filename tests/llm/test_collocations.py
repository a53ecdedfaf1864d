"""Phrases of random made-up texts against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from tessera.llm.collocations import collocations

SCHEMA = "doc_id bigint, lang string, text string, phrase string, n bigint"


def plain(rows, top, max_words, least, covered):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang, folded = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        scored = []
        for p in candidates:
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * f[q] >= covered * f[p] for q in candidates if inside(q)):
                continue
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


def test_equals_a_plain_count(spark):
    rng = random.Random(8)
    words = ["a", "b", "c", "Dé", "é", "É", "x-y", "\xa0", "%"]
    gap = lambda: rng.choice([" "] * 9 + ["  ", "\t", ", ", ".", "\n", " \r\n", "!? ", "\x0b"])
    text = lambda n: "".join(rng.choices(words, range(9, 0, -1))[0] + gap() for _ in range(n))
    rows = [(i, rng.choice(["en", "de fr", "en", None]), rng.choice([text(30), " " + text(9), "b c dé b c", None, "", " ", "."]), "x", 1) for i in range(400)]
    rows += [(i, "xx", "hot word pair", "x", 1) for i in range(200)] + [(7, "yy", "q " * 100_000, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for top, max_words, least, covered in ((2_000, 3, 10, 50), (15, 4, 3, 70), (5, 2, 1, 50)):
        got = {tuple(r) for r in collocations(documents, top, max_words, least, covered).collect()}
        assert got == plain(rows, top, max_words, least, covered)
    assert collocations(documents.where("false")).count() == 0


def test_products_beyond_64_bits(spark, monkeypatch):
    big = 10**12
    counts = [("en", "", 0, 9 * big), ("en", "a", 1, 3 * big), ("en", "b", 1, 2 * big), ("en", "a b", 2, big)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, f bigint")
    monkeypatch.setattr("tessera.llm.collocations.phrase_counts", lambda *_: table)
    assert [tuple(r) for r in collocations(table).collect()] == [("en", 1, "a b", big, 3 * big, 2 * big, 9 * big, 166_666)]
