"""Links and classes equal those of a brute-force Jaccard join over made-up texts."""

import random

import pytest

from tessera.llm.ngram_join import bands_for, ngram_join

SCHEMA = "doc_id bigint, text string, group string, band int"


def brute(rows, n=5, threshold=0.8):
    words = [(t or "").split() for _, t, *_ in rows]
    sets = [{tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    links = [{j for j in range(len(rows)) if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= threshold} for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j), todo.append(j)
        out.append((rows[i][0], min((rows[j][0] for j in seen if rows[j][0] is not None), default=None), len(links[i])))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk", [1024, 7])
def test_matches_brute_force(spark, chunk):
    rng = random.Random(8)
    word = lambda: str(rng.randrange(5000))
    rows = []
    for g in range(12):
        base = [word() for _ in range(rng.choice([6, 60, 300]))]
        for _ in range(rng.choice([1, 2, 30])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text), "g", 1))
    rows += [(500, "a b c", None, 1), (501, "a  b\tc", None, 1), (502, "a b", None, 1), (503, "", "x", 1), (504, None, "x", 1), (505, " ", "x", 1)]
    rows += [rows[0], (None, rows[1][1], "x", 1), (None, "only here", "x", 1), (2, "another text under an id in use", "x", 1), (506, "w " * 90_000, "x", 1)]
    got = ngram_join(spark.createDataFrame(rows, SCHEMA).coalesce(2), chunk=chunk).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_no_documents_and_band_count(spark):
    assert ngram_join(spark.createDataFrame([], SCHEMA)).count() == 0
    assert 1 - (1 - 0.8**4) ** bands_for(0.8, 0.999, 4) >= 0.999
