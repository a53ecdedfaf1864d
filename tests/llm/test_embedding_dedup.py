"""Links, components and survivors equal those of a brute-force comparison of made-up vectors."""

import numpy as np
import pytest

from tessera.llm.embedding_dedup import linked_pairs, near_duplicates
from tessera.llm.groups import components

SCHEMA = "vec_id bigint, embedding array<float>, label int, group string"


def brute(rows, threshold):
    ok = lambda r: r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])
    rows = list(dict.fromkeys((r[0], tuple(r[1]) if r[1] is not None else None, r[2]) for r in rows))
    n, links = len(rows), {i: set() for i in range(len(rows))}
    for i in range(n):
        for j in range(i):
            if ok(rows[i]) and ok(rows[j]) and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.float32(rows[i][1]).astype(float), np.float32(rows[j][1]).astype(float)
                if a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= threshold:
                    links[i].add(j), links[j].add(i)
    out = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j), todo.append(j)
        low = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((rows[i][0], len(links[i]), low, rows[i][0] == low))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk", [4096, 20])
def test_matches_brute_force(spark, chunk):
    rng = np.random.default_rng(4)
    rows, base = [], rng.normal(size=(12, 8))
    for i in range(150):
        v = base[i % 12] + rng.normal(size=8) * rng.choice([0, 0.05, 0.1, 0.2])
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(0, 2)), "x"))
    rows += [rows[3], (200, rows[5][1], 0, None), (201, None, 1, "x"), (202, [0.0] * 8, 1, "x"), (203, [1.0, None], 1, "x")]
    rows += [(204, [float("nan")] * 8, 1, "x"), (205, rows[4][1], None, "x"), (None, rows[4][1], 1, "x"), (206, [], 1, "x"), (207, [1.0, 2.0], 1, "x")]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).coalesce(2), 0.98, chunk).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 0.98)


def test_no_vectors(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_dimensions_and_threshold_ties():
    rng = np.random.default_rng(1)
    left = rng.normal(size=(30, 1500))
    right = left * rng.uniform(0.5, 9, size=(30, 1)) + rng.normal(size=(30, 1500)) * 0.2
    cosine = (left @ right.T) / np.sqrt((left**2).sum(1))[:, None] / np.sqrt((right**2).sum(1))
    edge = np.sort(cosine.ravel())[-20] - 1e-12
    found = {(i, j) for a, b in linked_pairs(left, right, edge) for i, j in zip(a, b)}
    assert found == set(zip(*np.nonzero(cosine >= edge)))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (7, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint").coalesce(2)).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
