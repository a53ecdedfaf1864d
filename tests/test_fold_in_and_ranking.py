"""Vectors for new ids, ranking measures and summed-cell errors against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from tessera.operators.prepare import init_factors
from tessera.operators.scoring import reconstruction_error, require_equal_ranks, summed_cell_error
from tessera.plans.inputs import clean_ratings, current_vectors
from tessera.plans.scoring_jobs import fold_in_new_ids, validation_error

MODEL = "side string, id bigint, features array<double>"
RATINGS = "user_id bigint, item_id bigint, rating double"


def solved(ratings, model, lam):
    rows = defaultdict(list)
    for u, i, v in ratings:
        w, h = model.get(("u", u)), model.get(("i", i))
        if w is None and h is not None:
            rows["u", u].append((h, v))
        if h is None and w is not None:
            rows["i", i].append((w, v))
    out = {}
    for key, known in rows.items():
        v, r = np.array([x for x, _ in known]), np.array([x for _, x in known])
        out[key] = len(known), np.linalg.solve(v.T @ v + lam * np.eye(v.shape[1]), v.T @ r)
    return out


def assert_folded(got, expected):
    assert {(r.side, r.id) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        n, x = expected[r.side, r.id]
        assert r.n_ratings == n and r.features == pytest.approx(list(x), rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_new_ids_equal_a_direct_solve(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = [(r.user_id, r.item_id, r.rating) for r in clean_ratings(spark, data_dir).collect()]
    model = {(r.side, r.id): r.features for r in current_vectors(spark, data_dir).collect()}
    assert_folded(fold_in_new_ids(spark, data_dir).collect(), solved(ratings, model, 0.1))


def measured(train, test, model, k, least):
    seen, items = defaultdict(set), Counter(i for _, i, _ in train)
    for u, i, _ in train:
        seen[u].add(i)
    liked = defaultdict(set)
    for u, i, v in test:
        if v >= least and u in seen and i not in seen[u]:
            liked[u].add(i)
    out = {}
    for method in ("model", "popular"):
        hit, recall, ndcg = [], [], []
        for u, wanted in liked.items():
            score = (lambda i: items[i]) if method == "popular" else lambda i: float(np.dot(model["u", u], model["i", i]))
            top = sorted((i for i in items if i not in seen[u]), key=lambda i: (-score(i), i))[:k]
            gains = [1 / math.log2(r + 1) for r, i in enumerate(top, 1) if i in wanted]
            hit.append(bool(gains))
            recall.append(len(gains) / len(wanted))
            ndcg.append(sum(gains) / sum(1 / math.log2(r + 1) for r in range(1, min(k, len(wanted)) + 1)))
        out[method] = (len(liked), np.mean(hit), np.mean(recall), np.mean(ndcg)) if liked else (0, None, None, None)
    return out


def test_a_cell_on_three_lines_counts_three_times(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0), (1, 1, 3.0), (1, 1, 4.0), (1, 2, 5.0), (2, 1, 1.0), (3, 1, 1.0)], RATINGS)
    model = spark.createDataFrame([("u", 1, [1.0, 2.0]), ("u", 2, [math.nan, 0.0]), ("i", 1, [3.0, 1.0])], MODEL)
    # (1, 1) is 9 and predicted as 5; (1, 2) and (3, 1) lack a vector; (2, 1) has no finite prediction.
    expected = (3 * 16.0 + 25.0 + 1.0) / 5
    assert tuple(summed_cell_error(ratings, model).first()) == (6, 4, 1, pytest.approx(expected))
    assert reconstruction_error(ratings, model, duplicates="sum").first()["mse"] == pytest.approx(expected)
    assert tuple(summed_cell_error(ratings.where("user_id = 2"), model).first()) == (1, 1, 1, None)
    assert tuple(summed_cell_error(ratings.where("false"), model).first()) == (0, 0, 0, None)


def test_matrices_of_unequal_rank_are_refused(spark, odd):
    uneven = spark.createDataFrame([("u", 1, [1.0, 2.0]), ("i", 9, [3.0])], MODEL)
    with pytest.raises(ValueError, match="equal ranks"):
        require_equal_ranks(uneven)
    row = validation_error(spark, odd).first()
    assert row.n_lines >= row.n_cells > 0 and row.mse > 0
