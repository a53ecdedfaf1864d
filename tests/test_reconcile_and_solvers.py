"""Reconciliation of files with the log, reasons for recommendations, model ageing and solvers, against plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tessera.operators.explanations import most_similar_liked
from tessera.plans import file_jobs, log_jobs, scoring_jobs
from tessera.plans.inputs import clean_ratings, current_vectors

MODEL = "side string, id bigint, features array<double>"
RATINGS = "user_id bigint, item_id bigint, rating double"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_file_ratings_are_reconciled_once(spark, request, tmp_path, folder):
    data_dir, out = request.getfixturevalue(folder), str(tmp_path / "out")
    log = [(r.user_id, r.item_id, r.rating) for r in clean_ratings(spark, data_dir).collect()]
    full, cells = set(log), {r[:2] for r in log}
    expected = Counter()
    for r in file_jobs.read_ratings(spark, data_dir).collect():
        key = r.user_id, r.item_id, r.rating
        status = "in_log" if key in full else "other_rating" if key[:2] in cells else "missing"
        expected[r.file, r.line_no, *key, status] += 1
    for _ in range(2):
        got = Counter(tuple(r) for r in file_jobs.reconcile_file_ratings(spark, data_dir, out).collect())
        assert got == expected
        held = spark.read.parquet(f"{out}/ratings")
        missing = sum(n for key, n in expected.items() if key[-1] == "missing")
        assert missing and held.where("event_id is null").count() == missing and held.count() == missing + len(log)
    statuses = {r.status: r.n for r in spark.read.parquet(f"{out}/counts").collect()}
    assert sum(statuses.values()) == sum(expected.values()) and statuses["missing"] == missing


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reasons_equal_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = {r.id: np.array(r.features) for r in current_vectors(spark, data_dir).where("side = 'i'").collect()}
    units = {i: v / np.linalg.norm(v) for i, v in vectors.items() if v.any()}
    liked = defaultdict(list)
    for r in log_jobs.latest_cell_ratings(spark, data_dir).where("rating >= 4").collect():
        if r.item_id in units:
            liked[r.user_id].append(r.item_id)
    lists = {(r.user_id, r.rank): r.item_id for r in scoring_jobs.recommend_top_k(spark, data_dir).collect()}
    got = scoring_jobs.explain_recommendations(spark, data_dir).collect()
    assert {(r.user_id, r.rank): r.item_id for r in got} == lists and len(got) == len(lists)
    for r in got:
        if not liked[r.user_id] or r.item_id not in units:
            assert r.because_item_id is None and r.similarity is None
        else:
            best = max(float(units[r.item_id] @ units[i]) for i in liked[r.user_id])
            assert r.because_item_id in liked[r.user_id] and r.similarity == pytest.approx(best, abs=1e-9)
            assert float(units[r.item_id] @ units[r.because_item_id]) == pytest.approx(best, abs=1e-9)


def test_reasons_with_ties_and_without_likes(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (4, [0.0, 0.0])], "id bigint, features array<double>")
    recommended = spark.createDataFrame([(7, 1, 3), (7, 2, 4), (8, 1, 3), (9, 1, 99)], "user_id bigint, rank int, item_id bigint")
    liked = spark.createDataFrame([(7, 2), (7, 1), (7, 4), (9, 1)], "user_id bigint, item_id bigint")
    got = {tuple(r) for r in most_similar_liked(recommended, liked, items).collect()}
    assert got == {(7, 1, 3, 1, 1.0), (7, 2, 4, None, None), (8, 1, 3, None, None), (9, 1, 99, None, None)}


def test_pairs_of_liked_and_recommended_items_are_not_sorted(spark):
    items = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(9)], "id bigint, features array<double>")
    recommended = spark.createDataFrame([(7, 1, 3), (7, 2, 4), (8, 1, 5)], "user_id bigint, rank int, item_id bigint")
    liked = spark.createDataFrame([(7, 2), (7, 8), (8, 0)], "user_id bigint, item_id bigint")
    explained = most_similar_liked(recommended, liked, items)
    assert {tuple(r)[:4] for r in explained.collect()} == {(7, 1, 3, 2), (7, 2, 4, 8), (8, 1, 5, 0)}
    plan = explained._jdf.queryExecution().sparkPlan().toString()
    assert "explode(_wanted" not in plan and "SortMergeJoin [user_id" in plan


def plain_pass(ratings, w, h, lam):
    for own, other, a, b in ((w, h, 0, 1), (h, w, 1, 0)):
        for key in own:
            v = np.array([other[r[b]] for r in ratings if r[a] == key])
            own[key] = np.linalg.solve(v.T @ v + lam * np.eye(v.shape[1]), v.T @ [r[2] for r in ratings if r[a] == key])
