"""Approximate queries stay within their stated bounds of the exact answers."""

import pytest

from tests.compare import duckdb_rows
from tessera.plans.sql import reference_sql


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_approx_similar_items_recall_and_exact_cosines(spark, request, dataset):
    from tessera.plans import model_jobs

    data_dir = request.getfixturevalue(dataset)
    exact = duckdb_rows(data_dir, reference_sql("similar_items")).to_pylist()
    top = {(r["item_id"], r["other_item_id"]): r["similarity"] for r in exact}
    got = model_jobs.approx_similar_items(spark, data_dir).collect()
    per_item = {}
    for r in got:
        per_item.setdefault(r["item_id"], []).append((r["rank"], r["similarity"]))
    assert set(per_item) == {r["item_id"] for r in exact}
    for ranks in per_item.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
    hits = sum((r["item_id"], r["other_item_id"]) in top for r in got)
    assert hits >= 0.9 * len(got)
    for r in got:
        if (r["item_id"], r["other_item_id"]) in top:
            assert r["similarity"] == pytest.approx(top[(r["item_id"], r["other_item_id"])], abs=1e-12)


def test_items_near_small_clusters_get_all_their_rows(spark):
    import random

    from tessera.operators.similarity import approx_similar

    rng = random.Random(3)
    items = [(i, [1.0 + rng.random() / 10, rng.random() / 10, rng.random() / 10]) for i in range(400)]
    items += [(1000 + i, [-1.0, 0.3 * (i % 3 - 1), 0.3 * (i // 3 - 1)]) for i in range(8)]
    frame = spark.createDataFrame(items, "id bigint, features array<double>")
    rows = approx_similar(frame, k=10, n_clusters=12).groupBy("row_id").count().collect()
    assert {r["row_id"]: r["count"] for r in rows} == {i: 10 for i, _ in items}
    few = approx_similar(frame.where("id >= 1000"), k=10, n_clusters=6).groupBy("row_id").count().collect()
    assert [r["count"] for r in few] == [7] * 8
