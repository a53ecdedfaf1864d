"""Publishing model versions, times of sub-epochs, and streams whose last model can't be read."""

from dataclasses import replace

import pytest

from tests.dsgd_reference import mse
from tessera.operators import model_store
from tessera.operators.model import current_model
from tessera.operators.training import TrainingParams, fit
from tessera.plans.refresh_jobs import refresh_model
from tessera.session import load_table


def vectors(df):
    return {(r.side, r.id): (r.features, r.model_version) for r in df.collect()}


def served(spark, data_dir):
    return vectors(current_model(load_table(spark, data_dir, "factor_snapshots")))


def test_a_stop_before_the_decision_leaves_the_model_as_it_was(spark, sf0001, tmp_path, monkeypatch):
    rows = spark.createDataFrame([("u", 1, [1.0])], "side string, id bigint, features array<double>")
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            model_store.decide(str(tmp_path), rows, 7, 2.0, 1.0, True)
    assert (tmp_path / "rows").exists() and model_store.published_rows(spark, str(tmp_path)) is None
    model_store.decide(str(tmp_path), rows, 7, 2.0, 1.0, True)
    assert [(r.model_version, r.id) for r in model_store.published_rows(spark, str(tmp_path)).collect()] == [(7, 1)]


def test_times_survive_a_restart(spark, tmp_path):
    ratings = spark.createDataFrame([(u, i, 3.0) for u in range(9) for i in range(5) if (u + i) % 3], "user_id bigint, item_id bigint, rating double")
    params, run = TrainingParams(rank=2, num_blocks=2, epochs=2, beta=0.6, lam=0.1), str(tmp_path / "run")
    first = fit(ratings, params, run_dir=run, stop_after=(1, 1)).stats
    resumed = fit(ratings, params, run_dir=run, resume=True)
    assert [resumed.stats[key]["seconds"] for key in first] == [s["seconds"] for s in first.values()]
    rows = resumed.throughput().orderBy("epoch", "stratum").collect()
    assert [(r.epoch, r.stratum) for r in rows] == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert all(r.seconds > 0 and r.ratings_per_second == r.n_ratings / r.seconds for r in rows)
    assert sum(r.n_ratings for r in rows) == 2 * ratings.count() and all(r.n_ratings / 2 <= r.n_longest <= r.n_ratings for r in rows)
