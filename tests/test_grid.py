"""Training many parameter sets at once gives each run exactly its separate result."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.training import TrainingParams, fit
from tessera.operators.training_grid import fit_grid
from tessera.plans.inputs import clean_ratings


def test_grid_runs_equal_separate_runs(spark, sf0001):
    ratings = clean_ratings(spark, sf0001).select("user_id", "item_id", "rating", "event_id")
    runs = {
        7: TrainingParams(rank=3, num_blocks=2, epochs=2, beta=0.6, lam=0.1),
        9: TrainingParams(rank=2, num_blocks=3, epochs=1, beta=0.5, lam=0.05, seed=7),
        11: TrainingParams(rank=4, num_blocks=1, epochs=3, beta=0.1, lam=0.0),
    }
    replicated = ratings.withColumn("run_id", F.explode(F.array(*[F.lit(r).cast("bigint") for r in runs])))
    grid = fit_grid(replicated, runs)
    got = {}
    for row in grid.factors().collect():
        got[(row["run_id"], row["side"], row["id"])] = list(row["features"])
    for r, params in runs.items():
        single = fit(ratings, params, on_divergence="stop")
        assert grid.runs[r].diverged == single.diverged
        if single.diverged:
            continue
        expected = {(row["side"], row["id"]): list(row["features"]) for row in single.factors().collect()}
        assert {(s, i) for (rr, s, i) in got if rr == r} == set(expected)
        for (s, i), v in expected.items():
            assert got[(r, s, i)] == pytest.approx(v, rel=1e-12, abs=1e-15)
        hist = {row["epoch"]: row["loss"] for row in grid.history().where(F.col("run_id") == r).collect()}
        for row in single.history().collect():
            assert hist[row["epoch"]] == pytest.approx(row["loss"], rel=1e-12)
