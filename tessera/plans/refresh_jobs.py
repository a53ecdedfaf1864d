"""Keeping the served model up to date."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import all_finite
from tessera.operators.model import current_model, merge_factors
from tessera.operators.model_store import decide, published_rows
from tessera.operators.scoring import reconstruction_error_pair
from tessera.operators.training import TrainingParams, fit
from tessera.plans.training_jobs import DEFAULT, split_ratings
from tessera.session import checkpointed, load_table, new_work_dir


def refresh_model(spark: SparkSession, data_dir: str, store: str | None = None, params: TrainingParams = DEFAULT) -> DataFrame:
    """Train the served model further and publish the result if it predicts held-out ratings better.

    The served model is the stored snapshots plus the versions published in ``store``, a
    new folder by default. Returns it as it stands afterwards, ``(side, id, features,
    model_version)``. Only ids with a training rating get a row in the new version;
    earlier versions stay as they are. ``decisions`` of the store reports both errors.
    """
    store = store or new_work_dir(spark, "model_store")
    snapshots = load_table(spark, data_dir, "factor_snapshots").select("model_version", "side", "id", "features", "written_at")
    added = published_rows(spark, store)
    snapshots = snapshots if added is None else snapshots.unionByName(added)
    served = checkpointed(current_model(snapshots, params.rank).select("side", "id", "features", "model_version"))
    version = (snapshots.agg(F.max("model_version")).first()[0] or 0) + 1

    train_rows, test_rows = split_ratings(spark, data_dir)
    trained = fit(train_rows, params, initial=served, on_divergence="stop")
    changed = trained.factors().withColumn("model_version", F.lit(version).cast("int"))
    candidate = merge_factors(served, changed)
    errors = reconstruction_error_pair(test_rows, served, candidate).first()
    before, after = errors["mse_before"], errors["mse_after"]
    finite = not trained.diverged and changed.where(~all_finite("features")).isEmpty()
    better = finite and before is not None and math.isfinite(after) and after < before
    decide(store, changed, version, before, after, better)
    return candidate.select("side", "id", "features", "model_version") if better else served
