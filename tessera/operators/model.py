"""Stored model versions: validation, upsert, merge and comparison of factor rows.

A snapshot table holds ``(model_version, side, id, features, written_at)``; a
later version holds only the rows it changed or added. A vector is valid when
it is not null, has exactly ``rank`` values and all are finite. Conflicting
writes of one key are resolved by the latest ``written_at`` and then the
lexicographically greatest vector, so the outcome never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import all_finite, squared_distance

DEFAULT_RANK = 4


def valid_vector(rank: int = DEFAULT_RANK) -> Column:
    f = F.col("features")
    return f.isNotNull() & (F.size(f) == F.lit(rank)) & all_finite(f)


def invalid_reason(rank: int = DEFAULT_RANK) -> Column:
    f = F.col("features")
    return (
        F.when(f.isNull(), F.lit("null"))
        .when(F.size(f) != F.lit(rank), F.lit("length"))
        .when(~all_finite(f), F.lit("nonfinite"))
    )


def current_model(snapshots: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """The newest valid vector of every (side, id): highest version, then latest write, then greatest vector.

    Returns ``(side, id, features, model_version, written_at)``. The choice is a
    ``max`` aggregate over a struct, so it runs with map-side partial aggregation.
    """
    valid = snapshots.where(valid_vector(rank))
    best = valid.groupBy("side", "id").agg(
        F.max(F.struct("model_version", "written_at", "features")).alias("_best")
    )
    return best.select(
        "side", "id", F.col("_best.features").alias("features"),
        F.col("_best.model_version").alias("model_version"), F.col("_best.written_at").alias("written_at"),
    )


def model_vectors(snapshots: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """The current model as ``(side, id, features)``."""
    return current_model(snapshots, rank).select("side", "id", "features")


def flag_snapshot_rows(snapshots: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Distinct snapshot rows that are unusable or conflict with another valid write of the same key."""
    distinct_rows = snapshots.dropDuplicates()
    key = ["model_version", "side", "id"]
    valid = distinct_rows.where(valid_vector(rank))
    conflicting = (
        valid.groupBy(*key)
        .agg((F.min("features") != F.max("features")).alias("_conflict"))
        .where("_conflict")
        .select(*key, F.lit("conflict").alias("_flag"))
    )
    flagged = distinct_rows.join(conflicting, key, "left").withColumn(
        "reason", F.coalesce(invalid_reason(rank), F.col("_flag"))
    )
    return flagged.where(F.col("reason").isNotNull()).select(
        *key, "written_at", F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("n_values"),
        "reason",
    )


def clean_version(snapshots: DataFrame, version: int | None = None, rank: int = DEFAULT_RANK) -> DataFrame:
    """Valid rows of one version (or of every version), one per key: latest write, then greatest vector.

    Returns ``(model_version, side, id, features, written_at)``.
    """
    rows = snapshots if version is None else snapshots.where(F.col("model_version") == F.lit(version))
    valid = rows.where(valid_vector(rank))
    best = valid.groupBy("model_version", "side", "id").agg(F.max(F.struct("written_at", "features")).alias("_b"))
    return best.select(
        "model_version", "side", "id", F.col("_b.features").alias("features"), F.col("_b.written_at").alias("written_at")
    )


def merge_factors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: every new row, plus the old rows whose (side, id) has no new row."""
    kept_old = old.join(new.select("side", "id"), ["side", "id"], "left_anti")
    return new.unionByName(kept_old.select(*new.columns))


def factor_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per side: ids present in both and the squared Frobenius distance over them (no square root)."""
    spark = old.sparkSession
    shared = old.select("side", "id", F.col("features").alias("_old")).join(
        new.select("side", "id", F.col("features").alias("_new")), ["side", "id"]
    )
    per_side = shared.groupBy("side").agg(
        F.count("*").alias("n_shared"), F.sum(squared_distance("_new", "_old")).alias("delta")
    )
    sides = spark.createDataFrame([("u",), ("i",)], "side string")
    return sides.join(per_side, "side", "left").select(
        "side", F.coalesce("n_shared", F.lit(0)).alias("n_shared"), F.coalesce("delta", F.lit(0.0)).alias("delta")
    )


def model_version_diff(snapshots: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Per version and side: rows, new ids, changed ids and their squared change against the prior model.

    The prior vector of a key at version ``v`` is its cleaned row of the highest
    version below ``v``, found with ``lag`` over the key's few versions.
    """
    cleaned = clean_version(snapshots, None, rank)
    prior = F.lag("features").over(Window.partitionBy("side", "id").orderBy("model_version"))
    with_prior = cleaned.withColumn("_prior", prior)
    return with_prior.groupBy("model_version", "side").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(F.col("_prior").isNull(), 1)).alias("n_new"),
        F.count(F.when(F.col("_prior").isNotNull(), 1)).alias("n_changed"),
        F.coalesce(F.sum(F.when(F.col("_prior").isNotNull(), squared_distance("features", "_prior"))), F.lit(0.0)).alias(
            "sum_sq_change"
        ),
    )


def factor_norms(model: DataFrame) -> DataFrame:
    """Per side and factor: count, mean, population standard deviation, minimum and maximum."""
    cells = model.select("side", F.posexplode("features").alias("factor", "value"))
    return cells.groupBy("side", F.col("factor").cast("int").alias("factor")).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
