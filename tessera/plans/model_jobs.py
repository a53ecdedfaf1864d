"""Jobs over stored model versions and dense model files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import export, model, products, similarity
from tessera.plans.inputs import current_vectors
from tessera.session import load_table, new_work_dir
from tessera.sources.dense import item_matrix_from_lines, model_from_dense, user_matrix_from_lines
from tessera.sources.text_lines import read_ordered_lines

RANK = 4
TOP_K = 10


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "factor_snapshots")


def upsert_factor_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold all versions into the current model and write it as a table keyed by side and id."""
    out = (out_dir or new_work_dir(spark, "current_model")) + "/model"
    model.current_model(_snapshots(spark, data_dir), RANK).repartition("side", "id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_factor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.flag_snapshot_rows(_snapshots(spark, data_dir), RANK)


def _clean(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    return model.clean_version(_snapshots(spark, data_dir), version, RANK).select(
        "side", "id", "features", "model_version"
    )


def merge_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-2 rows upserted into version 1."""
    return model.merge_factors(_clean(spark, data_dir, 1), _clean(spark, data_dir, 2))


def factor_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    old = _clean(spark, data_dir, 1)
    return model.factor_delta(old, model.merge_factors(old, _clean(spark, data_dir, 2)))


def model_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.model_version_diff(_snapshots(spark, data_dir), RANK)


def factor_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.factor_norms(current_vectors(spark, data_dir))


def _side(m: DataFrame, side: str) -> DataFrame:
    return m.where(F.col("side") == side).select("id", "features")


def fill_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.fill_model_gaps(current_vectors(spark, data_dir), RANK)


def transpose_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.transpose_factors(_side(current_vectors(spark, data_dir), "i"), RANK)


def write_user_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write W as dense text and return the written lines, read back from the files."""
    path = path or new_work_dir(spark, "user_matrix") + "/W"
    export.write_user_matrix(_side(current_vectors(spark, data_dir), "u"), path, RANK)
    return read_ordered_lines(spark, path)


def write_item_matrix(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write H as dense text and return the written lines, read back from the files."""
    path = path or new_work_dir(spark, "item_matrix") + "/H"
    export.write_item_matrix(_side(current_vectors(spark, data_dir), "i"), path, RANK)
    return read_ordered_lines(spark, path)


def export_snapshot_matrices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current model as W and H text files; return their lines with the values parsed back."""
    out_dir = out_dir or new_work_dir(spark, "export")
    m = current_vectors(spark, data_dir)
    export.write_model(m, f"{out_dir}/W", f"{out_dir}/H", RANK)

    def lines(name: str) -> DataFrame:
        return read_ordered_lines(spark, f"{out_dir}/{name}").select(
            F.lit(name).alias("matrix"), "line_no", "line",
            F.transform(F.split("line", ","), lambda x: x.cast("double")).alias("values"),
        )

    return lines("W").unionByName(lines("H"))


def read_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_matrix_from_lines(load_table(spark, data_dir, "user_factor_lines"))


def read_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_matrix_from_lines(load_table(spark, data_dir, "item_factor_lines"))


def import_dense_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load dense W and H text into a side-keyed factor table and write it."""
    out = (out_dir or new_work_dir(spark, "imported_model")) + "/model"
    imported = model_from_dense(read_user_matrix(spark, data_dir), read_item_matrix(spark, data_dir))
    imported.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted rating of every (user with a vector, item with a vector) pair."""
    m = current_vectors(spark, data_dir)
    pairs = products.block_product(_side(m, "u"), _side(m, "i"))
    return pairs.select(F.col("row_id").alias("user_id"), F.col("col_id").alias("item_id"), F.col("score").alias("prediction"))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item with a non-zero vector, the ten most cosine-similar other items."""
    items = _side(current_vectors(spark, data_dir), "i").where(F.exists("features", lambda x: x != 0.0))
    top = products.block_product(items, items, k=TOP_K, exclude_self=True, cosine=True)
    return top.select(
        F.col("row_id").alias("item_id"), F.col("rank").cast("int").alias("rank"),
        F.col("col_id").alias("other_item_id"), F.col("score").alias("similarity"),
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the ten most similar items of every item, probing a few k-means clusters instead of all items."""
    items = _side(current_vectors(spark, data_dir), "i").where(F.exists("features", lambda x: x != 0.0))
    top = similarity.approx_similar(items, k=TOP_K)
    return top.select(
        F.col("row_id").alias("item_id"), F.col("rank").cast("int").alias("rank"),
        F.col("col_id").alias("other_item_id"), F.col("score").alias("similarity"),
    )
