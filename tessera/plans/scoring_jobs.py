"""Jobs that score the current model against the clean ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import predicted
from tessera.operators import explanations, fold_in, products, scoring
from tessera.plans.inputs import clean_ratings, current_vectors
from tessera.plans.log_jobs import latest_cells
from tessera.session import checkpointed, load_table
from tessera.sources.dense import item_matrix_from_lines, user_matrix_from_lines
from tessera.sources.triples import parse_triple_lines

TOP_K = 10
#: From this rating on, a user liked the item.
LIKED = 4.0
RANK = 4
LAMBDA = 0.1


def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(spark, data_dir).select("event_id", "user_id", "item_id", "rating")


def attach_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    attached = scoring.attach_factors(_r(spark, data_dir), current_vectors(spark, data_dir))
    return attached.select("event_id", "rating", "w", "h")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predict(_r(spark, data_dir), current_vectors(spark, data_dir)).select(
        "event_id", "prediction", "residual"
    )


def nonzero_squared_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.nonzero_squared_loss(_r(spark, data_dir), current_vectors(spark, data_dir))


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.reconstruction_error(_r(spark, data_dir), current_vectors(spark, data_dir))


def error_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.error_by_user(_r(spark, data_dir), current_vectors(spark, data_dir))


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.error_by_item(_r(spark, data_dir), current_vectors(spark, data_dir))


def error_by_rating_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.error_by_rating_value(_r(spark, data_dir), current_vectors(spark, data_dir))


def error_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.error_by_degree(_r(spark, data_dir), current_vectors(spark, data_dir))


def unscored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.unscored_ratings(_r(spark, data_dir), current_vectors(spark, data_dir))


def sampled_reconstruction_error(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Mean squared error estimated from a Bernoulli sample of the ratings.

    The sample is drawn with a hash of the event id, so it is uniform,
    reproducible and independent of partitioning; the model is joined to the
    sampled rows only.
    """
    r = _r(spark, data_dir)
    u = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit("sample"), F.col("event_id").cast("string")), 256), 1, 13), 16, 10).cast("double")
    sample = r.where(u / F.lit(float(16 ** 13)) < F.lit(fraction))
    scored = scoring.scored(sample, current_vectors(spark, data_dir))
    return scored.agg(F.count("*").alias("n_sampled"), F.avg(scoring.squared_error()).alias("mse_estimate"))


def recommend_top_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For each user with a vector and a rating, the ``k`` best-scored items the user has not rated."""
    r = _r(spark, data_dir)
    m = current_vectors(spark, data_dir)
    users = m.where(F.col("side") == "u").select("id", "features").join(
        r.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi"
    )
    items = m.where(F.col("side") == "i").select("id", "features")
    rated = r.select(F.col("user_id").alias("row_id"), F.col("item_id").alias("col_id")).distinct()
    top = products.block_product(users, items, k=k, exclude=rated)
    return top.select(
        F.col("row_id").alias("user_id"), F.col("rank").cast("int").alias("rank"),
        F.col("col_id").alias("item_id"), F.col("score"),
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommended item with the liked item that it resembles most; only a user's newest rating of an item counts."""
    recommended = checkpointed(recommend_top_k(spark, data_dir).select("user_id", "rank", "item_id"))
    liked = latest_cells(clean_ratings(spark, data_dir)).where(F.col("rating") >= LIKED).select("user_id", "item_id")
    items = current_vectors(spark, data_dir).where("side = 'i'").select("id", "features")
    return explanations.most_similar_liked(recommended, liked, items)


def score_dense_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dense W and H text matrices by their mean squared error on the triples ratings.

    Rows whose prediction is not finite (a NaN in a vector) are counted apart
    and left out of the mean.
    """
    ratings = parse_triple_lines(load_table(spark, data_dir, "triple_lines"))
    w = user_matrix_from_lines(load_table(spark, data_dir, "user_factor_lines")).select(
        F.col("id").alias("user_id"), F.col("features").alias("w")
    )
    h = item_matrix_from_lines(load_table(spark, data_dir, "item_factor_lines")).select(
        F.col("id").alias("item_id"), F.col("features").alias("h")
    )
    joined = ratings.join(w, "user_id", "left").join(h, "item_id", "left")
    p = predicted("w", "h")
    finite = ~F.isnan(p) & (F.abs(p) < F.lit(float("inf")))
    err = (F.col("rating") - p) * (F.col("rating") - p)
    return joined.agg(
        F.count("*").alias("n"),
        F.count(F.when(~finite, 1)).alias("n_nonfinite"),
        F.avg(F.when(finite, err)).alias("mse"),
    )


def validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dense W and H text matrices on the triples ratings, with the ratings of repeated cells summed.

    Matrices whose vectors differ in length are refused.
    """
    w = user_matrix_from_lines(load_table(spark, data_dir, "user_factor_lines"))
    h = item_matrix_from_lines(load_table(spark, data_dir, "item_factor_lines"))
    model = w.select(F.lit("u").alias("side"), "id", "features").unionByName(h.select(F.lit("i").alias("side"), "id", "features"))
    scoring.require_equal_ranks(model)
    return scoring.summed_cell_error(parse_triple_lines(load_table(spark, data_dir, "triple_lines")), model)


def fold_in_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for the users and items that have ratings but no vector in the current model."""
    return fold_in.fold_in(_r(spark, data_dir), current_vectors(spark, data_dir), RANK, LAMBDA)
