"""Scoring a factor model against ratings.

A model is a DataFrame ``(side, id, features)`` with side ``'u'`` (user vectors)
or ``'i'`` (item vectors). Predictions are dot products; where a rating's user
or item has no vector the prediction is 0. Ratings are joined to the two
sides with equi-joins, so the full product ``W·H`` is never formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import dot, predicted
from tessera.operators.prepare import sum_duplicates


def user_vectors(model: DataFrame, name: str = "w") -> DataFrame:
    return model.where(F.col("side") == "u").select(F.col("id").alias("user_id"), F.col("features").alias(name))


def item_vectors(model: DataFrame, name: str = "h") -> DataFrame:
    return model.where(F.col("side") == "i").select(F.col("id").alias("item_id"), F.col("features").alias(name))


def attach_factors(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Ratings whose user and item both have vectors, with ``w`` and ``h`` attached (inner joins)."""
    return ratings.join(user_vectors(model), "user_id").join(item_vectors(model), "item_id")


def predict(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Attached ratings with ``prediction = w·h`` and ``residual = rating - prediction``."""
    attached = attach_factors(ratings, model)
    return attached.withColumn("prediction", dot("w", "h")).withColumn(
        "residual", F.col("rating") - F.col("prediction")
    )


def scored(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Every rating with ``p`` (0 when a vector is missing) and ``has_user``/``has_item`` flags."""
    joined = ratings.join(user_vectors(model), "user_id", "left").join(item_vectors(model), "item_id", "left")
    return joined.select(
        *ratings.columns,
        predicted("w", "h").alias("p"),
        F.col("w").isNotNull().alias("has_user"),
        F.col("h").isNotNull().alias("has_item"),
    )


def squared_error():
    return (F.col("rating") - F.col("p")) * (F.col("rating") - F.col("p"))


def reconstruction_error(ratings: DataFrame, model: DataFrame, duplicates: str = "keep") -> DataFrame:
    """One row ``(n, mse)``: mean of ``(rating - p)²`` over all rating rows, zeros included.

    With ``duplicates='sum'`` every row counts with the sum of all ratings of its cell.
    """
    if duplicates == "sum":
        return summed_cell_error(ratings, model).select(F.col("n_lines").alias("n"), "mse")
    if duplicates != "keep":
        raise ValueError("duplicates must be 'keep' or 'sum'")
    return scored(ratings, model).agg(F.count("*").alias("n"), F.avg(squared_error()).alias("mse"))


def summed_cell_error(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """One row ``(n_lines, n_cells, n_nonfinite, mse)``, as a sparse matrix built from the ratings would be scored.

    Such a matrix holds the sum of a cell's ratings, yet every rating row is scored, so a
    cell of three rows counts three times. Rows whose prediction is not finite are counted
    and left out of ``mse``, which is null if no row remains. The ratings are summed before
    they meet the vectors, so a cell crosses the joins once.
    """
    cells = scored(sum_duplicates(ratings), model)
    usable = ~F.isnan("p") & (F.abs("p") < F.lit(float("inf")))
    lines = F.coalesce(F.sum("n_lines"), F.lit(0))
    counted = F.sum(F.when(usable, F.col("n_lines")))
    return cells.agg(
        lines.alias("n_lines"), F.count("*").alias("n_cells"), (lines - F.coalesce(counted, F.lit(0))).alias("n_nonfinite"),
        (F.sum(F.when(usable, F.col("n_lines") * squared_error())) / counted).alias("mse"),
    )


def require_equal_ranks(model: DataFrame) -> None:
    """Raise ``ValueError`` unless all vectors of ``model`` have the same number of values."""
    found = model.agg(F.min(F.size("features")).alias("least"), F.max(F.size("features")).alias("most")).first()
    if found["least"] != found["most"]:
        raise ValueError(f"vectors have between {found['least']} and {found['most']} values; a model needs equal ranks")


def reconstruction_error_pair(ratings: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row ``(n, mse_before, mse_after)`` for two models in a single pass over the ratings."""
    both = before.join(
        after.select("side", "id", F.col("features").alias("after")), ["side", "id"], "full"
    )
    w = both.where(F.col("side") == "u").select(
        F.col("id").alias("user_id"), F.col("features").alias("w0"), F.col("after").alias("w1")
    )
    h = both.where(F.col("side") == "i").select(
        F.col("id").alias("item_id"), F.col("features").alias("h0"), F.col("after").alias("h1")
    )
    joined = ratings.join(w, "user_id", "left").join(h, "item_id", "left")
    p0 = predicted("w0", "h0")
    p1 = predicted("w1", "h1")
    r = F.col("rating")
    return joined.agg(
        F.count("*").alias("n"),
        F.avg((r - p0) * (r - p0)).alias("mse_before"),
        F.avg((r - p1) * (r - p1)).alias("mse_after"),
    )


def nonzero_squared_loss(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """One row ``(n, loss)``: the sum of ``(rating - p)²`` over ratings that are not 0."""
    s = scored(ratings.where(F.col("rating") != 0.0), model)
    return s.agg(F.count("*").alias("n"), F.coalesce(F.sum(squared_error()), F.lit(0.0)).alias("loss"))


def rating_gradients(ratings: DataFrame, model: DataFrame, lam: float) -> DataFrame:
    """Per rating, the gradient of its regularized squared error w.r.t. its user and item vectors.

    ``grad_w = -2e·h + (2λ/N_u)·w`` and ``grad_h = -2e·w + (2λ/N_i)·h`` with
    ``e = rating - w·h`` and ``N`` the rating counts of the user and the item.
    """
    nu = ratings.groupBy("user_id").agg(F.count("*").alias("n_u"))
    ni = ratings.groupBy("item_id").agg(F.count("*").alias("n_i"))
    attached = attach_factors(ratings, model).join(nu, "user_id").join(ni, "item_id")
    m = F.lit(-2.0) * (F.col("rating") - dot("w", "h"))
    cu = F.lit(2.0 * lam) / F.col("n_u")
    ci = F.lit(2.0 * lam) / F.col("n_i")
    return attached.select(
        *ratings.columns,
        F.zip_with("h", "w", lambda hf, wf: m * hf + cu * wf).alias("grad_w"),
        F.zip_with("w", "h", lambda wf, hf: m * wf + ci * hf).alias("grad_h"),
    )


def _group_error(s: DataFrame, key: str) -> DataFrame:
    return s.groupBy(key).agg(F.count("*").alias("n"), F.avg(squared_error()).alias("mse"))


def error_by_user(ratings: DataFrame, model: DataFrame) -> DataFrame:
    s = scored(ratings, model)
    return s.groupBy("user_id").agg(
        F.count("*").alias("n"), F.avg(squared_error()).alias("mse"), F.bool_or("has_user").alias("has_vector")
    )


def error_by_item(ratings: DataFrame, model: DataFrame) -> DataFrame:
    s = scored(ratings, model)
    return s.groupBy("item_id").agg(
        F.count("*").alias("n"), F.avg(squared_error()).alias("mse"), F.bool_or("has_item").alias("has_vector")
    )


def error_by_rating_value(ratings: DataFrame, model: DataFrame) -> DataFrame:
    s = scored(ratings, model)
    return s.groupBy("rating").agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_prediction"), F.avg(squared_error()).alias("mse")
    )


def error_by_degree(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Error by user-degree bucket ``floor(log2(degree))``.

    Per-user sums are aggregated first (a partial aggregate per user), so a
    heavy user never forms one large group.
    """
    s = scored(ratings, model)
    per_user = s.groupBy("user_id").agg(F.count("*").alias("deg"), F.sum(squared_error()).alias("sse"))
    bucket = (F.floor(F.log2(F.col("deg")))).cast("int")
    # log2 of an exact power of two is exact in double arithmetic, so no bucket edge shifts.
    return per_user.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("n_users"),
        F.sum("deg").alias("n_ratings"),
        (F.sum("sse") / F.sum("deg")).alias("mse"),
    )


def unscored_ratings(ratings: DataFrame, model: DataFrame) -> DataFrame:
    """Counts of ratings whose user, item or both have no vector in the model."""
    s = scored(ratings, model)
    return s.agg(
        F.count("*").alias("n"),
        F.count(F.when(~F.col("has_user"), 1)).alias("n_user_missing"),
        F.count(F.when(~F.col("has_item"), 1)).alias("n_item_missing"),
        F.count(F.when(~F.col("has_user") & ~F.col("has_item"), 1)).alias("n_both_missing"),
    )
