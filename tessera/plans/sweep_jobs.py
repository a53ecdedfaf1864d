"""Jobs over training requests: run every valid request, or choose the best one on held-out ratings.

All requests train together through :func:`tessera.operators.training_grid.fit_grid`,
so the Spark job count follows the longest request, not the sum of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import predicted
from tessera.operators.export import write_model
from tessera.operators.training import TrainingParams
from tessera.operators.training_grid import fit_grid
from tessera.plans.command_jobs import validate_requests
from tessera.plans.file_jobs import all_rating_lines
from tessera.plans.training_jobs import split_ratings
from tessera.session import load_table, new_work_dir
from tessera.sources.mixed import parse_rating_lines

SEED = 42
RATINGS_ROOT = "data/ratings/"


def valid_requests(spark: SparkSession, data_dir: str) -> list:
    """The valid requests (first copy of each run_id) as Rows."""
    requests = load_table(spark, data_dir, "run_configs").dropDuplicates(["run_id"])
    valid = validate_requests(requests).where("valid").select("run_id")
    return requests.join(valid, "run_id").orderBy("run_id").collect()


def request_params(row) -> TrainingParams:
    return TrainingParams(rank=row["num_factors"], num_blocks=row["num_workers"], epochs=row["num_itrns"],
                          beta=row["beta_value"], lam=row["lambda_value"], seed=SEED)


def _replicate(df: DataFrame, run_ids: list) -> DataFrame:
    return df.withColumn("run_id", F.explode(F.array(*[F.lit(r).cast("bigint") for r in run_ids])))


def _scored(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """Ratings with ``(run_id, ...)`` scored by each run's own vectors; absent vectors predict 0."""
    w = factors.where(F.col("side") == "u").select("run_id", F.col("id").alias("user_id"), F.col("features").alias("w"))
    h = factors.where(F.col("side") == "i").select("run_id", F.col("id").alias("item_id"), F.col("features").alias("h"))
    joined = ratings.join(w, ["run_id", "user_id"], "left").join(h, ["run_id", "item_id"], "left")
    p = predicted("w", "h")
    return joined.withColumn("_se", (F.col("rating") - p) * (F.col("rating") - p))


def select_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of every valid request trained on the same training rows; the best one flagged."""
    requests = valid_requests(spark, data_dir)
    runs = {row["run_id"]: request_params(row) for row in requests}
    train_rows, test_rows = split_ratings(spark, data_dir)
    grid = fit_grid(_replicate(train_rows, list(runs)), runs)
    errors = _scored(_replicate(test_rows, list(runs)), grid.factors()).groupBy("run_id").agg(
        F.avg("_se").alias("test_mse")
    )
    flags = spark.createDataFrame([(r, grid.runs[r].diverged) for r in runs], "run_id bigint, diverged boolean")
    joined = flags.join(errors, "run_id", "left").select(
        "run_id", F.when(~F.col("diverged"), F.col("test_mse")).alias("test_mse"), "diverged"
    )
    # One row per request: the ranking window sees only the handful of requests.
    best = F.row_number().over(Window.orderBy(F.col("test_mse").asc_nulls_last(), "run_id")) == 1
    return joined.withColumn("is_best", best & F.col("test_mse").isNotNull())


def _input_prefixes(file_col: str):
    """The file path and every folder prefix of it (``a/``, ``a/b/``...), to match request inputs by equality."""
    parts = F.split(F.col(file_col), "/")
    folders = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - F.lit(1), F.lit(1))),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
    )
    return F.array_union(F.array(F.col(file_col)), F.when(F.size(parts) > 1, folders).otherwise(F.array()))


def run_config_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid request as its own training command on the files it names.

    Request inputs are paths under the ratings root; a path ending in ``/`` is a
    folder. Requests whose input names no stored file are reported as
    ``missing_input``. Each trained request writes its W and H under ``out_dir``.
    Returns ``(run_id, input_path, status, n_ratings, epochs_run, final_loss, mse)``.
    """
    out_dir = out_dir or new_work_dir(spark, "run_config_sweep")
    requests = valid_requests(spark, data_dir)
    wanted = spark.createDataFrame(
        [(r["run_id"], r["input_path"][len(RATINGS_ROOT):] if r["input_path"].startswith(RATINGS_ROOT) else r["input_path"])
         for r in requests],
        "run_id bigint, target string",
    )
    lines = all_rating_lines(spark, data_dir).withColumn("target", F.explode(_input_prefixes("file")))
    # ``wanted`` holds one row per request.
    matched = lines.join(F.broadcast(wanted), "target").select("run_id", "file", "line_no", "line")
    # Several requests may read a file; its lines are parsed once.
    parsed = parse_rating_lines(matched.select("file", "line_no", "line").distinct(), "file", "line").alias("p")
    ratings = parsed.join(matched.select("run_id", "file", "line_no"), ["file", "line_no"]).select(
        "run_id", "user_id", "item_id", "rating"
    )
    ratings_path = f"{out_dir}/ratings"
    ratings.write.mode("overwrite").partitionBy("run_id").parquet(ratings_path)
    stored = spark.read.parquet(ratings_path)
    sizes = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
    runs = {r["run_id"]: request_params(r) for r in requests if sizes.get(r["run_id"], 0) > 0}
    report = []
    if runs:
        grid = fit_grid(stored.where(F.col("run_id").isin(list(runs))), runs, f"{out_dir}/grid")
        factors = grid.factors()
        mse = {r["run_id"]: r["mse"] for r in _scored(stored, factors).groupBy("run_id").agg(F.avg("_se").alias("mse")).collect()}
        history = {(r["run_id"], r["epoch"]): r["loss"] for r in grid.history().collect()}
        for row in requests:
            r = row["run_id"]
            if r not in runs:
                continue
            run = grid.runs[r]
            if not run.diverged:
                model = factors.where(F.col("run_id") == F.lit(r)).select("side", "id", "features")
                write_model(model, f"{out_dir}/{row['w_path']}", f"{out_dir}/{row['h_path']}", run.params.rank)
            report.append((r, row["input_path"], "diverged" if run.diverged else "trained", sizes[r], run.epochs_run,
                           history.get((r, run.epochs_run)), None if run.diverged else mse.get(r)))
    for row in requests:
        if row["run_id"] not in runs:
            report.append((row["run_id"], row["input_path"], "missing_input", 0, 0, None, None))
    ddl = "run_id bigint, input_path string, status string, n_ratings bigint, epochs_run int, final_loss double, mse double"
    return spark.createDataFrame(report, ddl)
