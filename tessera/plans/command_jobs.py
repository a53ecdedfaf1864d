"""The training command: parse rating files, train, and write both factor matrices as dense text.

``train_command`` is what the command line runs (see ``tessera.plans.command``):
validate and parse the input lines (quarantining invalid ones), learn the
factors, write ``W`` (one line per user id) and ``H`` (one line per factor), and
keep the per-epoch loss history next to them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import predicted
from tessera.operators.export import write_model
from tessera.operators.training import FitResult, TrainingDiverged, TrainingParams, fit
from tessera.plans.file_jobs import all_rating_lines, item_file_lines, triple_lines
from tessera.session import load_table, new_work_dir
from tessera.sources.dense import read_item_matrix, read_user_matrix
from tessera.sources.item_files import judge_item_lines
from tessera.sources.mixed import is_item_file
from tessera.sources.text_lines import read_numbered_lines
from tessera.sources.triples import judge_triple_lines

log = logging.getLogger(__name__)

DEFAULT = TrainingParams(rank=4, num_blocks=4, epochs=3, beta=0.6, lam=0.1, seed=42)
QUARANTINE_DDL = "file string, line_no bigint, line string, reason string"


@dataclass
class CommandOutcome:
    result: FitResult
    ratings_path: str
    quarantine_path: str
    w_path: str
    h_path: str
    history_path: str

    def factors(self) -> DataFrame:
        return self.result.factors()


def validate_lines(lines: DataFrame, out_dir: str, layout: str = "auto") -> tuple[str, str]:
    """Parse ``(file, line_no, line)`` rows; write valid ratings and the quarantine under ``out_dir``.

    ``layout`` is ``'triples'``, ``'item_files'`` or ``'auto'`` (chosen per file by name).
    """
    if layout == "triples":
        item_part, triple_part = None, lines
    elif layout == "item_files":
        item_part, triple_part = lines, None
    else:
        item_part, triple_part = lines.where(is_item_file("file")), lines.where(~is_item_file("file"))
    judged = []
    if triple_part is not None:
        j = judge_triple_lines(triple_part, "file", "line")
        judged.append(j.select("file", "line_no", "line", F.col("blank").alias("skip"), "reason",
                               "user_id", "item_id", "rating"))
    if item_part is not None:
        j = judge_item_lines(item_part, "file", "line")
        judged.append(j.select("file", "line_no", "line", "skip", "reason", "user_id", "item_id", "rating"))
    all_judged = judged[0] if len(judged) == 1 else judged[0].unionByName(judged[1])
    klass = F.when(F.col("skip"), "skipped").when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    all_judged.withColumn("_class", klass).write.mode("overwrite").partitionBy("_class").parquet(f"{out_dir}/judged")
    base = lines.sparkSession.read.parquet(f"{out_dir}/judged")
    ratings_path, quarantine_path = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    base.where(F.col("_class") == "valid").select("file", "line_no", "user_id", "item_id", "rating").write.mode(
        "overwrite"
    ).parquet(ratings_path)
    base.where(F.col("_class") == "quarantined").select("file", "line_no", "line", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return ratings_path, quarantine_path


def train_command(
    lines: DataFrame,
    params: TrainingParams,
    w_path: str,
    h_path: str,
    out_dir: str,
    layout: str = "auto",
) -> CommandOutcome:
    """Validate, parse, train and export; raises ``TrainingDiverged`` on a non-finite loss or factor."""
    spark = lines.sparkSession
    params.validate()
    if w_path == h_path:
        raise ValueError("the W and H paths must differ")
    ratings_path, quarantine_path = validate_lines(lines, out_dir, layout)
    ratings = spark.read.parquet(ratings_path).select("user_id", "item_id", "rating")
    result = fit(ratings, params, run_dir=f"{out_dir}/run")
    history_path = f"{out_dir}/history"
    result.history().coalesce(1).write.mode("overwrite").parquet(history_path)
    write_model(result.factors(), w_path, h_path, params.rank)
    return CommandOutcome(result, ratings_path, quarantine_path, w_path, h_path, history_path)


def train_files(
    spark: SparkSession, input_path: str, w_path: str, h_path: str, params: TrainingParams,
    out_dir: str | None = None,
) -> CommandOutcome:
    """The command on files: a triples CSV, a folder of per-item files, or a mix."""
    lines = read_numbered_lines(spark, input_path, file_col="file")
    return train_command(lines, params, w_path, h_path, out_dir or new_work_dir(spark, "train"), "auto")


def _outputs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    out_dir = new_work_dir(spark, name)
    return out_dir, f"{out_dir}/W", f"{out_dir}/H"


def train_from_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir, w, h = _outputs(spark, "train_from_triples")
    lines = triple_lines(spark, data_dir).select(F.col("file_name").alias("file"), "line_no", "line")
    return train_command(lines, DEFAULT, w, h, out_dir, "triples").factors()


def train_from_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir, w, h = _outputs(spark, "train_from_item_files")
    lines = item_file_lines(spark, data_dir).select(F.col("path").alias("file"), "line_no", "line")
    return train_command(lines, DEFAULT, w, h, out_dir, "item_files").factors()


def train_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir, w, h = _outputs(spark, "train_from_path")
    return train_command(all_rating_lines(spark, data_dir), DEFAULT, w, h, out_dir, "auto").factors()


def score_written_model(ratings: DataFrame, w_path: str, h_path: str) -> DataFrame:
    """``(n, mse)`` of the dense matrices at ``w_path``/``h_path`` on ``ratings`` (absent ids predict 0)."""
    spark = ratings.sparkSession
    w = read_user_matrix(spark, w_path).select(F.col("id").alias("user_id"), F.col("features").alias("w"))
    h = read_item_matrix(spark, h_path).select(F.col("id").alias("item_id"), F.col("features").alias("h"))
    joined = ratings.join(w, "user_id", "left").join(h, "item_id", "left")
    p = predicted("w", "h")
    return joined.agg(F.count("*").alias("n"), F.avg((F.col("rating") - p) * (F.col("rating") - p)).alias("mse"))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the triples, read W and H back from the written files and score the same ratings."""
    out_dir, w, h = _outputs(spark, "train_and_score")
    lines = triple_lines(spark, data_dir).select(F.col("file_name").alias("file"), "line_no", "line")
    try:
        outcome = train_command(lines, DEFAULT, w, h, out_dir, "triples")
    except TrainingDiverged as failure:
        log.error("training failed: %s", failure)
        return spark.createDataFrame([], "n bigint, mse double")
    ratings = spark.read.parquet(outcome.ratings_path).select("user_id", "item_id", "rating")
    return score_written_model(ratings, w, h)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per ``run_id``: whether the request can run, and the first failing rule."""
    reason = (
        F.when(F.col("num_factors") < 1, "num_factors")
        .when(F.col("num_workers") < 1, "num_workers")
        .when(F.col("num_itrns") < 1, "num_itrns")
        .when(F.col("beta_value").isNull() | (F.col("beta_value") <= 0), "beta_value")
        .when(F.col("lambda_value").isNull() | (F.col("lambda_value") < 0), "lambda_value")
        .when(F.col("w_path") == F.col("h_path"), "paths")
    )
    return requests.dropDuplicates(["run_id"]).select(
        "run_id", reason.isNull().alias("valid"), reason.alias("reason")
    )


def validate_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(load_table(spark, data_dir, "run_configs"))
