"""DSGD training: ``epochs × B`` sub-epochs over a persisted, blocked rating table.

A run lives in one folder of the shared checkpoint file system:

* ``input`` – the training ratings as given, written once so that indexing,
  blocking and range sampling do not each recompute them;
* ``ratings/stratum=s`` – the blocked ratings as an external table partitioned
  by stratum and bucketed by block, so each sub-epoch scans only its own stratum
  and every block's ratings reach their task without a shuffle: across the
  whole run only the factor rows move between tasks. They are stored in the order of
  their updates, many to a row, so that no sub-epoch has to order them again;
* ``state/e0`` – the starting factors with each id's block and degree;
* ``state/e<epoch>_s<stratum>`` – the factor state written by each sub-epoch,
  with one statistics row per block, optional trace rows, and its duration in the
  file ``_seconds``, so that times survive a restart.

Writing the state after each sub-epoch cuts the lineage and lets a lost
executor cost at most one sub-epoch. When a stopped run is resumed, a
sub-epoch counts as done when its committed statistics rows account for every
rating of its stratum and its factor rows for every id; the run continues
after the longest such prefix of the schedule, and a partly written state
folder is simply overwritten, so no update is applied twice or lost.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.vectors import seeded_vector
from tessera.operators.blocking import blocked_sides
from tessera.operators.sgd import LEVELS_DDL, PACKED, PACKS_DDL, STATE_DDL, WIDE_LEVEL, SubEpoch, block_kernel, number_levels, pack_ratings
from tessera.session import new_work_dir, read_note, ship_package, write_note

RATINGS_COLUMNS = {"row_block": "int", "slot": "int", "pack": "bigint", "n": "int", **dict.fromkeys(PACKED, "binary")}
STATS_COLUMNS = ["epoch", "stratum", "loss", "n_updates", "n_nonfinite", "delta_w", "delta_h"]


class TrainingDiverged(RuntimeError):
    """A loss or a factor value became NaN or infinite."""


@dataclass(frozen=True)
class TrainingParams:
    rank: int
    num_blocks: int
    epochs: int
    beta: float
    lam: float
    seed: int = 42
    tol: float | None = None

    def validate(self) -> None:
        if self.rank < 1 or self.num_blocks < 1 or self.epochs < 1:
            raise ValueError("rank, num_blocks and epochs must be at least 1")
        if self.beta is None or not self.beta > 0:
            raise ValueError("beta must be above 0")
        if self.lam is None or self.lam < 0:
            raise ValueError("lambda must not be negative")


def state_path(run_dir: str, epoch: int, stratum: int) -> str:
    return f"{run_dir}/state/e0" if epoch == 0 else f"{run_dir}/state/e{epoch}_s{stratum}"


@dataclass
class FitResult:
    """Outcome of a run: final factors, per-epoch history and the run folder."""

    spark: SparkSession
    run_dir: str
    params: TrainingParams
    epochs_run: int = 0
    diverged: bool = False
    completed: list = field(default_factory=list)
    stats: dict = field(default_factory=dict)

    def final_state(self) -> str:
        return state_path(self.run_dir, *self.completed[-1]) if self.completed else state_path(self.run_dir, 0, 0)

    def factors(self) -> DataFrame:
        """``(side, id, features)`` after the last completed sub-epoch."""
        return factor_state(self.spark, self.final_state())

    def ratings(self) -> DataFrame:
        """``(user_id, item_id, rating, event_id)`` as the run stored them before training."""
        return self.spark.read.parquet(f"{self.run_dir}/input")

    def counted_factors(self) -> DataFrame:
        """``(side, id, features, n)``: the factors and how many ratings each id has been trained on."""
        return self.spark.read.schema(STATE_DDL).parquet(self.final_state()).where("kind = 'f'").select("side", "id", "features", "n")

    def throughput(self) -> DataFrame:
        """Per completed sub-epoch: its ratings, those of its longest block, its seconds and ratings per second.

        The longest block is what has to run in sequence, however many machines there are.
        """
        blocks = self.spark.read.parquet(f"{self.run_dir}/ratings").groupBy("stratum", "row_block").agg(F.sum("n").alias("_n"))
        sizes = blocks.groupBy("stratum").agg(F.sum("_n").alias("n_ratings"), F.max("_n").alias("n_longest"))
        times = self.spark.createDataFrame([(*key, self.stats[key]["seconds"]) for key in self.completed], "epoch int, stratum int, seconds double")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_ratings", "n_longest")]
        timed = times.join(sizes, "stratum", "left").select("epoch", "stratum", *counts, "seconds")
        return timed.withColumn("ratings_per_second", F.col("n_ratings") / F.col("seconds"))

    def state_after_epoch(self, epoch: int) -> DataFrame:
        """Factors at the end of ``epoch``; epoch 0 gives the starting vectors."""
        return factor_state(self.spark, state_path(self.run_dir, epoch, self.params.num_blocks - 1))

    def sub_epoch_stats(self) -> DataFrame:
        """One row per completed sub-epoch: loss, updates, non-finite values and factor movement."""
        rows = [tuple(self.stats[k][c] for c in STATS_COLUMNS) for k in self.completed]
        ddl = "epoch int, stratum int, loss double, n_updates bigint, n_nonfinite bigint, delta_w double, delta_h double"
        return self.spark.createDataFrame(rows, ddl)

    def history(self) -> DataFrame:
        """``(epoch, n_updates, loss, delta_w, delta_h)`` for every fully completed epoch."""
        return loss_history(self.sub_epoch_stats(), self.params.num_blocks)

    def trace(self, epoch: int = 1) -> DataFrame:
        """Per-rating trace rows of ``epoch`` (the run must have been traced for it)."""
        paths = [state_path(self.run_dir, e, s) for (e, s) in self.completed if e == epoch]
        df = self.spark.read.schema(STATE_DDL).parquet(*paths)
        return df.where(F.col("kind") == "t").select(
            "event_id", "stratum", "row_block", "step", "epsilon", "residual", "w_after", "h_after"
        )


def factor_state(spark: SparkSession, path: str) -> DataFrame:
    state = spark.read.schema(STATE_DDL).parquet(path)
    return state.where(F.col("kind") == "f").select("side", "id", "features")


def loss_history(stats: DataFrame, num_blocks: int) -> DataFrame:
    """Per complete epoch: updates and loss summed over its strata, deltas of its last stratum."""
    last = F.col("stratum") == F.lit(num_blocks - 1)
    per_epoch = stats.groupBy("epoch").agg(
        F.sum("n_updates").alias("n_updates"),
        F.sum("loss").alias("loss"),
        F.max(F.when(last, F.col("delta_w"))).alias("delta_w"),
        F.max(F.when(last, F.col("delta_h"))).alias("delta_h"),
        F.count("*").alias("_strata"),
    )
    return per_epoch.where(F.col("_strata") == F.lit(num_blocks)).drop("_strata")


def convergence(history: DataFrame, tol: float = 1e-5) -> DataFrame:
    """Signed stop test: converged when neither delta fell by more than ``tol`` since the previous epoch.

    The previous deltas of epoch 1 are taken as 1e9, so growing deltas count as converged.
    """
    ordered = Window.orderBy("epoch")
    prev_w = F.lag("delta_w", 1, 1e9).over(ordered)
    prev_h = F.lag("delta_h", 1, 1e9).over(ordered)
    converged = ((prev_w - F.col("delta_w")) <= F.lit(tol)) & ((prev_h - F.col("delta_h")) <= F.lit(tol))
    return history.select("epoch", "delta_w", "delta_h", converged.alias("converged"))


def _prepare(
    spark: SparkSession, ratings: DataFrame, params: TrainingParams, run_dir: str,
    initial: DataFrame | None = None,
) -> None:
    """Count, index and block the ratings; write the starting factors and the ratings by stratum."""
    B = params.num_blocks
    if "event_id" not in ratings.columns:
        ratings = ratings.withColumn("event_id", F.lit(0).cast("bigint"))
    # Written once: the side tables, the range sampling and the blocked table all read
    # the ratings, and the input may be a costly cleaning of a raw log.
    ratings.select("user_id", "item_id", "rating", "event_id").write.mode("overwrite").parquet(f"{run_dir}/input")
    ratings = spark.read.parquet(f"{run_dir}/input")
    numbered = blocked_sides(ratings, B)
    sides = numbered.select("side", "id", "blk", "n")
    seeded = seeded_vector(params.seed, F.col("side"), F.col("id"), params.rank)
    if initial is None:
        start = seeded
    else:
        earlier = F.col("n") if "n" in initial.columns else F.lit(0)
        given = initial.select("side", "id", F.col("features").alias("_start"), earlier.alias("_earlier"))
        sides = sides.join(given, ["side", "id"], "left").withColumn("n", F.col("n") + F.coalesce("_earlier", F.lit(0)))
        start = F.coalesce(F.col("_start"), seeded)
    init = sides.select(F.lit("f").alias("kind"), "side", "id", "blk", "n", start.alias("features"))
    init_state = spark.createDataFrame([], STATE_DDL).unionByName(init, allowMissingColumns=True)
    init_path = state_path(run_dir, 0, 0)
    init_state.write.mode("overwrite").parquet(init_path)

    # An id's place among the ascending ids of its block.
    place = F.when(F.col("side") == "u", F.expr(f"idx div {B}")).otherwise(F.expr(f"idx - (blk * n_ids + {B - 1}) div {B}")).cast("int")
    u = numbered.where(F.col("side") == "u").select(F.col("id").alias("user_id"), F.col("blk").alias("row_block"), place.alias("user"))
    i = numbered.where(F.col("side") == "i").select(F.col("id").alias("item_id"), F.col("blk").alias("col_block"), place.alias("item"), "n")
    blocked = ratings.join(u, "user_id").join(i.drop("n"), "item_id").select(
        (F.col("row_block") * F.lit(B) + F.col("col_block")).alias("block"), "user", "item", "rating", "event_id"
    )
    ship_package(spark)
    in_order = blocked.repartitionById(B * B, "block").sortWithinPartitions("block", "user", "item", "rating", "event_id")
    busy = busy_items(i, B)
    by_level = in_order.mapInArrow(lambda batches: number_levels(batches, busy), LEVELS_DDL).sortWithinPartitions("block", "level", "position")
    row, col = F.expr(f"block div {B}").cast("int"), F.col("block") % F.lit(B)
    packs = by_level.mapInArrow(pack_ratings, PACKS_DDL).withColumn("row_block", row).withColumn(
        "stratum", F.pmod(col - F.col("row_block"), F.lit(B)).cast("int")
    ).withColumn("slot", block_slot("row_block", B))
    (
        packs.select(*RATINGS_COLUMNS, "stratum")
        .write.mode("overwrite")
        .partitionBy("stratum")
        .bucketBy(B, "slot")
        .option("path", f"{run_dir}/ratings")
        .saveAsTable(ratings_table(run_dir))
    )


def busy_items(items: DataFrame, num_blocks: int) -> dict[int, list[int]]:
    """Per block, the ascending items whose many ratings would leave few ratings to a level of it.

    A block holds about ``1/B²`` of the ratings and ``1/B`` of an item's, so there are fewer than ``WIDE_LEVEL * B`` such items.
    """
    total = items.agg(F.sum("n")).first()[0] or 0
    found = items.where(F.col("n") * F.lit(WIDE_LEVEL * num_blocks) > F.lit(total)).select("col_block", "item").orderBy("item").collect()
    return {row * num_blocks + col: [i for c, i in found if c == col] for row in range(num_blocks) for col in {c for c, _ in found}}


_SLOTS: dict = {}


def slot_values(spark: SparkSession, num_blocks: int) -> list[int]:
    """For each block r, a small integer whose bucket under Spark's hash partitioning is r.

    Bucketing the ratings on these values maps block r to bucket r, one block per task.
    """
    if num_blocks not in _SLOTS:
        found: dict = {}
        start = 0
        while len(found) < num_blocks:
            span = 64 * num_blocks
            rows = spark.range(start, start + span).select(
                F.col("id").cast("int").alias("v"), F.pmod(F.hash(F.col("id").cast("int")), F.lit(num_blocks)).alias("b")
            ).groupBy("b").agg(F.min("v").alias("v")).collect()
            for r in rows:
                found.setdefault(int(r["b"]), int(r["v"]))
            start += span
        _SLOTS[num_blocks] = [found[b] for b in range(num_blocks)]
    return _SLOTS[num_blocks]


def block_slot(block_col: str, num_blocks: int):
    spark = SparkSession.getActiveSession()
    values = slot_values(spark, num_blocks)
    pairs = [x for b, v in enumerate(values) for x in (F.lit(b), F.lit(v))]
    return F.element_at(F.create_map(*pairs), F.col(block_col)).cast("int")


def ratings_table(run_dir: str) -> str:
    """Catalog name of a run's blocked-ratings table (an external table in the run folder)."""
    import hashlib

    return "tessera_ratings_" + hashlib.md5(run_dir.encode()).hexdigest()[:16]


def _register_ratings(spark: SparkSession, run_dir: str, B: int) -> None:
    """Re-register a run's bucketed ratings table from its files (after a restart of the application)."""
    name = ratings_table(run_dir)
    if spark.catalog.tableExists(name):
        return
    columns = ", ".join(f"{column} {kind}" for column, kind in RATINGS_COLUMNS.items())
    spark.sql(
        f"CREATE TABLE {name} ({columns}, stratum INT) USING parquet PARTITIONED BY (stratum) "
        f"CLUSTERED BY (slot) INTO {B} BUCKETS LOCATION '{run_dir}/ratings'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _stratum_counts(spark: SparkSession, run_dir: str, B: int) -> list[int]:
    rows = spark.table(ratings_table(run_dir)).groupBy("stratum").agg(F.sum("n").alias("n")).collect()
    counts = [0] * B
    for r in rows:
        counts[int(r["stratum"])] = int(r["n"])
    return counts


def _committed(spark: SparkSession, run_dir: str, counts: list[int], schedule: list) -> dict:
    """Statistics of the sub-epochs whose state folders hold complete results."""
    states = spark.read.schema(STATE_DDL).parquet(f"{run_dir}/state/*")
    init = spark.read.schema(STATE_DDL).parquet(state_path(run_dir, 0, 0)).where(F.col("kind") == "f").count()
    per_sub = (
        states.where(F.col("kind").isin("s", "f"))
        .withColumn("_sub", F.regexp_extract(F.input_file_name(), r"/state/e([0-9]+_s[0-9]+)/", 1))
        .where(F.col("_sub") != "")
        .groupBy("_sub")
        .agg(
            F.count(F.when(F.col("kind") == "f", 1)).alias("_ids"),
            F.collect_list(F.when(F.col("kind") == "s", F.struct("row_block", *SUMMED))).alias("_blocks"),
        )
        .collect()
    )
    found = {}
    for r in per_sub:
        e, st = (int(x) for x in r["_sub"].split("_s"))
        stats = combine_blocks(r["_blocks"])
        if (e, st) in schedule and r["_ids"] == init and stats["n_updates"] == counts[st]:
            found[(e, st)] = dict(stats, epoch=e, stratum=st)
    return found


def _stratum_ratings(spark: SparkSession, run_dir: str, stratum: int) -> DataFrame:
    return spark.table(ratings_table(run_dir)).where(F.col("stratum") == F.lit(stratum)).drop("stratum")


def run_sub_epoch(
    spark: SparkSession, run_dir: str, params: TrainingParams, epoch: int, stratum: int,
    step0: int, prev_state: str, trace: bool = False,
) -> dict:
    """Train the blocks of ``stratum`` in parallel from ``prev_state`` and commit the new state."""
    B = params.num_blocks
    ship_package(spark)
    cfg = SubEpoch(epoch=epoch, stratum=stratum, num_blocks=B, step0=step0, beta=params.beta,
                   lam=params.lam, trace=trace)
    columns = ["slot", "pack", "users", "items", "ratings", "positions", "levels", *(["event_ids"] if trace else [])]
    ratings = _stratum_ratings(spark, run_dir, stratum).select(*columns)
    factors = spark.read.schema(STATE_DDL).parquet(prev_state).where(F.col("kind") == "f")
    key = F.when(F.col("side") == "u", F.col("blk")).otherwise(F.pmod(F.col("blk") - F.lit(stratum), F.lit(B)))
    factors = factors.select("side", "id", "blk", "n", "features", key.cast("int").alias("key")).withColumn(
        "slot", block_slot("key", B)
    )
    # The ratings are read bucketed by slot (block r in bucket r). The factor rows are hash-partitioned on the
    # same slot values, so their union is partitioned by slot already and only the factor rows are shuffled.
    both = factors.drop("key").repartition(B, "slot").unionByName(ratings, allowMissingColumns=True)
    ordered = both.repartition(B, "slot").sortWithinPartitions("slot", F.asc_nulls_first("pack"))
    out = ordered.groupBy("slot").applyInArrow(block_kernel(cfg), STATE_DDL)
    obs = Observation(f"sub_epoch_{epoch}_{stratum}")
    per_block = F.struct("row_block", *SUMMED)
    observed = out.observe(obs, F.collect_list(F.when(F.col("kind") == "s", per_block)).alias("blocks"))
    observed.write.mode("overwrite").parquet(state_path(run_dir, epoch, stratum))
    stats = combine_blocks(obs.get["blocks"])
    stats.update(epoch=epoch, stratum=stratum)
    return stats


SUMMED = ("loss", "n_updates", "n_nonfinite", "delta_w", "delta_h")


def combine_blocks(blocks: list) -> dict:
    """Sum per-block statistics in block order, so the totals do not depend on task timing."""
    ordered = sorted(blocks, key=lambda b: b["row_block"])
    totals = {c: 0 for c in SUMMED}
    for b in ordered:
        for c in SUMMED:
            totals[c] += b[c] or 0
    totals["loss"] = float(totals["loss"])
    totals["delta_w"] = float(totals["delta_w"])
    totals["delta_h"] = float(totals["delta_h"])
    return totals


def fit(
    ratings: DataFrame,
    params: TrainingParams,
    run_dir: str | None = None,
    trace_epochs: tuple = (),
    on_divergence: str = "raise",
    stop_after: tuple | None = None,
    initial: DataFrame | None = None,
    resume: bool = False,
    first_step: int = 0,
) -> FitResult:
    """Learn user and item factors from ``(user_id, item_id, rating[, event_id])``.

    ``run_dir`` defaults to a new folder under the session's checkpoint folder.
    With ``resume=True`` the run in ``run_dir`` continues after its last
    recorded sub-epoch. ``initial`` may give starting vectors ``(side, id, features)``
    in place of the seeded ones, and how many ratings ``n`` each id was trained on before;
    ``first_step`` is the number of updates before this run. ``stop_after=(epoch, stratum)`` ends the run
    there. With ``params.tol`` set, training stops after the first epoch that
    passes the stop test. ``on_divergence`` is ``'raise'`` or ``'stop'``.
    """
    params.validate()
    spark = ratings.sparkSession
    B = params.num_blocks
    schedule = [(e, s) for e in range(1, params.epochs + 1) for s in range(B)]

    if resume and run_dir is None:
        raise ValueError("resuming needs the run_dir of the run to continue")
    run_dir = run_dir or new_work_dir(spark, "fit")
    if not resume:
        _prepare(spark, ratings, params, run_dir, initial)
    else:
        _register_ratings(spark, run_dir, B)
    counts = _stratum_counts(spark, run_dir, B)
    result = FitResult(spark, run_dir, params)
    if resume:
        found = _committed(spark, run_dir, counts, schedule)
        for key in schedule:
            if key not in found:
                break
            result.completed.append(key)
            seconds = read_note(spark, f"{state_path(run_dir, *key)}/_seconds")
            result.stats[key] = dict(found[key], seconds=float(seconds) if seconds else None)
    try:
        return _train(result, schedule, counts, first_step, trace_epochs, on_divergence, stop_after)
    finally:
        # The files stay in the run folder; a resumed run registers them again.
        spark.sql(f"DROP TABLE IF EXISTS {ratings_table(run_dir)}")


def _train(
    result: FitResult, schedule: list, counts: list[int], first_step: int, trace_epochs: tuple,
    on_divergence: str, stop_after: tuple | None,
) -> FitResult:
    """Run the sub-epochs of ``schedule`` that ``result`` lacks, until a stop condition holds."""
    spark, run_dir, params = result.spark, result.run_dir, result.params
    B, nnz = params.num_blocks, sum(counts)
    before = [sum(counts[:s]) for s in range(B)]

    prev_deltas = (1e9, 1e9)
    clock = time.monotonic()
    for epoch, stratum in schedule:
        key = (epoch, stratum)
        if key not in result.stats:
            step0 = first_step + (epoch - 1) * nnz + before[stratum]
            stats = run_sub_epoch(
                spark, run_dir, params, epoch, stratum, step0, result.final_state(),
                trace=epoch in trace_epochs,
            )
            stats["seconds"], clock = time.monotonic() - clock, time.monotonic()
            write_note(spark, f"{state_path(run_dir, epoch, stratum)}/_seconds", repr(stats["seconds"]))
            result.stats[key] = stats
            result.completed.append(key)
        stats = result.stats[key]
        if stats["n_nonfinite"] > 0 or not math.isfinite(stats["loss"]):
            result.diverged = True
            result.epochs_run = epoch
            if on_divergence == "raise":
                raise TrainingDiverged(f"non-finite loss or factor in epoch {epoch}, stratum {stratum}")
            return result
        if stop_after is not None and key == tuple(stop_after):
            result.epochs_run = epoch
            return result
        if stratum == B - 1:
            result.epochs_run = epoch
            if params.tol is not None:
                dw, dh = stats["delta_w"], stats["delta_h"]
                if prev_deltas[0] - dw <= params.tol and prev_deltas[1] - dh <= params.tol:
                    break
                prev_deltas = (dw, dh)
    return result
