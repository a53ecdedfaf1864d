"""Training many parameter sets at once: one DSGD run per ``run_id`` over shared Spark jobs.

Every run keeps the semantics of :func:`tessera.operators.training.fit` (its own
blocking, rank, step sizes, regularization and seed). Runs advance together:
at global step ``t`` each unfinished run trains its sub-epoch ``t`` (epoch
``t div B + 1``, stratum ``t mod B``), and all their blocks meet in one cogroup
keyed by ``(run_id, block)``. The number of Spark jobs is therefore the largest
``epochs × B`` of the grid, not the sum over runs. A run whose loss or factors
become non-finite is stopped and reported as diverged; the others continue.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import seeded_unit
from tessera.operators.prepare import rank_ids_within
from tessera.operators.sgd import STATE_DDL, SubEpoch, run_block
from tessera.session import new_work_dir, ship_package

GRID_STATE_DDL = "run_id bigint, nb int, " + STATE_DDL
STAT_NAMES = ("loss", "n_updates", "n_nonfinite", "delta_w", "delta_h")


@dataclass
class GridRun:
    """Outcome of one run of the grid."""

    run_id: int
    params: object
    diverged: bool = False
    epochs_run: int = 0
    last_step: int = -1
    stats: dict = field(default_factory=dict)


@dataclass
class GridResult:
    spark: SparkSession
    work_dir: str
    runs: dict

    def factors(self) -> DataFrame:
        """``(run_id, side, id, features)`` of every run after its last completed sub-epoch."""
        parts = []
        by_step: dict = {}
        for run in self.runs.values():
            by_step.setdefault(run.last_step, []).append(run.run_id)
        for step, ids in sorted(by_step.items()):
            state = self.spark.read.schema(GRID_STATE_DDL).parquet(_state(self.work_dir, step))
            parts.append(state.where((F.col("kind") == "f") & F.col("run_id").isin(ids)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("run_id", "side", "id", "features")

    def history(self) -> DataFrame:
        """``(run_id, epoch, n_updates, loss, delta_w, delta_h)`` for every completed epoch of every run."""
        rows = []
        for run in self.runs.values():
            B = run.params.num_blocks
            for epoch in range(1, run.epochs_run + 1):
                subs = [run.stats[(epoch, s)] for s in range(B) if (epoch, s) in run.stats]
                if len(subs) == B:
                    rows.append((run.run_id, epoch, int(sum(x["n_updates"] for x in subs)),
                                 float(sum(x["loss"] for x in subs)), float(subs[-1]["delta_w"]),
                                 float(subs[-1]["delta_h"])))
        ddl = "run_id bigint, epoch int, n_updates bigint, loss double, delta_w double, delta_h double"
        return self.spark.createDataFrame(rows, ddl)


def _state(work_dir: str, step: int) -> str:
    return f"{work_dir}/state/t{step}"


def _prepare(ratings: DataFrame, runs: dict, work_dir: str) -> list:
    spark = ratings.sparkSession
    params = spark.createDataFrame(
        [(r, p.rank, p.num_blocks, p.seed) for r, p in runs.items()], "run_id bigint, rank int, nb int, seed int"
    )

    def side(col: str, name: str) -> DataFrame:
        counts = ratings.groupBy("run_id", F.col(col).alias("id")).agg(F.count("*").alias("n"))
        ranked = rank_ids_within(counts, "run_id", "id")
        # One row per run: a size fixed by the number of parameter sets.
        ranked = ranked.join(F.broadcast(params), "run_id")
        blk = F.pmod(F.col("idx"), F.col("nb")) if name == "u" else F.expr("(idx * nb) div n_ids")
        return ranked.select("run_id", F.lit(name).alias("side"), "id", blk.cast("int").alias("blk"), "n", "nb",
                             "rank", "seed")

    sides = side("user_id", "u").unionByName(side("item_id", "i"))
    features = F.transform(
        F.sequence(F.lit(0), F.col("rank") - F.lit(1)),
        lambda f: seeded_unit(F.col("seed"), F.col("side"), F.col("id"), f),
    )
    init = sides.select("run_id", "nb", F.lit("f").alias("kind"), "side", "id", "blk", "n", features.alias("features"))
    spark.createDataFrame([], GRID_STATE_DDL).unionByName(init, allowMissingColumns=True).write.mode(
        "overwrite"
    ).parquet(_state(work_dir, -1))

    written = spark.read.schema(GRID_STATE_DDL).parquet(_state(work_dir, -1)).where(F.col("kind") == "f")
    u = written.where(F.col("side") == "u").select("run_id", F.col("id").alias("user_id"),
                                                  F.col("blk").alias("row_block"), "nb")
    i = written.where(F.col("side") == "i").select("run_id", F.col("id").alias("item_id"),
                                                  F.col("blk").alias("col_block"))
    blocked = ratings.join(u, ["run_id", "user_id"]).join(i, ["run_id", "item_id"]).withColumn(
        "stratum", F.pmod(F.col("col_block") - F.col("row_block"), F.col("nb")).cast("int")
    )
    blocked.repartition("run_id", "stratum").sortWithinPartitions("run_id", "stratum").write.mode(
        "overwrite"
    ).parquet(f"{work_dir}/ratings")
    return spark.read.parquet(f"{work_dir}/ratings").groupBy("run_id", "stratum").count().collect()


def _map(mapping: dict, key: str, value_type: str):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs).cast(f"map<bigint,{value_type}>"), F.col(key))


def _slot_kernel(configs: dict):
    """Train every (run, block) group of one partition slot in a single Arrow call."""
    rating_cols = ["user_id", "item_id", "rating", "event_id", "row_block"]
    factor_cols = ["side", "id", "blk", "n", "features"]

    def kernel(table: pa.Table) -> pa.Table:
        if table.num_rows == 0:
            return _empty()
        runs = table.column("run_id").to_numpy()
        keys = table.column("key").to_numpy()
        order = np.lexsort((keys, runs))
        table = table.take(pa.array(order))
        runs, keys = runs[order], keys[order]
        is_rating = np.asarray(table.column("is_rating").to_numpy(zero_copy_only=False), dtype=bool)
        change = np.flatnonzero((np.diff(runs) != 0) | (np.diff(keys) != 0)) + 1
        bounds = np.concatenate([[0], change, [len(runs)]])
        outs = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            run_id = int(runs[a])
            part = table.slice(a, b - a)
            mask = is_rating[a:b]
            ratings = part.filter(pa.array(mask)).select(rating_cols)
            factors = part.filter(pa.array(~mask)).select(factor_cols)
            out = run_block(configs[run_id], ratings, factors)
            out = out.add_column(0, "nb", pa.array([configs[run_id].num_blocks] * out.num_rows, pa.int32()))
            outs.append(out.add_column(0, "run_id", pa.array([run_id] * out.num_rows, pa.int64())))
        return pa.concat_tables(outs)

    return kernel


def _empty() -> pa.Table:
    from tessera.operators.sgd import _ARROW_TYPES

    cols = {"run_id": pa.int64(), "nb": pa.int32(), **_ARROW_TYPES}
    return pa.table({k: pa.array([], type=t) for k, t in cols.items()})


def fit_grid(ratings: DataFrame, runs: dict, work_dir: str | None = None) -> GridResult:
    """Train one model per ``run_id`` of ``ratings`` ``(run_id, user_id, item_id, rating[, event_id])``.

    ``runs`` maps run ids to :class:`~tessera.operators.training.TrainingParams`.
    """
    spark = ratings.sparkSession
    ship_package(spark)
    for p in runs.values():
        p.validate()
    work_dir = work_dir or new_work_dir(spark, "fit_grid")
    if "event_id" not in ratings.columns:
        ratings = ratings.withColumn("event_id", F.lit(0).cast("bigint"))
    ratings = ratings.select("run_id", "user_id", "item_id", "rating", "event_id")
    counts_rows = _prepare(ratings, runs, work_dir)
    counts = {r: [0] * p.num_blocks for r, p in runs.items()}
    for row in counts_rows:
        counts[row["run_id"]][row["stratum"]] = row["count"]
    cached = spark.read.parquet(f"{work_dir}/ratings").cache()
    outcome = {r: GridRun(r, p) for r, p in runs.items()}
    depth = max(p.epochs * p.num_blocks for p in runs.values())
    parallelism = max(1, spark.sparkContext.defaultParallelism)
    prev = _state(work_dir, -1)
    for t in range(depth):
        active = [r for r, p in runs.items() if not outcome[r].diverged and t < p.epochs * p.num_blocks]
        if not active:
            break
        configs, strata, base = {}, {}, {}
        total = 0
        for r in active:
            p = runs[r]
            B = p.num_blocks
            epoch, stratum = t // B + 1, t % B
            nnz = sum(counts[r])
            step0 = (epoch - 1) * nnz + sum(counts[r][:stratum])
            configs[r] = SubEpoch(epoch=epoch, stratum=stratum, num_blocks=B, step0=step0, beta=p.beta, lam=p.lam)
            strata[r] = stratum
            base[r] = total
            total += B
        slots = min(total, 2 * parallelism)
        s_of_run = _map(strata, "run_id", "int")
        left = cached.where(F.col("run_id").isin(active) & (F.col("stratum") == s_of_run)).withColumn(
            "key", F.col("row_block")
        )
        factors = spark.read.schema(GRID_STATE_DDL).parquet(prev).where(
            (F.col("kind") == "f") & F.col("run_id").isin(active)
        )
        key = F.when(F.col("side") == "u", F.col("blk")).otherwise(F.pmod(F.col("blk") - s_of_run, F.col("nb")))
        right = factors.select("run_id", "side", "id", "blk", "n", "features", key.cast("int").alias("key"))
        slot = F.pmod(_map(base, "run_id", "int") + F.col("key"), F.lit(slots)).cast("int")
        rows = left.select(
            "run_id", "key", F.lit(True).alias("is_rating"), "user_id", "item_id", "rating", "event_id", "row_block"
        ).unionByName(right.withColumn("is_rating", F.lit(False)), allowMissingColumns=True)
        # A slot holds whole (run, block) groups; the kernel trains them one after another.
        out = rows.withColumn("_slot", slot).repartitionById(slots, "_slot").groupBy("_slot").applyInArrow(
            _slot_kernel(configs), GRID_STATE_DDL
        )
        obs = Observation(f"grid_{t}")
        aggs = []
        for r in active:
            mine = F.col("run_id") == F.lit(r)
            aggs += [F.coalesce(F.sum(F.when(mine, F.col(c))), F.lit(0)).alias(f"{c}_{r}") for c in STAT_NAMES]
        path = _state(work_dir, t)
        out.observe(obs, *aggs).write.mode("overwrite").parquet(path)
        got = obs.get
        for r in active:
            stats = {c: got[f"{c}_{r}"] for c in STAT_NAMES}
            run = outcome[r]
            cfg = configs[r]
            run.stats[(cfg.epoch, cfg.stratum)] = stats
            run.last_step = t
            if cfg.stratum == cfg.num_blocks - 1:
                run.epochs_run = cfg.epoch
            if stats["n_nonfinite"] > 0 or not math.isfinite(stats["loss"]):
                run.diverged = True
                run.epochs_run = cfg.epoch
        prev = path
    cached.unpersist()
    return GridResult(spark, work_dir, outcome)
