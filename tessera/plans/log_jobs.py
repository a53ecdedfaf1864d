"""Jobs over the rating log: cleaning, cell history, splits, matrix statistics and blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import seeded_unit
from tessera.operators import blocking, prepare
from tessera.operators.scoring import rating_gradients as gradients_of
from tessera.plans.inputs import clean_ratings
from tessera.session import load_table, new_work_dir, task_count
from tessera.sources.rating_log import usable_ratings, write_clean_ratings

NUM_BLOCKS = 4
SEED = 42
RANK = 4
TEST_FRACTION = 0.1
BLOCK_ORDER = ["user_id", "item_id", "rating", "event_id"]


def clean_rating_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean ratings and the quarantine of unusable events; return the clean ratings."""
    out_dir = out_dir or new_work_dir(spark, "clean_rating_events")
    written = write_clean_ratings(load_table(spark, data_dir, "rating_events"), out_dir)
    return spark.read.parquet(written["ratings"])


def latest_cells(ratings: DataFrame) -> DataFrame:
    """The newest rating of every cell (latest ``rated_at``, then larger ``event_id``) and its event count."""
    best = ratings.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "event_id", "rating")).alias("_b"), F.count("*").alias("n_events")
    )
    return best.select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.rated_at").alias("rated_at"),
        F.col("_b.event_id").alias("event_id"), "n_events",
    )


def latest_cell_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_cells(clean_ratings(spark, data_dir))


def test_flag(event_id, seed: int = SEED, fraction: float = TEST_FRACTION):
    """Deterministic split: md5('seed:split:event_id') read as a unit value, below ``fraction``."""
    return seeded_unit(seed, F.lit("split"), event_id) < F.lit(fraction)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_ratings(spark, data_dir)
    return r.select("event_id", test_flag(F.col("event_id")).alias("is_test"))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.matrix_shape(clean_ratings(spark, data_dir))


def sum_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.sum_duplicates(clean_ratings(spark, data_dir), task_count(load_table(spark, data_dir, "rating_events")))


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.init_factors(clean_ratings(spark, data_dir), RANK, SEED)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_ratings(spark, data_dir)
    users = prepare.index_ids(r, "user_id").select(F.lit("u").alias("side"), "id", "idx")
    items = prepare.index_ids(r, "item_id").select(F.lit("i").alias("side"), "id", "idx")
    return users.unionByName(items)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_ratings(spark, data_dir).select("event_id", "user_id", "item_id", "rating")
    encoded = prepare.encode_ids(r, prepare.index_ids(r, "user_id"), prepare.index_ids(r, "item_id"))
    return encoded.select("event_id", "user_idx", "item_idx", "rating")


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_ratings(spark, data_dir).select("event_id", "user_id", "item_id", "rating")
    users, items = prepare.index_ids(r, "user_id"), prepare.index_ids(r, "item_id")
    encoded = prepare.encode_ids(r, users, items)
    return prepare.decode_ids(encoded, users, items).select("event_id", "user_id", "item_id", "rating")


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.user_counts(clean_ratings(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.item_counts(clean_ratings(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users and items have each number of ratings."""
    r = clean_ratings(spark, data_dir)
    u = r.groupBy("user_id").count().groupBy(F.col("count").alias("degree")).agg(F.count("*").alias("n_ids"))
    i = r.groupBy("item_id").count().groupBy(F.col("count").alias("degree")).agg(F.count("*").alias("n_ids"))
    return u.select(F.lit("u").alias("side"), "degree", "n_ids").unionByName(
        i.select(F.lit("i").alias("side"), "degree", "n_ids")
    )


def duplicate_cells_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with two or more ratings, with their spread of values and times."""
    r = clean_ratings(spark, data_dir)
    cells = r.groupBy("user_id", "item_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("rating").alias("n_distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return cells.where(F.col("n_rows") >= 2)


RATING_CLASSES = ["null", "nan", "infinite", "negative", "zero", "fractional", "star", "above_5"]


def rating_class():
    r = F.col("rating")
    return (
        F.when(r.isNull(), "null")
        .when(F.isnan(r), "nan")
        .when(F.abs(r) == F.lit(float("inf")), "infinite")
        .when(r < 0, "negative")
        .when(r == 0, "zero")
        .when(r > 5, "above_5")
        .when(r != F.floor(r), "fractional")
        .otherwise("star")
    )


def rating_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per rating class, all classes present."""
    events = load_table(spark, data_dir, "rating_events").dropDuplicates(["event_id"])
    counts = events.groupBy(rating_class().alias("rating_class")).agg(F.count("*").alias("n_events"))
    classes = spark.createDataFrame([(c,) for c in RATING_CLASSES], "rating_class string")
    return classes.join(counts, "rating_class", "left").select(
        "rating_class", F.coalesce("n_events", F.lit(0)).alias("n_events")
    )


def _blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    r = clean_ratings(spark, data_dir).select("event_id", "user_id", "item_id", "rating")
    return blocking.assign_blocks(r, NUM_BLOCKS)


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _blocked(spark, data_dir)


def select_stratum(spark: SparkSession, data_dir: str, t: int = 5) -> DataFrame:
    return blocking.select_stratum(_blocked(spark, data_dir), t, NUM_BLOCKS).select("event_id", "row_block", "col_block")


def stratum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking.stratum_sizes(_blocked(spark, data_dir), NUM_BLOCKS)


def step_sizes(spark: SparkSession, data_dir: str, epoch: int = 2, beta: float = 0.6) -> DataFrame:
    steps = blocking.step_sizes(_blocked(spark, data_dir), NUM_BLOCKS, epoch, beta, BLOCK_ORDER)
    return steps.select("event_id", "stratum", "row_block", "step", "epsilon")


def block_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocking.block_load(_blocked(spark, data_dir), NUM_BLOCKS)


def rating_gradients(spark: SparkSession, data_dir: str, lam: float = 0.1) -> DataFrame:
    """Gradients of every rating's regularized squared error at the seeded starting factors."""
    r = clean_ratings(spark, data_dir).select("event_id", "user_id", "item_id", "rating")
    start = prepare.init_factors(r, RANK, SEED)
    return gradients_of(r, start, lam).select("event_id", "grad_w", "grad_h")


def approx_matrix_shape(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items, with exact count and largest ids."""
    r = clean_ratings(spark, data_dir)
    return r.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_items"),
        F.count("*").alias("nnz"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and upper quantiles of user and item degrees from a mergeable quantile sketch."""
    r = clean_ratings(spark, data_dir)

    def side(col: str, name: str) -> DataFrame:
        deg = r.groupBy(col).agg(F.count("*").alias("d"))
        qs = deg.agg(F.percentile_approx("d", QUANTILES, accuracy).alias("q"))
        return qs.select(
            F.lit(name).alias("side"),
            F.posexplode("q").alias("_i", "degree"),
        ).select("side", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"), "degree")

    return side("user_id", "u").unionByName(side("item_id", "i"))
