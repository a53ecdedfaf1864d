"""The rating log: redelivered copies, unusable events, and the clean ratings R.

``rating_events`` holds one row per delivery. Copies of an event share its
``event_id`` and are identical, so the log is deduplicated on that key. A
usable event has both ids and a finite rating; zero, negative, half-star and
out-of-range ratings and ids of 0 are kept, and re-ratings of a cell stay
separate rows. Every training and scoring job reads these clean ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import task_count

RATING_COLUMNS = ["event_id", "user_id", "item_id", "rating", "rated_at", "logged_at", "source"]


def finite(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def unusable_reason(events: DataFrame) -> Column:
    """First failing check of an event, or null when it is usable."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("item_id").isNull(), F.lit("item_id"))
        .when(~finite("rating"), F.lit("rating"))
    )


def usable_ratings(events: DataFrame) -> DataFrame:
    """R: one row per usable event_id, columns unchanged.

    Filtering before the deduplication is equivalent (copies are identical) and
    shrinks the shuffle on ``event_id``. ``events`` is a stored table: its rows are
    counted first, to deal out those of a large one in parts of bounded size.
    """
    usable = events.where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & finite("rating")
    )
    tasks = task_count(events)
    if tasks:
        usable = usable.repartition(tasks, "event_id")
    return usable.dropDuplicates(["event_id"]).select(*RATING_COLUMNS)


def quarantined_events(events: DataFrame) -> DataFrame:
    """Each unusable event once, with the first failing check as ``reason``."""
    bad = events.withColumn("reason", unusable_reason(events)).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["event_id"]).select(*RATING_COLUMNS, "reason")


def rating_triples(events: DataFrame) -> DataFrame:
    """R as training input: ``(user_id, item_id, rating, event_id)``."""
    return usable_ratings(events).select("user_id", "item_id", "rating", "event_id")


def write_clean_ratings(events: DataFrame, out_dir: str) -> dict:
    """Write the clean ratings and the quarantine as Parquet tables under ``out_dir``.

    Returns the paths and the counts of both tables.
    """
    clean_path, quarantine_path = f"{out_dir}/ratings", f"{out_dir}/quarantine"
    usable_ratings(events).write.mode("overwrite").parquet(clean_path)
    quarantined_events(events).write.mode("overwrite").parquet(quarantine_path)
    spark = events.sparkSession
    return {
        "ratings": clean_path,
        "quarantine": quarantine_path,
        "n_ratings": spark.read.parquet(clean_path).count(),
        "n_quarantined": spark.read.parquet(quarantine_path).count(),
    }
