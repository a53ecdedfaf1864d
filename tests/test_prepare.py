"""Dense numbering without a single-partition window, checked against plain Python."""

import random

from pyspark.sql import functions as F

from tessera import session
from tessera.operators.blocking import blocked_sides
from tessera.operators.prepare import position_within, rank_ids, rank_ids_within
from tessera.plans.log_jobs import sum_duplicates


def test_rank_ids_numbers_distinct_ids_in_order(spark):
    ids = random.Random(3).sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r["id"]: (r["idx"], r["n_ids"]) for r in rank_ids(df, with_total=True, num_partitions=7).collect()}
    assert got == {v: (k, len(ids)) for k, v in enumerate(sorted(ids))}


def test_rank_ids_within_groups_spanning_partitions(spark):
    rows = [("hot", i) for i in range(900)] + [("a", 5), ("a", -2), ("b", 1)]
    df = spark.createDataFrame(rows, "grp string, id bigint")
    got = {(r["grp"], r["id"]): (r["idx"], r["n_ids"]) for r in rank_ids_within(df, "grp", num_partitions=6).collect()}
    assert got[("hot", 0)] == (0, 900) and got[("hot", 899)] == (899, 900)
    assert got[("a", -2)] == (0, 2) and got[("a", 5)] == (1, 2) and got[("b", 1)] == (0, 1)
    assert sorted(v[0] for k, v in got.items() if k[0] == "hot") == list(range(900))


def test_position_within_matches_a_sort_per_group(spark):
    rnd = random.Random(11)
    # One group holds most rows, so it is split over several range partitions;
    # repeated (key, order) rows and single-row groups are included.
    rows = [(0, 1, rnd.randrange(50), rnd.randrange(5), n) for n in range(3000)]
    rows += [(g, b, rnd.randrange(50), rnd.randrange(5), 10_000 + n) for n in range(200) for g, b in [(n % 3, 2)]]
    rows += [(7, 7, 1, 1, 20_000), (7, 7, 1, 1, 20_001), (9, 0, 0, 0, 20_002)]
    df = spark.createDataFrame(rows, "s int, b int, u int, v int, rid bigint")
    got = {r["rid"]: r["position"] for r in position_within(df, ["s", "b"], ["u", "v"], num_partitions=8).collect()}
    assert len(got) == len(rows)
    groups: dict = {}
    for s, b, u, v, rid in rows:
        groups.setdefault((s, b), []).append((u, v, rid))
    for members in groups.values():
        members.sort()
        # Ties in the order columns may take either position; the multiset of keys per position must match.
        by_pos = sorted(members, key=lambda m: got[m[2]])
        assert [got[m[2]] for m in by_pos] == list(range(len(members)))
        assert [(m[0], m[1]) for m in by_pos] == [(m[0], m[1]) for m in members]


def test_blocked_sides_match_python(spark):
    rnd = random.Random(5)
    # Ids with gaps and negative values; one user holds a large share of the ratings.
    rows = [(7, rnd.choice([-3, 0, 2, 9, 40]), 1.0) for _ in range(400)]
    rows += [(rnd.randrange(-20, 300), rnd.randrange(-5, 60), 2.0) for _ in range(1500)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    B = 4
    got = {(r["side"], r["id"]): (r["n"], r["idx"], r["blk"]) for r in blocked_sides(df, B).collect()}
    for side, pos in (("u", 0), ("i", 1)):
        degree: dict = {}
        for row in rows:
            degree[row[pos]] = degree.get(row[pos], 0) + 1
        ids = sorted(degree)
        for idx, i in enumerate(ids):
            blk = idx % B if side == "u" else (idx * B) // len(ids)
            assert got[(side, i)] == (degree[i], idx, blk)
    assert len(got) == len({r[0] for r in rows}) + len({r[1] for r in rows})


def test_a_task_adds_up_a_bounded_number_of_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    # Cells 0 to 1999 are rated twice, and each event is delivered twice.
    events = spark.range(4000).select(
        F.col("id").alias("event_id"), (F.col("id") % 2000).alias("user_id"), F.lit(1).cast("bigint").alias("item_id"), F.lit(1.5).alias("rating"),
        F.lit("2026-01-01 00:00:00").cast("timestamp").alias("rated_at"), F.lit("2026-01-01 00:00:00").cast("timestamp").alias("logged_at"), F.lit("web").alias("source"),
    )
    events.unionByName(events).write.parquet(f"{tmp_path}/rating_events.parquet")
    rows = sum_duplicates(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["user_id"], r["item_id"], r["rating"], r["n_lines"]) for r in rows) == [(u, 1, 3.0, 2) for u in range(2000)]
    tasks = [r["task"] for r in rows]
    assert max(map(tasks.count, set(tasks))) <= 100
