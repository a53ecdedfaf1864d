"""DSGD training: hand-worked values, a brute-force reference, resumption and input-order independence."""

import math
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.dsgd_reference import mse, train as reference_train
from tessera.operators.scoring import reconstruction_error
from tessera.operators.sgd import Block, SubEpoch, block_kernel, number_levels, pack_ratings
from tessera.operators.training import TrainingDiverged, TrainingParams, convergence, factor_state, fit, state_path
from tessera.plans.inputs import clean_ratings

TINY = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 4, 1.0), (4, 2, 2.0), (4, 4, 5.0)]
START = [("u", 1, [0.5, 0.25]), ("u", 2, [0.75, 0.5]), ("u", 4, [0.25, 1.0]),
         ("i", 1, [1.0, 0.5]), ("i", 2, [0.5, 0.5]), ("i", 4, [0.25, 0.75])]


def as_dict(df):
    return {(r["side"], r["id"]): list(r["features"]) for r in df.collect()}


def tiny(spark, rows=TINY):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def test_one_epoch_matches_hand_worked_trace(spark):
    params = TrainingParams(rank=2, num_blocks=2, epochs=1, beta=0.5, lam=0.1)
    start = spark.createDataFrame(START, "side string, id bigint, features array<double>")
    result = fit(tiny(spark), params, initial=start, trace_epochs=(1,))
    trace = sorted(result.trace(1).collect(), key=lambda r: (r["stratum"], r["row_block"], r["step"]))
    expected = [
        (0, 0, 0, 0.1, 4.375, [1.37, 0.685], [1.4275, 0.71375]),
        (0, 0, 1, 0.099503719, 1.9725, [1.55263908, 0.87445508], [1.03280759, 0.76391620]),
        (0, 0, 2, 0.099014754, 0.977881901, [0.44752728, 1.13803049], [1.07099364, 0.95000178]),
        (0, 1, 0, 0.1, 0.4375, [0.764375, 0.560625], [0.313125, 0.78625]),
        (1, 0, 4, 0.098058068, 3.965091546, [0.68663068, 1.73827368], [0.65806001, 1.66349367]),
        (1, 1, 4, 0.098058068, 2.508708594, [1.45920717, 0.90629136], [1.78957336, 0.98257761]),
    ]
    assert len(trace) == len(expected)
    for got, (st, rb, step, eps, res, w, h) in zip(trace, expected):
        assert (got["stratum"], got["row_block"], got["step"]) == (st, rb, step)
        assert got["epsilon"] == pytest.approx(eps, abs=1e-7)
        assert got["residual"] == pytest.approx(res, abs=1e-7)
        assert got["w_after"] == pytest.approx(w, abs=1e-7)
        assert got["h_after"] == pytest.approx(h, abs=1e-7)
    history = result.history().collect()[0]
    assert history["loss"] == pytest.approx(46.194610288, abs=1e-7)
    mse_after = reconstruction_error(tiny(spark), result.factors()).collect()[0]["mse"]
    assert mse_after == pytest.approx(1.234757509, abs=1e-7)
    deltas = {k[1]: (v["delta_w"], v["delta_h"]) for k, v in result.stats.items()}
    assert deltas[0] == pytest.approx((1.559944646, 0.762279474), abs=1e-7)
    assert deltas[1] == pytest.approx((1.019739286, 1.091902025), abs=1e-7)


def test_every_item_is_trained_and_empty_strata_change_nothing(spark):
    for blocks in (2, 8):
        params = TrainingParams(rank=2, num_blocks=blocks, epochs=1, beta=0.5, lam=0.1)
        start = spark.createDataFrame(START, "side string, id bigint, features array<double>")
        result = fit(tiny(spark), params, initial=start)
        final = as_dict(result.factors())
        assert final[("i", 4)] != [0.25, 0.75]
        assert result.history().collect()[0]["n_updates"] == len(TINY)


@pytest.mark.parametrize("blocks", [1, 3, 4])
def test_matches_brute_force_on_the_rating_log(spark, sf0001, blocks):
    ratings = clean_ratings(spark, sf0001).select("user_id", "item_id", "rating", "event_id")
    params = TrainingParams(rank=4, num_blocks=blocks, epochs=2, beta=0.6, lam=0.1)
    result = fit(ratings, params)
    rows = [(r[0], r[1], r[2], r[3]) for r in ratings.collect()]
    W, H, history = reference_train(rows, 4, blocks, 2, 0.6, 0.1)
    got = as_dict(result.factors())
    assert len(got) == len(W) + len(H)
    for u, v in W.items():
        assert got[("u", u)] == pytest.approx(v, rel=1e-9, abs=1e-12)
    for i, v in H.items():
        assert got[("i", i)] == pytest.approx(v, rel=1e-9, abs=1e-12)
    hist = {r["epoch"]: r for r in result.history().collect()}
    for epoch, n, loss, dw, dh in history:
        assert hist[epoch]["n_updates"] == n
        assert hist[epoch]["loss"] == pytest.approx(loss, rel=1e-9)
        assert hist[epoch]["delta_w"] == pytest.approx(dw, rel=1e-9)
        assert hist[epoch]["delta_h"] == pytest.approx(dh, rel=1e-9)


def test_odd_rows_train_like_the_brute_force(spark, odd):
    ratings = clean_ratings(spark, odd).select("user_id", "item_id", "rating", "event_id")
    params = TrainingParams(rank=3, num_blocks=3, epochs=1, beta=0.6, lam=0.1)
    got = as_dict(fit(ratings, params).factors())
    W, H, _ = reference_train([tuple(r) for r in ratings.collect()], 3, 3, 1, 0.6, 0.1)
    assert all(got[("u", u)] == pytest.approx(v, rel=1e-9, abs=1e-12) for u, v in W.items())
    assert all(got[("i", i)] == pytest.approx(v, rel=1e-9, abs=1e-12) for i, v in H.items())


def test_model_does_not_depend_on_input_order_or_partitioning(spark):
    params = TrainingParams(rank=2, num_blocks=2, epochs=2, beta=0.5, lam=0.1)
    a = as_dict(fit(tiny(spark), params).factors())
    shuffled = tiny(spark, list(reversed(TINY))).repartition(5)
    b = as_dict(fit(shuffled, params).factors())
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_resumed_run_equals_uninterrupted_run(spark, sf0001):
    ratings = clean_ratings(spark, sf0001).select("user_id", "item_id", "rating", "event_id")
    params = TrainingParams(rank=4, num_blocks=3, epochs=2, beta=0.6, lam=0.1)
    whole = fit(ratings, params)
    first = fit(ratings, params, stop_after=(1, 1))
    # Made-up crash: half of the next sub-epoch's state was written before the stop.
    factor_state(spark, first.final_state()).where(F.col("side") == "i").write.mode("overwrite").parquet(
        state_path(first.run_dir, 1, 2)
    )
    resumed = fit(ratings, params, run_dir=first.run_dir, resume=True)
    assert resumed.completed == whole.completed
    a, b = as_dict(whole.factors()), as_dict(resumed.factors())
    assert a.keys() == b.keys() and all(a[k] == b[k] for k in a)
    ha = sorted(tuple(r) for r in whole.history().collect())
    hb = sorted(tuple(r) for r in resumed.history().collect())
    assert ha == hb


def test_divergence_is_reported(spark):
    rows = [(1, 1, 5.0e150), (1, 2, 3.0e150), (2, 1, 4.0e150)]
    params = TrainingParams(rank=2, num_blocks=1, epochs=2, beta=0.1, lam=0.1)
    with pytest.raises(TrainingDiverged):
        fit(tiny(spark, rows), params)
    assert fit(tiny(spark, rows), params, on_divergence="stop").diverged


def test_signed_stop_test(spark):
    history = spark.createDataFrame(
        [(1, 4.0, 3.0), (2, 1.0, 1.0), (3, 1.5, 0.5), (4, 1.5, 0.6)], "epoch int, delta_w double, delta_h double"
    )
    flags = [r["converged"] for r in convergence(history, 1e-5).orderBy("epoch").collect()]
    assert flags == [False, False, False, True]


def test_early_stop_ends_after_first_converged_epoch(spark, sf0001):
    ratings = clean_ratings(spark, sf0001).select("user_id", "item_id", "rating", "event_id")
    params = TrainingParams(rank=4, num_blocks=2, epochs=6, beta=0.6, lam=0.1, tol=10.0)
    result = fit(ratings, params)
    flags = convergence(result.history(), 10.0).orderBy("epoch").collect()
    assert result.epochs_run == len(flags)
    assert flags[-1]["converged"] and not any(r["converged"] for r in flags[:-1])


def planted(spark):
    import hashlib

    rows = []
    for u in range(1, 61):
        for i in range(1, 41):
            if int(hashlib.md5(f"{u}:{i}".encode()).hexdigest()[:8], 16) % 2 == 0:
                rows.append((u, i, float(1 + (u % 3) * (i % 2) + (u % 2) * (i % 3))))
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


def test_recovers_a_planted_low_rank_matrix(spark):
    ratings = planted(spark)
    assert ratings.count() == 1180
    params = TrainingParams(rank=4, num_blocks=1, epochs=30, beta=0.5, lam=0.01)
    result = fit(ratings, params)
    before = reconstruction_error(ratings, result.state_after_epoch(0)).collect()[0]["mse"]
    after = reconstruction_error(ratings, result.factors()).collect()[0]["mse"]
    assert before == pytest.approx(2.475158, abs=1e-6)
    assert after == pytest.approx(0.031134, abs=1e-6)


def test_flagship_figures(spark, sf0001):
    from tessera.plans.orders import fit_order_ratings

    row = fit_order_ratings(spark, sf0001).collect()[0]
    assert row["n"] == 5382
    assert row["mse_before"] == pytest.approx(6.677760, abs=1e-6)
    assert row["mse_after"] == pytest.approx(1.806141, abs=1e-6)


def test_a_task_never_holds_all_ratings_of_its_block():
    rows = [(u, i, float((u * i) % 5 + 1), u * 100 + i) for u in range(300) for i in range(100)]
    columns = [pa.array([0] * len(rows), pa.int32()), *(pa.array([r[c] for r in rows], t) for c, t in enumerate(
        (pa.int32(), pa.int32(), pa.float64(), pa.int64())))]
    in_order = pa.table(columns, ["block", "user", "item", "rating", "event_id"]).to_batches(max_chunksize=1000)
    by_level = pa.Table.from_batches(number_levels(iter(in_order))).sort_by([("level", "ascending"), ("position", "ascending")])
    packs = pa.Table.from_batches(pack_ratings(iter(by_level.to_batches(max_chunksize=1000)))).to_pylist()
    ids = [("u", u) for u in range(300)] + [("i", i) for i in range(100)]
    factors = pa.table({"side": [s for s, _ in ids], "id": [i for _, i in ids], "blk": pa.array([0] * 400, pa.int32()),
                        "n": [100] * 300 + [300] * 100, "features": [[0.5, 0.25]] * 400})
    handed, most = [], 0

    def arriving():
        nonlocal most
        yield factors.append_column("pack", pa.nulls(400, pa.int64())).combine_chunks().to_batches()[0]
        for pack in packs:
            batch = pa.RecordBatch.from_pylist([pack])
            handed.append(weakref.ref(batch))
            most = max(most, sum(known() is not None for known in handed))
            yield batch
            del batch

    out = pa.Table.from_batches(block_kernel(SubEpoch(1, 0, 1, 0, 0.6, 0.1))(arriving())).to_pylist()
    assert len(packs) == 240 and most <= 2
    start = {(s, i): [0.5, 0.25] for s, i in ids}
    W, H, history = reference_train(rows, 2, 1, 1, 0.6, 0.1, initial=start)
    got = {(r["side"], r["id"]): r["features"] for r in out if r["kind"] == "f"}
    assert all(got[("u", u)] == pytest.approx(v, rel=1e-9) for u, v in W.items())
    assert all(got[("i", i)] == pytest.approx(v, rel=1e-9) for i, v in H.items())
    assert [(r["n_updates"], r["loss"]) for r in out if r["kind"] == "s"] == [(30000, pytest.approx(history[0][2], rel=1e-9))]


def one_block(rows, busy=None):
    """The stored rows of one block's ``(user, item, rating)`` and its factor rows."""
    types = (pa.int32(), pa.int32(), pa.float64(), pa.int64())
    columns = [pa.array([0] * len(rows), pa.int32()), *(pa.array(c, t) for c, t in zip([*zip(*rows), range(len(rows))], types))]
    in_order = pa.table(columns, ["block", "user", "item", "rating", "event_id"]).to_batches(max_chunksize=1000)
    levels = pa.Table.from_batches(number_levels(iter(in_order), busy)).sort_by([("level", "ascending"), ("position", "ascending")])
    packs = pa.Table.from_batches(pack_ratings(iter(levels.combine_chunks().to_batches(max_chunksize=10_000))))
    counts = [(s, i, sum(r[k] == i for r in rows)) for k, s in enumerate("ui") for i in sorted({r[k] for r in rows})]
    factors = pa.table({"side": [c[0] for c in counts], "id": [c[1] for c in counts], "blk": pa.array([0] * len(counts), pa.int32()),
                        "n": [c[2] for c in counts], "features": [[0.5, 0.25]] * len(counts), "pack": pa.nulls(len(counts), pa.int64())})
    return levels, packs, factors


def test_rows_handed_on_together_stay_small_and_are_trained_in_parts(monkeypatch):
    rows = [(u, i, float((u + i) % 5 + 1)) for u in range(600) for i in range(500)]
    _, packs, factors = one_block(rows)
    largest = max(sum(len(x) for x in pack.values() if isinstance(x, bytes)) for pack in packs.to_pylist())
    assert 10_000 * largest < 64 << 20  # Spark hands on up to 10,000 rows at once
    sizes, train = [], Block.train
    monkeypatch.setattr(Block, "train", lambda self, users, *rest: sizes.append(len(users)) or train(self, users, *rest))
    arriving = [*factors.combine_chunks().to_batches(), *packs.combine_chunks().to_batches()]
    list(block_kernel(SubEpoch(1, 0, 1, 0, 0.6, 0.1))(iter(arriving)))
    assert len(arriving) == 2 and sum(sizes) == len(rows) and max(sizes) <= 1 << 18


def test_a_busy_item_leaves_the_levels_of_other_items_wide():
    # Every user rated item 1 four times and one of the items 0 and 2 to 40.
    rows = sorted([(u, 1, float(k)) for u in range(400) for k in range(1, 5)] + [(u, (0, *range(2, 41))[u % 40], 3.0) for u in range(400)])
    levels, packs, factors = one_block(rows, {0: [1]})
    others = {r["level"] for r in levels.to_pylist() if r["item"] != 1}
    assert len(others) == 20  # ten ratings each of item 0, before the busy item, and of the items after it
    arriving = [*factors.combine_chunks().to_batches(), *packs.combine_chunks().to_batches()]
    out = pa.Table.from_batches(block_kernel(SubEpoch(1, 0, 1, 0, 0.6, 0.1))(iter(arriving))).to_pylist()
    start = {(s, i): [0.5, 0.25] for s, i in zip(factors["side"].to_pylist(), factors["id"].to_pylist())}
    W, H, _ = reference_train([(*r, k) for k, r in enumerate(rows)], 2, 1, 1, 0.6, 0.1, initial=start)
    got = {(r["side"], r["id"]): r["features"] for r in out if r["kind"] == "f"}
    assert all(got[("u", u)] == pytest.approx(v, rel=1e-9) for u, v in W.items())
    assert all(got[("i", i)] == pytest.approx(v, rel=1e-9) for i, v in H.items())


def test_a_task_keeps_no_unused_columns_of_its_factor_rows(tmp_path):
    _, packs, factors = one_block([(u, i, 3.0) for u in range(2000) for i in range(3)])
    factors = factors.append_column("unused", pa.array([b"x" * 1000] * len(factors)))
    arriving = pa.concat_tables([factors, packs.drop_columns(["block", "n"])], promote_options="default").combine_chunks().to_batches(max_chunksize=100)
    with pa.OSFile(str(tmp_path / "rows"), "wb") as file, pa.ipc.new_stream(file, arriving[0].schema) as out:
        for batch in arriving:
            out.write_batch(batch)
    del arriving, batch, factors, packs
    start, held = pa.total_allocated_bytes(), []

    def read():
        with pa.OSFile(str(tmp_path / "rows")) as file:
            for batch in pa.ipc.open_stream(file):
                held.append(pa.total_allocated_bytes() - start)
                yield batch
                del batch

    out = [batch.num_rows for batch in block_kernel(SubEpoch(1, 0, 1, 0, 0.6, 0.1))(read())]
    assert sum(out) == 2004 and max(held) < 1_000_000  # the rows are 2 MB with the unused column
