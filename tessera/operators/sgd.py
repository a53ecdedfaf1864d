"""One sub-epoch of DSGD: the blocks of a stratum trained in parallel.

Ratings of stratum ``s`` are keyed by their row block ``r``; user factor rows by
their row block and item factor rows by ``(col_block - s) mod B``, so block
``(r, (r+s) mod B)`` meets exactly its own users and items in one group. A group's
factor rows come first, then its ratings, a batch at a time, so a task holds the
vectors of one block but never its ratings. It returns all of its factor rows
(touched or not), one statistics row and, optionally, a trace row per rating.

Update rule for a rating ``v`` of user vector ``w`` and item vector ``h``::

    e = v - w·h;  loss += e² if v != 0
    w -= eps·(-2e·h + 2λ/N_u·w);  h -= eps·(-2e·w + 2λ/N_i·h)   (both from the old w, h)
    eps = (100 + step)^-β,  step = step0 + position in the block

The order of a block's ratings counts only among those that share a user or an item.
They are therefore stored by dependency level: a rating's level is one more than the
highest level among the earlier ratings of its user and its item. Updating level by level
gives exactly the vectors of updating in rating order, and one level can be updated as an array.

An item with a large share of the ratings would make all levels thin. As users go through their
items in ascending order, no rating depends on one of a later item. So such an item gets levels
of its own, after those of all earlier items and before those of all later ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STATE_DDL = (
    "kind string, side string, id bigint, blk int, n bigint, features array<double>, moved double, "
    "epoch int, loss double, n_updates bigint, n_nonfinite bigint, delta_w double, delta_h double, "
    "event_id bigint, stratum int, row_block int, step bigint, epsilon double, residual double, "
    "w_after array<double>, h_after array<double>"
)

_ARROW_TYPES = {
    "kind": pa.string(), "side": pa.string(), "id": pa.int64(), "blk": pa.int32(), "n": pa.int64(),
    "features": pa.list_(pa.float64()), "moved": pa.float64(), "epoch": pa.int32(), "loss": pa.float64(),
    "n_updates": pa.int64(), "n_nonfinite": pa.int64(), "delta_w": pa.float64(), "delta_h": pa.float64(), "event_id": pa.int64(), "stratum": pa.int32(),
    "row_block": pa.int32(), "step": pa.int64(), "epsilon": pa.float64(), "residual": pa.float64(),
    "w_after": pa.list_(pa.float64()), "h_after": pa.list_(pa.float64()),
}
STATE_COLUMNS = list(_ARROW_TYPES)


#: Updating one level as an array takes about as long as updating this many ratings one by one.
WIDE_LEVEL = 8
#: Ratings updated one by one are taken from the arrays so many at a time; setting that up takes as long as so many updates.
SINGLE_ROWS = 1 << 16
SINGLE_START = 64
#: Ratings in one stored row. Spark hands on up to 10,000 rows at once, so this bounds the memory of a task.
PACK_ROWS = 1 << 7
#: Stored rows that are trained on at a time, and state rows in one returned batch.
TRAINED_PACKS = 1 << 11
STATE_ROWS = 1 << 16
#: Levels of later items come after those of earlier ones by this distance.
ITEM_STEP = 1 << 40

LEVELS_DDL = "block int, user int, item int, rating double, event_id bigint, position bigint, level bigint"
#: Lists of numbers in a packed row, as bytes: Spark copies those as a whole.
PACKED = {"users": np.int32, "items": np.int32, "ratings": np.float64, "positions": np.int32, "event_ids": np.int64, "levels": np.int64}
PACKS_DDL = "block int, pack bigint, n int, " + ", ".join(f"{name} binary" for name in PACKED)


@dataclass(frozen=True)
class SubEpoch:
    """Scalars one sub-epoch needs: the stratum, the first step number and the hyper-parameters."""

    epoch: int
    stratum: int
    num_blocks: int
    step0: int
    beta: float
    lam: float
    trace: bool = False


def _table(n: int, cols: dict) -> pa.Table:
    arrays = []
    for name in STATE_COLUMNS:
        typ = _ARROW_TYPES[name]
        arrays.append(pa.array(cols[name], type=typ) if name in cols else pa.nulls(n, type=typ))
    return pa.Table.from_arrays(arrays, names=STATE_COLUMNS)


def _vectors(flat: np.ndarray, rows: int, rank: int) -> pa.Array:
    offsets = pa.array(np.arange(0, rows * rank + 1, rank, dtype=np.int32) if rows else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(flat.reshape(-1), type=pa.float64()))


def _side(parts: list[pa.RecordBatch]):
    """The factor rows of one side by ascending id. Empties ``parts`` on the way, so that few vectors are held twice."""
    ranks = {int(x) for part in parts for x in pc.unique(part.column("features").value_lengths()).to_pylist()}
    if len(ranks) > 1:
        raise ValueError("factor vectors of one side must have equal length")
    rank = max(ranks, default=0)
    ids, blk, n = (np.concatenate([np.zeros(0, kind), *(part.column(c) for part in parts)]) for c, kind in (("id", np.int64), ("blk", np.int32), ("n", np.int64)))
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    vectors, last = np.empty((len(ids), rank)), len(ids)
    while parts:
        features = parts.pop().column("features")
        first = last - len(features)
        vectors[place[first:last]] = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), rank)
        last = first
        del features
    pa.default_memory_pool().release_unused()
    return ids[order], blk[order], n[order], vectors, rank


_RATING_TYPES = {"user_id": pa.int64(), "item_id": pa.int64(), "rating": pa.float64(), "event_id": pa.int64(),
                 "row_block": pa.int32()}
_FACTOR_TYPES = {"side": pa.string(), "id": pa.int64(), "blk": pa.int32(), "n": pa.int64(),
                 "features": pa.list_(pa.float64())}


def _or_empty(table: pa.Table, types: dict) -> pa.Table:
    """A cogroup side without rows may arrive without columns; give it the expected ones."""
    if all(name in table.column_names for name in types):
        return table
    return pa.table({name: pa.array([], type=t) for name, t in types.items()})


def dependency_levels(users: list[int], items: list[int], n_users: int, n_items: int) -> tuple[np.ndarray, list[int]]:
    """Ratings grouped so that those of a group share no user and no item and need only earlier groups.

    A rating's level is one more than the highest level among the earlier ratings of its user and its
    item. Updating level by level therefore gives exactly the vectors of updating in rating order. Returns
    the rating positions ordered by level and the bounds of the levels in them.
    """
    user_level, item_level, levels = [0] * n_users, [0] * n_items, []
    for u, i in zip(users, items):
        a, b = user_level[u], item_level[i]
        level = (a if a > b else b) + 1
        user_level[u] = item_level[i] = level
        levels.append(level)
    levels = np.array(levels, dtype=np.int64)
    return np.argsort(levels, kind="stable"), np.cumsum(np.bincount(levels, minlength=1)).tolist()


def _dots(w: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Row-wise dot products, summed in factor order like those of single ratings."""
    out = np.zeros(len(w))
    for f in range(w.shape[1]):
        out += w[:, f] * h[:, f]
    return out


def _update_four(W: list, H: list, ratings: Iterator[tuple]) -> list[float]:
    """Update vectors of four values one rating at a time, in half the time that vectors of any length take; returns the residuals."""
    residuals = []
    for u, i, v, twice, kw, kh in ratings:
        a, b, c, d = W[u]
        p, q, r, s = H[i]
        e = v - (a * p + b * q + c * r + d * s)
        g = twice * e
        W[u] = kw * a + g * p, kw * b + g * q, kw * c + g * r, kw * d + g * s
        H[i] = g * a + kh * p, g * b + kh * q, g * c + kh * r, g * d + kh * s
        residuals.append(e)
    return residuals


class Block:
    """The vectors of one block's users and items while its ratings are gone through."""

    def __init__(self, cfg: SubEpoch, factors: Iterable[pa.RecordBatch]):
        parts = {"u": [], "i": []}
        for batch in factors:
            for side, rows in parts.items():
                # Filtering copies the rows, so that the batch with all its columns can go.
                found = batch.select(list(_FACTOR_TYPES)).filter(pc.equal(batch.column("side"), side))
                if found.num_rows:
                    rows.append(found.drop_columns(["side"]))
        self.cfg = cfg
        self.u_ids, self.u_blk, self.u_n, self.w0, self.rank_u = _side(parts["u"])
        self.i_ids, self.i_blk, self.i_n, self.h0, self.rank_i = _side(parts["i"])
        self.w, self.h = self.w0.copy(), self.h0.copy()
        self.cu = 2.0 * cfg.lam / self.u_n.astype(np.float64)
        self.ci = 2.0 * cfg.lam / self.i_n.astype(np.float64)
        self.loss, self.n_updates = 0.0, 0

    def train(self, users: np.ndarray, items: np.ndarray, values: np.ndarray, positions: np.ndarray, levels: np.ndarray) -> pa.Table | None:
        """Update the vectors by ratings that are ordered by level; returns trace rows if wanted.

        ``users`` and ``items`` are places in the ascending ids of the block.
        """
        w1, h1, cu, ci, trace = self.w, self.h, self.cu, self.ci, self.cfg.trace
        n, rank = len(users), max(self.rank_u, self.rank_i)
        steps = self.cfg.step0 + positions.astype(np.int64)
        eps_all = np.power(100.0 + steps.astype(np.float64), -self.cfg.beta)
        residuals = np.zeros(n)
        w_after, h_after = (np.zeros((n, rank)), np.zeros((n, rank))) if trace else (None, None)

        def as_array(at: slice) -> None:
            rows, cols = users[at], items[at]
            w, h = w1[rows], h1[cols]
            e = values[at] - _dots(w, h)
            m, eps = (-2.0 * e)[:, None], eps_all[at, None]
            w1[rows] = nw = w - eps * (m * h + cu[rows][:, None] * w)
            h1[cols] = nh = h - eps * (m * w + ci[cols][:, None] * h)
            residuals[at] = e
            if trace:
                w_after[at], h_after[at] = nw, nh

        def one_by_one(at: slice) -> None:
            rows, u_at = np.unique(users[at], return_inverse=True)
            cols, i_at = np.unique(items[at], return_inverse=True)
            W, H, met = w1[rows].tolist(), h1[cols].tolist(), []
            eps = eps_all[at]
            keep_w, keep_h = 1.0 - eps * cu[users[at]], 1.0 - eps * ci[items[at]]
            single = (x.tolist() for x in (u_at, i_at, values[at], 2.0 * eps, keep_w, keep_h))
            if rank == 4 and not trace:
                residuals[at] = _update_four(W, H, zip(*single))
                w1[rows], h1[cols] = W, H
                return
            for t, (u, i, v, twice, kw, kh) in enumerate(zip(*single), at.start):
                w = W[u]
                h = H[i]
                e = v - math.sumprod(w, h)
                g = twice * e
                W[u] = nw = [kw * a + g * b for a, b in zip(w, h)]
                H[i] = nh = [g * a + kh * b for a, b in zip(w, h)]
                met.append(e)
                if trace:
                    w_after[t], h_after[t] = nw, nh
            w1[rows], h1[cols], residuals[at] = W, H, met

        bounds = np.flatnonzero(np.diff(levels, prepend=-1, append=-1))
        thin = np.diff(bounds) < WIDE_LEVEL
        runs = np.flatnonzero(np.diff(thin.astype(np.int8), prepend=-1, append=-1)).tolist()
        bounds = bounds.tolist()
        for a, b in zip(runs, runs[1:]):
            if thin[a] and (b - a) * WIDE_LEVEL > bounds[b] - bounds[a] + SINGLE_START:
                for first in range(bounds[a], bounds[b], SINGLE_ROWS):
                    one_by_one(slice(first, min(bounds[b], first + SINGLE_ROWS)))
            else:
                for first, last in zip(bounds[a:b], bounds[a + 1 : b + 1]):
                    as_array(slice(first, last))

        met = residuals[values != 0.0]
        self.loss = float(np.cumsum(np.concatenate([[self.loss], met * met]))[-1])  # the same however the ratings are batched
        self.n_updates += n
        if not trace:
            return None
        return _table(n, {
            "kind": ["t"] * n, "stratum": np.full(n, self.cfg.stratum, np.int32), "step": steps, "epsilon": eps_all,
            "residual": residuals, "w_after": _vectors(w_after, n, rank), "h_after": _vectors(h_after, n, rank),
            "row_block": np.full(n, self.row_block(), np.int32),
        })

    def row_block(self) -> int:
        return int(self.u_blk[0]) if len(self.u_ids) else -1

    def state(self) -> Iterator[pa.Table]:
        """The factor rows, some at a time, and the statistics row."""
        nonfinite = int((~np.isfinite(self.w)).sum() + (~np.isfinite(self.h)).sum()) + (0 if math.isfinite(self.loss) else 1)
        moved = []
        for side, ids, blk, counts, old, new, rank in (
            ("u", self.u_ids, self.u_blk, self.u_n, self.w0, self.w, self.rank_u),
            ("i", self.i_ids, self.i_blk, self.i_n, self.h0, self.h, self.rank_i),
        ):
            away = np.empty(len(ids))
            for first in range(0, len(ids), STATE_ROWS):
                at = slice(first, first + STATE_ROWS)
                away[at] = ((new[at] - old[at]) ** 2).sum(axis=1)
            moved.append(float(away.sum()))
            for first in range(0, len(ids), STATE_ROWS):
                at = slice(first, first + STATE_ROWS)
                n = len(ids[at])
                yield _table(n, {
                    "kind": ["f"] * n, "side": [side] * n, "id": ids[at].astype(np.int64), "blk": blk[at].astype(np.int32),
                    "n": counts[at].astype(np.int64), "features": _vectors(new[at], n, rank), "moved": away[at],
                })
        yield _table(1, {
            "kind": ["s"], "epoch": [self.cfg.epoch], "stratum": [self.cfg.stratum], "loss": [self.loss], "n_updates": [self.n_updates],
            "row_block": [self.row_block()], "n_nonfinite": [nonfinite], "delta_w": [moved[0]], "delta_h": [moved[1]],
        })


def run_block(cfg: SubEpoch, ratings: pa.Table, factors: pa.Table) -> pa.Table:
    """Sequential SGD over one block held in memory; returns factor rows and a statistics row."""
    ratings = _or_empty(ratings, _RATING_TYPES)
    block = Block(cfg, _or_empty(factors, _FACTOR_TYPES).to_batches())
    users, items, values, tie = (ratings.column(c).to_numpy() for c in ("user_id", "item_id", "rating", "event_id"))
    order = np.lexsort((tie, values, items, users))
    users, items, values = np.searchsorted(block.u_ids, users[order]), np.searchsorted(block.i_ids, items[order]), values[order]
    members, bounds = dependency_levels(users.tolist(), items.tolist(), len(block.u_ids), len(block.i_ids))
    block.train(users[members], items[members], values[members], members, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    return pa.concat_tables(block.state())


def number_levels(batches: Iterator[pa.RecordBatch], busy: dict[int, list[int]] | None = None) -> Iterator[pa.RecordBatch]:
    """Add each rating's ``position`` in its block and its dependency ``level``.

    The ratings come by block and in rating order, so all of a user's ratings follow each other and
    only the levels of the block's items are held. ``busy`` holds the ascending items of a block that get
    levels of their own.
    """
    block = user = part = None
    level, position, reached = 0, 0, {}
    for batch in batches:
        blocks, users, items = (batch.column(c).to_numpy() for c in ("block", "user", "item"))
        parts = np.zeros(len(items), np.int64)
        for b, own in (busy or {}).items():
            at = blocks == b
            parts[at] = np.searchsorted(own, items[at], "left") + np.searchsorted(own, items[at], "right")
        levels, positions = [], []
        for b, u, i, p in zip(*(x.tolist() for x in (blocks, users, items, parts))):
            if b != block:
                block, user, position, reached = b, None, 0, {}
            if u != user or p != part:
                user, part, level = u, p, 0
            earlier = reached.get(i, 0)
            reached[i] = level = (level if level > earlier else earlier) + 1
            levels.append(level)
            positions.append(position)
            position += 1
        levels = np.array(levels, np.int64) + ITEM_STEP * parts
        columns = [*batch.columns, pa.array(positions, pa.int64()), pa.array(levels)]
        yield pa.record_batch(columns, [*batch.schema.names, "position", "level"])


def pack_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings that come by block and level, many to a row; ``pack`` numbers the rows of a block in order."""
    packs = 0
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        numbers = [batch.column(c).to_numpy() for c in ("user", "item", "rating", "position", "event_id", "level")]
        cuts = np.union1d(np.arange(0, len(blocks), PACK_ROWS), np.flatnonzero(np.diff(blocks)) + 1).astype(np.int64).tolist()
        rows = []
        for first, last in zip(cuts, [*cuts[1:], len(blocks)]):
            packed = {name: x[first:last].astype(kind).tobytes() for (name, kind), x in zip(PACKED.items(), numbers)}
            rows.append({"block": int(blocks[first]), "pack": packs, "n": last - first, **packed})
            packs += 1
        types = [("block", pa.int32()), ("pack", pa.int64()), ("n", pa.int32()), *((name, pa.binary()) for name in PACKED)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(types))


def block_kernel(cfg: SubEpoch):
    """Trains one group: its factor rows, without a ``pack``, and then its packed ratings in order."""

    def flat(batch: pa.RecordBatch, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), PACKED[name])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings = []

        def factors() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.column("pack").null_count
                if known:
                    yield batch.slice(0, known)
                if known < batch.num_rows:
                    ratings.append(batch.slice(known))
                    return

        block = Block(cfg, factors())
        while ratings:
            batch = ratings.pop()
            for first in range(0, batch.num_rows, TRAINED_PACKS):
                packs = batch.slice(first, TRAINED_PACKS)
                trace = block.train(*(flat(packs, c) for c in ("users", "items", "ratings", "positions", "levels")))
                if trace is not None:
                    at = trace.schema.get_field_index("event_id")
                    yield from trace.set_column(at, "event_id", pa.array(flat(packs, "event_ids"), pa.int64())).to_batches()
            batch = packs = None
            ratings.extend(islice(batches, 1))
        for table in block.state():
            yield from table.to_batches()
        # Spark keeps the process for later tasks.
        del block, table
        pa.default_memory_pool().release_unused()

    return kernel
