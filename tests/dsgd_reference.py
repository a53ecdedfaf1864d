"""A plain-Python DSGD, one rating at a time, to check the distributed trainer against."""

from __future__ import annotations

import hashlib
import math


def seeded(seed: int, side: str, ident: int, rank: int) -> list[float]:
    return [int(hashlib.md5(f"{seed}:{side}:{ident}:{f}".encode()).hexdigest()[:8], 16) / 2**32 for f in range(rank)]


def train(ratings, rank, num_blocks, epochs, beta, lam, seed=42, initial=None):
    """``ratings``: list of (user, item, rating[, tie]). Returns (W, H, history) with history rows
    (epoch, n_updates, loss, delta_w, delta_h)."""
    rows = [tuple(r) if len(r) == 4 else (r[0], r[1], r[2], 0) for r in ratings]
    users = sorted({r[0] for r in rows})
    items = sorted({r[1] for r in rows})
    uidx = {u: k for k, u in enumerate(users)}
    iidx = {i: k for k, i in enumerate(items)}
    nu, ni = {}, {}
    for u, i, _, _ in rows:
        nu[u] = nu.get(u, 0) + 1
        ni[i] = ni.get(i, 0) + 1
    W = {u: list((initial or {}).get(("u", u)) or seeded(seed, "u", u, rank)) for u in users}
    H = {i: list((initial or {}).get(("i", i)) or seeded(seed, "i", i, rank)) for i in items}
    B = num_blocks
    blocks = {}
    for r in rows:
        rb = uidx[r[0]] % B
        cb = (iidx[r[1]] * B) // len(items)
        blocks.setdefault(((cb - rb) % B, rb), []).append(r)
    sizes = [sum(len(v) for (s, _), v in blocks.items() if s == st) for st in range(B)]
    nnz = len(rows)
    history = []
    for epoch in range(1, epochs + 1):
        loss = 0.0
        for st in range(B):
            w_before = {u: list(v) for u, v in W.items()}
            h_before = {i: list(v) for i, v in H.items()}
            step0 = (epoch - 1) * nnz + sum(sizes[:st])
            for rb in range(B):
                for pos, (u, i, v, _) in enumerate(sorted(blocks.get((st, rb), []))):
                    w, h = W[u], H[i]
                    e = v - sum(a * b for a, b in zip(w, h))
                    if v != 0:
                        loss += e * e
                    eps = math.pow(100 + step0 + pos, -beta)
                    cu, ci = 2 * lam / nu[u], 2 * lam / ni[i]
                    W[u] = [a - eps * (-2 * e * b + cu * a) for a, b in zip(w, h)]
                    H[i] = [b - eps * (-2 * e * a + ci * b) for a, b in zip(w, h)]
            dw = sum((a - b) ** 2 for u in W for a, b in zip(W[u], w_before[u]))
            dh = sum((a - b) ** 2 for i in H for a, b in zip(H[i], h_before[i]))
        history.append((epoch, nnz, loss, dw, dh))
    return W, H, history


def mse(ratings, W, H) -> float:
    total = 0.0
    for r in ratings:
        p = sum(a * b for a, b in zip(W[r[0]], H[r[1]])) if r[0] in W and r[1] in H else 0.0
        total += (r[2] - p) ** 2
    return total / len(ratings)
