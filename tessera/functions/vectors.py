"""Column expressions on factor vectors stored as ``array<double>``.

All of them are built-in higher-order SQL functions, so they stay inside
whole-stage code generation. A length mismatch makes ``zip_with`` pad with
null, which turns the result null rather than silently wrong.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(w, h) -> Column:
    """Dot product ``w·h`` summed in factor order."""
    return F.aggregate(F.zip_with(_col(w), _col(h), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def predicted(w, h) -> Column:
    """``w·h``, or 0 where a vector is absent; vectors of unequal length are an error."""
    w, h = _col(w), _col(h)
    unequal = F.raise_error(F.concat(F.lit("factor vectors have unequal lengths "), F.size(w), F.lit(" and "), F.size(h)))
    return (
        F.when(w.isNull() | h.isNull(), F.lit(0.0))
        .when(F.size(w) != F.size(h), unequal.cast("double"))
        .otherwise(F.coalesce(dot(w, h), F.lit(0.0)))
    )


def squared_norm(v) -> Column:
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(a, b) -> Column:
    """Sum of squared element differences of two equally long vectors."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
    )


def all_finite(v) -> Column:
    """True when every value is neither NaN nor infinite."""
    return F.forall(_col(v), lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def seeded_unit(seed, *parts) -> Column:
    """A uniform value in [0, 1): the first 8 hex digits of md5('seed:part:...') over 2^32."""
    seed_c = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    key = F.concat_ws(":", seed_c, *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def seeded_vector(seed: int, side, id_col, rank: int) -> Column:
    """Starting factor vector: value ``f`` is ``seeded_unit(seed, side, id, f)`` for f in 0..rank-1."""
    side_c = F.lit(side) if isinstance(side, str) and side in ("u", "i") else _col(side)
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)), lambda f: seeded_unit(seed, side_c, _col(id_col), f)
    )


def vector_to_text(v) -> Column:
    """Comma-separated decimals that parse back to exactly the same doubles."""
    return F.array_join(F.transform(_col(v), lambda x: x.cast("string")), ",")
