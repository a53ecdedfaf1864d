"""Mix documents so that the domains of a corpus reach target shares of its tokens.

A document belongs to every domain to some degree. A classifier, which is a table
of counts over labelled documents, turns how often telling marks occur in the
text into domain probabilities. Projected gradient steps then fit a nonnegative
rate per document, how often it is to be read, so that the expected tokens of
each domain meet its target in the least-squares sense. The gradient of a rate is
one number per domain times the document's probabilities, so the steps add up to
one number per domain, and each needs only sums over all documents and pairs of
domains. No document, source or domain is ever gathered. Steps are scaled by the
curvature of the rates above their bound, which makes a handful of them enough.

Texts are read once, by :func:`measured`; fitting and rates only use the small numbers
that it takes from them. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import stored

#: Function words, letters and signs whose frequency tells languages and registers apart.
MARKS = (" the ", " and ", " der ", " und ", " les ", " et ", " que ", " los ", "th", "sch", "eau", "ción", "ü", "é", "!!", "|")
_LEVELS = 10
#: Weight of staying near one reading, against meeting the targets; it settles which of many equal fits is taken.
_RIDGE = 1e-5


class Mixture(NamedTuple):
    """What :func:`fit` learned: the classifier's table and the sum of the gradient steps.

    ``weights[domain][mark][level]`` is a log-likelihood, ``priors[domain]`` a log
    share, ``pull[domain]`` what the domain adds to the rate of its documents and
    ``least`` the lowest rate.
    """

    domains: list[str]
    marks: tuple[str, ...]
    priors: list[float]
    weights: list[list[list[float]]]
    pull: list[float]
    least: float


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def measured(documents: DataFrame, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """``documents`` with ``measures``, all that mixing needs to know of a ``text``; a column of that name is replaced.

    Store the result before fitting, without ``text`` where it isn't needed later, so that the texts are read once.
    """
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return documents.withColumn("measures", F.struct(token_count().alias("tokens"), mark_levels(marks).alias("levels"), hashed.alias("chance")))


def token_count() -> Column:
    """Words of the whole text, split at white space."""
    return F.regexp_count(_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mark_levels(marks: tuple[str, ...]) -> Column:
    """For each mark its occurrences per 1,000 bytes on a logarithmic scale of ten levels."""
    size = F.octet_length(_text())

    def level(mark: str) -> Column:
        count = (size - F.octet_length(F.replace(_text(), F.lit(mark), F.lit("")))) / len(mark.encode())
        return F.least(F.ceil(F.log2(1 + 1000 * count / F.greatest(size, F.lit(1)))), F.lit(_LEVELS - 1)).cast("int")

    return F.array(*[level(mark) for mark in marks])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _posterior(levels: Column, domains: int, priors: list[float], weights: list[list[list[float]]]) -> Column:
    """Probability of each domain given the mark levels."""

    def scores(known: Column) -> Column:
        tables = [[F.element_at(F.array(*[F.lit(x) for x in row]), known[j] + 1) for j, row in enumerate(weights[k])] for k in range(domains)]
        return F.array(*[sum(table, F.lit(priors[k])) for k, table in enumerate(tables)])

    def shares(odds: Column) -> Column:
        total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
        return _once(total, lambda whole: F.transform(odds, lambda o: o / whole))

    def odds(score: Column) -> Column:
        return _once(F.array_max(score), lambda top: F.transform(score, lambda s: F.exp(s - top)))

    return _once(levels, lambda known: _once(scores(known), lambda score: _once(odds(score), shares)))


def _change(posterior: Column, pull: list[float]) -> Column:
    """What all gradient steps together add to a document's one reading."""
    return sum((F.lit(x) * posterior[k] for k, x in enumerate(pull)), F.lit(0.0))


def _rate(posterior: Column, pull: list[float], least: float) -> Column:
    """One reading changed by the gradient steps and projected to ``least`` or more."""
    return F.greatest(1 + _change(posterior, pull), F.lit(least))


def fit(
    documents: DataFrame, domain: Column, targets: dict[str, float], total_tokens: float | None = None,
    marks: tuple[str, ...] = MARKS, tolerance: float = 1e-4, max_steps: int = 60,
) -> Mixture:
    """Fit the classifier and the rates on ``documents`` with their ``measures``.

    ``domain`` labels a document. ``targets`` gives each domain's weight; the classifier
    learns nothing from rows of other or null domains. ``total_tokens`` is the size of the mixture. By default it is the
    smallest at which no domain has to shrink, and every document is read at least
    once. Fitting ends when the gradient is within ``tolerance`` of zero, relative to
    the targets; a target that no rates can meet is then met as nearly as possible.
    """
    domains = sorted(k for k, weight in targets.items() if weight > 0)
    if not domains:
        raise ValueError("targets must give at least one domain a positive weight")
    levels = documents.select(domain.alias("domain"), "measures.levels").where(F.col("domain").isin(domains))
    counts = levels.select("domain", F.posexplode("levels").alias("mark", "level")).groupBy("domain", "mark", "level").count()
    table = {(r["domain"], r["mark"], r["level"]): r["count"] for r in counts.collect()}  # domains x marks x levels
    rows = [sum(table.get((d, 0, v), 0) for v in range(_LEVELS)) for d in domains]
    priors = [math.log((n + 1) / (sum(rows) + len(domains))) for n in rows]
    weights = [
        [[math.log((table.get((d, j, v), 0) + 0.5) / (n + 0.5 * _LEVELS)) for v in range(_LEVELS)] for j in range(len(marks))]
        for d, n in zip(domains, rows)
    ]

    members = documents.select("measures.tokens", "measures.levels")
    members = members.select("tokens", _posterior(F.col("levels"), len(domains), priors, weights).alias("posterior"))
    members = stored(members.where("tokens > 0"), "members")

    least = 1.0 if total_tokens is None else 0.0

    ks = range(len(domains))

    def read(pull: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they change with ``pull``."""
        p, free = F.col("posterior"), F.when(_change(F.col("posterior"), pull) >= least - 1, F.col("tokens")).otherwise(0)
        tokens = F.col("tokens") * _rate(p, pull, least)
        row = members.agg(*[F.sum(tokens * p[k]) for k in ks], *[F.sum(free * p[j] * p[k]) for j in ks for k in ks]).first()
        sums = np.array([x or 0.0 for x in row])
        return sums[: len(domains)], sums[len(domains) :].reshape(len(domains), -1)

    pull, length = np.zeros(len(domains)), 1.0
    now, change = read(pull.tolist())
    mass = np.maximum(now, 1e-9)
    share = np.array([targets[d] for d in domains]) / sum(targets[d] for d in domains)
    goal = share * (max(mass / share) if total_tokens is None else total_tokens)
    gradient = now - goal
    for _ in range(max_steps):
        if np.abs(gradient / goal).max() <= tolerance:
            break
        step = np.linalg.solve(change + _RIDGE * np.diag(mass), -gradient)
        tried = pull + length * step
        now, changed = read(tried.tolist())
        ahead = now - goal + _RIDGE * mass * tried
        if np.linalg.norm(ahead / goal) < np.linalg.norm(gradient / goal):
            pull, gradient, change, length = tried, ahead, changed, 1.0
        else:
            length /= 2
    return Mixture(domains, marks, priors, weights, pull.tolist(), least)


def with_rates(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """``documents`` with ``rate`` (readings per pass), ``copies``, ``n_tokens`` and ``domains`` in place of their ``measures``.

    ``domains`` holds the probability of each. ``copies`` rounds the rate up or down by a hash
    of the row, so that its mean is the rate. Every row stays; columns of these names are
    replaced. A null or empty text has no tokens and gets the rate of its classifier prior.
    """
    posterior = _posterior(F.col("measures.levels"), len(mixture.domains), mixture.priors, mixture.weights)
    names = F.array(*[F.lit(d) for d in mixture.domains])

    def mixed(known: Column) -> Column:
        return F.struct(F.map_from_arrays(names, known).alias("domains"), _rate(known, mixture.pull, mixture.least).alias("rate"))

    found = documents.withColumn("measures", F.struct("measures.tokens", "measures.chance", _once(posterior, mixed).alias("mixed")))
    return (
        found.withColumn("rate", F.col("measures.mixed.rate"))
        .withColumn("copies", F.floor(F.col("measures.mixed.rate") + F.col("measures.chance")).cast("int"))
        .withColumn("n_tokens", F.col("measures.tokens"))
        .withColumn("domains", F.col("measures.mixed.domains"))
        .drop("measures")
    )
