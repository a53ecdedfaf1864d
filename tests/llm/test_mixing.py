"""Rates fitted to made-up texts of known language meet the target shares."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import fit, measured, with_rates

SCHEMA = "doc_id bigint, text string, domain string, rate string"
COMMON = {"en": "the and with thing", "de": "der und schon über", "fr": "les et beau été"}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    make = lambda d: " ".join(rng.choice(COMMON[d].split() + ["x1", "zz"]) for _ in range(rng.randrange(30, 90)))
    rows = [(i, make(d), d, "old") for i, d in enumerate(["en"] * 300 + ["de"] * 80 + ["fr"] * 40)]
    rows += [(900, None, None, None), (901, "", "en", None), (None, rows[0][1], "other", None), (1, rows[1][1], "en", "x")]
    return measured(spark.createDataFrame(rows, SCHEMA).coalesce(2))


def shares(rows):
    total = {}
    for r in rows:
        for domain, p in r.domains.items():
            total[domain] = total.get(domain, 0) + p * r.rate * r.n_tokens
    return {d: t / sum(total.values()) for d, t in total.items()}


def test_targets_are_met_and_all_documents_kept(documents):
    targets = {"en": 2, "de": 1, "fr": 1, "none": 0}
    rows = with_rates(documents, fit(documents, F.col("domain"), targets)).collect()
    assert len(rows) == 424
    assert shares(rows) == pytest.approx({"en": 0.5, "de": 0.25, "fr": 0.25}, abs=1e-3)
    assert min(r.rate for r in rows) >= 1 and abs(sum(r.copies for r in rows) / sum(r.rate for r in rows) - 1) < 0.05
    assert all(max(r.domains, key=r.domains.get) == r.domain for r in rows if r.domain in COMMON and r.text)


def test_smaller_mixture_shrinks_domains(documents):
    size = 5000
    rows = with_rates(documents, fit(documents, F.col("domain"), {"en": 0.1, "de": 0.45, "fr": 0.45}, size)).collect()
    assert sum(r.rate * r.n_tokens for r in rows) == pytest.approx(size, rel=0.01)
    assert min(r.rate for r in rows) >= 0


def test_rates_equal_a_direct_least_squares_fit(documents):
    """Targets that the documents can't meet, since every one is read at least once."""
    targets = np.array([0.9, 0.05, 0.05])
    rows = with_rates(documents, fit(documents, F.col("domain"), dict(zip(("de", "en", "fr"), targets.tolist())))).collect()
    share = np.array([[r.domains[d] for d in ("de", "en", "fr")] for r in rows if r.n_tokens])
    tokens, rates = np.array([r.n_tokens for r in rows if r.n_tokens]), np.array([r.rate for r in rows if r.n_tokens])
    mass = share * tokens[:, None]
    goal = targets * (mass.sum(axis=0) / targets).max()
    direct = np.ones(len(tokens))
    for _ in range(20_000):
        direct = np.maximum(direct - mass @ (mass.T @ direct - goal) / np.linalg.norm(mass, 2) ** 2, 1.0)
    missed = lambda r: np.linalg.norm(mass.T @ r - goal) / np.linalg.norm(goal)
    assert missed(rates) <= missed(direct) + 1e-3
    assert mass.T @ rates == pytest.approx(mass.T @ direct, rel=5e-3)


def test_no_documents_and_no_targets(documents):
    none = documents.where("false")
    assert with_rates(none, fit(none, F.col("domain"), {"en": 1.0})).count() == 0
    with pytest.raises(ValueError):
        fit(none, F.col("domain"), {})
