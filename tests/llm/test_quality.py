"""The quality classifier separates made-up good and bad texts that it has not seen, and handles odd rows."""

import random

import pytest

from tessera.llm.quality import QualityParams, fit, held_out, labelled_documents, with_quality


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ne", "ri", "so", "lu"]) for _ in range(rng.randrange(1, 4)))
    good = lambda: " ".join(word() for _ in range(rng.randrange(20, 80))) + "."
    bad = lambda: rng.choice([good().replace(" ", "%%% "), good().upper().replace(" ", "!! "), f"{word()} " * 40])
    rows = [(i, [bad, good][i % 2](), i % 2) for i in range(900)]
    documents = spark.createDataFrame([(i, t, None) for i, t, _ in rows], "doc_id bigint, text string, score string")
    labels = [(i, q) for i, _, q in rows] + [(None, 1), (5, None), (7, 0), (9, 1), (9, 1)]
    return documents.repartition(2), spark.createDataFrame(labels, "doc_id bigint, quality int").coalesce(1)


def test_held_out_accuracy_and_calibration(spark, corpus):
    documents, labels = corpus
    training = labelled_documents(documents, labels)
    ids = {r.doc_id for r in training.select("doc_id").collect()}
    kept = {r.doc_id for r in documents.where(held_out(documents.doc_id)).collect()}
    assert kept and not ids & kept and 7 not in ids and 9 in ids
    scored = with_quality(documents, fit(training), "quality").collect()
    assert len(scored) == 900 and all(0 <= r.quality <= 1 for r in scored)
    right = [(r.quality >= 0.3) == bool(r.doc_id % 2) for r in scored if r.doc_id in kept]
    assert sum(right) >= 0.97 * len(right)


def test_odd_rows(spark, corpus):
    documents, labels = corpus
    empty = fit(labelled_documents(documents, labels.where("false")), QualityParams(epochs=2))
    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "a " * 300_000, "z"), (3, "!?", None)], documents.schema).coalesce(1)
    assert [r.quality for r in with_quality(odd, empty, "quality").collect()] == [0.5] * 5
    assert with_quality(odd.where("false"), empty).count() == 0
