"""Languages of made-up texts that were kept from training, and odd rows."""

import random

import pytest

from tessera.llm.language_id import LanguageParams, fit, held_out, labelled_documents, with_language

SYLLABLES = {
    "en": ["the", "ing", "sh", "ow", "ly", "wh"], "de": ["sch", "ung", "ä", "ei", "cht", "der"], "nl": ["ij", "aa", "sch", "ee", "ng", "het"],
    "es": ["ción", "ñ", "os", "la", "ue", "ll"], "fr": ["eau", "é", "qu", "les", "oi", "ç"], "tlh": ["q'", "tlh", "gh", "ha", "j", "Q"],
}


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
    text = lambda lang: rng.choice([str, str.upper])(" ".join(word(lang) for _ in range(rng.choice([3, 20, 80]))))
    langs = [rng.choice(["en", "en", "en", *SYLLABLES]) for _ in range(1_500)]
    rows = [(i, lang if i % 50 else None, text(lang), lang) for i, lang in enumerate(langs)]
    return spark.createDataFrame(rows, "doc_id bigint, lang string, text string, score string").repartition(3)


def test_held_out_accuracy(spark, documents):
    training = labelled_documents(documents)
    kept = documents.where(held_out(documents.doc_id))
    texts = {r.text for r in kept.collect()}
    assert texts and not texts & {r.text for r in training.collect()}
    model = fit(training)
    assert sorted(map(sorted, model.families)) == [["de", "en", "nl"], ["es", "fr"], ["tlh"]]
    found = with_language(kept.withColumnRenamed("score", "truth"), model).collect()
    assert sum(r.lang_pred == r.truth for r in found) >= 0.97 * len(texts)
    assert all(0.5 <= r.score <= 1 for r in found)


def test_training_rows_are_bounded_and_shared(documents):
    rows = labelled_documents(documents, 60).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in rows} == dict.fromkeys(SYLLABLES, 10)


def test_odd_rows(spark, documents):
    model = fit(labelled_documents(documents), LanguageParams(steps=50))
    rows = [(1, None, None), (1, None, None), (None, "xx", ""), (2, "en", "12 %!"), (3, "en", "é"), (4, "en", "the wh ing " * 200_000), (5, "en", "a")]
    odd = spark.createDataFrame(rows, "doc_id bigint, Lang_Pred string, text string").coalesce(1)
    got = with_language(odd, model).collect()
    assert [r.lang_pred for r in got[:4]] == ["und"] * 4 and [r.score for r in got[:4]] == [0.0] * 4
    assert got[5].lang_pred == "en" and {got[4].lang_pred, got[6].lang_pred} <= set(SYLLABLES)
    assert with_language(odd.where("false"), model).count() == 0
    untaught = fit(labelled_documents(documents.where("false")))
    assert {r.lang_pred for r in with_language(odd, untaught).collect()} == {"und"}
