"""Stages of the corpus pipeline on documents with missing and repeated ids. All texts are made up for the test."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars bigint"


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, len(text or "")) for i, text in rows], SCHEMA).repartition(3)


def ordered(rows):
    return sorted(((r[0], r[1]) for r in rows), key=str)


def test_leaks_without_id_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, words(0, 20))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"before {words(0, 20)} after"
    clean = [(None, words(100, 30)), (None, None), (2, words(200, 30)), (3, "")]
    docs = documents(spark, [*clean, (None, leak), (4, leak), (2, leak)])
    got = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and ordered(got.collect()) == ordered(clean)


def test_copies_without_id_are_dropped(spark, tmp_path):
    near = words(0, 100)
    kept = [(5, near), (7, words(300, 50)), (7, words(400, 50)), (None, words(500, 50)), (None, None), (None, None), (8, None), (9, "")]
    copies = [(None, near), (None, near + " end"), (6, near + " end"), (5, near), (7, words(300, 50)), (None, words(500, 50)), (8, None)]
    docs = documents(spark, kept + copies)
    got = corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and ordered(got.collect()) == ordered(kept)
