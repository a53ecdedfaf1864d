"""Dense export round trips, text-file readers and the line validation rules."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.export import transpose_factors, write_model
from tessera.plans import file_jobs, model_jobs
from tessera.sources.dense import read_item_matrix, read_user_matrix
from tessera.sources.mixed import read_ratings
from tessera.sources.text_lines import read_numbered_lines, read_ordered_lines
from tessera.sources.triples import parse_triple_lines, quarantine_triple_lines


def model_df(spark, rows):
    return spark.createDataFrame(rows, "side string, id bigint, features array<double>")


@pytest.mark.parametrize("rank", [1, 2, 4])
def test_dense_matrices_round_trip(spark, tmp_path, rank):
    vals = [0.1 * k + 1e-17 * k for k in range(1, rank + 1)]
    rows = [("u", 1, vals), ("u", 4, [-v for v in vals]), ("i", 2, vals), ("i", 3, [1e-300] * rank)]
    write_model(model_df(spark, rows), str(tmp_path / "W"), str(tmp_path / "H"), rank)
    w = {r["id"]: list(r["features"]) for r in read_user_matrix(spark, str(tmp_path / "W")).collect()}
    h = {r["id"]: list(r["features"]) for r in read_item_matrix(spark, str(tmp_path / "H")).collect()}
    assert sorted(w) == [1, 2, 3, 4] and sorted(h) == [1, 2, 3]
    assert w[1] == vals and w[2] == [0.0] * rank and w[4] == [-v for v in vals]
    assert h[1] == [0.0] * rank and h[2] == vals and h[3] == [1e-300] * rank


def test_item_matrix_with_unequal_lines_fails(spark, tmp_path):
    (tmp_path / "H").mkdir()
    (tmp_path / "H" / "part-00000").write_text("0.5,0.25,1.0\n0.5,0.25\n")
    with pytest.raises(Exception, match="unequal field counts"):
        read_item_matrix(spark, str(tmp_path / "H")).collect()
    (tmp_path / "H2").mkdir()
    (tmp_path / "H2" / "part-00000").write_text("0.5,0.25\n1.5,2.5\n")
    h = {r["id"]: list(r["features"]) for r in read_item_matrix(spark, str(tmp_path / "H2")).collect()}
    assert h == {1: [0.5, 1.5], 2: [0.25, 2.5]}


def test_written_lines_are_in_order_and_parse_back_exactly(spark, sf0001):
    lines = model_jobs.write_user_matrix(spark, sf0001).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    padded = {r["id"]: list(r["features"]) for r in model_jobs.fill_id_gaps(spark, sf0001).where("side = 'u'").collect()}
    assert all([float(x) for x in r["line"].split(",")] == padded[r["line_no"]] for r in lines)
    h_lines = model_jobs.write_item_matrix(spark, sf0001).orderBy("line_no").collect()
    t = {r["factor_no"]: list(r["values"]) for r in model_jobs.transpose_factors(spark, sf0001).collect()}
    assert [r["line_no"] for r in h_lines] == [1, 2, 3, 4]
    assert all([float(x) for x in r["line"].split(",")] == t[r["line_no"]] for r in h_lines)


def test_export_values_equal_the_model(spark, sf0001):
    out = model_jobs.export_snapshot_matrices(spark, sf0001)
    w = {r["line_no"]: list(r["values"]) for r in out.where("matrix = 'W'").collect()}
    padded = {r["id"]: list(r["features"]) for r in model_jobs.fill_id_gaps(spark, sf0001).where("side = 'u'").collect()}
    assert w == padded


def test_transpose_spans_segments(spark):
    import tessera.operators.export as export

    saved = export.SEGMENT
    export.SEGMENT = 3
    try:
        items = spark.createDataFrame([(k, [float(k), -float(k)]) for k in (1, 2, 5, 7, 8)], "id bigint, features array<double>")
        rows = {r["factor_no"]: list(r["values"]) for r in transpose_factors(items, 2).collect()}
    finally:
        export.SEGMENT = saved
    assert rows[1] == [1.0, 2.0, 0.0, 0.0, 5.0, 0.0, 7.0, 8.0]
    assert rows[2] == [-1.0, -2.0, 0.0, 0.0, -5.0, 0.0, -7.0, -8.0]


def test_line_rules(spark):
    # Made-up lines covering each rule;   is a no-break space and １ a full-width digit.
    lines = [
        "1,2,5", " 3 , 4 ,\t2.5 \r", "007,+8,1e0,2005-01-01,a long note, with commas", "",
        "   ", "user,item,rating", "1,2", "1,2,NaN", "1,2,-inf", " 1,2,3", "１,2,3",
        "1,x,3", "99999999999999999999,1,1", "1;2;3", "1,2,", "1,2,3.",
    ]
    df = spark.createDataFrame([("f.csv", k + 1, s) for k, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    valid = {r["line_no"]: (r["user_id"], r["item_id"], r["rating"]) for r in parse_triple_lines(df).collect()}
    assert valid == {1: (1, 2, 5.0), 2: (3, 4, 2.5), 3: (7, 8, 1.0), 16: (1, 2, 3.0)}
    reasons = {r["line_no"]: r["reason"] for r in quarantine_triple_lines(df).collect()}
    assert reasons == {6: "user_id", 7: "fields", 8: "rating", 9: "rating", 10: "user_id", 11: "user_id",
                       12: "item_id", 13: "user_id", 14: "fields", 15: "rating"}


def test_reading_files_of_both_layouts(spark, tmp_path):
    (tmp_path / "mv_0000001.txt").write_text("1:\n1,5,2005-09-06\n2,4,2005-05-13\n")
    (tmp_path / "mv_0000002.txt").write_text("2:\n1,3,2004-02-01\n4,2,2004-03-09\n")
    (tmp_path / "mv_0000004.txt").write_bytes(b"4:\r\n2,1,2004-01-01\r\n4,5,2005-12-26\r\n")
    (tmp_path / "mv_0000007.txt").write_text("7:\n")
    (tmp_path / "extra.csv").write_text("3,9,4\n")
    got = sorted((r["user_id"], r["item_id"], r["rating"], r["layout"]) for r in read_ratings(spark, str(tmp_path)).collect())
    assert got == [(1, 1, 5.0, "item_files"), (1, 2, 3.0, "item_files"), (2, 1, 4.0, "item_files"),
                   (2, 4, 1.0, "item_files"), (3, 9, 4.0, "triples"), (4, 2, 2.0, "item_files"), (4, 4, 5.0, "item_files")]


def test_an_explicit_format_overrides_file_names(spark, tmp_path):
    (tmp_path / "mv_0000001.txt").write_text("3,9,4\n")
    as_triples = read_ratings(spark, str(tmp_path), format="triples").first()
    assert (as_triples.user_id, as_triples.item_id, as_triples.rating, as_triples.layout) == (3, 9, 4.0, "triples")
    assert read_ratings(spark, str(tmp_path)).first().item_id == 1
    with pytest.raises(ValueError, match="format"):
        read_ratings(spark, str(tmp_path), format="csv")


def test_matrices_as_single_files(spark, tmp_path):
    model = model_df(spark, [("u", k, [k / 7, -k / 3]) for k in range(1, 400)] + [("i", 2, [0.5, 0.25])])
    w, h = tmp_path / "W.csv", tmp_path / "H.csv"
    write_model(model, str(w), str(h), 2, single_file=True)
    assert h.read_text() == "0.0,0.5\n0.0,0.25\n"
    assert [[float(x) for x in line.split(",")] for line in w.read_text().splitlines()] == [[k / 7, -k / 3] for k in range(1, 400)]
    assert read_user_matrix(spark, str(w)).count() == 399
    with pytest.raises(FileExistsError):
        write_model(model, str(w), str(h), 2, single_file=True)
    assert not [p for p in tmp_path.iterdir() if "parts" in p.name]


def test_ingest_writes_its_counts(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "1,2,3"), ("a", 2, " "), ("a", 3, "x")], "file_name string, line_no bigint, line string")
    file_jobs.ingest_triples(lines, str(tmp_path / "out"))
    counts = {r.name: r.n for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()}
    assert counts == {"n_valid": 1, "n_quarantined": 1, "n_blank": 1}


def test_text_files_are_scanned_once(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\n2\n")
    plan = read_numbered_lines(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert " text" not in plan and "Relation" in plan


def test_line_numbers_across_splits(spark, tmp_path):
    path = tmp_path / "big.txt"
    path.write_text("".join(f"{k}\n" for k in range(1, 200001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_ordered_lines(spark, str(path))
        assert lines.where(F.col("line_no") != F.col("line").cast("bigint")).count() == 0
        assert lines.count() == 200000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
