"""The whole corpus pipeline, stage by stage, on the small and odd tables."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline as P
from tripframe.llm.row_numbers import numbered, picked
from tripframe.sources.storage import materialize, read_table, shared_dir


def stages(spark, folder):
    docs = read_table(spark, folder, "documents")
    yield "documents", docs
    for name, stage in P.STAGES:
        docs = materialize(stage(spark, docs, folder))
        yield name, docs


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    seen = dict(stages(spark, odd_dir))
    columns = seen["documents"].columns
    names = [name for name, _ in P.STAGES]
    sizes = [seen[name].count() for name in ["documents", *names[:4]]]
    assert all(seen[name].columns == columns for name in names[:4])
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.7 * sizes[0]
    assert seen["secret_scans"].where("text LIKE '%[secret]%'").count() > 0
    packed = seen["packing"].select("doc_id").distinct().count()
    assert packed == seen["secret_scans"].select("doc_id").distinct().count()


def test_an_empty_table_passes_through(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").where("false")
    for _, stage in P.STAGES:
        docs = materialize(stage(spark, docs, odd_dir))
    assert docs.count() == 0


def test_classifier_reads_and_scores_texts_in_one_python_step(spark, tmp_path, capsys):
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat('word ', int(id)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id > 30) AS quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = P.keep_good(spark, docs, str(tmp_path))
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_stages_that_pick_documents_write_no_texts(spark, tmp_path):
    folder = shared_dir(spark).removeprefix("file:")

    def written():
        return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))

    # every document is there twice, without an id
    words = "transform(sequence(1, 60), i -> sha2(string(id % 100 * 60 + i), 256))"
    docs = spark.range(200).selectExpr(
        "bigint(NULL) AS doc_id", f"concat_ws(' ', {words}) AS text", "'a.example' AS source"
    )
    before = written()
    docs = materialize(docs)
    size = written() - before
    for stage, left in [(P.keep_by_rules, 200), (P.drop_near_copies, 100)]:
        before = written()
        kept = stage(spark, docs, str(tmp_path))
        assert written() - before < size / 2
        assert (kept.count(), kept.select("text").distinct().count()) == (left, 100)


def test_rows_keep_their_numbers_and_are_picked_by_them(spark):
    rows = numbered(materialize(spark.range(0, 1000, 1, 7).selectExpr("id % 10 AS id")))
    numbers = [row["__row"] for row in rows.collect()]
    assert len(set(numbers)) == 1000
    assert sorted(numbers) == sorted(row["__row"] for row in rows.repartition(3).collect())
    wanted = rows.where("id = 3").select("__row")
    assert [row["id"] for row in picked(rows, F.col("__row"), wanted).collect()] == [3] * 100
    assert numbered(spark.createDataFrame([(1,), (1,)], "id int")).distinct().count() == 2
