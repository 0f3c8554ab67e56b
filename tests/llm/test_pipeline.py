"""The corpus pipeline from end to end."""

import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] == left[2] > left[3] > left[4] > 0.5 * left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[4]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Made-up texts: repeated rows, NULL IDs, and one ID on two different texts."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(1, a), (1, a), (1, a + " end"), (2, a), (None, b), (None, b), (None, b + " end"), (1, c), (None, c), (5, ""), (6, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "-")[0]) for r in got.collect()) == [
        ("1", "a"), ("1", "c"), ("5", "-"), ("6", "-"), ("None", "b")]


def test_an_empty_table_gives_no_sequences(spark, data_root, tmp_path):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
