"""The corpus pipeline from end to end on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_stages_take_effect(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs["odd"]}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dirs["odd"])
    assert set(docs.columns) < set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
    assert mixed.where("text is null or trim(text) = ''").isEmpty()


def test_stages_take_odd_rows_and_clashing_columns(spark, data_dirs):
    rows = [(1, None, None, None, None, "x", 1), (2, "", "en", "a", 0, "y", 2), (3, "a few plain words", "en", None, 17, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, epoch string, n_lines int")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            got = stage(spark, table, data_dirs["sf0.001"])
            assert set(docs.columns) <= set(got.columns), name
            assert len(got.collect()) <= 4 * len(rows)


def test_stages_keep_other_columns_and_count_repeated_rows_once(spark, data_dirs):
    """Rows made up for the test: each stands there twice, and its columns bear names that stages use."""
    words = "the of and in to is that it was for on are as with his they at be this have".split()
    texts = {i: " ".join(words[(i * j * j + j) % 20] for j in range(40)) for i in range(1, 5)}
    rows = [(i, text, "en", "a", len(text), f"e{i}", f"p{i}", i, -i) for i, text in texts.items()] * 2
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, epoch string, position string, n_lines long, n_dropped long")
    for name, stage in corpus_pipeline.STAGES[1:]:
        for row in stage(spark, docs, data_dirs["sf0.001"]).collect():
            found = row.asDict()
            assert (found["n_lines"], found["n_dropped"]) == (row.doc_id, -row.doc_id), name
            assert (found.get("input_epoch", row.epoch), found.get("input_position", row.position)) == (f"e{row.doc_id}", f"p{row.doc_id}")
    mixed = corpus_pipeline.mix(spark, docs, data_dirs["sf0.001"])
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty() and mixed.count() == 4
