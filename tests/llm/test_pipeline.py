"""The corpus pipeline on odd rows and on an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from smogline.llm.near_dedup import group_near_duplicates

FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.mark.parametrize("stage", [f for _, f in FILTERS], ids=[name for name, _ in FILTERS])
def test_stages_keep_the_columns(spark, docs, none, stage):
    more = {name: F.lit(name) for name in ("id", "times", "pass", "row", "kept_id", "clean", "col")}  # names that the stages use themselves
    docs, none = docs.withColumns(more), none.withColumns(more)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and got.count() > 0
    assert stage(spark, none, "").count() == 0


def test_what_the_stages_decide(spark, docs):
    known = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in docs.select("doc_id").subtract(known.select("doc_id")).collect()} == {80, 81, 82, 86}

    single = corpus_pipeline.one_of_each(spark, docs, "").filter("doc_id is not null")
    assert single.filter("doc_id = 5").count() == 2  # two different texts, one of them repeated
    assert group_near_duplicates(single.filter("doc_id != 5"), 5, 80).filter("not kept").count() == 0

    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.exceptAll(docs.union(docs)).count() == 0  # nothing new, nothing over twice


def test_copies_with_an_added_passage_go(spark, docs):
    words = [f"w{i}" for i in range(1220)]
    rows = [(1, " ".join(words[:1000])), (2, " ".join(words))]  # 82 % alike
    pair = spark.createDataFrame([(i, text, "en", "s1", "") for i, text in rows], docs.schema)
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, pair, "").collect()] == [1]
    assert group_near_duplicates(pair).filter("kept").count() == 2


def test_copies_without_an_id_go(spark, docs):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join([*words, "more"]), "quite another text"]
    rows = spark.createDataFrame([(None, text, "en", "s1", "") for text in texts], docs.schema)
    got = [r.text for r in corpus_pipeline.one_of_each(spark, rows, "").collect()]
    assert len(got) == 2 and texts[3] in got


def test_run(spark, docs, tmp_path):
    docs.drop("grp").withColumn("n_chars", F.length("text").cast("long")).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert rows.count() > 0 and rows.filter("size(ids) != n_tokens").count() == 0
