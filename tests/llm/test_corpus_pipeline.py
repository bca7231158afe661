"""The stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as C


def sentence(rnd, n):
    return " ".join(rnd.choice(["river", "stone", "quiet", "market", "evening", "letter", "window", "garden"]) + rnd.choice(["", "s", "ly", "ed"]) + str(rnd.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(8)
    shared = sentence(rnd, 60)
    rows = [(i, sentence(rnd, 80)) for i in range(30)]
    rows += [(100, rows[3][1]), (101, rows[3][1] + " end"), (102, f"{sentence(rnd, 70)} {shared}"), (103, f"{shared} {sentence(rnd, 90)}"), (104, None), (105, "")]
    # The password is made up for the test.
    rows += [(106, sentence(rnd, 50) + " password=Zk3vQ9xLm2Tr8WpB " + sentence(rnd, 50))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"), F.lit("kept").alias("new_text"), F.lit(1).alias("id"))


def test_one_document_of_each_group_stays(spark, docs):
    out = C.one_of_each_group(spark, docs, "")
    gone = {r.doc_id for r in docs.collect()} - {r.doc_id for r in out.collect()}
    assert out.columns == docs.columns and gone == {100, 101}


def test_shared_passages_go(spark, docs):
    out = {r.doc_id: r for r in C.without_repeats(spark, docs.filter("doc_id not in (100, 101)"), "").collect()}
    assert len(out) == docs.count() - 2 and all(r.new_text == "kept" for r in out.values())
    assert (len(out[102].text.split()), len(out[103].text.split()), len(out[5].text.split())) == (70, 90, 80)
    assert all(r.n_chars == len(r.text) for r in out.values()) and out[104].text == out[105].text == ""


def test_secrets_are_masked(spark, docs):
    out = C.without_secrets(spark, docs, "")
    texts = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(texts) == docs.count()
    assert "Zk3vQ9xLm2Tr8WpB" not in texts[106] and texts[5] == docs.filter("doc_id = 5").first().text


def test_every_text_is_packed(spark, docs):
    out = C.packed(spark, docs, "").collect()
    assert {r.doc_id for r in out} == {r.doc_id for r in docs.collect()} and all(r.offset + r.length <= 4096 for r in out)


def test_empty_tables_pass(spark, docs):
    none = docs.filter("doc_id < 0")
    for stage in (C.one_of_each_group, C.without_repeats, C.packed):
        assert stage(spark, none, "").collect() == []
