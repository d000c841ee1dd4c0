"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_only_remove(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).cache()
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            assert left <= ids and len(left) > 0.5 * len(ids), name
            ids = left
            if name != "packing":
                assert docs.columns == columns
        assert ids


def test_stages_accept_an_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_repeated_rows_change_nothing(spark):
    """Rows delivered twice, with their key or without one, leave one copy of each text."""
    folder = data_dir("sf0.001")
    once = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    unnamed = once.withColumn("doc_id", F.lit(None).cast(once.schema["doc_id"].dataType))

    def left(docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
        return docs

    want = sorted(((r.doc_id, r.text) for r in left(once).collect()), key=str)
    assert want
    found = left(once.unionAll(once).unionAll(unnamed)).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == want
    # Without keys the texts decide which near-copy stays, whatever the order of the rows.
    assert sorted(r.text for r in left(unnamed.unionAll(unnamed).repartition(3)).collect()) == \
        sorted(r.text for r in left(unnamed).collect())


def test_documents_four_fifths_alike_are_near_copies(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-9], *(f"x{i}" for i in range(9))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 91 of 109 shingles are common
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()] == [1]


def test_shared_passages_of_short_words_are_cut(spark):
    """Made-up texts: 55 words in under 400 bytes, parted by other white space in each document."""
    passage = [f"p{i}" for i in range(55)]
    own = {k: [" ".join(f"{k}{side}{i}" for i in range(80)) for side in "xy"] for k in "abc"}
    rows = [(i, f"{own[k][0]} {gap.join(passage)} {own[k][1]}") for i, (k, gap) in enumerate(zip("ab", " \n"))]
    rows.append((2, f"{own['c'][0]} {' '.join(passage[:49])} {own['c'][1]}"))  # 49 words are no passage
    cut = corpus_pipeline.passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text.split() for r in cut.collect()} == {
        0: " ".join(own["a"]).split(), 1: " ".join(own["b"]).split(), 2: rows[2][1].split()}
