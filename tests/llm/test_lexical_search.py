"""Ranked search against a plain computation, on real tables and on rows built here."""

from __future__ import annotations

import pytest

from riskloom.llm import lexical_search
from tests.conftest import data_dir
from tests.llm import direct

DOCS = "doc_id long, text string, item_id string, score string"


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def plain(docs, items):
    return direct.ranked_documents([(r.doc_id, r.text) for r in docs.collect()],
                                   [(r.item_id, r.text) for r in items.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_item_against_every_document(spark, scale):
    docs, items = (spark.read.parquet(f"{data_dir(scale)}/{name}.parquet") for name in ("documents", "benchmark"))
    assert found(lexical_search.ranked_documents(docs, items)) == plain(docs, items)


def test_ties_odd_rows_and_small_tiles(spark, monkeypatch):
    """Equal texts rank by key; NULLs, empty and long texts, repeated rows and keys count as documented."""
    monkeypatch.setattr(lexical_search, "DOC_TILE", 3)
    monkeypatch.setattr(lexical_search, "ITEM_TILE", 2)
    monkeypatch.setattr(lexical_search, "TERM_TILE", 2)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 60)
    texts = [None, "", " .,! ", "Amber birch-cedar", "amber BIRCH cedar", "Ümlaut ümlaut Öl", "dune " * 30_000,
             "x_y2 x y2 ember", "ember\x00fjord grove", "İstanbul amber"]
    rows = [(i if i % 7 else None, t, "clash", "clash") for i, t in enumerate(texts * 5)]
    docs = spark.createDataFrame(rows + rows[3:6], DOCS).repartition(4)
    items = spark.createDataFrame(
        [("b", "amber cedar", 1), ("b", "Dune, birch", 2), ("a", "x_y2 ember fjord", 3), ("c", None, 4), ("d", "...", 5),
         (None, "ümlaut Öl öl", 6), ("e", "nowhere", 7), ("f", "dune dune grove İstanbul", 8), ("f", None, 9)],
        "item_id string, text string, doc_id long")
    assert found(lexical_search.ranked_documents(docs, items)) == plain(docs, items)
    assert lexical_search.ranked_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "amber", "", "")], DOCS)
    items = spark.createDataFrame([("a", "amber")], "item_id string, text string")
    assert found(lexical_search.ranked_documents(docs.limit(0), items)) == []
    assert found(lexical_search.ranked_documents(docs, items.limit(0))) == []
