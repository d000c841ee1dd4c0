"""Ranked lexical search: the best documents for every item of a query set.

A document's score for an item is a sum over the item's terms of the term's
weight (rarer terms weigh more) times its impact in the document (more
occurrences count more, relative to the document's length).  Summed over many
documents and items at once, that is a matrix product: documents by terms,
holding weighted impacts, times terms by items, holding ones.

Only terms of the items get a column.  Items are taken in tiles, each with
its own short vocabulary, and documents in tiles of a few hundred, so both
factors are small dense matrices for BLAS.  Products of 64-bit floats are
exact as long as every sum stays below 2^53; longer vocabularies are split
accordingly and their partial sums are added as integers.  Scores are
therefore exact whole numbers and equal scores are true ties, which the
smaller key wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import in_batches, saved

# Bytes of item texts that are searched for together; a larger query set takes several passes.
ITEM_BYTES = 16_000_000
# Documents, items and terms that a matrix covers at most.
DOC_TILE, ITEM_TILE, TERM_TILE = 512, 128, 2048
# Impacts are below this.
TOP_IMPACT = 1_000_000

# ASCII letters in lower case, digits and all bytes beyond ASCII; everything else parts terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(raw: bytes) -> list[bytes]:
    return raw.translate(_TERM_BYTES).split()


def _raw_texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _postings(column_of: dict[bytes, int]):
    """Each document's length in terms, and the columns and counts of the terms asked for."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, columns, counts = [], [], []
            for raw in _raw_texts(batch.column("text")):
                terms = terms_of(raw)
                asked = np.array([c for c in map(column_of.get, terms) if c is not None], np.int32)
                held, times = np.unique(asked, return_counts=True)
                lengths.append(len(terms))
                columns.append(held)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(columns, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["id", "n_terms", "columns", "counts"])
    return read


def _holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each column's term, summed for every batch."""
    for batch in batches:
        n = np.bincount(batch.column("columns").flatten().to_numpy())
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(n[held], pa.int64())], ["column", "n"])


class _Best:
    """The best documents so far for a tile of items."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.unnamed = np.empty(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """``scores``: documents by items.  Whatever equals the last place so far still takes part."""
        doc, item = np.nonzero(scores >= self.least)
        if not len(doc):
            return
        item, score = np.append(self.item, item), np.append(self.score, scores[doc, item])
        key, none = np.append(self.id, ids[doc]), np.append(self.unnamed, unnamed[doc])
        order = np.lexsort((key, none, -score, item))
        begins = np.searchsorted(item[order], np.arange(len(self.least) + 1))
        order = order[np.arange(len(order)) - begins[item[order]] < self.top]
        self.item, self.score, self.id, self.unnamed = item[order], score[order], key[order], none[order]
        full = np.diff(begins) >= self.top
        self.least[full] = self.score[np.searchsorted(self.item, np.flatnonzero(full), "right") - 1]


def _scored(items: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, top: int):
    """The best documents of a task for every item; ``items`` holds their columns."""
    tiles = []  # (first item, its number of items, columns, matrix rows and columns of the ones)
    for at in range(0, len(items), ITEM_TILE):
        part = items[at:at + ITEM_TILE]
        columns, row = np.unique(np.concatenate(part), return_inverse=True)
        tiles.append((at, len(part), columns, row, np.repeat(np.arange(len(part)), [len(x) for x in part])))
    # So many products stay below 2^53 in sum.
    depth = max(1, min(TERM_TILE, 2**53 // (TOP_IMPACT * max(1, int(weights.max(initial=1))))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(n, top) for _, n, *_ in tiles]
        place = np.full(len(weights), -1)
        for batch in batches:
            for begin in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(begin, DOC_TILE)
                ids, unnamed = part.column("id").fill_null(0).to_numpy(), part.column("id").is_null().to_numpy(False)
                held = part.column("columns")
                owner = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy())
                column, times = held.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
                lengths = [10 + 90 * n * n_docs // all_terms for n in part.column("n_terms").to_pylist()]
                impact = weights[column] * (1_000_000_000 * times // (1000 * times + 8 * np.array(lengths)[owner]))
                for (_, n, columns, row, item), found in zip(tiles, best):
                    place[columns] = np.arange(len(columns))
                    mine = place[column]
                    place[columns] = -1
                    scores = np.zeros((part.num_rows, n), np.int64)
                    for low in range(0, len(columns), depth):
                        docs, ones = np.zeros((part.num_rows, depth)), np.zeros((depth, n))
                        here = (mine >= low) & (mine < low + depth)
                        docs[owner[here], mine[here] - low] = impact[here]
                        here = (row >= low) & (row < low + depth)
                        ones[row[here] - low, item[here]] = 1
                        scores += (docs @ ones).astype(np.int64)
                    found.add(scores, ids, unnamed)
        for (first, *_), found in zip(tiles, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(first + found.item, pa.int64()), pa.array(found.id, pa.int64(), mask=found.unnamed),
                 pa.array(found.score, pa.int64())], ["item", "id", "score"])
    return search


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_key, rank, key, score``: the ``top`` documents of every item, best first.

    Terms are runs of ASCII letters and digits and of any characters beyond
    ASCII; only A-Z are lower-cased.  Documents that share no weighty term with
    an item aren't listed for it, so items may have fewer rows or none.  Equal
    scores rank by ascending key, rows without a key last.  A NULL or empty
    text has no terms.  Every row of ``docs`` is a document of its own, also
    where keys repeat; rows of ``items`` that share a key are one item with the
    terms of all of them.  Keys of documents are whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = items.schema[item_key].dataType
    asked = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    found = None
    for block in range(blocks):
        texts: dict[object, set[bytes]] = {}
        for item, held in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            texts.setdefault(item, set()).update(terms_of((held or "").encode("utf-8", "surrogatepass")))
        names = [item for item, terms in texts.items() if terms]
        column_of = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
        columns = [np.array(sorted(map(column_of.get, texts[item])), np.int32) for item in names]
        postings = saved(in_batches(rows, _postings(column_of), "id long, n_terms long, columns array<int>, "
                                                                "counts array<long>"), "lexical-search")
        n_docs, all_terms = postings.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        weights = np.array([weight(n_docs, 0)] * len(column_of), np.int64)
        for column, n in in_batches(postings.select("columns"), _holders, "column int, n long").groupBy(
                "column").agg(F.sum("n")).collect():
            weights[column] = weight(n_docs, n)
        scored = in_batches(postings.where("size(columns) > 0"), _scored(columns, weights, n_docs, all_terms or 1, top),
                            "item long, id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = spark.createDataFrame(list(enumerate(names)), f"item long, `{item_key}` {kind.simpleString()}")
        part = ranked.join(F.broadcast(named), "item").select(item_key, "rank", F.col("id").alias(key), "score")
        found = part if found is None else found.unionAll(part)
    return found
