"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Minima of that set under
many hash functions agree between two documents as often as their sets do
(Jaccard similarity).  Only the low bits of every minimum are kept, packed
into a short signature; the share of equal groups, corrected for chance
agreement, estimates the similarity.  (P. Li, A. C. Koenig: b-Bit Minwise
Hashing.)

Documents that agree on all minima of a band are candidates.  The estimate
drops poor candidates and joins the rest into clusters, which are a superset
of the true groups; within a cluster full shingle sets decide.  Groups are
never expanded into pairs of rows:

* equal sets are one node from the start;
* a band value shared by very many nodes links each of them to the smallest
  one, which keeps them in one cluster;
* clusters larger than a block are compared block against block, each pair
  of blocks in a place of its own, and only links that join something new
  are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import in_batches, runs_of, saved, text_key
from riskloom.llm.components import components

# Bands and slack together miss less than one pair in a million at a similarity of 0.8 or more.
BANDS, ROWS_PER_BAND, LOW_BITS = 30, 4, 2
HASHES = BANDS * ROWS_PER_BAND
# Estimates this far under the threshold are dropped.
ESTIMATE_SLACK = 0.24
# Band values with more nodes than this are linked to their smallest node without estimates.
LARGE_BUCKET = 1000
# Sets, and shingles, that one side of a comparison holds at most.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 4_000_000

_SEEDS = np.random.RandomState(20).randint(1, 2**62, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted 64-bit codes of the distinct word shingles; a shorter text is one shingle."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    out = codes[:n].copy()
    for i in range(1, min(width, len(words))):
        out = _mixed(out) + codes[i:n + i]
    return np.unique(_mixed(out + np.uint64(min(width, len(words)))))


def minima(codes: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(codes), 2048):
        part = codes[at:at + 2048]
        spread = part[None, :] * _SEEDS[:, None]
        np.minimum(least, (spread ^ (spread >> np.uint64(31))).min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> bytes:
    """The low bits of the minima, mixed once more and packed."""
    low = _mixed(least) >> np.uint64(64 - LOW_BITS)
    bits = (low[:, None] >> np.arange(LOW_BITS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).T.reshape(-1)).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others, from counts of equal bit groups.

    Signatures are bit planes: a minimum agrees if no plane differs there.
    """
    planes = np.bitwise_xor(one, others).reshape(len(others), LOW_BITS, HASHES // 8)
    unequal = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
    by_chance = 0.5**LOW_BITS
    return ((1 - unequal / HASHES) - by_chance) / (1 - by_chance)


class Forest:
    """Union-find that remembers which links joined two groups."""

    def __init__(self, size: int):
        self.up = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def roots(self) -> np.ndarray:
        while True:
            up = self.up[self.up]
            if (up == self.up).all():
                return up
            self.up = up

    def join(self, at: int, others: np.ndarray) -> None:
        """Link ``at`` with one member of each group among ``others`` that is not its own."""
        roots = self.roots()
        groups, first = np.unique(roots[others], return_index=True)
        new = groups != roots[at]
        if new.any():
            self.links += [(at, int(x)) for x in others[first[new]]]
            low = min(int(roots[at]), int(groups[new].min()))
            self.up[np.append(groups[new], roots[at])] = low


SIGNED = "id long, n_shingles long, set1 long, set2 long, signature binary, bands array<long>"


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    kinds = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
    salt = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            codes = shingles(text.as_py())
            if not len(codes):
                rows.append((key, 0, None, None, None, None))
                continue
            raw, least = codes.tobytes(), minima(codes)
            bands = salt.copy()
            for row in least.reshape(BANDS, ROWS_PER_BAND).T:
                bands = _mixed(bands) + row
            rows.append((key, len(codes), xxhash.xxh3_64_intdigest(raw) - 2**63,
                         xxhash.xxh64_intdigest(raw) - 2**63, packed(least), _mixed(bands).view(np.int64)))
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [x.split()[0] for x in SIGNED.split(", ")])


def _clustered(threshold: float):
    """Links that hold together the nodes of a band value, by estimated similarity."""
    def cluster(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, "band"):
            nodes = run.column("node").to_numpy()
            packs = np.frombuffer(b"".join(run.column("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
            forest = Forest(len(nodes))
            for i in range(len(nodes) - 1):
                near = i + 1 + np.flatnonzero(
                    estimated_similarity(packs[i], packs[i + 1:]) >= threshold - ESTIMATE_SLACK)
                if len(near):
                    forest.join(i, near)
            if forest.links:
                a, b = np.array(forest.links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])
    return cluster


def _verified(percent: int):
    """Links between full shingle sets of one place: all pairs, or block against block."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, "place"):
            nodes, block = run.column("node").to_numpy(), run.column("block").to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in run.column("codes").to_pylist()]
            sizes = np.array([len(x) for x in sets])
            # Only codes that several sets hold can be common; number those and mark them in bit rows.
            every = np.concatenate(sets)
            codes, counts = np.unique(every, return_counts=True)
            codes = codes[counts > 1]
            owner = np.repeat(np.arange(len(sets)), sizes)
            at = np.searchsorted(codes, every)
            known = at < len(codes)
            known[known] = codes[at[known]] == every[known]
            forest = Forest(len(nodes))
            holders = owner[known][np.argsort(at[known], kind="stable")]
            edges = np.concatenate([[0], np.cumsum(np.bincount(at[known], minlength=len(codes)))])
            order = np.argsort(owner[known], kind="stable")
            own_codes, own_edges = at[known][order], np.concatenate(
                [[0], np.cumsum(np.bincount(owner[known], minlength=len(sets)))])
            dense = len(sets) > 64
            if dense:
                marks = np.zeros((len(sets), (len(codes) + 63) // 64 * 8), np.uint8)
                np.bitwise_or.at(marks, (owner[known], at[known] // 8), (1 << (at[known] % 8)).astype(np.uint8))
                marks = marks.view(np.uint64)
            for i in range(len(nodes) - 1):
                # Sets of such sizes alone can reach the threshold.
                fits = 100 * np.minimum(sizes[i], sizes) >= percent * np.maximum(sizes[i], sizes)
                fits[:i + 1] = False
                if block[0] != block[-1]:
                    fits &= block != block[i]
                roots = forest.roots()
                fits &= roots != roots[i]
                others = np.flatnonzero(fits)
                if not len(others):
                    continue
                if dense:
                    mine = np.flatnonzero(marks[i])
                    common = np.bitwise_count(marks[np.ix_(others, mine)] & marks[i, mine]).sum(axis=1, dtype=np.int64)
                else:
                    hits = np.concatenate([holders[edges[c]:edges[c + 1]]
                                           for c in own_codes[own_edges[i]:own_edges[i + 1]]] or [np.empty(0, int)])
                    common = np.bincount(hits, minlength=len(sets))[others]
                linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
                if len(linked):
                    forest.join(i, linked)
            if forest.links:
                a, b = np.array(forest.links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])
    return verify


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [shingles(x.as_py()).tobytes() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("cluster"), pa.array(codes, pa.binary())],
                                         ["node", "cluster", "codes"])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = 85) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or
    more are linked; a component's id is its smallest key, and the row with
    that key is kept.  Texts without words link with nothing.  Rows that
    repeat a key count as one document, and rows without a key are kept,
    with a NULL component.  Keys are whole numbers.

    Every link found is confirmed on full sets.  For thresholds from 80 the
    bands and the estimate together miss less than one pair in a million.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    signed = saved(in_batches(rows, _signed, SIGNED), "near-duplicates")
    with_words = signed.where("id IS NOT NULL AND n_shingles > 0")
    # Equal sets are one node, named by its smallest key.  Written out, so that the join can split a large group.
    sets = saved(with_words.groupBy("set1", "set2").agg(F.min("id").alias("node")), "near-duplicates")
    equal = saved(with_words.select("id", "set1", "set2").join(sets, ["set1", "set2"]).select("id", "node"),
                  "near-duplicates")
    nodes = with_words.join(equal.where("id = node").select("id").distinct(), "id", "left_semi")

    banded = nodes.select(F.col("id").alias("node"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
    members = saved(banded.join(shared, "band"), "near-duplicates")
    large = members.where(F.col("n") > LARGE_BUCKET).where("node <> first").select(
        F.col("node").alias("a"), F.col("first").alias("b"))
    small = (members.where(F.col("n") <= LARGE_BUCKET).select("band", "node")
             .join(nodes.select(F.col("id").alias("node"), "signature"), "node"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    close = in_batches(small.repartition(parts, "band").sortWithinPartitions("band"), _clustered(percent / 100),
                       "a long, b long")
    clusters = components(saved(large.unionAll(close).distinct(), "near-duplicates"))

    # Full sets of clustered nodes, one row each, in blocks.
    texts = rows.join(clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")), "id")
    coded = saved(in_batches(texts.select(F.col("id").alias("node"), "cluster", "text"), _coded,
                             "node long, cluster long, codes binary"), "near-duplicates")
    counts = coded.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.octet_length("codes")) / (8 * BLOCK_SHINGLES))).cast("int").alias("blocks"))
    blocked = (coded.join(counts, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    # Block i meets every block j in place (i, j); a lone block is a place of its own.
    met = (blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("place"),
                   "block", "node", "codes"))
    links = in_batches(met.repartition(parts, "place").sortWithinPartitions("place", "block"), _verified(percent),
                       "a long, b long")
    joined = saved(links.unionAll(equal.select(F.col("id").alias("a"), F.col("node").alias("b")))
                   .where("a <> b").distinct(), "near-duplicates")
    found = components(joined)
    return (signed.select("id", "n_shingles")
            .join(found.select(F.col("node").alias("id"), "component"), "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest key.

    Rows are told apart by a number of their own, so exactly one stays of
    rows that repeat a key or have none.  Among rows without a key their
    texts decide, so the order of the rows doesn't matter.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "near-duplicates")
    groups = near_duplicate_groups(rows, "__row", text, percent).select("__row", "component_id")
    keys = rows.select("__row", F.col(f"`{key}`").alias("__key"), *text_key(F.col(f"`{text}`")))
    first = F.min(F.struct(F.col("__key").isNull().alias("none"), "__key", "text_key1", "text_key2", "__row"))
    kept = groups.join(keys, "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").drop("__row")
