"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours, random ones at first.
Neighbours of a vector are likely to be neighbours of each other, so in each
round every vector introduces the members of its own neighbourhood (those in
its list, and some of those that list it) to one another, and the lists keep
the nearest.  (W. Dong, M. Charikar, K. Li: Efficient k-nearest neighbor graph
construction for generic similarity measures.)

Neighbours at or above the threshold are links.  A list that holds nothing
but links is saturated: there may be more than it has room for.  It is
enlarged to all vectors that links lead to, compared block against block.
An audit then compares a sample of vectors with all others; while too few of
their links are found, all lists grow and the rounds go on.

Equal vectors are one node that counts as often as it occurs, and no list of
pairs is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.common import complete_runs, in_batches, saved
from riskloom.llm.components import components

# Length of the lists at first; as many vectors that list another one join its neighbourhood.
NEIGHBOURS = 24
# Random neighbourhoods that each vector starts in, and their size.
STARTS, START_SIZE = 4, 10
# Rounds go on while this share of all list entries is new.
STILL_NEW = 0.2
# The audit compares about so many vectors with all others, and wants this share of their links.
AUDITED, RECALL = 2000, 0.97
# Vectors on one side of a comparison.
BLOCK = 1024


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def unit_parts(vectors: pa.Array, edges: list[int]) -> Iterator[np.ndarray]:
    """``units`` of each stretch between two edges; lengths may differ from stretch to stretch."""
    lengths = vectors.value_lengths()
    whole = units(vectors) if pa.compute.count_distinct(lengths).as_py() == 1 else None
    for begin, end in zip(edges, edges[1:]):
        yield units(vectors.slice(begin, end - begin)) if whole is None else whole[begin:end]


CANDIDATES = "node long, peers array<long>, sims array<double>"


def _candidates(node: list[np.ndarray], peer: list[np.ndarray], sim: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each stretch of equal nodes, with its peers and similarities as lists."""
    nodes, peers, sims = (np.concatenate(x) if x else np.empty(0, kind)
                          for x, kind in ((node, np.int64), (peer, np.int64), (sim, float)))
    begins = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1))
    edges = pa.array(np.append(begins, len(nodes)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(nodes[begins]), pa.ListArray.from_arrays(edges, pa.array(peers)),
                                       pa.ListArray.from_arrays(edges, pa.array(sims))], ["node", "peers", "sims"])


def _introduced(ids: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of a neighbourhood that would enter the first one's list."""
    sims = vectors @ vectors.T
    np.fill_diagonal(sims, -2)
    one, other = np.nonzero(sims > least[:, None])
    return ids[one], ids[other], sims[one, other]


def _random_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in random order within their label; those that lie together are introduced."""
    for batch in batches:
        ids, label = batch.column("node").to_numpy(), batch.column("label").dictionary_encode().indices.to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(label)) + 1).tolist(), len(label)]
        found = []
        for begin, vectors in zip(edges, unit_parts(batch.column("vector"), edges)):
            for at in range(0, len(vectors), START_SIZE):
                part = vectors[at:at + START_SIZE]
                found.append(_introduced(ids[begin + at:][:len(part)], part, np.full(len(part), -2.0)))
        yield _candidates(*zip(*found))


def _neighbourhoods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Introduce the members of each neighbourhood to one another."""
    for table in complete_runs(batches, "host"):
        host, ids, least = (table.column(c).to_numpy() for c in ("host", "node", "least"))
        found = []
        edges = [0, *(np.flatnonzero(np.diff(host)) + 1).tolist(), len(host)]
        for begin, vectors in zip(edges, unit_parts(table.column("vector").chunk(0), edges)):
            members, first = np.unique(ids[begin:begin + len(vectors)], return_index=True)
            if len(members) > 1:
                found.append(_introduced(members, vectors[first], least[begin:][first]))
        if found:
            yield _candidates(*zip(*found))


def _nearest(size: int):
    """Merge each node's list with its candidates; ``fresh`` counts the entries that are new."""
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "node"):
            node, lists = table.column("node").to_numpy(), table.column("peers").chunk(0)
            old = table.column("vector").chunk(0).is_valid().to_numpy(False)
            nodes, row = np.unique(node, return_inverse=True)
            lengths = lists.value_lengths().to_numpy()
            owner, new = np.repeat(row, lengths), np.repeat(~old, lengths)
            peer, sim = lists.flatten().to_numpy(), table.column("sims").chunk(0).flatten().to_numpy()
            order = np.lexsort((new, peer, owner))
            owner, peer, sim, new = owner[order], peer[order], sim[order], new[order]
            once = np.append(True, (np.diff(owner) != 0) | (np.diff(peer) != 0))[:len(owner)]
            owner, peer, sim, new = owner[once], peer[once], sim[once], new[once]
            order = np.lexsort((peer, -sim, owner))
            begins = np.searchsorted(owner[order], np.arange(len(nodes)))
            order = order[np.arange(len(order)) - begins[owner[order]] < size]
            edges = pa.array(np.searchsorted(owner[order], np.arange(len(nodes) + 1)), pa.int32())
            fresh = np.bincount(owner[order][new[order]], minlength=len(nodes))
            own = table.filter(pa.array(old)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [own.column("node").chunk(0), own.column("vector").chunk(0),
                 pa.ListArray.from_arrays(edges, pa.array(peer[order])),
                 pa.ListArray.from_arrays(edges, pa.array(sim[order])), pa.array(fresh, pa.int64())],
                ["node", "vector", "peers", "sims", "fresh"])
    return merge


def _merged(lists: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    kind = lists.schema["vector"].dataType.simpleString()
    rows = lists.select("node", "vector", "peers", "sims").unionByName(candidates, allowMissingColumns=True)
    return saved(in_batches(rows.repartition("node").sortWithinPartitions("node"), _nearest(size),
                            f"node long, vector {kind}, peers array<long>, sims array<double>, fresh long"),
                 "vector-duplicates")


def _refined(lists: DataFrame, size: int) -> DataFrame:
    """Rounds of introductions until few lists change."""
    for turn in count():
        listed = lists.select(F.col("node").alias("host"), F.explode("peers").alias("node"))
        # A vector that very many list meets others of them in every round.
        order = Window.partitionBy("node").orderBy(F.xxhash64("host", "node", F.lit(turn)), "host")
        listing = (listed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= size)
                   .select(F.col("node").alias("host"), F.col("host").alias("node")))
        least = F.when(F.size("sims") < size, F.lit(-2.0)).otherwise(F.element_at("sims", -1))
        members = listed.unionByName(listing).join(lists.select("node", "vector", least.alias("least")), "node")
        met = in_batches(members.repartition("host").sortWithinPartitions("host"), _neighbourhoods, CANDIDATES)
        lists = _merged(lists, met, size)
        fresh, entries = lists.agg(F.sum("fresh"), F.sum(F.size("peers"))).first()
        if (fresh or 0) <= STILL_NEW * (entries or 0):
            return lists


def _compared(threshold: float):
    """Links of saturated vectors (side 0) with all vectors of a place (side 1)."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, "place"):
            place, side, ids, weight = (table.column(c).to_numpy(zero_copy_only=False)
                                        for c in ("place", "side", "node", "weight"))
            full = table.column("saturated").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for begin, vectors in zip(edges, unit_parts(table.column("vector").chunk(0), edges)):
                at = np.arange(begin, begin + len(vectors))
                one, other = at[side[at] == 0], at[side[at] == 1]
                near = vectors[one - begin] @ vectors[other - begin].T >= threshold
                near &= ids[one][:, None] != ids[other]
                # Saturated vectors get their number of links here, the others each link of its own.
                a, b = np.nonzero(near & ~full[other])
                nodes = np.concatenate([ids[one], ids[other][b]])
                peers = np.concatenate([np.full(len(one), -1), ids[one][a]])
                n = np.concatenate([near @ weight[other], weight[one][a]])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(peers), pa.array(n)],
                                                 ["node", "peer", "weight"])
    return compare


def _links(lists: DataFrame, weights: DataFrame, threshold: float, size: int) -> tuple[DataFrame, DataFrame]:
    """``node, linked`` (how many vectors each node links with) and ``node, component``."""
    saturated = (F.size("sims") >= size) & (F.element_at("sims", -1) >= threshold)
    entries = lists.select("node", F.inline(F.arrays_zip("peers", "sims"))).where(F.col("sims") >= threshold)
    edges = saved(entries.select(F.least("node", "peers").alias("a"), F.greatest("node", "peers").alias("b")).distinct(),
                  "vector-duplicates")
    groups = components(edges)
    members = saved(groups.join(lists.select("node", "vector", saturated.alias("saturated")), "node")
                    .join(weights, "node"), "vector-duplicates")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
                                             F.bool_or("saturated").alias("any")).where("any")
    blocked = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    columns = ["node", "weight", "saturated", "vector"]
    places = [blocked.where("saturated").select(F.lit(0).alias("side"), "component", "block", others, *columns),
              blocked.select(F.lit(1).alias("side"), "component", others.alias("block"), F.col("block").alias("other"), *columns)]
    met = places[0].unionByName(places[1]).withColumn("place", F.xxhash64("component", "block", "other"))
    compared = saved(in_batches(met.repartition("place").sortWithinPartitions("place"), _compared(threshold),
                                "node long, peer long, weight long"), "vector-duplicates")
    full = members.where("saturated").select("node")
    weighed = edges.unionAll(edges.select("b", "a")).toDF("node", "peer").join(
        weights.select(F.col("node").alias("peer"), "weight"), "peer").select("node", "peer", "weight").join(
        full, "node", "left_anti")
    single = weighed.unionAll(compared.where("peer >= 0")).distinct()
    linked = single.unionAll(compared.where("peer < 0")).groupBy("node").agg(F.sum("weight").alias("linked"))
    return saved(linked, "vector-duplicates"), groups


def _recall(nodes: DataFrame, linked: DataFrame, threshold: float) -> float:
    """Share of the links of about AUDITED nodes that were found; 1 if they have none."""
    share = min(1.0, AUDITED / max(1, nodes.count()))
    sample = nodes.where(F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        "node", "label", "vector").toArrow().combine_chunks()
    asked = {}
    for label in set(sample.column("label").to_pylist()):
        part = sample.filter(pa.compute.equal(sample.column("label"), label)).combine_chunks()
        asked[label] = part.column("node").to_numpy(), units(part.column("vector").chunk(0))

    def true_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids, weight = batch.column("label"), batch.column("node").to_numpy(), batch.column("weight").to_numpy()
            for label in set(labels.to_pylist()) & asked.keys():
                here = np.flatnonzero(pa.compute.equal(labels, label).to_numpy(False))
                nodes_, vectors = asked[label]
                near = vectors @ units(batch.column("vector").take(pa.array(here))).T >= threshold
                near &= nodes_[:, None] != ids[here]
                yield pa.RecordBatch.from_arrays([pa.array(nodes_), pa.array(near @ weight[here])], ["node", "links"])

    real = in_batches(nodes.select("node", "label", "weight", "vector"), true_links, "node long, links long").groupBy(
        "node").agg(F.sum("links").alias("links")).where("links > 0")
    return real.join(linked, "node", "left").agg(
        F.avg(F.least(F.coalesce("linked", F.lit(0)) / F.col("links"), F.lit(1.0)))).first()[0] or 1.0


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           threshold: float = 0.93) -> DataFrame:
    """``key, n_links, component_id, kept, audited_recall`` for every row.

    Vectors with equal labels and a cosine of ``threshold`` or more are
    linked.  A group's id is its smallest key, and the row with that key is
    kept.  Vectors that are NULL, zero, or hold NULL or non-finite numbers,
    and those without a label, link with nothing; neither do vectors of
    different lengths.  Every row is a vector of its own, also where keys
    repeat.  Rows without a key take part but name no group: they are kept
    only if their whole group has no key.  Keys are whole numbers.

    Every link is confirmed in double precision.  ``audited_recall`` is the
    share of links found among those of a sample that is compared with all rows.
    """
    kind = rows.schema[vector].dataType.simpleString()
    kind = kind if kind in ("array<float>", "array<double>") else "array<double>"
    column = F.col(f"`{vector}`").cast(kind)
    finite = ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col(f"`{label}`").isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))
    every = saved(rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").cast("long").alias("id"),
        F.when(usable, F.concat(F.size(column).cast("string"), F.lit("/"), F.col(f"`{label}`").cast("string"))).alias("label"),
        F.when(usable, column).alias("vector")), "vector-duplicates")
    alike = [F.xxhash64("label", "vector").alias("one"), F.xxhash64(F.lit(1), "vector", "label").alias("two")]
    marked = every.where("label IS NOT NULL").select("row", *alike)
    equal = saved(marked.groupBy("one", "two").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("weight")),
                  "vector-duplicates")
    node_of = saved(marked.join(equal, ["one", "two"]).select("row", "node", "weight"), "vector-duplicates")
    weights = equal.select("node", "weight")
    nodes = saved(every.withColumnRenamed("row", "node").join(weights, "node").select("node", "label", "weight", "vector"),
                  "vector-duplicates")

    lists = nodes.select("node", "vector", F.array().cast("array<long>").alias("peers"),
                         F.array().cast("array<double>").alias("sims"))
    starts = None
    for turn in range(STARTS):
        dealt = nodes.select("node", "vector", "label", F.xxhash64("node", F.lit(turn)).alias("at"))
        near = in_batches(dealt.repartitionByRange("label", "at").sortWithinPartitions("label", "at"),
                          _random_neighbours, CANDIDATES)
        starts = near if starts is None else starts.unionAll(near)
    size = NEIGHBOURS
    lists = _merged(lists, starts, size)
    while True:
        lists = _refined(lists, size)
        linked, groups = _links(lists, weights, threshold, size)
        recall = _recall(nodes, linked, threshold)
        if recall >= RECALL:
            break
        size *= 2

    placed = every.select("row", "id").join(node_of, "row", "left").join(linked, "node", "left").join(
        groups, "node", "left").withColumn("group", F.coalesce("component", "node", "row"))
    placed = saved(placed, "vector-duplicates")
    names = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    return placed.join(names, "group").select(
        F.col("id").alias(key), (F.coalesce("linked", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).cast("long").alias("n_links"),
        "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        F.lit(float(recall)).alias("audited_recall"))
