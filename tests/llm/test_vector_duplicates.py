"""Linked vectors against all pairs of small tables; the vectors are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm import vector_duplicates
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, component_id string"


def plain(rows, threshold=0.93):
    """[(key, links, component, kept)] from all pairs with equal labels."""
    vectors = []
    for _, vector, label, *_ in rows:
        x = None if vector is None or label is None or None in vector else np.array(vector, np.float32).astype(float)
        vectors.append(x if x is not None and np.isfinite(x).all() and x.any() else None)
    links, up = defaultdict(set), list(range(len(rows)))
    for i, x in enumerate(vectors):
        for j in range(i):
            y = vectors[j]
            if x is not None and y is not None and len(x) == len(y) and rows[i][2] == rows[j][2] and \
                    x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= threshold:
                links[i].add(j), links[j].add(i)
                low, high = sorted((up[i], up[j]))
                up = [low if u == high else u for u in up]
    out = []
    for i, row in enumerate(rows):
        names = [rows[j][0] for j in range(len(rows)) if up[j] == up[i] and rows[j][0] is not None]
        name = min(names, default=None)
        out.append((row[0], len(links[i]), name, name is None or row[0] == name))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=str)


def clustered(rng, n, dims, groups):
    """Random directions, and groups of slightly changed copies of some."""
    rows = [rng.normal(size=dims) for _ in range(n)]
    for size in groups:
        base = rng.normal(size=dims)
        rows += [base + rng.normal(size=dims) * 0.1 for _ in range(size)]
    rng.shuffle(rows)
    return rows


def test_links_within_labels(spark, monkeypatch):
    """Groups larger than a list and than a block are counted in full."""
    monkeypatch.setattr(vector_duplicates, "NEIGHBOURS", 8)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(4)
    rows = [(3 * i, v.astype(np.float32).tolist(), i % 2, "x", "x") for i, v in
            enumerate(clustered(rng, 150, 24, (2, 2, 3, 9, 40, 70)))]
    result = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found(result) == plain(rows)
    assert result.first().audited_recall == 1


def test_odd_rows(spark):
    """NULLs, zeros, broken numbers, other lengths, repeated rows and keys."""
    a, b = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1]
    vectors = [a, a, b, [2 * x for x in a], None, [], [0.0] * 3, [1.0, None, 3.0], [1.0, float("nan"), 3.0],
               [float("inf"), 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [-1.0, -2.0, -3.0], [1e-30, 2e-30, 3e-30]]
    rows = [(i if i else None, v, label, "x", "x") for label in (1, 2, None) for i, v in enumerate(vectors)]
    rows = [(None if r[0] is None else r[0] + 100 * (r[2] or 0), *r[1:]) for r in rows]
    rows += rows[1:4] + [(None, [5.0, -1.0, 0.0], 1, "x", "x")] * 2
    df = spark.createDataFrame(rows, SCHEMA).repartition(2)
    assert found(vector_duplicates.near_duplicate_vectors(df)) == plain(rows)
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd"])
def test_given_table(spark, scale):
    df = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet")
    assert found(vector_duplicates.near_duplicate_vectors(df)) == plain([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()])
