"""Tree scoring and Shapley attributions against direct definitions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import decision_label, probability_percent, risk_band
from riskloom.operators.shapley import TreeShap
from riskloom.operators.trees import TreeEnsemble

# A two-tree model made up for the tests; tree 1 tests one feature twice on a path.
SMALL_MODEL = [
    (0, 0, "income", 0.3, 1, 2, True, None, 100.0),
    (0, 1, "birth", 0.6, 3, 4, True, None, 40.0),
    (0, 2, None, None, None, None, None, -1.0, 60.0),
    (0, 3, None, None, None, None, None, 0.3, 25.0),
    (0, 4, None, None, None, None, None, 1.1, 15.0),
    (1, 0, "employed", 0.5, 1, 2, True, None, 100.0),
    (1, 1, None, None, None, None, None, -0.6, 50.0),
    (1, 2, "employed", 0.8, 3, 4, True, None, 50.0),
    (1, 3, None, None, None, None, None, -0.25, 30.0),
    (1, 4, None, None, None, None, None, 0.5, 20.0),
]
COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "missing_left", "value", "cover"]


def _model(rows):
    return TreeEnsemble.from_rows([dict(zip(COLUMNS, r)) for r in rows])


def expected_value(nodes, values, known):
    """v(S): follow known features, average unknown ones by cover."""
    def walk(nid):
        n = nodes[nid]
        if n.is_leaf:
            return n.value
        if n.feature in known:
            x = values.get(n.feature)
            left = n.missing_left if x is None else x <= n.threshold
            return walk(n.left if left else n.right)
        lc, rc = nodes[n.left].cover, nodes[n.right].cover
        return (lc * walk(n.left) + rc * walk(n.right)) / (lc + rc)
    return walk(0)


def brute_force_shapley(model, values):
    out = {f: 0.0 for f in model.features}
    for nodes in model.trees.values():
        feats = sorted({n.feature for n in nodes.values() if not n.is_leaf})
        m = len(feats)
        for i in feats:
            others = [f for f in feats if f != i]
            for k in range(len(others) + 1):
                for subset in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    s = set(subset)
                    out[i] += w * (expected_value(nodes, values, s | {i})
                                   - expected_value(nodes, values, s))
    return out


def random_model(rng, trees=4, depth=4, features=("a", "b", "c", "d")):
    rows = []
    for t in range(trees):
        counter = itertools.count()

        def grow(level, cover):
            nid = next(counter)
            if level == depth or rng.random() < 0.2:
                rows.append((t, nid, None, None, None, None, None, rng.uniform(-1, 1), cover))
                return nid
            row = [t, nid, rng.choice(features), rng.random(), None, None, rng.random() < 0.5,
                   None, cover]
            rows.append(row)
            share = rng.uniform(0.1, 0.9)
            row[4] = grow(level + 1, cover * share)
            row[5] = grow(level + 1, cover * (1 - share))
            return nid

        grow(0, 1000.0)
    return _model([tuple(r) for r in rows])


@pytest.mark.parametrize("values,margin,attributions", [
    ({"income": 0.1, "birth": 0.9, "employed": 0.9}, 1.6, (1.11, 0.35, 0.775)),
    ({"income": 0.3, "birth": 0.6, "employed": 0.7}, 0.05, (0.87, -0.21, 0.025)),
    ({"income": 0.9, "birth": 0.2, "employed": None}, -1.6, (-0.58, -0.06, -0.325)),
])
def test_small_model_attributions(values, margin, attributions):
    model = _model(SMALL_MODEL)
    shap = TreeShap(model)
    assert shap.base_value == pytest.approx(-0.635)
    assert model.margin_of(values) == pytest.approx(margin)
    got = shap.attributions_of(values)
    for f, want in zip(("income", "birth", "employed"), attributions):
        assert got[f] == pytest.approx(want)


def test_random_models_match_brute_force():
    rng = random.Random(7)
    for _ in range(5):
        model = random_model(rng)
        shap = TreeShap(model)
        compiled = shap.compiled()
        for _ in range(10):
            values = {f: (None if rng.random() < 0.15 else rng.random()) for f in "abcd"}
            want = brute_force_shapley(model, values)
            x = np.array([[np.nan if values[f] is None else values[f] for f in shap.features]])
            got = TreeShap.attributions_batch(compiled, x)[0]
            for k, f in enumerate(shap.features):
                assert got[k] == pytest.approx(want[f], abs=1e-9)
            assert shap.base_value + got.sum() == pytest.approx(model.margin_of(values))


def test_spark_scoring_and_attribution_match_local(spark):
    rng = random.Random(11)
    model = random_model(rng, trees=6, depth=5)
    shap = TreeShap(model)
    rows = [tuple(None if rng.random() < 0.2 else rng.random() for _ in "abcd") for _ in range(200)]
    rows += [(0.5, 0.5, 0.5, 0.5), (None, None, None, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "id long, a double, b double, c double, d double")
    scored = df.select("*", model.margin_column().alias("margin"))
    out = shap.explain(scored, ["id", "margin"]).orderBy("id").collect()
    for r in out:
        values = {f: r[f] for f in "abcd"}
        assert r["margin"] == pytest.approx(model.margin_of(values), abs=1e-12)
        total = shap.base_value + sum(r[f"phi_{k}"] for k in range(len(shap.features)))
        assert total == pytest.approx(r["margin"], abs=1e-9)


def test_decision_columns(spark):
    probs = [0.0, 0.2, 0.5, 0.51996, 0.52, 0.67, 0.8, 1.0, None]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    y = F.when(F.col("p") >= 0.52, 1.0).when(F.col("p").isNotNull(), 0.0)
    out = df.select("p", risk_band(F.col("p")).alias("band"),
                    probability_percent(F.col("p")).alias("pct"),
                    decision_label(y).alias("decision")).collect()
    bands = {r.p: r.band for r in out}
    assert [bands[p] for p in probs[:-1]] == [1, 2, 2, 2, 3, 4, 5, 5]
    assert bands[None] is None
    pct = {r.p: r.pct for r in out}
    assert pct[0.51996] == 52.0 and pct[0.2] == 20.0
    dec = {r.p: r.decision for r in out}
    assert dec[0.51996] == "Accordé" and dec[0.52] == "Refusé" and dec[None] is None


def _shapley_by_definition(model, values):
    """Exact Shapley values of every tree, all subsets at once as bitmask arrays."""
    out = {f: 0.0 for f in model.features}
    for nodes in model.trees.values():
        feats = sorted({n.feature for n in nodes.values() if not n.is_leaf and n.feature})
        m = len(feats)
        if m == 0:
            continue
        masks = np.arange(1 << m)
        bit = {f: (masks >> k) & 1 for k, f in enumerate(feats)}

        def v(nid):
            n = nodes[nid]
            if n.is_leaf:
                return np.full(len(masks), n.value)
            if n.feature is None:
                return v(n.left if n.missing_left else n.right)
            x = values.get(n.feature)
            left = n.missing_left if x is None else x <= n.threshold
            known = v(n.left if left else n.right)
            lc, rc = nodes[n.left].cover, nodes[n.right].cover
            unknown = (lc * v(n.left) + rc * v(n.right)) / (lc + rc)
            return np.where(bit[n.feature] == 1, known, unknown)

        vs = v(0)
        sizes = np.array([bin(s).count("1") for s in masks])
        for k, f in enumerate(feats):
            without = masks[((masks >> k) & 1) == 0]
            w = np.array([math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m)
                          for s in sizes[without]])
            out[f] += float(np.sum(w * (vs[without | (1 << k)] - vs[without])))
    return out


def test_portfolio_attributions_match_definition(spark, sf0001):
    from riskloom.plans import explain
    from riskloom.plans.common import load_model

    model = load_model(spark, sf0001)
    long = explain.explain_portfolio(spark, sf0001).orderBy("SK_ID_CURR", "index")
    keys = [tuple(r) for r in long.select("SK_ID_CURR", "index").distinct()
            .orderBy("SK_ID_CURR").limit(3).collect()]
    for key in keys:
        rows = long.where((F.col("SK_ID_CURR") == key[0]) & (F.col("index") == key[1])).collect()
        values = {r.feature: r.scaled for r in rows}
        want = _shapley_by_definition(model, values)
        for r in rows:
            assert r.attribution == pytest.approx(want[r.feature], abs=1e-9), r.feature


def test_path_of_thirty_features_is_explained():
    """A chain of 30 tests: attributions add up to the margin and follow the definition's symmetry."""
    depth, rows = 30, []
    for k in range(depth):
        rows += [(0, 2 * k, f"f{k:02d}", 0.5, 2 * k + 1, 2 * k + 2, True, None, 2.0 ** (depth - k)),
                 (0, 2 * k + 1, None, None, None, None, None, 0.1 * k, 2.0 ** (depth - k - 1))]
    rows.append((0, 2 * depth, None, None, None, None, None, 5.0, 1.0))
    shap = TreeShap(_model(rows))
    values = {f"f{k:02d}": 1.0 for k in range(depth)}
    got = shap.attributions_of(values)
    assert shap.base_value + sum(got.values()) == pytest.approx(5.0, abs=1e-9)
    values["f07"] = None  # missing values leave at the eighth test
    assert shap.base_value + sum(shap.attributions_of(values).values()) == pytest.approx(0.7, abs=1e-9)


def test_long_paths_match_the_tabulated_ones():
    from riskloom.operators.shapley import path_attributions

    rng = np.random.default_rng(3)
    unknown, agrees = rng.random(9), rng.random((20, 9)) < 0.5
    got = path_attributions(2.0, unknown, agrees)
    for row, mine in zip(agrees, got):
        for i in range(9):
            others = [j for j in range(9) if j != i]
            want = sum(math.factorial(k) * math.factorial(8 - k) / math.factorial(9)
                       * np.prod([row[j] if j in known else unknown[j] for j in others])
                       for k in range(9) for known in itertools.combinations(others, k))
            assert mine[i] == pytest.approx(2.0 * (row[i] - unknown[i]) * want, abs=1e-12)
