"""Reversal search against trying every value; neighbouring rows across partitions; model refresh."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.operators.ranking import previous_values
from riskloom.plans import common, reversals, training
from riskloom.plans.reversals import nearest_grants
from riskloom.sources.tables import read_client_features
from tests.test_model_scoring import SMALL_MODEL, _model


def _tried(model, row, feature, threshold):
    """Lowest probability and nearest granting value, by trying thresholds and values just above them."""
    cuts = {n.threshold for t in model.trees.values() for n in t.values()
            if n.feature == feature and n.threshold is not None}
    points = sorted({0.0, 1.0} | {c for c in cuts if 0 <= c <= 1} | {c + 1e-9 for c in cuts if 0 <= c < 1})
    present = row[feature]
    if present is not None:
        points.append(present)
    p = {v: 1 / (1 + math.exp(-model.margin_of(row | {feature: v}))) for v in points}
    granting = [v for v in p if p[v] < threshold]
    target = min(granting, key=lambda v: (round(abs(v - present), 7), -v)) if granting and present is not None else None
    return min(p.values()), target


@pytest.mark.parametrize("threshold", [0.2, 0.35, 0.52])
def test_nearest_grants_equal_trying_every_value(threshold):
    model = _model(SMALL_MODEL)
    levels = [None, 0.0, 0.25, 0.3, 0.5, 0.55, 0.65, 0.8, 1.0]
    rows = [{"income": a, "birth": b, "employed": c} for a in levels for b in levels for c in levels]
    values = {f: np.array([np.nan if r[f] is None else r[f] for r in rows]) for f in model.features}
    for f in model.features:
        lowest, target = nearest_grants(model, values, f, threshold)
        for row, low, found in zip(rows, lowest, target):
            want_low, want = _tried(model, row, f, threshold)
            assert low == pytest.approx(want_low)
            if low < threshold:
                assert math.isnan(found) if want is None else found == pytest.approx(want, abs=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reversals_belong_to_refused_rows_and_grant(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    found = reversals.refusal_reversals(spark, folder).collect()
    clients = read_client_features(spark, folder)
    ctx = common.scoring_context(spark, folder, clients)
    scaled = {(r["SK_ID_CURR"], r["index"]): r.asDict() for r in clients.select(
        common.client_key(clients).alias("SK_ID_CURR"), "index", *ctx.scaled_inputs(clients.columns)).collect()}
    assert found
    for r in found[::5]:
        row = scaled[r["SK_ID_CURR"], r["index"]]
        assert ctx.model.margin_of(row) >= math.log(0.52 / 0.48) - 1e-9
        assert row[r["feature"]] == r["scaled"] and (r["target"] is None) == (r["scaled"] is None)
        want_low, want = _tried(ctx.model, row, r["feature"], 0.52)
        assert r["lowest_p"] == pytest.approx(want_low) and r["lowest_p"] < 0.52
        if want is not None:
            assert r["target"] == pytest.approx(want, abs=1e-8)


def test_previous_values_continue_across_partitions(spark):
    rows = [("a" if i % 10 else None, i, i * i) for i in range(500)] + [("b", 3, 7)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = previous_values(spark.createDataFrame(rows, "g string, t int, v int"), ["g"], ["t"], "v", "before").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, last = {}, {}
    for g, t, v in rows:
        want[g, t] = last.get(g)
        last[g] = v
    assert len(got) == len(rows) and {(r.g, r.t): r.before for r in got} == want


def test_refresh_promotes_only_a_better_model(spark, sf001, scratch):
    out = f"{scratch}/refreshed"
    trials = {r.candidate: r for r in training.refresh_default_model(
        spark, sf001, candidates=((1, 10, 0.1), (1, 20, 0.2), (2, 5, 0.1)), output=out).collect()}
    current = trials.pop("current")
    chosen = [r for r in trials.values() if r.chosen]
    assert len(trials) == 3 and len(chosen) == 1 and not current.chosen
    assert chosen[0].validation_auc == max(r.validation_auc for r in trials.values())
    assert all(r.test_auc is None for r in trials.values() if not r.chosen)
    assert chosen[0].promoted == (chosen[0].test_auc > current.test_auc)
    if chosen[0].promoted:
        assert spark.read.parquet(f"{out}/model_nodes").select("tree").distinct().count() == chosen[0].trees
