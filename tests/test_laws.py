"""Properties every result must satisfy, checked on the test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskloom.plans import explain, features, ingest, model_quality, requests


def test_local_explanation_keeps_at_most_total(spark, sf001):
    kept = explain.local_explanation(spark, sf001)
    wide = explain.explain_portfolio(spark, sf001)
    totals = wide.groupBy("SK_ID_CURR", "index").agg(F.sum(F.abs("attribution")).alias("total"))
    sums = kept.groupBy("SK_ID_CURR", "index").agg(
        F.sum(F.abs("attribution")).alias("kept"), F.min(F.abs("attribution")).alias("smallest"),
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
    bad = sums.join(totals, ["SK_ID_CURR", "index"]).where(
        (F.col("kept") > F.col("total") * (1 + 1e-12)) | (F.col("smallest") < 0.05 * F.col("total") - 1e-12)
        | (F.col("n") != F.col("last")))
    assert bad.count() == 0


def test_one_hot_indicators_sum_to_one(spark, sf001):
    hot = features.one_hot_categories(spark, sf001)
    sums = hot.groupBy("SK_ID_CURR", "column").agg(F.sum("indicator").alias("s"))
    assert sums.where("s NOT IN (0.0, 1.0)").count() == 0
    apps = spark.read.parquet(f"{sf001}/applications.parquet")
    known = apps.where("NAME_CONTRACT_TYPE IS NOT NULL").count()
    assert sums.where("column = 'NAME_CONTRACT_TYPE' AND s = 1.0").count() == known


def test_category_shares_sum_to_non_null_share(spark, sf001):
    shares = features.previous_category_shares(spark, sf001)
    sums = shares.groupBy("SK_ID_CURR", "column").agg(F.sum("share").alias("s"))
    assert sums.where("s > 1.0 + 1e-9 OR s < -1e-9").count() == 0


def test_threshold_sweep_laws(spark, sf001):
    rows = model_quality.tune_decision_threshold(spark, sf001).orderBy("threshold").collect()
    assert len(rows) == 101 and sum(r.is_best for r in rows) == 1
    assert len({r.tp + r.fn for r in rows}) == 1 and len({r.fp + r.tn for r in rows}) == 1
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(rows, rows[1:]))
    best = min(rows, key=lambda r: (r.cost, r.threshold))
    assert best.is_best


def test_calibration_laws(spark, sf001):
    cal = model_quality.calibrate_probabilities(spark, sf001).orderBy("proba_classe_1").collect()
    values = [r.calibrated for r in cal]
    assert all(0.0 <= v <= 1.0 for v in values)
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))
    rate = sum(r.TARGET for r in cal) / len(cal)
    assert sum(values) / len(values) == pytest.approx(rate)


def test_ingest_outcomes_account_for_every_row(spark, sf001, scratch):
    out = ingest.ingest_client_features(spark, sf001, output=f"{scratch}/ingest")
    total = spark.read.parquet(f"{sf001}/client_features.parquet").count()
    assert sum(r.rows for r in out.collect()) == total
    kept = spark.read.parquet(f"{scratch}/ingest/clients")
    assert kept.count() == kept.select("SK_ID_CURR").distinct().count()
    history = ingest.ingest_credit_history(spark, sf001).collect()
    for r in history:
        assert r.rows_written == r.rows_read - r.duplicates_removed - r.orphans >= 0


def test_rebalanced_set_is_balanced_and_repeatable(spark, sf001):
    a = model_quality.rebalance_training_set(spark, sf001, seed=7)
    b = model_quality.rebalance_training_set(spark, sf001, seed=7)
    counts = {r.TARGET: r["count"] for r in a.groupBy("TARGET").count().collect()}
    assert counts[0] == counts[1]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_validation_counts_are_consistent(spark, sf001):
    rows = requests.validate_score_requests(spark, sf001).collect()
    for r in rows:
        if r.status == "malformed":
            assert r.n_rows is None and r.missing is None
        elif r.status == "empty":
            assert r.n_rows == 0 and r.missing is None
        else:
            assert r.n_rows >= 1 and r.missing >= 0 and r.unknown >= 0


def test_exported_nodes_reproduce_mllib(spark, scratch):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from riskloom.functions.columns import sigmoid
    from riskloom.operators.trees import TreeEnsemble
    from riskloom.plans.training import export_nodes

    rng = random.Random(4)
    # Made-up training rows: two features, label driven by their sum plus noise.
    rows = []
    for _ in range(400):
        a, b = rng.random(), rng.random()
        rows.append((a, b, float(a + 0.5 * b + rng.gauss(0, 0.3) > 0.8)))
    df = spark.createDataFrame(rows, "a double, b double, label double")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(vec)
    nodes = export_nodes(spark, model, ["a", "b"], f"{scratch}/export")
    ensemble = TreeEnsemble.from_dataframe(nodes)
    got = model.transform(vec).select(
        F.element_at(vector_to_array("probability"), 2).alias("mllib"),
        sigmoid(ensemble.margin_column()).alias("nodes"))
    gap = got.agg(F.max(F.abs(F.col("mllib") - F.col("nodes")))).collect()[0][0]
    assert gap < 1e-9


def test_training_folds_are_balanced_and_repeatable(spark, sf001):
    from riskloom.plans.training import training_frame

    data, feats, _ = training_frame(spark, sf001, seed=3)
    sizes = {r.fold: r["count"] for r in data.groupBy("fold").count().collect()}
    assert set(sizes) == {1, 2, 3, 4, 5}
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert data.select("SK_ID_CURR").distinct().count() == data.count()
    again, _, _ = training_frame(spark, sf001, seed=3)
    same = {(r.SK_ID_CURR, r.fold) for r in data.select("SK_ID_CURR", "fold").collect()}
    assert same == {(r.SK_ID_CURR, r.fold) for r in again.select("SK_ID_CURR", "fold").collect()}
    other, _, _ = training_frame(spark, sf001, seed=4)
    assert same != {(r.SK_ID_CURR, r.fold) for r in other.select("SK_ID_CURR", "fold").collect()}
    assert data.where(" OR ".join(f"`{f}` < -1 OR `{f}` > 1" for f in feats)).count() == 0
