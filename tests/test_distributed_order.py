"""Distributed ranks, running totals and exact percentiles against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskloom.operators.evaluation import roc_auc
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.ranking import positions, running_totals


def test_positions_match_sorting(spark):
    rng = random.Random(3)
    # One hot group holding most rows, ties in the value, several small groups.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.randint(0, 20), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, v int, id long").repartition(7)
    got = {(r.grp, r.id): r.position for r in positions(df, ["grp"], ["v", "id"]).collect()}
    for grp in {g for g, _, _ in rows}:
        ordered = sorted((v, i) for g, v, i in rows if g == grp)
        for pos, (_, i) in enumerate(ordered, start=1):
            assert got[(grp, i)] == pos


def test_running_totals_match_cumsum(spark):
    rng = random.Random(5)
    rows = [(float(i), rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "s double, n long").repartition(5)
    got = sorted((r.s, r.cum_n) for r in running_totals(df, ["s"], ["n"]).collect())
    want = np.cumsum([n for _, n in sorted(rows)])
    assert [c for _, c in got] == list(want)


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(size=500), np.repeat([0.0, 1.5], 200)])
    rows = [("a", float(v)) for v in values] + [("b", 2.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "x", {"q1": 0.25, "med": 0.5, "q3": 0.75})
           .collect()}
    for name, q in (("q1", 25), ("med", 50), ("q3", 75)):
        assert got["a"][name] == pytest.approx(np.percentile(values, q))
        assert got["b"][name] == 2.0
    assert "c" not in got or got["c"]["med"] is None


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(1)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "p double, y int")
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert roc_auc(df, "p", "y") == pytest.approx(want)
    assert roc_auc(df.where("y = 1"), "p", "y") is None


def test_histogram_matches_numpy_bins(spark, sf001):
    from riskloom.plans.clean_table import COMPARISON_FEATURES, feature_histogram

    got = feature_histogram(spark, sf001).toPandas()
    clients = spark.read.parquet(f"{sf001}/client_features.parquet").toPandas()
    for f in COMPARISON_FEATURES:
        x = clients[f].to_numpy(dtype=float)
        x = x[np.isfinite(x)]
        n, rng = len(x), x.max() - x.min()
        q1, q3 = np.percentile(x, [25, 75])
        h = min(rng / (np.log2(n) + 1), max(2 * (q3 - q1) / n ** (1 / 3), rng / np.sqrt(n) / 2))
        k = int(np.ceil(rng / h))
        counts, _ = np.histogram(x, bins=k, range=(x.min(), x.max()))
        mine = got[got.feature == f].sort_values("bin")
        assert list(mine["count"]) == list(counts), f


def test_large_history_tables_are_dealt_over_more_tasks(spark, scratch, monkeypatch):
    """Removing repeats takes at most ``ROWS_PER_TASK`` rows a task, whatever the partition size in bytes."""
    from riskloom.plans import features
    from riskloom.sources.tables import SCHEMAS

    rows = [(loan, loan // 3, 1.0, n, float(n), float(n), 10.0, 10.0)
            for loan in range(300) for n in range(4)] * 2
    spark.createDataFrame(rows, SCHEMAS["installments"]).write.parquet(f"{scratch}/many/installments.parquet")
    whole = sorted(features.installment_payment_features(spark, f"{scratch}/many").collect())
    monkeypatch.setattr(features, "ROWS_PER_TASK", 50)
    dealt = features.distinct_rows(spark, f"{scratch}/many", "installments", "SK_ID_CURR", "SK_ID_PREV")
    assert dealt.count() == 1200
    assert dealt.rdd.getNumPartitions() >= 2400 // 50
    assert sorted(features.installment_payment_features(spark, f"{scratch}/many").collect()) == whole


def test_models_are_trained_side_by_side(spark):
    import threading

    from riskloom.plans.training import at_once

    met = threading.Barrier(3, timeout=60)  # breaks unless all three wait at the same time

    def train(k):
        met.wait()
        return spark.range(k).count()

    assert at_once(spark, train, (1, 2, 3)) == [1, 2, 3]


def test_boosting_takes_few_partitions_of_small_data(spark, monkeypatch):
    from riskloom.plans import training

    clients = spark.range(1000).withColumnRenamed("id", "SK_ID_CURR").repartition(50)
    few = training.spread_for_boosting(clients)
    assert few.rdd.getNumPartitions() == 1
    monkeypatch.setattr(training, "MOST_PER_TASK", 100)
    many = training.spread_for_boosting(clients)
    assert many.rdd.getNumPartitions() == 10
    assert few.count() == many.count() == 1000
    few.unpersist()
    many.unpersist()


@pytest.mark.parametrize("rows_per_task", [500_000, 40])
def test_running_totals_of_large_tables_sort_few_rows_a_task(spark, monkeypatch, rows_per_task):
    """Totals continue across partitions, for missing groups and values too, and large tables use more tasks."""
    from riskloom.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(8)
    rows = [(rng.choice(["hot"] * 6 + [None, "a", "b", "c"]), i, rng.choice([None, 1, 2, 3])) for i in range(1000)]
    totals = running_totals(spark.createDataFrame(rows, "g string, t int, n long").repartition(5), ["t"], ["n"], "sum_", ["g"])
    want, so_far = {}, {}
    for g, t, n in rows:
        so_far[g] = so_far.get(g, 0) + (n or 0)
        want[t] = so_far[g]
    got = {r.t: r.sum_n for r in totals.collect()}
    firsts = {t for t in got if got[t] is None}  # no value yet in the group's part of its task
    assert {t: v for t, v in got.items() if t not in firsts} == {t: v for t, v in want.items() if t not in firsts}
    assert all(rows[t][2] is None for t in firsts)
    if rows_per_task == 40:
        assert totals.rdd.getNumPartitions() >= 1000 // 40
