"""Jobs that reuse fitted state or attributions, CSV deliveries, and training end to end."""

from __future__ import annotations

import pytest

from riskloom.plans import common, explain, features, portfolio, training
from riskloom.sources.tables import read_client_features


def _rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def _refuse(*_, **__):
    raise AssertionError("computed again")


def test_saved_statistics_are_not_fitted_again(spark, sf0001, scratch, monkeypatch):
    want = _rows(portfolio.score_portfolio(spark, sf0001, output=f"{scratch}/scored"), "index")
    raw = _rows(features.score_new_applications(spark, sf0001), "SK_ID_CURR")
    monkeypatch.setattr(common, "fit_ranges", _refuse)
    saved = f"{scratch}/scored/scaler_statistics"
    assert _rows(portfolio.score_portfolio(spark, sf0001, statistics=saved), "index") == want
    assert _rows(features.score_new_applications(spark, sf0001, statistics=saved), "SK_ID_CURR") == raw


def test_csv_export_scores_like_parquet(spark, sf0001, scratch):
    path = f"{scratch}/clients.csv"
    read_client_features(spark, sf0001).write.option("header", True).option("escape", '"').csv(path)
    assert (_rows(portfolio.score_portfolio(spark, sf0001, clients_csv=path), "index")
            == _rows(portfolio.score_portfolio(spark, sf0001), "index"))


def test_saved_attributions_serve_every_view(spark, sf0001, scratch, monkeypatch):
    views = {explain.local_explanation: ("index", "rank"), explain.global_importance: ("rank",),
             explain.adverse_action_reasons: ("index", "rank"),
             explain.attribution_distribution: ("feature", "bucket")}
    want = {view: _rows(view(spark, sf0001), *keys) for view, keys in views.items()}
    explain.explain_portfolio(spark, sf0001, output=f"{scratch}/explained")
    monkeypatch.setattr(explain, "TreeShap", _refuse)
    for view, keys in views.items():
        got = _rows(view(spark, sf0001, attributions=f"{scratch}/explained/attributions"), *keys)
        assert len(got) == len(want[view]) > 0
        for one, other in zip(got, want[view]):
            assert one == pytest.approx(other, abs=1e-12)


def test_training_writes_a_model_that_scores_like_its_source(spark, sf001, scratch):
    out = f"{scratch}/trained"
    nodes = training.train_default_model(spark, sf001, output=out, trees=30)
    assert nodes.select("tree").distinct().count() == 30
    report = spark.read.parquet(f"{out}/report").first()
    assert report.max_probability_gap < 1e-9
    assert report.holdout_auc > 0.6
    assert report.training_clients > 3 * report.holdout_clients > 0
    assert spark.read.parquet(f"{out}/features").count() == spark.read.parquet(f"{out}/scaler_statistics").count()
    assert '"trees": 30' in spark.read.parquet(f"{out}/parameters").first().parameters
