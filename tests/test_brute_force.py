"""Jobs without a SQL statement, checked against direct pandas/NumPy versions."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import clean_table, explain, requests


@pytest.fixture(scope="module")
def attributions(spark, sf001):
    return explain.explain_portfolio(spark, sf001).toPandas()


def test_global_importance(spark, sf001, attributions):
    got = explain.global_importance(spark, sf001).toPandas()
    a = attributions.assign(absval=attributions.attribution.abs())
    want = (a.groupby("feature").agg(importance=("absval", "mean"),
                                     mean_attribution=("attribution", "mean"))
            .reset_index().sort_values(["importance", "feature"], ascending=[False, True]).head(20))
    assert list(got.sort_values("rank").feature) == list(want.feature)
    assert np.allclose(got.sort_values("rank").importance, want.importance)


def test_local_explanation(spark, sf001, attributions):
    got = explain.local_explanation(spark, sf001).toPandas()
    rows = []
    for (k, i), g in attributions.groupby(["SK_ID_CURR", "index"]):
        total = g.attribution.abs().sum()
        kept = g[(g.attribution.abs() > 0) & (g.attribution.abs() >= 0.05 * total)]
        kept = kept.assign(a=kept.attribution.abs()).sort_values(["a", "feature"],
                                                                 ascending=[False, True])
        for r, (_, row) in enumerate(kept.iterrows(), start=1):
            rows.append((k, i, r, row.feature))
    want = sorted(rows)
    assert sorted(zip(got.SK_ID_CURR, got["index"], got["rank"], got.feature)) == want


def test_adverse_action_reasons(spark, sf001, attributions):
    got = explain.adverse_action_reasons(spark, sf001).toPandas()
    a = attributions.assign(p=1 / (1 + np.exp(-attributions.output_margin)))
    rows = []
    for (k, i), g in a.groupby(["SK_ID_CURR", "index"]):
        if g.p.iloc[0] < 0.52:
            continue
        pos = g[g.attribution > 0].sort_values(["attribution", "feature"], ascending=[False, True])
        for r, (_, row) in enumerate(pos.head(3).iterrows(), start=1):
            rows.append((k, i, r, row.feature))
    assert sorted(zip(got.SK_ID_CURR, got["index"], got["rank"], got.feature)) == sorted(rows)


def test_attribution_distribution(spark, sf001, attributions):
    got = explain.attribution_distribution(spark, sf001).toPandas()
    top = explain.global_importance(spark, sf001).toPandas().feature
    a = attributions[attributions.feature.isin(top)].copy()
    a["bucket"] = np.where(a.scaled.isna(), np.nan, np.minimum(np.floor(10 * a.scaled), 9) + 1)
    for (f, b), g in a.groupby(["feature", "bucket"], dropna=False):
        mine = got[(got.feature == f) & ((got.bucket == b) if not math.isnan(b) else got.bucket.isna())]
        assert len(mine) == 1
        row = mine.iloc[0]
        assert row.n == len(g)
        for name, q in (("q25", 25), ("median", 50), ("q75", 75)):
            assert row[name] == pytest.approx(np.percentile(g.attribution, q), abs=1e-12)


def test_approximate_quantiles_within_rank_error(spark, sf001):
    got = clean_table.approx_feature_quantiles(spark, sf001).toPandas()
    clients = pd.read_parquet(f"{sf001}/client_features.parquet")
    for f, g in got.groupby("feature"):
        x = clients[f].to_numpy(dtype=float)
        x = np.sort(x[np.isfinite(x)])
        n = len(x)
        for _, row in g.iterrows():
            if n == 0:
                assert row.value is None or math.isnan(row.value)
                continue
            target = math.ceil(row.q * n)
            lo = np.searchsorted(x, row.value, side="left") + 1
            hi = np.searchsorted(x, row.value, side="right")
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (f, row.q)


def test_approximate_distinct_clients(spark, sf001):
    got = requests.approx_distinct_clients_per_source(spark, sf001).toPandas()
    dec = requests.decode_score_requests(spark, sf001).toPandas()
    reqs = pd.read_parquet(f"{sf001}/score_requests.parquet")
    first = reqs.sort_values("received_at").drop_duplicates("request_id")
    first["day"] = first.sent_at.dt.tz_convert("UTC").dt.date
    lab = dec[["request_id", "row_label"]].drop_duplicates()
    lab["client"] = pd.to_numeric(lab.row_label, errors="coerce")
    lab = lab[np.isfinite(lab.client) & (lab.client == np.floor(lab.client))]
    j = lab.merge(first[["request_id", "day", "source"]], on="request_id")
    exact = j.groupby(["day", "source"]).agg(clients=("client", "nunique"),
                                             requests=("request_id", "nunique")).reset_index()
    m = exact.merge(got, on=["day", "source"], suffixes=("", "_got"))
    assert len(m) == len(exact) == len(got)
    assert (m.requests == m.requests_got).all()
    err = (m.clients_got - m.clients).abs()
    assert ((err <= 2) | (err <= 0.05 * m.clients)).all()


def test_latency_percentiles_within_rank_error(spark, sf001):
    got = requests.response_latency_percentiles(spark, sf001).toPandas()
    rec = requests.request_response_reconciliation(spark, sf001).toPandas().dropna(subset=["latency_ms"])
    rec["day"] = rec.first_received_at.dt.date
    for _, row in got.iterrows():
        x = np.sort(rec[rec.day == row.day].latency_ms.to_numpy())
        n = len(x)
        assert row.n == n
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(x, row[name], side="left") + 1
            hi = np.searchsorted(x, row[name], side="right")
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_encoded_responses_carry_scored_rows(spark, sf001):
    bodies = requests.encode_score_responses(spark, sf001).toPandas()
    scored = requests.scored_requests(spark, sf001).toPandas()
    for _, r in bodies.iterrows():
        body = json.loads(r.body)
        rows = scored[scored.request_id == r.request_id]
        assert set(body["prediction"]["y_pred"]) == set(rows.row_label)
        for _, s in rows.iterrows():
            assert body["probability"]["proba_classe_1"][s.row_label] == pytest.approx(s.proba_classe_1)
            assert body["prediction"]["y_pred"][s.row_label] == s.y_pred


def test_reason_code_coverage(spark, sf001):
    got = explain.reason_code_coverage(spark, sf001).toPandas()
    top = explain.adverse_action_reasons(spark, sf001, reasons=1).toPandas()
    apps = pd.read_parquet(f"{sf001}/applications.parquet")[["SK_ID_CURR", "NAME_CONTRACT_TYPE"]]
    j = top.merge(apps, on="SK_ID_CURR", how="left")
    want = j.groupby(["NAME_CONTRACT_TYPE", "feature"], dropna=False).size().rename("refusals")
    want = want.reset_index()
    want["share"] = want.refusals / want.groupby("NAME_CONTRACT_TYPE", dropna=False).refusals.transform("sum")
    assert got.refusals.sum() == len(top)
    m = got.merge(want, left_on=["contract_type", "feature"], right_on=["NAME_CONTRACT_TYPE", "feature"])
    assert len(m) == len(want) == len(got)
    assert (m.refusals_x == m.refusals_y).all() and np.allclose(m.share_x, m.share_y)
