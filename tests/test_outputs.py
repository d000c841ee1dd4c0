"""Jobs that persist results write readable tables next to what they return."""

from __future__ import annotations

import os

from riskloom.plans import (clean_table, explain, features, ingest, model_quality, portfolio,
                            requests)


def _read(spark, path):
    return spark.read.parquet(path)


def test_written_outputs(spark, sf0001, scratch):
    base = os.path.join(scratch, "outputs")
    scored = portfolio.score_portfolio(spark, sf0001, output=f"{base}/scores")
    assert scored.count() == _read(spark, f"{base}/scores/scores").count()
    assert _read(spark, f"{base}/scores/parameters").collect()[0].threshold == 0.52
    assert _read(spark, f"{base}/scores/scaler_statistics").count() > 0

    long = explain.explain_portfolio(spark, sf0001, output=f"{base}/explain")
    n_features = long.select("feature").distinct().count()
    assert long.count() == _read(spark, f"{base}/explain/attributions").count() * n_features

    clean_table.fit_scaler_statistics(spark, sf0001, output=f"{base}/stats")
    clean_table.scale_feature_table(spark, sf0001, output=f"{base}/scaled").limit(1).collect()
    assert _read(spark, f"{base}/scaled/scaled").count() == \
        spark.read.parquet(f"{sf0001}/client_features.parquet").count()

    report = clean_table.prune_and_impute(spark, sf0001, output=f"{base}/impute")
    imputed = _read(spark, f"{base}/impute/imputed")
    kept = [r.feature for r in report.collect() if r.kept]
    assert set(kept) <= set(imputed.columns)

    vocab_path = f"{base}/vocabulary"
    first = features.one_hot_categories(spark, sf0001, vocabulary_path=vocab_path).count()
    again = features.one_hot_categories(spark, sf0001, vocabulary_path=vocab_path).count()
    assert first == again and _read(spark, vocab_path).count() > 0

    ingest.ingest_credit_history(spark, sf0001, output=f"{base}/history").collect()
    assert _read(spark, f"{base}/history/clean/bureau").count() > 0

    requests.decode_response_log(spark, sf0001, output=f"{base}/responses").count()
    assert _read(spark, f"{base}/responses/results").count() > 0
    requests.validate_score_requests(spark, sf0001, quarantine=f"{base}/quarantine").count()

    model_quality.feature_drift_report(spark, sf0001, output=f"{base}/drift").count()
    assert "run_date" in _read(spark, f"{base}/drift").columns
    model_quality.calibrate_probabilities(spark, sf0001, output=f"{base}/calibration").count()
    assert _read(spark, f"{base}/calibration").count() > 0
    features.score_new_applications(spark, sf0001, output=f"{base}/new_scores").count()


def test_saved_scaler_statistics_round_trip(spark, sf0001, scratch):
    from riskloom.operators.scaling import fit_ranges, load_ranges, save_ranges
    from riskloom.sources.tables import read_client_features

    clients = read_client_features(spark, sf0001)
    ranges = fit_ranges(clients, ["AMT_CREDIT", "EXT_SOURCE_1", "FLAG_MOBIL"])
    path = os.path.join(scratch, "ranges")
    save_ranges(spark, ranges, path)
    assert load_ranges(spark, path) == ranges
