"""History features on tiny tables built by the test, odd rows included, against hand-computed values."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskloom.plans import features
from riskloom.sources.tables import SCHEMAS


def _write(spark, folder, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="riskloom-small-")
    # Made-up credits: client 1 has two credits (one delivered twice), client 2 one closed credit
    # with a NULL debt, and credit 99 of bureau_balance belongs to no bureau row.
    _write(spark, path, "bureau", [
        dict(SK_ID_BUREAU=10, SK_ID_CURR=1, CREDIT_ACTIVE="Active", DAYS_CREDIT=-100,
             AMT_CREDIT_SUM=1000.0, AMT_CREDIT_SUM_DEBT=400.0),
        dict(SK_ID_BUREAU=11, SK_ID_CURR=1, CREDIT_ACTIVE="Closed", DAYS_CREDIT=-300,
             AMT_CREDIT_SUM=None, AMT_CREDIT_SUM_DEBT=100.0),
        dict(SK_ID_BUREAU=20, SK_ID_CURR=2, CREDIT_ACTIVE="Closed", DAYS_CREDIT=-50,
             AMT_CREDIT_SUM=500.0, AMT_CREDIT_SUM_DEBT=None),
    ])
    _write(spark, path, "bureau_balance", [
        dict(SK_ID_BUREAU=10, MONTHS_BALANCE=0, STATUS="0"),
        dict(SK_ID_BUREAU=10, MONTHS_BALANCE=-1, STATUS="2"),
        dict(SK_ID_BUREAU=10, MONTHS_BALANCE=-1, STATUS="2"),
        dict(SK_ID_BUREAU=11, MONTHS_BALANCE=-5, STATUS="C"),
        dict(SK_ID_BUREAU=99, MONTHS_BALANCE=0, STATUS="X"),
    ])
    # Made-up instalments: client 1 pays instalment 1 late in two parts and never pays
    # instalment 2; a copy of one payment row is delivered twice.
    _write(spark, path, "installments", [
        dict(SK_ID_PREV=5, SK_ID_CURR=1, NUM_INSTALMENT_VERSION=1.0, NUM_INSTALMENT_NUMBER=1,
             DAYS_INSTALMENT=-60.0, DAYS_ENTRY_PAYMENT=-55.0, AMT_INSTALMENT=100.0, AMT_PAYMENT=60.0),
        dict(SK_ID_PREV=5, SK_ID_CURR=1, NUM_INSTALMENT_VERSION=1.0, NUM_INSTALMENT_NUMBER=1,
             DAYS_INSTALMENT=-60.0, DAYS_ENTRY_PAYMENT=-50.0, AMT_INSTALMENT=100.0, AMT_PAYMENT=40.0),
        dict(SK_ID_PREV=5, SK_ID_CURR=1, NUM_INSTALMENT_VERSION=1.0, NUM_INSTALMENT_NUMBER=1,
             DAYS_INSTALMENT=-60.0, DAYS_ENTRY_PAYMENT=-50.0, AMT_INSTALMENT=100.0, AMT_PAYMENT=40.0),
        dict(SK_ID_PREV=5, SK_ID_CURR=1, NUM_INSTALMENT_VERSION=1.0, NUM_INSTALMENT_NUMBER=2,
             DAYS_INSTALMENT=-30.0, DAYS_ENTRY_PAYMENT=None, AMT_INSTALMENT=100.0, AMT_PAYMENT=None),
    ])
    return path


def test_bureau_history_by_hand(spark, folder):
    rows = {r.SK_ID_CURR: r for r in features.bureau_history_features(spark, folder).collect()}
    one, two = rows[1], rows[2]
    assert one.BURO_COUNT == 2 and one.BURO_DAYS_CREDIT_MEAN == -200.0
    assert one.BURO_DAYS_CREDIT_VAR == pytest.approx(20000.0)
    assert one.BURO_AMT_CREDIT_SUM_MEAN == 1000.0          # the NULL amount is skipped
    assert one.BURO_AMT_CREDIT_SUM_DEBT_SUM == 500.0
    assert one.BURO_MONTHS_BALANCE_SIZE_SUM == 3           # the repeated month counts once
    assert one.ACTIVE_COUNT == 1 and one.ACTIVE_AMT_CREDIT_SUM_DEBT_SUM == 400.0
    assert one.CLOSED_COUNT == 1 and one.CLOSED_DAYS_CREDIT_MAX == -300.0
    assert two.BURO_DAYS_CREDIT_VAR is None                # one value: no sample variance
    assert two.BURO_AMT_CREDIT_SUM_DEBT_SUM == 0.0         # only NULLs: sum is 0
    assert two.ACTIVE_COUNT == 0 and two.ACTIVE_AMT_CREDIT_SUM_DEBT_SUM == 0.0
    assert two.BURO_MONTHS_BALANCE_SIZE_SUM == 0


def test_bureau_balance_rollup_by_hand(spark, folder):
    rows = {r.SK_ID_BUREAU: r for r in features.bureau_balance_rollup(spark, folder).collect()}
    assert set(rows) == {10, 11, 99}                       # credits absent from bureau stay
    assert rows[10].MONTHS_BALANCE_SIZE == 2 and rows[10].WORST_ARREARS == 2
    assert rows[10].ARREARS_SHARE == 0.5 and rows[10].STATUS_0_SHARE == 0.5
    assert rows[11].WORST_ARREARS == 0 and rows[11].STATUS_C_SHARE == 1.0


def test_installments_by_hand(spark, folder):
    row = features.installment_payment_features(spark, folder).collect()[0]
    assert row.INSTAL_COUNT == 3                           # the copied payment counts once
    assert row.INSTAL_DPD_MAX == 10.0 and row.INSTAL_DPD_SUM == 15.0
    assert row.INSTAL_LATE_COUNT == 2
    assert row.INSTAL_AMT_PAYMENT_SUM == 100.0
    assert row.INSTAL_PAYMENT_PERC_MEAN == pytest.approx(0.5)
    assert row.INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE == 1
    months = {r.due_month: r for r in features.monthly_payment_delinquency(spark, folder).collect()}
    assert months[-2].instalments == 1 and months[-2].late == 1 and months[-2].short == 0
    assert months[-1].unpaid == 1 and months[-1].short == 1 and months[-1].amount_paid == 0.0


def test_ingest_outcomes_by_hand(spark, scratch):
    path = tempfile.mkdtemp(prefix="riskloom-clean-")
    nan, inf = float("nan"), float("inf")
    # Made-up clean rows: (key, index, feature, label).
    rows = [
        (100.0, 0, 1.0, 0.0),      # kept
        (101.0, 1, 2.0, 1.0),      # kept (first of two equal rows)
        (101.0, 2, 2.0, 1.0),      # duplicate_dropped
        (102.0, 3, 3.0, 0.0),      # conflicting_duplicate
        (102.0, 4, 4.0, 0.0),      # conflicting_duplicate
        (103.5, 5, 1.0, 0.0),      # bad_key: not a whole number
        (nan, 6, 1.0, 0.0),        # bad_key: not finite
        (104.0, 7, 1.0, 2.0),      # bad_target
        (105.0, 8, nan, nan),      # kept: NaN label is unknown, NaN feature becomes NULL
        (106.0, 9, inf, None),     # kept
        (107.0, 10, nan, 1.0),     # kept (first of two rows equal once NaN is NULL)
        (107.0, 11, None, 1.0),    # duplicate_dropped
    ]
    spark.createDataFrame(rows, "SK_ID_CURR double, index long, AMT_CREDIT double, TARGET double") \
        .coalesce(1).write.parquet(os.path.join(path, "client_features.parquet"))
    from riskloom.plans import ingest

    out = {r.outcome: r.rows for r in ingest.ingest_client_features(
        spark, path, output=os.path.join(scratch, "ingest-small")).collect()}
    assert out == {"kept": 5, "duplicate_dropped": 2, "conflicting_duplicate": 2, "bad_key": 2,
                   "bad_target": 1}
    kept = {r.SK_ID_CURR: r for r in spark.read.parquet(
        os.path.join(scratch, "ingest-small", "clients")).collect()}
    assert kept[105].AMT_CREDIT is None and kept[105].TARGET is None
    assert kept[106].AMT_CREDIT is None and kept[101].TARGET == 1


def test_scoring_and_explanation_end_to_end(spark):
    from riskloom.plans import explain, portfolio
    from tests.test_model_scoring import SMALL_MODEL

    path = tempfile.mkdtemp(prefix="riskloom-e2e-")
    nodes = [dict(zip(["tree", "node", "feature", "threshold", "left", "right", "missing_left",
                       "value", "cover"], r)) for r in SMALL_MODEL]
    _write(spark, path, "model_nodes", nodes + nodes[:2])   # a repeated node row is a copy
    # Made-up clean rows; rows 9 and 10 only pin every feature's range to [0, 1].
    rows = [(1.0, 1, 0.1, 0.9, 0.9, 1.0), (2.0, 2, 0.3, 0.6, 0.7, 0.0),
            (3.0, 3, 0.9, 0.2, None, None), (9.0, 9, 0.0, 0.0, 0.0, 0.0),
            (10.0, 10, 1.0, 1.0, 1.0, 1.0)]
    spark.createDataFrame(rows, "SK_ID_CURR double, index long, income double, birth double, "
                                "employed double, TARGET double") \
        .coalesce(1).write.parquet(os.path.join(path, "client_features.parquet"))
    scored = {r.SK_ID_CURR: r for r in portfolio.score_portfolio(spark, path).collect()}
    assert scored[1].margin == pytest.approx(1.6) and scored[1].decision == "Refusé"
    assert scored[2].margin == pytest.approx(0.05) and scored[2].y_pred == 0.0   # p1 0.5125
    assert scored[2].risk_band == 2 and scored[2].probability_percent == 51.25
    assert scored[3].margin == pytest.approx(-1.6) and scored[3].risk_band == 1
    assert scored[1].risk_band == 5
    attr = {(r.SK_ID_CURR, r.feature): r for r in explain.explain_portfolio(spark, path).collect()}
    for key, want in ((1, (1.11, 0.35, 0.775)), (2, (0.87, -0.21, 0.025)), (3, (-0.58, -0.06, -0.325))):
        for f, w in zip(("income", "birth", "employed"), want):
            assert attr[(key, f)].attribution == pytest.approx(w)
        assert attr[(key, "income")].base_value == pytest.approx(-0.635)


def test_messages_by_hand(spark):
    import datetime as dt

    from riskloom.plans import requests
    from tests.test_model_scoring import SMALL_MODEL

    path = tempfile.mkdtemp(prefix="riskloom-msg-")
    t = dt.datetime(2026, 9, 1, 12)
    _write(spark, path, "model_nodes", [dict(zip(["tree", "node", "feature", "threshold", "left",
                                                  "right", "missing_left", "value", "cover"], r))
                                        for r in SMALL_MODEL])
    # Made-up service messages: a good response, one lacking a probability map, a
    # non-number, an HTML error page and an empty body.
    _write(spark, path, "score_responses", [
        dict(request_id=1, responded_at=t, status=200, body='{"prediction":{"y_pred":{"0":1.0}},'
             '"probability":{"proba_classe_0":{"0":0.2},"proba_classe_1":{"0":0.8}}}'),
        dict(request_id=2, responded_at=t, status=200,
             body='{"prediction":{"y_pred":{"0":0.0}},"probability":{"proba_classe_0":{"0":0.9}}}'),
        dict(request_id=3, responded_at=t, status=200, body='{"prediction":{"y_pred":{"0":"no"}},'
             '"probability":{"proba_classe_0":{"0":0.9},"proba_classe_1":{}}}'),
        dict(request_id=4, responded_at=t, status=503, body="<html>down</html>"),
        dict(request_id=5, responded_at=t, status=500, body=""),
    ])
    got = {r.request_id: r for r in requests.decode_response_log(spark, path).collect()}
    assert got[1].proba_classe_1 == 0.8 and got[1].error is None
    assert got[2].error is not None and got[2].row_label is None
    assert got[3].row_label == "0" and got[3].y_pred is None and got[3].proba_classe_1 is None
    assert got[4].error == "<html>down</html>" and got[5].error == ""
    # Made-up requests: one with an unknown member, a missing feature, a null and an
    # out-of-range value; one malformed; one empty.
    _write(spark, path, "score_requests", [
        dict(request_id=7, sent_at=t, received_at=t, source="s",
             payload='{"income": {"9": 0.1, "8": null}, "birth": {"9": 1.5}, "extra": {"9": 1}}'),
        dict(request_id=8, sent_at=t, received_at=t, source="s", payload='{"income": 0.1}'),
        dict(request_id=9, sent_at=t, received_at=t, source="s", payload='{"income": {}}'),
    ])
    v = {r.request_id: r for r in requests.validate_score_requests(spark, path).collect()}
    assert (v[7].status, v[7].n_rows, v[7].missing, v[7].unknown, v[7].null_values,
            v[7].out_of_range) == ("ok", 2, 1, 1, 1, 1)
    assert v[8].status == "malformed" and v[8].n_rows is None
    assert v[9].status == "empty" and v[9].n_rows == 0 and v[9].missing is None
