"""Earlier credits as training examples, on small made-up histories with missing and repeated entries."""

from __future__ import annotations

import pytest

from riskloom.plans import track_record
from riskloom.sources.tables import SCHEMAS


def _write(spark, folder: str, name: str, rows: list[dict]) -> None:
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(
        f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Made-up records of client 1, of client 2 and of no client; every one comes twice."""
    at = f"{scratch}/earlier_credits"

    def credit(loan, client, day, status="Approved"):
        return {"SK_ID_PREV": loan, "SK_ID_CURR": client, "DAYS_DECISION": day, "NAME_CONTRACT_STATUS": status,
                "AMT_APPLICATION": 10.0 * loan}

    def instalment(loan, client, due, paid):
        return {"SK_ID_PREV": loan, "SK_ID_CURR": client, "DAYS_INSTALMENT": due, "DAYS_ENTRY_PAYMENT": paid}

    _write(spark, at, "previous_applications", 2 * [
        credit(1, 1, -1000), credit(2, 1, -500), credit(3, 1, -100), credit(4, 1, -600, "Refused"), credit(5, 1, -700, None),
        credit(6, 1, None, "Refused"), credit(7, None, -400), credit(8, 2, -300)])
    _write(spark, at, "bureau", 2 * [
        {"SK_ID_BUREAU": n, "SK_ID_CURR": client, "DAYS_CREDIT": day, "DAYS_ENDDATE_FACT": end}
        for n, client, day, end in [(1, 1, -900, -550.0), (2, 1, -800, None), (3, 1, -450, -400.0), (4, None, -900, None)]])
    _write(spark, at, "installments", 2 * [
        instalment(1, 1, -950.0, -940.0), instalment(1, 1, -520.0, -480.0), instalment(1, 1, -510.0, None),
        instalment(1, 1, -505.0, float("nan")), instalment(2, 1, -550.0, -540.0), instalment(2, 1, -450.0, -460.0),
        instalment(3, 1, -50.0, -50.0), instalment(7, None, -350.0, -340.0), instalment(8, 2, -250.0, -250.0),
        instalment(None, 1, -530.0, -530.0), instalment(1, 1, None, -700.0)])
    _write(spark, at, "pos_cash_balance", [])
    return at


def test_features_count_what_was_known(spark, folder):
    """Records without a day always count, those without a client never, repeated ones once."""
    got = sorted(tuple(r) for r in track_record.earlier_credit_training_set(spark, folder).collect())
    assert got == [(1, 1, -1000, 0, 10.0, 1, 1, 0, 0, 1, 0.0), (2, 1, -500, 0, 20.0, 4, 2, 2, 1, 6, 7.5),
                   (3, 1, -100, None, 30.0, 5, 2, 3, 1, 8, 109.375), (8, 2, -300, None, 80.0, 0, 0, 0, 0, 0, None)]


def test_instalments_are_read_once_for_the_features(spark, folder, monkeypatch):
    """All changes that an instalment makes come from one pass over the table, and repeats are removed in one place."""
    plans = []

    def totals(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return running_totals(df, *rest)

    running_totals = track_record.running_totals
    monkeypatch.setattr(track_record, "running_totals", totals)
    track_record.earlier_credit_training_set(spark, folder)
    assert sum("Relation" in line and "DAYS_INSTALMENT" in line for line in plans[0].splitlines()) == 1
