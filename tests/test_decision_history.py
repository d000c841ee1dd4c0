"""Decisions over time from scores that are missing, repeated or at the same instant."""

from __future__ import annotations

import datetime as dt

from riskloom.plans import track_record
from riskloom.sources.tables import SCHEMAS, read_table


def test_missing_probabilities_are_no_scores_and_cost_no_scoring(spark, scratch, sf0001, monkeypatch):
    at, nan = f"{scratch}/decision_history", float("nan")
    for name in ("score_requests", "model_nodes"):
        read_table(spark, sf0001, name).write.parquet(f"{at}/{name}.parquet")
    days = [dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    # Made-up scores of clients -1 and -2 and of no client; all come twice.
    scores = [(-1, days[0], 0.1), (-1, days[1], nan), (-1, days[2], 0.3), (-1, days[2], nan), (-1, days[2], 0.9),
              (-1, days[3], None), (-1, days[4], 0.52), (-1, days[5], 0.2), (-2, days[0], nan), (-2, days[1], None),
              (None, days[0], 0.7)]
    for run, rows in (("scores_previous_run", scores), ("scores_latest_run", scores[::-1])):
        spark.createDataFrame(rows, SCHEMAS[run]).write.parquet(f"{at}/{run}.parquet")

    plans, previous_values = [], track_record.previous_values

    def previous(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return previous_values(df, *rest)

    monkeypatch.setattr(track_record, "previous_values", previous)
    found = track_record.decision_history(spark, at).where("SK_ID_CURR < 0 OR SK_ID_CURR IS NULL").selectExpr(
        "SK_ID_CURR", "day(valid_from)", "day(valid_to)", "decision", "scores").collect()
    assert sorted(map(tuple, found)) == [
        (-1, 1, 3, "Accordé", 1), (-1, 3, 6, "Refusé", 2), (-1, 6, None, "Accordé", 1)]
    # The model's margin goes through EXP; no condition evaluates it again.
    assert "EXP(" in plans[0]
    assert not [line for line in plans[0].splitlines() if "Filter" in line and "EXP(" in line]
