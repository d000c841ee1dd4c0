"""Segment reports against a direct computation over every group."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from riskloom.plans import model_quality
from riskloom.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_group_of_one_and_two_attributes(spark, scale):
    folder = data_dir(scale)
    applications = read_table(spark, folder, "applications")
    names = sorted(f.name for f in applications.schema if f.dataType.typeName() == "string")
    rows = model_quality.calibrate_probabilities(spark, folder).join(
        applications.select("SK_ID_CURR", *names), "SK_ID_CURR").collect()
    groups = {}
    for row in rows:
        for attributes in [*((a,) for a in names), *combinations(names, 2)]:
            key = tuple(x for a in attributes for x in (a, row[a])) + (None,) * (4 - 2 * len(attributes))
            groups.setdefault(key, []).append(row)
    found = {tuple(r)[:4]: r for r in model_quality.weak_segments(spark, folder).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        bad, paid = ([m.proba_classe_1 for m in members if m.TARGET == t] for t in (1, 0))
        expected = sum(m.calibrated for m in members)
        root = math.sqrt(sum(m.calibrated * (1 - m.calibrated) for m in members))
        got = found[key]
        assert (got.clients, got.defaulters, got.refused_payers) == (len(members), len(bad), sum(p >= 0.52 for p in paid))
        assert got.expected_defaulters == pytest.approx(expected)
        assert got.z == (pytest.approx((len(bad) - expected) / root, abs=1e-6) if root else None)
        assert got.auc == (pytest.approx(sum((b > p) + (b == p) / 2 for b in bad for p in paid) / len(bad) / len(paid))
                           if bad and paid else None)


def test_many_clients_are_counted_beside_near_probabilities(spark, monkeypatch):
    """With many clients, those of near probabilities are dealt to the same task before they enter their groups."""
    from riskloom.operators import ranking

    plans, running_totals = [], model_quality.running_totals

    def totals(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return running_totals(df, *rest)

    def counts():
        return sorted((str(tuple(r)[:4]), r.clients, r.defaulters, r.refused_payers)
                      for r in model_quality.weak_segments(spark, data_dir("odd")).collect())

    whole = counts()
    monkeypatch.setattr(model_quality, "running_totals", totals)
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 5_000)
    assert counts() == whole
    assert any("RepartitionByExpression" in line and "proba_classe_1" in line for line in plans[0].splitlines())
