"""Stress scenarios against plain SQL and against scoring a changed clean table."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from riskloom.plans import portfolio, scenarios
from riskloom.sources.tables import read_client_features
from tests.conftest import data_dir
from tests.helpers import duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unchanged_scenario(spark, scale):
    got = scenarios.stress_test_portfolio(spark, data_dir(scale)).where("income_drop = 0 AND annuity_rise = 0").first()
    want = duckdb_result(data_dir(scale), scenarios.UNCHANGED_PORTFOLIO_SQL).iloc[0]
    assert (got.clients, got.refused, got.newly_refused, got.newly_granted) == (want.clients, want.refused, 0, 0)
    assert (got.mean_p, got.expected_loss) == pytest.approx((want.mean_p, want.expected_loss))


def test_scenario_equals_scoring_a_changed_table(spark, sf001, tmp_path):
    """Incomes down by 30%, annuities up by 20%, written out and scored with the statistics of the unchanged table."""
    portfolio.score_portfolio(spark, sf001, output=f"{tmp_path}/before")
    changed = read_client_features(spark, sf001)
    for name, factor in {"AMT_INCOME_TOTAL": 0.7, "INCOME_CREDIT_PERC": 0.7, "INCOME_PER_PERSON": 0.7, "AMT_ANNUITY": 1.2,
                         "PAYMENT_RATE": 1.2, "ANNUITY_INCOME_PERC": 1.2 / 0.7}.items():
        if name in changed.columns:
            changed = changed.withColumn(name, F.col(name) * factor)
    changed.write.parquet(f"{tmp_path}/tables/client_features.parquet")
    shutil.copy(f"{sf001}/model_nodes.parquet", f"{tmp_path}/tables")

    def first_rows(df):
        return df.groupBy("SK_ID_CURR").agg(F.min_by("proba_classe_1", "index").alias("p"))

    after = first_rows(portfolio.score_portfolio(spark, f"{tmp_path}/tables", statistics=f"{tmp_path}/before/scaler_statistics"))
    before = first_rows(spark.read.parquet(f"{tmp_path}/before/scores")).withColumnRenamed("p", "base")
    want = after.join(before, "SK_ID_CURR").agg(
        F.count(F.lit(1)), F.count_if(F.col("p") >= 0.52), F.count_if((F.col("p") >= 0.52) & (F.col("base") < 0.52)),
        F.count_if((F.col("p") < 0.52) & (F.col("base") >= 0.52)), F.avg("p")).first()
    rows = scenarios.stress_test_portfolio(spark, sf001).collect()
    assert len(rows) == 12
    got = next(r for r in rows if (r.income_drop, r.annuity_rise) == (30, 20))
    assert (got.clients, got.refused, got.newly_refused, got.newly_granted) == tuple(want)[:4]
    assert got.mean_p == pytest.approx(want[4])
    base = next(r for r in rows if (r.income_drop, r.annuity_rise) == (0, 0))
    assert all(r.refused == base.refused + r.newly_refused - r.newly_granted for r in rows)
