"""What the portfolio would look like if the clients' circumstances changed."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import DECISION_THRESHOLD, col_of, sigmoid
from riskloom.plans.common import client_key, scoring_context
from riskloom.plans.portfolio import SCORING_CTES_SQL
from riskloom.sources.tables import read_client_features, read_table

# How each feature follows incomes (down by the share d) and annuities (up by the share a).
SHIFTS = {
    "AMT_INCOME_TOTAL": lambda d, a: 1 - d, "INCOME_CREDIT_PERC": lambda d, a: 1 - d,
    "INCOME_PER_PERSON": lambda d, a: 1 - d, "AMT_ANNUITY": lambda d, a: 1 + a, "PAYMENT_RATE": lambda d, a: 1 + a,
    "ANNUITY_INCOME_PERC": lambda d, a: (1 + a) / (1 - d),
}


def stress_test_portfolio(spark: SparkSession, source: str, income_drops: tuple[int, ...] = (0, 10, 20, 30),
                          annuity_rises: tuple[int, ...] = (0, 10, 20), threshold: float = DECISION_THRESHOLD,
                          statistics: str | None = None) -> DataFrame:
    """Refusals and expected loss if incomes fell and annuities rose, by percent.

    Scenarios are scaled with the unchanged table's statistics, so values may
    leave [0, 1].  Each client is scored under every scenario where it is
    read, and only its probabilities are shuffled, to pick one row per client.
    """
    clients = read_client_features(spark, source)
    ctx = scoring_context(spark, source, clients, threshold, statistics)
    pairs = list(product(income_drops, annuity_rises))
    scenarios = F.explode(F.array(*[F.struct(
        F.lit(i).alias("scenario"), *[F.lit(float(shift(d / 100, a / 100))).alias(f) for f, shift in SHIFTS.items()])
        for i, (d, a) in enumerate([(0, 0), *pairs])])).alias("by")
    shifted = clients.withColumn("SK_ID_CURR", client_key(clients)).select("*", scenarios)
    moved = shifted.select("SK_ID_CURR", "index", "by.scenario", *[
        (col_of(c) * F.col(f"by.{c}") if c in SHIFTS else col_of(c)).alias(c)
        for c in ctx.model.features if c in clients.columns])
    scored = moved.select("SK_ID_CURR", "index", "scenario", *ctx.scaled_inputs(moved.columns)).select(
        "SK_ID_CURR", "index", "scenario", sigmoid(ctx.margin()).alias("p"))
    firsts = scored.groupBy("SK_ID_CURR").agg(*[
        F.min_by(F.when(F.col("scenario") == i, F.col("p")), F.when(F.col("scenario") == i, F.col("index"))).alias(f"p{i}")
        for i in range(len(pairs) + 1)])
    credit = read_table(spark, source, "applications").select("SK_ID_CURR", "AMT_CREDIT")
    outcomes = firsts.join(credit, "SK_ID_CURR", "left").select("AMT_CREDIT", F.col("p0").alias("base"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("income_drop"), F.lit(a).alias("annuity_rise"), F.col(f"p{i}").alias("p"))
        for i, (d, a) in enumerate(pairs, 1)])))
    refused, before = F.col("p") >= threshold, F.col("base") >= threshold
    return outcomes.groupBy("income_drop", "annuity_rise").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(refused).alias("refused"),
        F.count_if(refused & ~before).alias("newly_refused"), F.count_if(~refused & before).alias("newly_granted"),
        F.avg("p").alias("mean_p"), F.coalesce(F.sum(F.col("p") * F.col("AMT_CREDIT")), F.lit(0.0)).alias("expected_loss"))


# The unchanged scenario alone, in plain SQL: the others differ from it by the factors above.
UNCHANGED_PORTFOLIO_SQL = SCORING_CTES_SQL + """
SELECT count(*) AS clients, count(*) FILTER (f.proba_classe_1 >= 0.52) AS refused, avg(f.proba_classe_1) AS mean_p,
       coalesce(sum(f.proba_classe_1 * a.AMT_CREDIT), 0) AS expected_loss
FROM firsts f LEFT JOIN applications a USING (SK_ID_CURR)
"""
