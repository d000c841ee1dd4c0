"""Portfolio scoring jobs: decisions, dashboard cards, bands and exposure.

Every job fits the scaler over all clean rows (one aggregation pass over
the model's columns only), then scores with the compiled model in a
narrow projection.  Per-band and per-segment reports aggregate with
map-side partial aggregation, so only a handful of rows per task shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.columns import (DECISION_THRESHOLD, RISK_BAND_CUTS, age_years,
                                        col_of, finite, probability_percent, safe_ratio)
from riskloom.operators.scaling import save_ranges
from riskloom.plans.common import scored_rows, scoring_context, labelled_first_rows
from riskloom.sources.csv import read_client_features_csv
from riskloom.sources.tables import read_client_features, read_table

SCORE_COLUMNS = ["SK_ID_CURR", "index", "margin", "proba_classe_0", "proba_classe_1",
                 "y_pred", "probability_percent", "decision", "risk_band"]


def score_portfolio(spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD,
                    output: str | None = None, statistics: str | None = None,
                    clients_csv: str | None = None) -> DataFrame:
    """Score every clean-table row: probability, decision at ``threshold``, band.

    ``statistics`` names saved scaler statistics to scale with; without it they
    are fitted on the rows.  ``clients_csv`` names a CSV export to score in
    place of the clean table.

    When ``output`` is given, the scored table is written to
    ``output/scores`` with the scaler statistics (``output/scaler_statistics``)
    and the run parameters (``output/parameters``) beside it, so a result
    can always be traced back to the state that produced it.
    """
    clients = read_client_features_csv(spark, clients_csv) if clients_csv else read_client_features(spark, source)
    ctx = scoring_context(spark, source, clients, threshold, statistics)
    scored = scored_rows(spark, source, threshold, ctx=ctx, clients=clients).select(*SCORE_COLUMNS)
    if output:
        out = output.rstrip("/")
        scored.write.mode("errorifexists").parquet(f"{out}/scores")
        save_ranges(spark, ctx.ranges, f"{out}/scaler_statistics")
        params = spark.createDataFrame(
            [(float(threshold), ctx.model.node_count, len(ctx.model.trees),
              _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            "threshold double, model_nodes int, trees int, scored_at timestamp")
        params.coalesce(1).write.mode("errorifexists").parquet(f"{out}/parameters")
        return spark.read.parquet(f"{out}/scores")
    return scored


def score_csv_delivery(spark: SparkSession, source: str, delivery: str, threshold: float = DECISION_THRESHOLD,
                       output: str | None = None, statistics: str | None = None) -> DataFrame:
    """Score a CSV export of the clean table with the model of ``source``.

    ``statistics`` and ``output`` are those of :func:`score_portfolio`.
    """
    return score_portfolio(spark, source, threshold, output, statistics, delivery).select(
        "SK_ID_CURR", "index", "proba_classe_1", "y_pred", "decision")


def predict_class(spark: SparkSession, source: str) -> DataFrame:
    """The model's own class (default when p1 > 0.5) and whether it matches the label."""
    scored = scored_rows(spark, source, extra=["TARGET"])
    cls = (F.col("proba_classe_1") > F.lit(0.5)).cast("double")
    target = finite(col_of("TARGET"))
    return scored.select(
        "SK_ID_CURR", "index", "proba_classe_1", cls.alias("predicted_class"),
        F.when(target.isNull(), F.lit(None).cast("boolean"))
         .otherwise(cls == target).alias("agrees_with_label"))


def client_dashboard(spark: SparkSession, source: str,
                     threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """The dashboard card for every client: raw profile beside its score.

    One row per distinct client key of the clean table (its first row),
    left-joined to its application; clients without one keep NULL profile
    fields.
    """
    scored = scored_rows(spark, source, threshold, one_per_client=True)
    apps = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.col("CODE_GENDER").alias("gender"),
        age_years(F.col("DAYS_BIRTH")).alias("age_years"),
        F.col("NAME_FAMILY_STATUS").alias("family_status"),
        F.col("CNT_CHILDREN").cast("int").alias("children"),
        F.col("AMT_INCOME_TOTAL").alias("income"),
        F.col("NAME_EDUCATION_TYPE").alias("education"),
        F.col("OCCUPATION_TYPE").alias("occupation"),
        F.col("NAME_CONTRACT_TYPE").alias("contract_type"),
        F.col("AMT_CREDIT").alias("credit"), F.col("AMT_ANNUITY").alias("annuity"),
        safe_ratio(F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT")).alias("income_credit_ratio"))
    return scored.join(apps, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", "gender", "age_years", "family_status", "children", "income",
        "education", "occupation", "contract_type", "credit", "annuity",
        "income_credit_ratio", "proba_classe_1", "probability_percent", "decision",
        "risk_band")


def _with_credit(spark: SparkSession, source: str) -> DataFrame:
    scored = scored_rows(spark, source, one_per_client=True)
    apps = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.col("AMT_CREDIT").alias("credit"))
    return scored.join(apps, "SK_ID_CURR", "left")


def top_expected_loss_clients(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """The ``k`` clients with the largest probability x credit amount.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its own
    best ``k`` and only those reach the final merge.
    """
    el = (_with_credit(spark, source).where(F.col("credit").isNotNull())
          .select("SK_ID_CURR", "proba_classe_1", "credit",
                  (F.col("proba_classe_1") * F.col("credit")).alias("expected_loss")))
    top = el.orderBy(F.col("expected_loss").desc(), F.col("SK_ID_CURR").asc()).limit(k)
    return top.select(
        F.row_number().over(
            Window.orderBy(F.col("expected_loss").desc(), F.col("SK_ID_CURR").asc())).cast("int")
        .alias("rank"), "SK_ID_CURR", "proba_classe_1", "credit", "expected_loss")


def risk_band_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows, share, refusals and probability range per risk band, empty bands included.

    One global aggregation with conditional aggregates per band (combined
    map-side, one row per task shuffled), expanded to one row per band.
    """
    scored = scored_rows(spark, source)
    band, p1 = F.col("risk_band"), F.col("proba_classe_1")
    bands = range(1, len(RISK_BAND_CUTS) + 2)
    aggs = [F.count(F.lit(1)).alias("total")]
    for b in bands:
        inside = band == F.lit(b)
        aggs += [F.count(F.when(inside, 1)).alias(f"rows{b}"),
                 F.count(F.when(inside & (p1 >= F.lit(DECISION_THRESHOLD)), 1)).alias(f"refused{b}"),
                 F.min(F.when(inside, p1)).alias(f"min{b}"), F.max(F.when(inside, p1)).alias(f"max{b}")]
    one = scored.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(b).cast("int").alias("risk_band"), F.col(f"rows{b}").alias("rows"),
                 F.coalesce(F.col(f"rows{b}") / F.col("total"), F.lit(0.0)).alias("share"),
                 F.col(f"refused{b}").alias("refused"), F.col(f"min{b}").alias("min_p"),
                 F.col(f"max{b}").alias("max_p")) for b in bands])))


def default_rate_by_band(spark: SparkSession, source: str) -> DataFrame:
    """Observed default rate against mean predicted probability, per band."""
    scored = labelled_first_rows(scored_rows(spark, source, extra=["TARGET"], one_per_client=True))
    return scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum(F.col("TARGET").cast("long")).alias("defaults"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
        F.avg("proba_classe_1").alias("mean_p"))


def expected_loss_by_band(spark: SparkSession, source: str) -> DataFrame:
    """Exposure and expected loss per risk band, one score per client."""
    df = _with_credit(spark, source)
    el = F.col("proba_classe_1") * F.col("credit")
    return df.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("credit").alias("exposed"),
        F.coalesce(F.sum("credit"), F.lit(0.0)).alias("exposure"),
        F.coalesce(F.sum(el), F.lit(0.0)).alias("expected_loss"),
        F.avg("proba_classe_1").alias("mean_p"))


def approval_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Refusal rate and mean probability per contract type and education level."""
    scored = scored_rows(spark, source, one_per_client=True)
    apps = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.col("NAME_CONTRACT_TYPE").alias("contract_type"),
        F.col("NAME_EDUCATION_TYPE").alias("education"))
    refused = (F.col("proba_classe_1") >= F.lit(DECISION_THRESHOLD)).cast("long")
    return scored.join(apps, "SK_ID_CURR", "inner").groupBy("contract_type", "education").agg(
        F.count(F.lit(1)).alias("clients"), F.sum(refused).alias("refused"),
        F.avg(refused.cast("double")).alias("refusal_rate"),
        F.avg("proba_classe_1").alias("mean_p"))


# ----- the same results in plain SQL -----------------------------------------------------------
# Portfolio scoring as plain SQL over the tables registered as views under
# their own names: scaling over all clean rows, then a recursive walk of
# every tree for every row.  The tests run it in DuckDB.

SCORING_CTES_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT * FROM model_nodes),
feats AS (SELECT DISTINCT feature FROM nodes WHERE feature IS NOT NULL),
long AS (
  SELECT CAST(SK_ID_CURR AS BIGINT) AS k, index AS idx, feature,
         CASE WHEN isfinite(value) THEN value END AS value
  FROM (UNPIVOT (SELECT * EXCLUDE (TARGET) FROM client_features)
        ON COLUMNS(* EXCLUDE (SK_ID_CURR, index)) INTO NAME feature VALUE value)
  WHERE feature IN (SELECT feature FROM feats)),
stats AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
scaled AS (
  SELECT k, idx, l.feature,
         CASE WHEN l.value IS NULL THEN NULL WHEN s.hi = s.lo THEN 0.0
              ELSE (l.value - s.lo) / (s.hi - s.lo) END AS x
  FROM long l JOIN stats s USING (feature)),
walk(k, idx, tree, node) AS (
  SELECT CAST(c.SK_ID_CURR AS BIGINT), c.index, t.tree, 0
  FROM client_features c, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.k, w.idx, w.tree,
         CASE WHEN (s.x IS NULL AND coalesce(n.missing_left, false)) OR s.x <= n.threshold
              THEN n."left" ELSE n."right" END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  LEFT JOIN scaled s ON s.k = w.k AND s.idx = w.idx AND s.feature = n.feature
  WHERE n."left" IS NOT NULL AND n."right" IS NOT NULL),
margins AS (
  SELECT w.k, w.idx, coalesce(sum(n.value), 0) AS margin
  FROM walk w LEFT JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  WHERE n.node IS NULL OR n."left" IS NULL OR n."right" IS NULL GROUP BY w.k, w.idx),
p AS (SELECT k, idx, margin, 1 / (1 + exp(-margin)) AS p1 FROM margins),
scored AS (
  SELECT k AS SK_ID_CURR, idx AS index, margin, 1 - p1 AS proba_classe_0, p1 AS proba_classe_1,
         CAST(CASE WHEN p1 >= 0.52 THEN 1 ELSE 0 END AS DOUBLE) AS y_pred,
         round_even(p1 * 100 * 100, 0) / 100 AS probability_percent,
         CASE WHEN p1 >= 0.52 THEN 'Refusé' ELSE 'Accordé' END AS decision,
         CASE WHEN p1 < 0.2 THEN 1 WHEN p1 < 0.52 THEN 2 WHEN p1 < 0.67 THEN 3
              WHEN p1 < 0.8 THEN 4 ELSE 5 END AS risk_band
  FROM p),
firsts AS (
  SELECT s.* FROM scored s
  JOIN (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, min(index) AS idx FROM client_features GROUP BY 1) f
    ON s.SK_ID_CURR = f.k AND s.index = f.idx),
labels AS (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, index AS idx, TARGET FROM client_features)
"""

SCORE_PORTFOLIO_SQL = SCORING_CTES_SQL + """
SELECT * FROM scored
"""

SCORE_CSV_DELIVERY_SQL = SCORING_CTES_SQL + """
SELECT SK_ID_CURR, index, proba_classe_1, y_pred, decision FROM scored
"""

PREDICT_CLASS_SQL = SCORING_CTES_SQL + """
SELECT s.SK_ID_CURR, s.index, s.proba_classe_1,
       CAST(CASE WHEN s.proba_classe_1 > 0.5 THEN 1 ELSE 0 END AS DOUBLE) AS predicted_class,
       CASE WHEN l.TARGET IS NULL OR isnan(l.TARGET) THEN NULL
            ELSE (CASE WHEN s.proba_classe_1 > 0.5 THEN 1.0 ELSE 0.0 END) = l.TARGET END
           AS agrees_with_label
FROM scored s JOIN labels l ON l.k = s.SK_ID_CURR AND l.idx = s.index
"""

RISK_BAND_SUMMARY_SQL = SCORING_CTES_SQL + """
SELECT b.risk_band::INTEGER AS risk_band, count(s.SK_ID_CURR) AS rows,
       count(s.SK_ID_CURR) / (SELECT count(*) FROM scored) AS share,
       count(s.SK_ID_CURR) FILTER (WHERE s.proba_classe_1 >= 0.52) AS refused,
       min(s.proba_classe_1) AS min_p, max(s.proba_classe_1) AS max_p
FROM (SELECT unnest(range(1, 6)) AS risk_band) b LEFT JOIN scored s USING (risk_band)
GROUP BY b.risk_band
"""

DEFAULT_RATE_BY_BAND_SQL = SCORING_CTES_SQL + """
SELECT f.risk_band, count(*) AS clients, count(*) FILTER (WHERE l.TARGET = 1) AS defaults,
       avg(l.TARGET) AS default_rate, avg(f.proba_classe_1) AS mean_p
FROM firsts f JOIN labels l ON l.k = f.SK_ID_CURR AND l.idx = f.index
WHERE l.TARGET IN (0, 1)
GROUP BY f.risk_band
"""

EXPECTED_LOSS_BY_BAND_SQL = SCORING_CTES_SQL + """
SELECT f.risk_band, count(*) AS clients, count(a.AMT_CREDIT) AS exposed,
       coalesce(sum(a.AMT_CREDIT), 0) AS exposure,
       coalesce(sum(f.proba_classe_1 * a.AMT_CREDIT), 0) AS expected_loss,
       avg(f.proba_classe_1) AS mean_p
FROM firsts f LEFT JOIN applications a ON a.SK_ID_CURR = f.SK_ID_CURR
GROUP BY f.risk_band
"""

APPROVAL_RATE_BY_SEGMENT_SQL = SCORING_CTES_SQL + """
SELECT a.NAME_CONTRACT_TYPE AS contract_type, a.NAME_EDUCATION_TYPE AS education,
       count(*) AS clients, count(*) FILTER (WHERE f.proba_classe_1 >= 0.52) AS refused,
       avg(CASE WHEN f.proba_classe_1 >= 0.52 THEN 1.0 ELSE 0.0 END) AS refusal_rate,
       avg(f.proba_classe_1) AS mean_p
FROM firsts f JOIN applications a ON a.SK_ID_CURR = f.SK_ID_CURR
GROUP BY 1, 2
"""

TOP_EXPECTED_LOSS_CLIENTS_SQL = SCORING_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f.proba_classe_1 * a.AMT_CREDIT DESC, f.SK_ID_CURR)
            AS INTEGER) AS rank,
       f.SK_ID_CURR, f.proba_classe_1, a.AMT_CREDIT AS credit,
       f.proba_classe_1 * a.AMT_CREDIT AS expected_loss
FROM firsts f JOIN applications a ON a.SK_ID_CURR = f.SK_ID_CURR
WHERE a.AMT_CREDIT IS NOT NULL
ORDER BY rank LIMIT 100
"""

CLIENT_DASHBOARD_SQL = SCORING_CTES_SQL + """
SELECT f.SK_ID_CURR, a.CODE_GENDER AS gender,
       CAST(round_even(abs(a.DAYS_BIRTH / 365.0), 0) AS INTEGER) AS age_years,
       a.NAME_FAMILY_STATUS AS family_status, a.CNT_CHILDREN AS children,
       a.AMT_INCOME_TOTAL AS income, a.NAME_EDUCATION_TYPE AS education,
       a.OCCUPATION_TYPE AS occupation, a.NAME_CONTRACT_TYPE AS contract_type,
       a.AMT_CREDIT AS credit, a.AMT_ANNUITY AS annuity,
       a.AMT_INCOME_TOTAL / NULLIF(a.AMT_CREDIT, 0) AS income_credit_ratio,
       f.proba_classe_1, f.probability_percent, f.decision, f.risk_band
FROM firsts f LEFT JOIN applications a ON a.SK_ID_CURR = f.SK_ID_CURR
"""
