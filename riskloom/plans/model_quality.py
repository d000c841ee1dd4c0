"""Model quality jobs over labelled clients: separation, cut-off, calibration.

Labelled clients are the distinct keys of the clean table (each taken
from its smallest-index row) whose label is 0 or 1.  Scores come from the
fixed model exactly as in portfolio scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.columns import DECISION_THRESHOLD, col_of
from riskloom.operators.encoding import string_columns
from riskloom.operators.evaluation import roc_auc_from_counts, score_counts
from riskloom.operators.ranking import partitions_for, positions, running_totals
from riskloom.plans.common import first_row_per_client, labelled_first_rows, scored_rows
from riskloom.plans.portfolio import SCORING_CTES_SQL
from riskloom.sources.tables import read_client_features, read_table

# Costs of a missed defaulter and of a wrongly refused payer, used when
# tuning the cut-off.
MISSED_DEFAULT_COST = 10.0
WRONG_REFUSAL_COST = 1.0


def labelled_scores(spark: SparkSession, source: str) -> DataFrame:
    """SK_ID_CURR, TARGET (int) and proba_classe_1 of every labelled client."""
    scored = scored_rows(spark, source, extra=["TARGET"], one_per_client=True)
    return labelled_first_rows(scored).select("SK_ID_CURR", "TARGET", "proba_classe_1")


def model_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """ROC AUC and confusion counts at the service cut-off and at one half.

    The labelled clients are scored once and reduced to counts of
    defaulters and payers per distinct probability (checkpointed); the
    AUC and both confusion tables are read from those counts.
    """
    from riskloom.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    counts = score_counts(labelled_scores(spark, source), "proba_classe_1", "TARGET") \
        .checkpoint(eager=True)
    auc = roc_auc_from_counts(counts)
    s, pos, neg = F.col("s"), F.col("pos"), F.col("neg")
    rules = [(f">={DECISION_THRESHOLD}", s >= F.lit(DECISION_THRESHOLD)), (">0.5", s > F.lit(0.5))]
    aggs = [F.sum(pos + neg).alias("n"), F.sum(pos).alias("defaulters")]
    for i, (_, refused) in enumerate(rules):
        aggs += [F.sum(F.when(refused, pos).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(refused, neg).otherwise(0)).alias(f"fp{i}"),
                 F.sum(F.when(~refused, neg).otherwise(0)).alias(f"tn{i}"),
                 F.sum(F.when(~refused, pos).otherwise(0)).alias(f"fn{i}")]
    one = counts.agg(*aggs)
    out = one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                 F.coalesce("defaulters", F.lit(0)).cast("long").alias("defaulters"),
                 *[F.coalesce(f"{c}{i}", F.lit(0)).cast("long").alias(c)
                   for c in ("tp", "fp", "tn", "fn")])
        for i, (name, _) in enumerate(rules)])))
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return out.select(
        "rule", "n", "defaulters", "tp", "fp", "tn", "fn",
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.try_divide((tp + tn).cast("double"), n.cast("double")).alias("accuracy"),
        F.lit(auc).cast("double").alias("auc"))


def tune_decision_threshold(spark: SparkSession, source: str,
                            fn_cost: float = MISSED_DEFAULT_COST,
                            fp_cost: float = WRONG_REFUSAL_COST, steps: int = 100) -> DataFrame:
    """Cost of each cut-off 0, 1/steps, ..., 1 and the cheapest one.

    Each client falls in the bucket of the highest cut-off it reaches, so the
    counts at every cut-off are suffix sums over at most ``steps + 1``
    buckets: one aggregation over the clients, then arithmetic on a
    ``steps + 1`` row table.
    """
    scored = labelled_scores(spark, source)
    p = F.col("proba_classe_1")
    def cut(i):
        return i / F.lit(float(steps))

    i0 = F.floor(p * F.lit(float(steps))).cast("int")
    idx = (F.when(p < cut(i0), i0 - 1)
           .when((i0 < steps) & (p >= cut(i0 + 1)), i0 + 1).otherwise(i0))
    idx = F.least(F.greatest(idx, F.lit(-1)), F.lit(steps))
    buckets = scored.groupBy(idx.alias("bucket")).agg(
        F.count(F.when(F.col("TARGET") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("TARGET") == 0, 1)).alias("neg"))
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("bucket"))
    full = grid.join(F.broadcast(buckets), "bucket", "left").fillna(0, ["pos", "neg"])
    down = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Every probability reaches cut-off 0, so the grid holds all clients.
    table = full.select("bucket", F.sum("pos").over(down).alias("tp"), F.sum("neg").over(down).alias("fp"),
                        F.sum("pos").over(whole).alias("all_pos"), F.sum("neg").over(whole).alias("all_neg"))
    table = table.select(
        (F.col("bucket") / F.lit(float(steps))).alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("all_neg") - F.col("fp")).cast("long").alias("tn"),
        (F.col("all_pos") - F.col("tp")).cast("long").alias("fn"))
    table = table.withColumn("cost", F.lit(fn_cost) * F.col("fn") + F.lit(fp_cost) * F.col("fp"))
    best = Window.orderBy(F.col("cost").asc(), F.col("threshold").asc())
    return table.withColumn("is_best", F.row_number().over(best) == 1).select(
        "threshold", "tp", "fp", "tn", "fn", "cost", "is_best")


def calibrate_probabilities(spark: SparkSession, source: str,
                            output: str | None = None) -> DataFrame:
    """Isotonic (monotone least-squares) map from probability to default frequency.

    MLlib's isotonic regression pools equal scores, runs pool-adjacent-
    violators per partition and merges the blocks; its boundaries and
    values are the calibration map, written to ``output`` when given.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    scored = labelled_scores(spark, source)
    data = VectorAssembler(inputCols=["proba_classe_1"], outputCol="features").transform(
        scored.withColumn("label", F.col("TARGET").cast("double")))
    model = IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label").fit(data)
    if output:
        boundaries = model.boundaries.toArray().tolist()
        values = model.predictions.toArray().tolist()
        spark.createDataFrame(list(zip(boundaries, values)),
                              "probability double, calibrated double") \
            .coalesce(1).write.mode("errorifexists").parquet(output)
    out = model.transform(data)
    return out.select("SK_ID_CURR", "proba_classe_1", "TARGET",
                      F.col("prediction").alias("calibrated"))


def weak_segments(spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """How the model does in every group of clients that share one or two categorical attributes.

    ``z`` sets the defaulters against those that calibrated probabilities
    lead to expect: far above 0 the model underestimates the group's risk, far
    below it overestimates it.  NULL is a value of its own.  Clients are
    counted by group and probability before anything is ordered, and the ROC
    AUC follows from running totals over these counts.
    """
    applications = read_table(spark, source, "applications")
    names = sorted(string_columns(applications))
    clients = calibrate_probabilities(spark, source).join(applications.select("SK_ID_CURR", *names), "SK_ID_CURR")
    none = F.lit(None).cast("string")
    groups = [(a, None) for a in names] + [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    # Each client is counted in all these groups.  Clients with near probabilities
    # go to the same task, which so counts them together and holds few rows.
    parts = partitions_for(spark, applications.count() * len(groups))
    if parts:
        clients = clients.repartitionByRange(parts, "proba_classe_1", "SK_ID_CURR")
    members = clients.select("TARGET", F.col("proba_classe_1").alias("p"), F.col("calibrated").alias("c"), F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute_1"), col_of(a).alias("value_1"), (F.lit(b) if b else none).alias("attribute_2"),
                 (col_of(b) if b else none).alias("value_2")) for a, b in groups])))
    group = ["attribute_1", "value_1", "attribute_2", "value_2"]
    bad, paid, c = F.col("TARGET") == 1, F.col("TARGET") == 0, F.col("c")
    counts = members.groupBy(*group, "p").agg(
        F.count_if(bad).alias("bad"), F.count_if(paid).alias("paid"), F.sum(c).alias("expected"),
        F.sum(c * (1 - c)).alias("variance"))
    ordered = running_totals(counts, ["p"], ["paid"], "below_", group)
    wins = F.sum(F.col("bad") * (F.col("below_paid") - F.col("paid") / 2))
    z = (F.col("defaulters") - F.col("expected_defaulters")) / F.sqrt(F.col("variance"))
    return ordered.groupBy(*group).agg(
        F.sum(F.col("bad") + F.col("paid")).alias("clients"), F.sum("bad").alias("defaulters"),
        F.sum("expected").alias("expected_defaulters"), F.sum("variance").alias("variance"),
        F.sum(F.when(F.col("p") >= threshold, F.col("paid")).otherwise(0)).alias("refused_payers"),
        F.when((F.sum("bad") > 0) & (F.sum("paid") > 0), wins / F.sum("bad") / F.sum("paid")).alias("auc")).select(
        *group, "clients", "defaulters", "expected_defaulters",
        F.when(F.col("variance") > 0, F.when(F.abs(z) < 1e-9, 0.0).otherwise(z)).alias("z"), "refused_payers", "auc")


def balanced_labelled_clients(spark: SparkSession, source: str) -> DataFrame:
    """Labelled clients (first row per key, label 0 or 1) with TARGET as int."""
    clients = read_client_features(spark, source)
    return labelled_first_rows(first_row_per_client(clients, ["index", "TARGET"])) \
        .select("SK_ID_CURR", "TARGET")


def rebalance_training_set(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Every labelled defaulter plus as many payers drawn without replacement.

    Payers are ordered by a seeded hash of their key (a fixed pseudo-random
    permutation, independent of partitioning) and the first ones taken by
    exact position, so the same seed always gives the same rows.
    """
    labelled = balanced_labelled_clients(spark, source)
    defaulters = labelled.where("TARGET = 1")
    k = defaulters.count()
    payers = labelled.where("TARGET = 0").withColumn(
        "__draw", F.xxhash64(F.lit(seed), F.col("SK_ID_CURR")))
    drawn = positions(payers, [], ["__draw", "SK_ID_CURR"], "__pos").where(F.col("__pos") <= k)
    return defaulters.unionByName(drawn.select("SK_ID_CURR", "TARGET"))


# Bins of the drift report: ten equal-width bins over the baseline's range,
# plus one for missing values; shares are floored before taking logarithms.
DRIFT_BINS = 10
DRIFT_SHARE_FLOOR = 1e-4
DRIFT_ALERT = 0.2


def feature_drift_report(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Population stability index of every feature: unlabelled rows against labelled rows.

    Baseline bin edges come from one aggregation over the labelled rows;
    every row is then binned in the scan stage and counted per (feature,
    side, bin), so the shuffle carries at most features x 2 x 11 rows per
    task.  With ``output`` the report is written with the run date.
    """
    import datetime as dt

    from riskloom.functions.columns import feature_columns, finite_sql, quote_name
    from riskloom.operators.scaling import fit_ranges, unpivot_sql

    clients = read_client_features(spark, source)
    feats = feature_columns(clients.columns)
    t = "CAST(TARGET AS DOUBLE)"
    side = (f"CASE WHEN {t} IN (0.0, 1.0) THEN 'baseline' "
            f"WHEN TARGET IS NULL OR isnan({t}) THEN 'current' END")
    base_ranges = fit_ranges(clients.where(F.expr(f"{t} IN (0.0, 1.0)")), feats)
    items = []
    for f in feats:
        r = base_ranges.get(f)
        x = finite_sql(quote_name(f))
        if r is None or r.min is None or r.max == r.min:
            b = f"CASE WHEN {x} IS NULL THEN {DRIFT_BINS} ELSE 0 END"
        else:
            lo, width = repr(float(r.min)) + "D", repr(float(r.max - r.min)) + "D"
            b = (f"CASE WHEN {x} IS NULL THEN {DRIFT_BINS} ELSE CAST(least(greatest("
                 f"floor({DRIFT_BINS} * ({x} - {lo}) / {width}), 0), {DRIFT_BINS - 1}) AS INT) END")
        items.append((f, b))
    long = clients.selectExpr(f"{side} AS side", unpivot_sql(items, value="bin")) \
        .where("side IS NOT NULL")
    counts = long.groupBy("feature", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when((F.col("side") == s) & (F.col("bin") == b), F.col("n"))), F.lit(0))
          .alias(f"{s}{b}") for s in ("baseline", "current") for b in range(DRIFT_BINS + 1)])
    nb = sum((F.col(f"baseline{b}") for b in range(DRIFT_BINS + 1)), F.lit(0))
    nc = sum((F.col(f"current{b}") for b in range(DRIFT_BINS + 1)), F.lit(0))
    floor = F.lit(DRIFT_SHARE_FLOOR)
    psi = F.lit(0.0)
    for b in range(DRIFT_BINS + 1):
        q = F.greatest(F.col(f"baseline{b}") / nb, floor)
        p = F.greatest(F.col(f"current{b}") / nc, floor)
        psi = psi + (p - q) * F.log(p / q)
    names = spark.createDataFrame([(f,) for f in feats], "feature string")
    totals = clients.selectExpr(f"{side} AS side").groupBy().agg(
        F.count(F.when(F.col("side") == "baseline", 1)).alias("n_baseline"),
        F.count(F.when(F.col("side") == "current", 1)).alias("n_current")).collect()[0]
    n_b, n_c = int(totals.n_baseline), int(totals.n_current)
    ok = n_b > 0 and n_c > 0
    report = names.join(per, "feature", "left").select(
        "feature", F.lit(n_b).cast("long").alias("n_baseline"), F.lit(n_c).cast("long").alias("n_current"),
        (psi if ok else F.lit(None).cast("double")).alias("psi"))
    report = report.withColumn("drifted", F.col("psi") >= F.lit(DRIFT_ALERT))
    if output:
        report.withColumn("run_date", F.lit(dt.date.today())).coalesce(1) \
            .write.mode("append").parquet(output)
    return report


# ----- the same results in plain SQL -----
# Over the tables registered as views under their own names, using the
# scoring statement of the portfolio jobs; the tests run them in DuckDB.

_LABELLED_SQL = """,
labelled AS (
  SELECT f.SK_ID_CURR, CAST(l.TARGET AS INTEGER) AS TARGET, f.proba_classe_1
  FROM firsts f JOIN labels l ON l.k = f.SK_ID_CURR AND l.idx = f.index
  WHERE l.TARGET IN (0, 1))
"""

TUNE_DECISION_THRESHOLD_SQL = SCORING_CTES_SQL + _LABELLED_SQL + """,
grid AS (SELECT i / 100.0 AS threshold FROM range(0, 101) r(i)),
counts AS (
  SELECT g.threshold,
         count(l.SK_ID_CURR) FILTER (WHERE l.proba_classe_1 >= g.threshold AND l.TARGET = 1) AS tp,
         count(l.SK_ID_CURR) FILTER (WHERE l.proba_classe_1 >= g.threshold AND l.TARGET = 0) AS fp,
         count(l.SK_ID_CURR) FILTER (WHERE l.proba_classe_1 < g.threshold AND l.TARGET = 0) AS tn,
         count(l.SK_ID_CURR) FILTER (WHERE l.proba_classe_1 < g.threshold AND l.TARGET = 1) AS fn
  FROM grid g LEFT JOIN labelled l ON true
  GROUP BY g.threshold)
SELECT threshold, tp, fp, tn, fn, CAST(10.0 * fn + 1.0 * fp AS DOUBLE) AS cost,
       row_number() OVER (ORDER BY 10.0 * fn + 1.0 * fp, threshold) = 1 AS is_best
FROM counts
"""

MODEL_EVALUATION_SQL = SCORING_CTES_SQL + _LABELLED_SQL + """,
ranked AS (
  SELECT TARGET, (rank() OVER (ORDER BY proba_classe_1)
                  + count(*) OVER (PARTITION BY proba_classe_1) - 1
                  + rank() OVER (ORDER BY proba_classe_1)) / 2.0 AS r
  FROM labelled),
auc AS (
  SELECT CASE WHEN count(*) FILTER (WHERE TARGET = 1) = 0
                OR count(*) FILTER (WHERE TARGET = 0) = 0 THEN NULL
         ELSE (sum(r) FILTER (WHERE TARGET = 1)
               - count(*) FILTER (WHERE TARGET = 1) * (count(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
              / (count(*) FILTER (WHERE TARGET = 1) * count(*) FILTER (WHERE TARGET = 0)) END AS auc
  FROM ranked),
rules AS (
  SELECT '>=0.52' AS rule, proba_classe_1 >= 0.52 AS refused, TARGET FROM labelled
  UNION ALL SELECT '>0.5', proba_classe_1 > 0.5, TARGET FROM labelled),
conf AS (
  SELECT rule, count(*) AS n, count(*) FILTER (WHERE TARGET = 1) AS defaulters,
         count(*) FILTER (WHERE refused AND TARGET = 1) AS tp,
         count(*) FILTER (WHERE refused AND TARGET = 0) AS fp,
         count(*) FILTER (WHERE NOT refused AND TARGET = 0) AS tn,
         count(*) FILTER (WHERE NOT refused AND TARGET = 1) AS fn
  FROM rules GROUP BY rule)
SELECT rule, n, defaulters, tp, fp, tn, fn,
       tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
       (tp + tn) / NULLIF(n, 0) AS accuracy, (SELECT auc FROM auc) AS auc
FROM conf
"""

FEATURE_DRIFT_REPORT_SQL = """
WITH base AS (
  SELECT CASE WHEN TARGET IN (0, 1) THEN 'baseline'
              WHEN TARGET IS NULL OR isnan(TARGET) THEN 'current' END AS side,
         * EXCLUDE (SK_ID_CURR, index, TARGET) FROM client_features),
v AS (FROM base UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side))))),
edges AS (SELECT feature, min(x) FILTER (WHERE isfinite(x)) AS lo,
                 max(x) FILTER (WHERE isfinite(x)) AS hi
          FROM v WHERE side = 'baseline' GROUP BY feature),
binned AS (
  SELECT v.feature, v.side,
         CASE WHEN x IS NULL OR NOT isfinite(x) THEN 10
              WHEN e.lo IS NULL OR e.hi = e.lo THEN 0
              ELSE least(greatest(CAST(floor(10 * (x - e.lo) / (e.hi - e.lo)) AS INTEGER), 0), 9)
         END AS bin
  FROM v JOIN edges e USING (feature) WHERE side IS NOT NULL),
sizes AS (SELECT count(*) FILTER (WHERE side = 'baseline') AS nb,
                 count(*) FILTER (WHERE side = 'current') AS nc FROM base),
grid AS (SELECT feature, b AS bin FROM edges, range(0, 11) r(b)),
shares AS (
  SELECT g.feature, g.bin,
         greatest(count(*) FILTER (WHERE x.side = 'baseline') / NULLIF((SELECT nb FROM sizes), 0),
                  0.0001) AS q,
         greatest(count(*) FILTER (WHERE x.side = 'current') / NULLIF((SELECT nc FROM sizes), 0),
                  0.0001) AS p
  FROM grid g LEFT JOIN binned x ON x.feature = g.feature AND x.bin = g.bin
  GROUP BY g.feature, g.bin)
SELECT feature, (SELECT nb FROM sizes) AS n_baseline, (SELECT nc FROM sizes) AS n_current,
       CASE WHEN (SELECT nb FROM sizes) > 0 AND (SELECT nc FROM sizes) > 0
            THEN sum((p - q) * ln(p / q)) END AS psi,
       CASE WHEN (SELECT nb FROM sizes) > 0 AND (SELECT nc FROM sizes) > 0
            THEN sum((p - q) * ln(p / q)) >= 0.2 END AS drifted
FROM shares GROUP BY feature
"""
