"""How decisions and credits turned out over time.

Reports over stored scoring runs, the request log and earlier credits:
movements between risk bands, decisions held against the repayment known
since, decisions that flip between requests, and default curves by age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import DECISION_THRESHOLD, decision_label, finite, risk_band, utc_day
from riskloom.operators.ranking import partitions_for, previous_values, running_totals
from riskloom.plans.features import distinct_rows
from riskloom.plans.requests import REQUEST_SCORING_CTES_SQL, scored_requests
from riskloom.sources.tables import read_table

# Days past due from which a credit counts as defaulted.
DEFAULT_DAYS = 90
DAYS_PER_MONTH = 30


def band_migration_matrix(spark: SparkSession, source: str, previous: str = "scores_previous_run",
                          latest: str = "scores_latest_run") -> DataFrame:
    """Clients per pair of risk bands in two stored scoring runs; band 0 means not scored.

    Both runs are reduced together, so the scores are shuffled once.
    """
    runs = read_table(spark, source, previous).withColumn("run", F.lit(0)).unionByName(
        read_table(spark, source, latest).withColumn("run", F.lit(1)))
    p = finite(F.col("proba_classe_1"))
    scores = runs.where(F.col("SK_ID_CURR").isNotNull() & p.isNotNull())
    last = F.struct("scored_at", "proba_classe_1")
    clients = scores.groupBy("SK_ID_CURR").agg(*[
        F.max(F.when(F.col("run") == run, last)).alias(name) for run, name in enumerate(("before", "after"))])

    def band(score: str):
        return F.when(F.col(score).isNull(), 0).otherwise(risk_band(F.col(f"{score}.proba_classe_1"))).cast("int")

    pairs = clients.groupBy(band("before").alias("from_band"), band("after").alias("to_band")).agg(
        F.count(F.lit(1)).alias("clients"))
    return pairs.select("*", F.expr("clients / sum(clients) OVER (PARTITION BY from_band)").alias("share"))


def request_score_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Per month of sending: decisions on requests against the clients' repayment since.

    Rows are reduced to counts per month and probability before ranking; the
    ROC AUC follows from running totals over these, so a busy month is spread
    over many tasks.
    """
    outcomes = read_table(spark, source, "applications").where(F.col("TARGET").isin(0, 1)).groupBy(
        "SK_ID_CURR").agg(F.max("TARGET").alias("outcome"))
    rows = scored_requests(spark, source).where("sent_at IS NOT NULL").select(
        F.trunc(utc_day(F.col("sent_at")), "month").alias("month"), "SK_ID_CURR", "proba_classe_1", "y_pred")
    bad, paid = F.col("outcome") == 1, F.col("outcome") == 0
    refused = F.col("y_pred") == 1
    counts = rows.join(outcomes, "SK_ID_CURR", "left").groupBy("month", "proba_classe_1").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(bad).alias("bad"), F.count_if(paid).alias("paid"),
        F.count_if(bad & ~refused).alias("granted_bad"), F.count_if(paid & refused).alias("refused_paid"))
    ranked = running_totals(counts, ["proba_classe_1"], ["paid"], groups=["month"])
    won = F.col("bad") * (F.col("cum_paid") - F.col("paid") / 2)
    return ranked.groupBy("month").agg(
        F.sum("scored").alias("scored"), F.sum(F.col("bad") + F.col("paid")).alias("known"),
        F.sum("bad").alias("defaulters"), F.sum("granted_bad").alias("granted_defaulters"),
        F.sum("refused_paid").alias("refused_payers"),
        F.try_divide(F.sum(won), F.sum("bad").cast("double") * F.sum("paid")).alias("auc"))


def score_stability_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Per source and week: how often a client's decision differs from its request before.

    A request naming a client under several labels counts once, with the
    decision of the smallest label.
    """
    rows = scored_requests(spark, source).where("SK_ID_CURR IS NOT NULL")
    decisions = rows.groupBy("request_id", "SK_ID_CURR", "source", "sent_at").agg(
        F.min(F.struct("row_label", "y_pred")).alias("first")).select(
        "source", "SK_ID_CURR", "sent_at", "request_id", F.col("first.y_pred").alias("y_pred"))
    pairs = previous_values(decisions, ["source", "SK_ID_CURR"], ["sent_at", "request_id"], "y_pred", "before") \
        .where("before IS NOT NULL")
    return pairs.groupBy("source", F.trunc(utc_day(F.col("sent_at")), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("y_pred") != F.col("before")).alias("changed")) \
        .withColumn("change_rate", F.col("changed") / F.col("pairs"))


def vintage_default_curves(spark: SparkSession, source: str, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Per contract type and months since granting: share of earlier credits in default by then.

    Only credits that are that old count.  Payment records are reduced to
    each credit's first day in default before they are joined.
    """
    first_days = _default_days(spark, source, default_days)
    credits = read_table(spark, source, "previous_applications").where(
        "NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION <= 0").select(
        "SK_ID_PREV", F.col("NAME_CONTRACT_TYPE").alias("contract_type"), "DAYS_DECISION").distinct()
    months = F.floor((F.col("day") - F.col("DAYS_DECISION")) / DAYS_PER_MONTH)
    ages = credits.join(first_days, "SK_ID_PREV").groupBy(
        "contract_type", F.floor(-F.col("DAYS_DECISION") / DAYS_PER_MONTH).cast("int").alias("age"),
        F.when(months < 0, 0).otherwise(months).alias("default_month")).agg(F.count(F.lit(1)).alias("n"))
    return ages.select("*", F.explode(F.sequence(F.lit(0), "age")).alias("months")).groupBy(
        "contract_type", "months").agg(
        F.sum("n").alias("credits"),
        F.sum(F.when(F.col("default_month") <= F.col("months"), F.col("n")).otherwise(0)).alias("defaulted")) \
        .withColumn("default_rate", F.col("defaulted") / F.col("credits"))


def decision_history(spark: SparkSession, source: str, runs: tuple[str, ...] = ("scores_previous_run", "scores_latest_run"),
                     threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Periods in which one decision held for a client, from stored runs and scored requests.

    A period starts with the first score that gives its decision and ends
    with the next one that gives the other.  Of scores at the same instant
    the highest counts.  Rows are ordered by client and time over all tasks,
    so a client with very many scores is no burden to a single one.
    """
    scores = scored_requests(spark, source).select("SK_ID_CURR", F.col("received_at").alias("scored_at"), "proba_classe_1")
    for run in runs:
        scores = scores.unionByName(read_table(spark, source, run))
    # Missing probabilities go after the grouping: Spark would move a condition on
    # them ahead of the scoring, and evaluate the model once more for every mention.
    known = F.nanvl("proba_classe_1", F.lit(None).cast("double"))
    points = scores.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR", "scored_at").agg(
        F.max(known).alias("p")).where("p IS NOT NULL").select(
        "SK_ID_CURR", "scored_at", (F.col("p") >= threshold).alias("refused"))
    changes = previous_values(points, ["SK_ID_CURR"], ["scored_at"], "refused", "before").withColumn(
        "change", F.when(F.col("before") == F.col("refused"), 0).otherwise(1))
    numbered = running_totals(changes, ["scored_at"], ["change"], "period_", ["SK_ID_CURR"])
    periods = numbered.groupBy("SK_ID_CURR", F.col("period_change").alias("period")).agg(
        F.min("scored_at").alias("valid_from"), F.first("refused").alias("refused"), F.count(F.lit(1)).alias("scores"))
    following = periods.select("SK_ID_CURR", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["SK_ID_CURR", "period"], "left").select(
        "SK_ID_CURR", "valid_from", "valid_to", decision_label(F.col("refused").cast("double")).alias("decision"), "scores")


def _default_days(spark: SparkSession, source: str, default_days: int) -> DataFrame:
    """``SK_ID_PREV, day``: the first day in default of every credit with payment records, NULL if none."""
    due = F.col("DAYS_INSTALMENT") + default_days
    paid = finite(F.col("DAYS_ENTRY_PAYMENT"))
    unpaid = read_table(spark, source, "installments").select(
        "SK_ID_PREV", F.when((paid.isNull() | (paid >= due)) & (due <= 0), due).alias("day"))
    month_end = F.col("MONTHS_BALANCE") * DAYS_PER_MONTH
    overdue = read_table(spark, source, "pos_cash_balance").select(
        "SK_ID_PREV", F.when((F.col("SK_DPD") >= default_days) & (month_end <= 0), month_end).cast("double").alias("day"))
    return unpaid.unionByName(overdue).groupBy("SK_ID_PREV").agg(F.min("day").alias("day"))


def earlier_credit_training_set(spark: SparkSession, source: str, default_days: int = DEFAULT_DAYS,
                                outcome_days: int = 360) -> DataFrame:
    """Each earlier credit as a training example: what was known on the day of the decision, and the outcome.

    ``TARGET`` tells whether the credit defaulted within ``outcome_days``; it
    is NULL where these aren't over yet.  Nothing that happened on or after
    the day of the decision enters a feature.

    A client's records change its features on certain days: an instalment
    counts from its due day, grows later every day, and stops when it is paid.
    These changes are summed for each day and added up in order of time,
    so credits are never paired with records, however many a client has.
    """
    applications = distinct_rows(spark, source, "previous_applications", "SK_ID_PREV")
    bureau = distinct_rows(spark, source, "bureau", "SK_ID_BUREAU")
    instalments = distinct_rows(spark, source, "installments", "SK_ID_CURR", "SK_ID_PREV")
    credits = applications.where("NAME_CONTRACT_STATUS = 'Approved'").select(
        "SK_ID_PREV", "SK_ID_CURR", F.col("DAYS_DECISION").alias("as_of"), "AMT_APPLICATION").join(
        _default_days(spark, source, default_days), "SK_ID_PREV")

    paid, due = finite(F.col("DAYS_ENTRY_PAYMENT")), F.col("DAYS_INSTALMENT")
    sums = ("prev", "refused", "bureau", "open", "instal", "running", "running_due", "late")

    def changes(rows: DataFrame, *steps: tuple[Column, Column, dict[str, Column]]) -> DataFrame:
        """What each record adds from the day after a day on: one row for each of its ``steps`` whose condition holds."""
        used = {name for _, _, added in steps for name in added}
        return rows.select("SK_ID_CURR", F.inline(F.array_compact(F.array(*[
            F.when(holds, F.struct(day.cast("double").alias("day"), *[
                F.coalesce(added.get(n, F.lit(0.0)).cast("double"), F.lit(0.0)).alias(n) for n in sums if n in used]))
            for day, holds, added in steps])))).select(
            "SK_ID_CURR", "day", *[F.col(n) if n in used else F.lit(0.0).alias(n) for n in sums])

    one, always, ended = F.lit(1.0), F.lit(True), F.greatest("DAYS_ENDDATE_FACT", "DAYS_CREDIT")
    late = paid.isNull() | (paid > due)
    days = changes(applications, (F.col("DAYS_DECISION"), always,
                                  {"prev": one, "refused": F.col("NAME_CONTRACT_STATUS") == "Refused"})).unionByName(
        changes(bureau, (F.col("DAYS_CREDIT"), always, {"bureau": one, "open": one}),
                (ended, F.col("DAYS_ENDDATE_FACT").isNotNull(), {"open": -one}))).unionByName(
        changes(instalments, (due, always, {"instal": one}), (due, late, {"running": one, "running_due": due}),
                (paid, late & paid.isNotNull(), {"running": -one, "running_due": -due, "late": paid - due})))
    # An instalment changes the features on two days at most.
    parts = partitions_for(spark, 2 * read_table(spark, source, "installments").count())
    days = (days.repartition(parts, "SK_ID_CURR", "day") if parts else days).groupBy("SK_ID_CURR", "day").agg(
        *[F.sum(c).alias(c) for c in sums]).withColumn("kind", F.lit(1))
    asked = applications.where("NAME_CONTRACT_STATUS = 'Approved'").select(
        "SK_ID_CURR", F.col("DAYS_DECISION").cast("double").alias("day")).distinct().select(
        "*", *[F.lit(0.0).alias(n) for n in sums], F.lit(0).alias("kind"))
    known = running_totals(days.unionByName(asked), ["day", "kind"], list(sums), "sum_", ["SK_ID_CURR"]).where(
        "kind = 0").select("SK_ID_CURR", F.col("day").cast("long").alias("as_of"), *[f"sum_{c}" for c in sums])

    # The credit's own instalments don't count; each meets its own credit only.
    delay = F.greatest(F.lit(0.0), F.least(F.coalesce(paid, F.col("as_of")), F.col("as_of")) - due)
    own = instalments.join(credits.select("SK_ID_PREV", "SK_ID_CURR", "as_of"), ["SK_ID_PREV", "SK_ID_CURR"]).where(
        due < F.col("as_of")).groupBy("SK_ID_PREV").agg(F.count(F.lit(1)).alias("own_n"), F.sum(delay).alias("own_late"))
    n = F.col("sum_instal") - F.coalesce("own_n", F.lit(0))
    days_late = (F.col("sum_late") + F.col("sum_running") * F.col("as_of") - F.col("sum_running_due")
                 - F.coalesce("own_late", F.lit(0.0)))
    return credits.join(known, ["SK_ID_CURR", "as_of"]).join(own, "SK_ID_PREV", "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "as_of",
        F.when(F.col("as_of") <= -outcome_days, F.coalesce(F.col("day") <= F.col("as_of") + outcome_days, F.lit(False))
               .cast("int")).alias("TARGET"), "AMT_APPLICATION",
        *[F.col(f"sum_{c}").cast("long").alias(name) for c, name in (
            ("prev", "PREV_COUNT"), ("refused", "PREV_REFUSED"), ("bureau", "BURO_COUNT"), ("open", "BURO_OPEN"))],
        n.cast("long").alias("INSTAL_COUNT"), F.when(n > 0, days_late / n).alias("INSTAL_DPD_MEAN"))


# ----- the same results in plain SQL -----
# Over the tables registered as views under their own names; the tests run them in DuckDB.

BAND_MIGRATION_MATRIX_SQL = """
WITH runs AS (SELECT 0 AS run, * FROM scores_previous_run UNION ALL BY NAME
              SELECT 1 AS run, * FROM scores_latest_run),
last AS (SELECT run, SK_ID_CURR, arg_max(proba_classe_1, (scored_at, proba_classe_1)) AS p FROM runs
         WHERE isfinite(proba_classe_1) AND SK_ID_CURR IS NOT NULL GROUP BY ALL),
bands AS (SELECT run, SK_ID_CURR, CASE WHEN p < 0.2 THEN 1 WHEN p < 0.52 THEN 2 WHEN p < 0.67 THEN 3
                                       WHEN p < 0.8 THEN 4 ELSE 5 END AS band FROM last),
pairs AS (SELECT coalesce(a.band, 0) AS from_band, coalesce(b.band, 0) AS to_band, count(*) AS clients
          FROM (SELECT * FROM bands WHERE run = 0) a
          FULL JOIN (SELECT * FROM bands WHERE run = 1) b USING (SK_ID_CURR) GROUP BY ALL)
SELECT *, clients / sum(clients) OVER (PARTITION BY from_band) AS share FROM pairs
"""

REQUEST_SCORE_OUTCOMES_SQL = REQUEST_SCORING_CTES_SQL + """,
known AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM applications WHERE TARGET IN (0, 1)),
judged AS (SELECT CAST(date_trunc('month', s.sent_at) AS DATE) AS month, s.proba_classe_1 AS p, s.y_pred, k.TARGET
           FROM scored s LEFT JOIN known k USING (SK_ID_CURR)),
auc AS (SELECT d.month, avg(CASE WHEN d.p > g.p THEN 1.0 WHEN d.p = g.p THEN 0.5 ELSE 0.0 END) AS auc
        FROM judged d JOIN judged g ON d.month = g.month AND d.TARGET = 1 AND g.TARGET = 0 GROUP BY d.month)
SELECT month, count(*) AS scored, count(TARGET) AS known, count(*) FILTER (TARGET = 1) AS defaulters,
       count(*) FILTER (TARGET = 1 AND y_pred = 0) AS granted_defaulters,
       count(*) FILTER (TARGET = 0 AND y_pred = 1) AS refused_payers, any_value(auc.auc) AS auc
FROM judged LEFT JOIN auc USING (month) GROUP BY month
"""

SCORE_STABILITY_BY_SOURCE_SQL = REQUEST_SCORING_CTES_SQL + """,
decisions AS (SELECT source, SK_ID_CURR, request_id, sent_at, arg_min(y_pred, row_label) AS y
              FROM scored WHERE SK_ID_CURR IS NOT NULL GROUP BY ALL),
pairs AS (SELECT *, lag(y) OVER (PARTITION BY source, SK_ID_CURR ORDER BY sent_at, request_id) AS before
          FROM decisions)
SELECT source, CAST(date_trunc('week', sent_at) AS DATE) AS week, count(*) AS pairs,
       count(*) FILTER (y <> before) AS changed, count(*) FILTER (y <> before) / count(*) AS change_rate
FROM pairs WHERE before IS NOT NULL GROUP BY ALL
"""

VINTAGE_DEFAULT_CURVES_SQL = """
WITH days AS (
  SELECT SK_ID_PREV, CASE WHEN DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT >= DAYS_INSTALMENT + 90
                          THEN DAYS_INSTALMENT + 90 END AS day FROM installments
  UNION ALL SELECT SK_ID_PREV, CASE WHEN SK_DPD >= 90 THEN 30 * MONTHS_BALANCE END FROM pos_cash_balance),
credits AS (
  SELECT DISTINCT p.SK_ID_PREV, p.NAME_CONTRACT_TYPE AS contract_type, -p.DAYS_DECISION AS age,
         (SELECT min(day) FROM days d WHERE d.SK_ID_PREV = p.SK_ID_PREV AND day <= 0) - p.DAYS_DECISION AS after
  FROM previous_applications p
  WHERE NAME_CONTRACT_STATUS = 'Approved' AND SK_ID_PREV IN (SELECT SK_ID_PREV FROM days)),
grid AS (SELECT CAST(m AS INTEGER) AS months FROM range(0, 1000) r(m))
SELECT contract_type, months, count(*) AS credits,
       count(*) FILTER (greatest(floor(after / 30), 0) <= months AND after IS NOT NULL) AS defaulted,
       count(*) FILTER (greatest(floor(after / 30), 0) <= months AND after IS NOT NULL) / count(*) AS default_rate
FROM credits JOIN grid ON age >= 30 * months GROUP BY ALL
"""

DECISION_HISTORY_SQL = REQUEST_SCORING_CTES_SQL + """,
scores AS (SELECT SK_ID_CURR, received_at AS scored_at, proba_classe_1 AS p FROM scored
           UNION ALL SELECT SK_ID_CURR, scored_at, proba_classe_1 FROM scores_previous_run
           UNION ALL SELECT SK_ID_CURR, scored_at, proba_classe_1 FROM scores_latest_run),
points AS (SELECT SK_ID_CURR, scored_at, max(p) >= 0.52 AS refused FROM scores
           WHERE SK_ID_CURR IS NOT NULL AND p IS NOT NULL AND NOT isnan(p) GROUP BY ALL),
changes AS (SELECT *, CASE WHEN refused = lag(refused) OVER w THEN 0 ELSE 1 END AS change FROM points
            WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY scored_at)),
numbered AS (SELECT *, sum(change) OVER (PARTITION BY SK_ID_CURR ORDER BY scored_at) AS period FROM changes),
periods AS (SELECT SK_ID_CURR, period, min(scored_at) AS valid_from, any_value(refused) AS refused, count(*) AS scores
            FROM numbered GROUP BY ALL)
SELECT SK_ID_CURR, valid_from, lead(valid_from) OVER (PARTITION BY SK_ID_CURR ORDER BY period) AS valid_to,
       CASE WHEN refused THEN 'Refusé' ELSE 'Accordé' END AS decision, scores
FROM periods
"""

EARLIER_CREDIT_TRAINING_SET_SQL = """
WITH apps AS (SELECT DISTINCT * FROM previous_applications), buro AS (SELECT DISTINCT * FROM bureau),
inst AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END
                                    AS DAYS_ENTRY_PAYMENT) FROM installments),
days AS (
  SELECT SK_ID_PREV, CASE WHEN DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT >= DAYS_INSTALMENT + 90
                          THEN DAYS_INSTALMENT + 90 END AS day FROM inst
  UNION ALL SELECT SK_ID_PREV, CASE WHEN SK_DPD >= 90 THEN 30 * MONTHS_BALANCE END FROM pos_cash_balance),
firsts AS (SELECT SK_ID_PREV, min(day) FILTER (day <= 0) AS day FROM days GROUP BY ALL),
credits AS (SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION AS as_of, AMT_APPLICATION, day
            FROM apps JOIN firsts USING (SK_ID_PREV) WHERE NAME_CONTRACT_STATUS = 'Approved'),
earlier AS (SELECT c.SK_ID_PREV, count(*) AS n, count(*) FILTER (a.NAME_CONTRACT_STATUS = 'Refused') AS refused
            FROM credits c JOIN apps a ON a.SK_ID_CURR = c.SK_ID_CURR AND a.DAYS_DECISION < c.as_of GROUP BY ALL),
held AS (SELECT c.SK_ID_PREV, count(*) AS n,
                count(*) FILTER (b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= c.as_of) AS open
         FROM credits c JOIN buro b ON b.SK_ID_CURR = c.SK_ID_CURR AND b.DAYS_CREDIT < c.as_of GROUP BY ALL),
paid AS (SELECT c.SK_ID_PREV, count(*) AS n,
                avg(greatest(0, least(coalesce(i.DAYS_ENTRY_PAYMENT, c.as_of), c.as_of) - i.DAYS_INSTALMENT)) AS late
         FROM credits c JOIN inst i ON i.SK_ID_CURR = c.SK_ID_CURR AND i.SK_ID_PREV <> c.SK_ID_PREV
                                   AND i.DAYS_INSTALMENT < c.as_of GROUP BY ALL)
SELECT c.SK_ID_PREV, c.SK_ID_CURR, c.as_of,
       CASE WHEN c.as_of <= -360 THEN CAST(coalesce(c.day <= c.as_of + 360, false) AS INTEGER) END AS TARGET,
       c.AMT_APPLICATION, coalesce(e.n, 0) AS PREV_COUNT, coalesce(e.refused, 0) AS PREV_REFUSED,
       coalesce(h.n, 0) AS BURO_COUNT, coalesce(h.open, 0) AS BURO_OPEN, coalesce(p.n, 0) AS INSTAL_COUNT,
       p.late AS INSTAL_DPD_MEAN
FROM credits c LEFT JOIN earlier e USING (SK_ID_PREV) LEFT JOIN held h USING (SK_ID_PREV) LEFT JOIN paid p USING (SK_ID_PREV)
"""
