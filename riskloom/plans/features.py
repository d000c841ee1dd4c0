"""Feature jobs: turn raw applications and credit histories into model inputs.

Exact repeated rows are removed first (``dropDuplicates`` over every
column: the shuffle hashes whole rows, so a client holding a large share
of a table is spread over all tasks).  Per-client statistics then use one
grouped aggregation per table; Spark combines it map-side, so only one
partial row per client and task crosses the network, however many rows a
hot client has.  Means, minima, maxima and variances skip NULLs; sums skip
NULLs and are 0 when nothing remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import (DECISION_THRESHOLD, NON_FEATURE_COLUMNS, col_of,
                                        finite, refuse_flag, risk_band, safe_ratio, sigmoid)
from riskloom.operators.encoding import (binary_code, category_shares, fit_vocabulary,
                                         indicator_for, one_hot_long, saved_vocabulary,
                                         string_columns)
from riskloom.operators.scaling import scale_columns
from riskloom.plans.common import client_key, first_row_per_client, scoring_context
from riskloom.sources.tables import SCHEMAS, read_client_features, read_table

# The raw application code for "not employed" in DAYS_EMPLOYED.
EMPLOYMENT_PLACEHOLDER = 365243

# History rows that one task takes while it removes repeated ones.
ROWS_PER_TASK = 500_000

# Application columns encoded as 0/1 codes rather than one-hot indicators:
# column, value coded 0, value coded 1.
BINARY_CODES = (("CODE_GENDER", "F", "M"), ("FLAG_OWN_CAR", "N", "Y"),
                ("FLAG_OWN_REALTY", "N", "Y"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


# ----- applications ------------------------------------------------------------

def base_features() -> dict[str, Column]:
    """Binary codes, DAYS_EMPLOYED without its placeholder, five ratios, by name."""
    employed = F.when(F.col("DAYS_EMPLOYED") == F.lit(float(EMPLOYMENT_PLACEHOLDER)),
                      F.lit(None).cast("double")).otherwise(F.col("DAYS_EMPLOYED").cast("double"))
    out = {c: binary_code(F.col(c), zero, one) for c, zero, one in BINARY_CODES}
    out.update({
        "DAYS_EMPLOYED": employed,
        "DAYS_EMPLOYED_PERC": safe_ratio(employed, F.col("DAYS_BIRTH")),
        "INCOME_CREDIT_PERC": safe_ratio(F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT")),
        "INCOME_PER_PERSON": safe_ratio(F.col("AMT_INCOME_TOTAL"), F.col("CNT_FAM_MEMBERS")),
        "ANNUITY_INCOME_PERC": safe_ratio(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
        "PAYMENT_RATE": safe_ratio(F.col("AMT_ANNUITY"), F.col("AMT_CREDIT")),
    })
    return out


def base_feature_columns(apps: DataFrame) -> list[Column]:
    """The base features as aliased columns, in a fixed order."""
    return [c.alias(n) for n, c in base_features().items()]


def application_base_features(spark: SparkSession, source: str) -> DataFrame:
    """Numeric base features of every application."""
    apps = read_table(spark, source, "applications")
    return apps.select("SK_ID_CURR", "TARGET", *base_feature_columns(apps))


def one_hot_categories(spark: SparkSession, source: str,
                       vocabulary_path: str | None = None) -> DataFrame:
    """Long one-hot indicators of the applications' categorical columns.

    The vocabulary (distinct non-null values per column) is read from
    ``vocabulary_path`` when one was saved there before, so later data gets
    exactly the same indicators; otherwise it is fitted on this table and
    saved to ``vocabulary_path`` if given.
    """
    apps = read_table(spark, source, "applications")
    columns = string_columns(apps, exclude=tuple(c for c, _, _ in BINARY_CODES))
    vocab = saved_vocabulary(spark, vocabulary_path) if vocabulary_path else None
    if vocab is None:
        vocab = fit_vocabulary(apps, columns)
        if vocabulary_path:
            vocab.write.parquet(vocabulary_path)
            vocab = saved_vocabulary(spark, vocabulary_path)
    return one_hot_long(apps, "SK_ID_CURR", columns, vocab)


# ----- history tables ----------------------------------------------------------

def distinct_rows(spark: SparkSession, source: str, name: str, *keys: str) -> DataFrame:
    """Table ``name`` without repeated rows, partitioned by ``keys``.

    Grouping by ``keys`` or more then needs no other exchange of its rows.  By
    client and loan, a client with very many rows is spread over many tasks.

    Removing repeats holds a task's rows in memory.  Adaptive execution sizes
    partitions by their compressed bytes, which can be many rows, so a large
    table is dealt over as many partitions as ``ROWS_PER_TASK`` asks for.
    """
    table = read_table(spark, source, name)
    rows = table.count()
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return table.repartition(*keys).dropDuplicates()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return table.repartition(parts, *keys).dropDuplicates()


# ----- bureau ----------------------------------------------------------------

def bureau_history_features(spark: SparkSession, source: str) -> DataFrame:
    """Per client: bureau credit counts, statistics, active/closed subsets, balance rows."""
    bureau = read_table(spark, source, "bureau")
    months = (distinct_rows(spark, source, "bureau_balance", "SK_ID_BUREAU")
              .groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("__months")))
    joined = bureau.join(months, "SK_ID_BUREAU", "left")
    active = F.col("CREDIT_ACTIVE") == F.lit("Active")
    closed = F.col("CREDIT_ACTIVE") == F.lit("Closed")
    days = F.col("DAYS_CREDIT").cast("double")
    return joined.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("BURO_COUNT"),
        F.min(days).alias("BURO_DAYS_CREDIT_MIN"), F.max(days).alias("BURO_DAYS_CREDIT_MAX"),
        F.avg(days).alias("BURO_DAYS_CREDIT_MEAN"), F.var_samp(days).alias("BURO_DAYS_CREDIT_VAR"),
        F.avg("AMT_CREDIT_SUM").alias("BURO_AMT_CREDIT_SUM_MEAN"),
        _sum0(F.col("AMT_CREDIT_SUM_DEBT")).alias("BURO_AMT_CREDIT_SUM_DEBT_SUM"),
        _share(active).alias("BURO_CREDIT_ACTIVE_Active_MEAN"),
        _share(closed).alias("BURO_CREDIT_ACTIVE_Closed_MEAN"),
        F.coalesce(F.sum("__months"), F.lit(0)).cast("long").alias("BURO_MONTHS_BALANCE_SIZE_SUM"),
        F.count(F.when(active, F.lit(1))).alias("ACTIVE_COUNT"),
        _sum0(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))).alias("ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"),
        F.count(F.when(closed, F.lit(1))).alias("CLOSED_COUNT"),
        F.max(F.when(closed, days)).alias("CLOSED_DAYS_CREDIT_MAX"))


# Monthly bureau statuses: closed, unknown, current, arrears bands 1 to 5.
ARREARS_STATUSES = ("1", "2", "3", "4", "5")
SEVERE_STATUSES = ("3", "4", "5")


def bureau_balance_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Per bureau credit: months reported, first/last month, status shares, worst arrears."""
    bb = distinct_rows(spark, source, "bureau_balance", "SK_ID_BUREAU")
    status = F.col("STATUS")
    arrears = status.isin(*ARREARS_STATUSES)
    return bb.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
        _share(status == "C").alias("STATUS_C_SHARE"),
        _share(status == "X").alias("STATUS_X_SHARE"),
        _share(status == "0").alias("STATUS_0_SHARE"),
        _share(arrears).alias("ARREARS_SHARE"),
        F.coalesce(F.max(F.when(arrears, status.cast("int"))), F.lit(0)).cast("int")
        .alias("WORST_ARREARS"))


def bureau_arrears_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per reporting month: credits reported, status-class shares, severe arrears rows."""
    bb = read_table(spark, source, "bureau_balance").dropDuplicates()
    status = F.col("STATUS")
    return bb.groupBy("MONTHS_BALANCE").agg(
        F.countDistinct("SK_ID_BUREAU").alias("credits"),
        _share(status == "C").alias("closed_share"),
        _share(status == "X").alias("unknown_share"),
        _share(status == "0").alias("current_share"),
        _share(status.isin(*ARREARS_STATUSES)).alias("arrears_share"),
        F.count(F.when(status.isin(*SEVERE_STATUSES), F.lit(1))).alias("severe"))


def credit_type_shares(spark: SparkSession, source: str) -> DataFrame:
    """Per client, share of its bureau credits in each credit type and status."""
    bureau = read_table(spark, source, "bureau")
    columns = ["CREDIT_TYPE", "CREDIT_ACTIVE"]
    return category_shares(bureau, "SK_ID_CURR", columns, fit_vocabulary(bureau, columns), "BURO_")


# ----- previous applications ---------------------------------------------------

def previous_application_features(spark: SparkSession, source: str) -> DataFrame:
    """Per client: earlier application counts, amounts, ratios, approval and refusal."""
    prev = read_table(spark, source, "previous_applications")
    status = F.col("NAME_CONTRACT_STATUS")
    approved = status == F.lit("Approved")
    refused = status == F.lit("Refused")
    ratio = F.when(F.col("AMT_CREDIT") != 0,
                   safe_ratio(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT")))
    return prev.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("PREV_COUNT"),
        F.avg("AMT_APPLICATION").alias("PREV_AMT_APPLICATION_MEAN"),
        F.avg("AMT_CREDIT").alias("PREV_AMT_CREDIT_MEAN"),
        F.avg(ratio).alias("PREV_APP_CREDIT_PERC_MEAN"),
        F.avg("CNT_PAYMENT").alias("PREV_CNT_PAYMENT_MEAN"),
        F.min("DAYS_DECISION").alias("PREV_DAYS_DECISION_MIN"),
        _share(approved).alias("PREV_NAME_CONTRACT_STATUS_Approved_MEAN"),
        _share(refused).alias("PREV_NAME_CONTRACT_STATUS_Refused_MEAN"),
        F.count(F.when(approved, F.lit(1))).alias("APPROVED_COUNT"),
        F.avg(F.when(approved, F.col("AMT_ANNUITY"))).alias("APPROVED_AMT_ANNUITY_MEAN"),
        _sum0(F.when(approved, F.col("AMT_CREDIT"))).alias("APPROVED_AMT_CREDIT_SUM"),
        F.count(F.when(refused, F.lit(1))).alias("REFUSED_COUNT"))


def previous_category_shares(spark: SparkSession, source: str) -> DataFrame:
    """Per client, share of its earlier applications in each value of each category."""
    prev = read_table(spark, source, "previous_applications")
    columns = string_columns(prev)
    return category_shares(prev, "SK_ID_CURR", columns, fit_vocabulary(prev, columns), "PREV_")


# ----- point-of-sale and cash balances ---------------------------------------

def pos_cash_features(spark: SparkSession, source: str) -> DataFrame:
    """Per client: monthly snapshot counts, days-past-due statistics, status shares."""
    pos = distinct_rows(spark, source, "pos_cash_balance", "SK_ID_CURR", "SK_ID_PREV")
    status = F.col("NAME_CONTRACT_STATUS")
    return pos.groupBy("SK_ID_CURR").agg(
        F.max("MONTHS_BALANCE").cast("int").alias("POS_MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("POS_MONTHS_BALANCE_MEAN"),
        F.count(F.lit(1)).alias("POS_MONTHS_BALANCE_SIZE"),
        F.countDistinct("SK_ID_PREV").alias("POS_LOANS"),
        F.max("SK_DPD").alias("POS_SK_DPD_MAX"), F.avg("SK_DPD").alias("POS_SK_DPD_MEAN"),
        F.max("SK_DPD_DEF").alias("POS_SK_DPD_DEF_MAX"),
        F.avg("SK_DPD_DEF").alias("POS_SK_DPD_DEF_MEAN"),
        F.avg("CNT_INSTALMENT_FUTURE").alias("POS_CNT_INSTALMENT_FUTURE_MEAN"),
        _share(status == F.lit("Active")).alias("POS_NAME_CONTRACT_STATUS_Active_MEAN"),
        _share(status == F.lit("Completed")).alias("POS_NAME_CONTRACT_STATUS_Completed_MEAN"))


# ----- instalments -----------------------------------------------------------

def payment_behaviour(inst: DataFrame) -> DataFrame:
    """Per payment: days late (DPD), days early (DBD), paid share and shortfall."""
    paid_day, due_day = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    both = paid_day.isNotNull() & due_day.isNotNull()
    return inst.select(
        "*",
        F.when(both, F.greatest(paid_day - due_day, F.lit(0.0))).alias("DPD"),
        F.when(both, F.greatest(due_day - paid_day, F.lit(0.0))).alias("DBD"),
        F.when(F.col("AMT_INSTALMENT") != 0,
               safe_ratio(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT"))).alias("PAYMENT_PERC"),
        (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("PAYMENT_DIFF"))


def installment_payment_features(spark: SparkSession, source: str) -> DataFrame:
    """Per client: payment lateness, earliness, paid share and shortfall statistics."""
    inst = payment_behaviour(distinct_rows(spark, source, "installments", "SK_ID_CURR", "SK_ID_PREV"))
    return inst.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
        F.max("DPD").alias("INSTAL_DPD_MAX"), F.avg("DPD").alias("INSTAL_DPD_MEAN"),
        _sum0(F.col("DPD")).alias("INSTAL_DPD_SUM"),
        F.max("DBD").alias("INSTAL_DBD_MAX"), F.avg("DBD").alias("INSTAL_DBD_MEAN"),
        _sum0(F.col("DBD")).alias("INSTAL_DBD_SUM"),
        F.avg("PAYMENT_PERC").alias("INSTAL_PAYMENT_PERC_MEAN"),
        F.var_samp("PAYMENT_PERC").alias("INSTAL_PAYMENT_PERC_VAR"),
        F.avg("PAYMENT_DIFF").alias("INSTAL_PAYMENT_DIFF_MEAN"),
        _sum0(F.col("AMT_PAYMENT")).alias("INSTAL_AMT_PAYMENT_SUM"),
        F.count(F.when(F.col("DPD") > 0, F.lit(1))).alias("INSTAL_LATE_COUNT"),
        # A client has few versions, and a set of them needs no exchange of its own.
        F.size(F.collect_set("NUM_INSTALMENT_VERSION")).cast("long").alias("INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"))


def monthly_payment_delinquency(spark: SparkSession, source: str,
                                tolerance: float = 0.01) -> DataFrame:
    """Per month of due date: instalments due, paid late, paid short, never paid."""
    inst = read_table(spark, source, "installments").dropDuplicates()
    keys = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    per = inst.groupBy(*keys).agg(
        F.max("AMT_INSTALMENT").alias("due"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_paid"),
        F.count("AMT_PAYMENT").alias("payments"))
    flags = per.select(
        F.floor(F.col("DAYS_INSTALMENT") / F.lit(30.0)).cast("long").alias("due_month"),
        "due", "paid",
        F.coalesce(F.col("last_paid") > F.col("DAYS_INSTALMENT"), F.lit(False)).alias("late"),
        F.coalesce(F.col("paid") < F.col("due") - F.lit(tolerance), F.lit(False)).alias("short"),
        (F.col("payments") == 0).alias("unpaid"))
    return flags.groupBy("due_month").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"),
        F.count(F.when(F.col("short"), F.lit(1))).alias("short"),
        F.count(F.when(F.col("unpaid"), F.lit(1))).alias("unpaid"),
        _sum0(F.col("due")).alias("amount_due"), _sum0(F.col("paid")).alias("amount_paid"))


# ----- coverage and rebuilt snapshot ------------------------------------------

def _rows_per_client(df: DataFrame, name: str) -> DataFrame:
    return df.dropDuplicates().groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias(name))


def client_history_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per applicant: presence in the clean snapshot and rows in each history table."""
    apps = read_table(spark, source, "applications").select("SK_ID_CURR")
    clients = read_client_features(spark, source)
    snap = (clients.select(client_key(clients).alias("SK_ID_CURR")).where("SK_ID_CURR IS NOT NULL")
            .distinct().withColumn("__snap", F.lit(True)))
    bureau = read_table(spark, source, "bureau").dropDuplicates()
    bb = (read_table(spark, source, "bureau_balance").dropDuplicates()
          .groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("__n")))
    bb_rows = (bureau.select("SK_ID_BUREAU", "SK_ID_CURR").join(bb, "SK_ID_BUREAU")
               .groupBy("SK_ID_CURR").agg(F.sum("__n").alias("bureau_balance_rows")))
    parts = [snap,
             bureau.groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("bureau_rows")),
             bb_rows,
             _rows_per_client(read_table(spark, source, "previous_applications"), "previous_rows"),
             _rows_per_client(read_table(spark, source, "pos_cash_balance"), "pos_rows"),
             _rows_per_client(read_table(spark, source, "installments"), "installment_rows")]
    out = apps
    for p in parts:
        out = out.join(p, "SK_ID_CURR", "left")
    counts = ["bureau_rows", "bureau_balance_rows", "previous_rows", "pos_rows", "installment_rows"]
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    out = out.select("SK_ID_CURR", F.coalesce("__snap", F.lit(False)).alias("in_snapshot"), *filled)
    has = F.lit(False)
    for c in counts:
        has = has | (F.col(c) > 0)
    return out.withColumn("has_history", has)


def rebuilt_features(spark: SparkSession, source: str, wanted: list[str],
                     include_one_hot: bool = True) -> DataFrame:
    """Features rebuilt from the raw tables, one row per application.

    Sources, in order of precedence: application base features, history
    aggregates (bureau, earlier applications, point-of-sale, instalments),
    one-hot indicators named ``<COLUMN>_<safe value>``, and the
    applications' own numeric columns.  Only names in ``wanted`` are built;
    a name no source provides is NULL.  Every history table is aggregated
    by client key before the joins, so each join meets one row per client.
    """
    apps = read_table(spark, source, "applications")
    base = base_features()
    hist_tables = {
        "bureau": bureau_history_features(spark, source),
        "previous": previous_application_features(spark, source),
        "pos": pos_cash_features(spark, source),
        "installments": installment_payment_features(spark, source),
    }
    numeric = [f.name for f in apps.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double") and f.name != "SK_ID_CURR"]
    strings = string_columns(apps, exclude=tuple(c for c, _, _ in BINARY_CODES))
    select: dict[str, Column] = {}
    hist_needed: dict[str, list[str]] = {}
    for name in wanted:
        if name in NON_FEATURE_COLUMNS:
            continue
        if name in base:
            select[name] = base[name].alias(name)
            continue
        owner = next((t for t, df in hist_tables.items() if name in df.columns), None)
        if owner:
            hist_needed.setdefault(owner, []).append(name)
            continue
        onehot = next((c for c in strings if name.startswith(c + "_")), None) \
            if include_one_hot else None
        if onehot:
            select[name] = indicator_for(onehot, name[len(onehot) + 1:]).alias(name)
        elif name in numeric:
            select[name] = F.col(name).cast("double").alias(name)
    out = apps.select("SK_ID_CURR", *select.values())
    for owner, names in hist_needed.items():
        h = hist_tables[owner].select("SK_ID_CURR", *[F.col(n).cast("double").alias(n) for n in names])
        out = out.join(h, "SK_ID_CURR", "left")
    missing = [n for n in wanted if n not in out.columns and n not in NON_FEATURE_COLUMNS]
    return out.select("*", *[F.lit(None).cast("double").alias(n) for n in missing])


def score_new_applications(spark: SparkSession, source: str,
                           threshold: float = DECISION_THRESHOLD,
                           output: str | None = None, statistics: str | None = None) -> DataFrame:
    """Score raw applications end to end with the clean table's scaler statistics.

    ``statistics`` names saved ones, such as ``score_portfolio`` writes;
    without it they are fitted on the clean table.
    """
    ctx = scoring_context(spark, source, threshold=threshold, statistics=statistics)
    model = ctx.model
    raw = rebuilt_features(spark, source, model.features)
    scaled = scale_columns(raw, ctx.ranges, model.features, ["SK_ID_CURR"])
    p1 = sigmoid(model.margin_column())
    scored = scaled.select("SK_ID_CURR", p1.alias("proba_classe_1")).select(
        "SK_ID_CURR", "proba_classe_1",
        refuse_flag(F.col("proba_classe_1"), threshold).alias("y_pred"),
        risk_band(F.col("proba_classe_1")).alias("risk_band"))
    if output:
        scored.write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return scored


def snapshot_consistency_check(spark: SparkSession, source: str,
                               rel_tol: float = 1e-6) -> DataFrame:
    """Compare the delivered clean snapshot with features rebuilt from raw tables."""
    clients = read_client_features(spark, source)
    names = [c for c in clients.columns if c not in NON_FEATURE_COLUMNS]
    apps = read_table(spark, source, "applications")
    provided = set(base_features()) | {
        f.name for f in apps.schema.fields
        if f.dataType.typeName() in ("integer", "long", "double")}
    for names_of_job in _OUTPUT_NAMES.values():
        provided |= set(names_of_job)
    compared = [n for n in names if n in provided]
    rebuilt = rebuilt_features(spark, source, compared, include_one_hot=False)
    snap = first_row_per_client(clients, compared).join(
        apps.select("SK_ID_CURR"), "SK_ID_CURR", "left_semi")
    # Joined as wide rows: one row per client is shuffled, not one per feature.
    sides = [df.select("SK_ID_CURR", F.struct(*[col_of(n) for n in compared]).alias(side))
             for df, side in ((snap, "snap"), (rebuilt, "raw"))]
    j = sides[0].join(sides[1], "SK_ID_CURR", "left").select("SK_ID_CURR", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), finite(F.col("snap").getField(n)).alias("snapshot"),
                 F.col("raw").getField(n).cast("double").alias("rebuilt")) for n in compared])))
    diff = F.abs(F.col("snapshot") - F.col("rebuilt"))
    return j.select(
        "SK_ID_CURR", "feature", "snapshot", "rebuilt", diff.alias("abs_diff"),
        (F.col("snapshot").isNull() & F.col("rebuilt").isNull()
         | F.coalesce(diff <= F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("snapshot"))),
                      F.lit(False))).alias("agrees"))


# Output columns of each history job, for deciding which snapshot columns
# can be rebuilt without running the jobs.
_OUTPUT_NAMES = {
    "bureau_history_features": [
        "BURO_COUNT", "BURO_DAYS_CREDIT_MIN", "BURO_DAYS_CREDIT_MAX", "BURO_DAYS_CREDIT_MEAN",
        "BURO_DAYS_CREDIT_VAR", "BURO_AMT_CREDIT_SUM_MEAN", "BURO_AMT_CREDIT_SUM_DEBT_SUM",
        "BURO_CREDIT_ACTIVE_Active_MEAN", "BURO_CREDIT_ACTIVE_Closed_MEAN",
        "BURO_MONTHS_BALANCE_SIZE_SUM", "ACTIVE_COUNT", "ACTIVE_AMT_CREDIT_SUM_DEBT_SUM",
        "CLOSED_COUNT", "CLOSED_DAYS_CREDIT_MAX"],
    "previous_application_features": [
        "PREV_COUNT", "PREV_AMT_APPLICATION_MEAN", "PREV_AMT_CREDIT_MEAN",
        "PREV_APP_CREDIT_PERC_MEAN", "PREV_CNT_PAYMENT_MEAN", "PREV_DAYS_DECISION_MIN",
        "PREV_NAME_CONTRACT_STATUS_Approved_MEAN", "PREV_NAME_CONTRACT_STATUS_Refused_MEAN",
        "APPROVED_COUNT", "APPROVED_AMT_ANNUITY_MEAN", "APPROVED_AMT_CREDIT_SUM", "REFUSED_COUNT"],
    "pos_cash_features": [
        "POS_MONTHS_BALANCE_MAX", "POS_MONTHS_BALANCE_MEAN", "POS_MONTHS_BALANCE_SIZE",
        "POS_LOANS", "POS_SK_DPD_MAX", "POS_SK_DPD_MEAN", "POS_SK_DPD_DEF_MAX",
        "POS_SK_DPD_DEF_MEAN", "POS_CNT_INSTALMENT_FUTURE_MEAN",
        "POS_NAME_CONTRACT_STATUS_Active_MEAN", "POS_NAME_CONTRACT_STATUS_Completed_MEAN"],
    "installment_payment_features": [
        "INSTAL_COUNT", "INSTAL_DPD_MAX", "INSTAL_DPD_MEAN", "INSTAL_DPD_SUM", "INSTAL_DBD_MAX",
        "INSTAL_DBD_MEAN", "INSTAL_DBD_SUM", "INSTAL_PAYMENT_PERC_MEAN", "INSTAL_PAYMENT_PERC_VAR",
        "INSTAL_PAYMENT_DIFF_MEAN", "INSTAL_AMT_PAYMENT_SUM", "INSTAL_LATE_COUNT",
        "INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"],
}


# ----- the same results in plain SQL -----------------------------------------------------------
# Plain SQL statements of what some of these jobs compute, over the tables
# registered as views under their own names; the tests run them in DuckDB
# and compare with the Spark jobs.

APPLICATION_BASE_FEATURES_SQL = """
SELECT SK_ID_CURR, TARGET,
       CAST(CASE CODE_GENDER WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS DOUBLE) AS CODE_GENDER,
       CAST(CASE FLAG_OWN_CAR WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS DOUBLE) AS FLAG_OWN_CAR,
       CAST(CASE FLAG_OWN_REALTY WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS DOUBLE) AS FLAG_OWN_REALTY,
       NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
       NULLIF(DAYS_EMPLOYED, 365243) / NULLIF(DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERC,
       AMT_INCOME_TOTAL / NULLIF(AMT_CREDIT, 0) AS INCOME_CREDIT_PERC,
       AMT_INCOME_TOTAL / NULLIF(CNT_FAM_MEMBERS, 0) AS INCOME_PER_PERSON,
       AMT_ANNUITY / NULLIF(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERC,
       AMT_ANNUITY / NULLIF(AMT_CREDIT, 0) AS PAYMENT_RATE
FROM applications
"""

BUREAU_HISTORY_FEATURES_SQL = """
WITH b AS (SELECT DISTINCT * FROM bureau),
     m AS (SELECT SK_ID_BUREAU, count(*) AS months
           FROM (SELECT DISTINCT * FROM bureau_balance) GROUP BY SK_ID_BUREAU)
SELECT b.SK_ID_CURR,
       count(*) AS BURO_COUNT,
       min(DAYS_CREDIT)::DOUBLE AS BURO_DAYS_CREDIT_MIN,
       max(DAYS_CREDIT)::DOUBLE AS BURO_DAYS_CREDIT_MAX,
       avg(DAYS_CREDIT) AS BURO_DAYS_CREDIT_MEAN,
       var_samp(DAYS_CREDIT) AS BURO_DAYS_CREDIT_VAR,
       avg(AMT_CREDIT_SUM) AS BURO_AMT_CREDIT_SUM_MEAN,
       coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS BURO_AMT_CREDIT_SUM_DEBT_SUM,
       avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1.0 ELSE 0.0 END) AS BURO_CREDIT_ACTIVE_Active_MEAN,
       avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1.0 ELSE 0.0 END) AS BURO_CREDIT_ACTIVE_Closed_MEAN,
       coalesce(sum(m.months), 0)::BIGINT AS BURO_MONTHS_BALANCE_SIZE_SUM,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_COUNT,
       coalesce(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0)
           AS ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CLOSED_COUNT,
       max(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Closed')::DOUBLE AS CLOSED_DAYS_CREDIT_MAX
FROM b LEFT JOIN m ON b.SK_ID_BUREAU = m.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
"""

BUREAU_BALANCE_ROLLUP_SQL = """
SELECT SK_ID_BUREAU,
       min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       count(*) AS MONTHS_BALANCE_SIZE,
       avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS STATUS_C_SHARE,
       avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS STATUS_X_SHARE,
       avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS STATUS_0_SHARE,
       avg(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS ARREARS_SHARE,
       coalesce(max(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN STATUS::INTEGER END), 0)
           AS WORST_ARREARS
FROM (SELECT DISTINCT * FROM bureau_balance)
GROUP BY SK_ID_BUREAU
"""

BUREAU_ARREARS_TREND_SQL = """
SELECT MONTHS_BALANCE, count(DISTINCT SK_ID_BUREAU) AS credits,
       avg(CASE WHEN STATUS = 'C' THEN 1.0 ELSE 0.0 END) AS closed_share,
       avg(CASE WHEN STATUS = 'X' THEN 1.0 ELSE 0.0 END) AS unknown_share,
       avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS current_share,
       avg(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS arrears_share,
       count(*) FILTER (WHERE STATUS IN ('3', '4', '5')) AS severe
FROM (SELECT DISTINCT * FROM bureau_balance)
GROUP BY MONTHS_BALANCE
"""

PREVIOUS_APPLICATION_FEATURES_SQL = """
SELECT SK_ID_CURR,
       count(*) AS PREV_COUNT,
       avg(AMT_APPLICATION) AS PREV_AMT_APPLICATION_MEAN,
       avg(AMT_CREDIT) AS PREV_AMT_CREDIT_MEAN,
       avg(AMT_APPLICATION / NULLIF(AMT_CREDIT, 0)) AS PREV_APP_CREDIT_PERC_MEAN,
       avg(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
       min(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1.0 ELSE 0.0 END)
           AS PREV_NAME_CONTRACT_STATUS_Approved_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1.0 ELSE 0.0 END)
           AS PREV_NAME_CONTRACT_STATUS_Refused_MEAN,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_COUNT,
       avg(AMT_ANNUITY) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS APPROVED_AMT_ANNUITY_MEAN,
       coalesce(sum(AMT_CREDIT) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved'), 0)
           AS APPROVED_AMT_CREDIT_SUM,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS REFUSED_COUNT
FROM previous_applications
GROUP BY SK_ID_CURR
"""

POS_CASH_FEATURES_SQL = """
SELECT SK_ID_CURR,
       max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
       count(*) AS POS_MONTHS_BALANCE_SIZE, count(DISTINCT SK_ID_PREV) AS POS_LOANS,
       max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       avg(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END)
           AS POS_NAME_CONTRACT_STATUS_Active_MEAN,
       avg(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END)
           AS POS_NAME_CONTRACT_STATUS_Completed_MEAN
FROM (SELECT DISTINCT * FROM pos_cash_balance)
GROUP BY SK_ID_CURR
"""

INSTALLMENT_PAYMENT_FEATURES_SQL = """
WITH i AS (
  SELECT *,
         CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
              THEN greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END AS DPD,
         CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL
              THEN greatest(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0) END AS DBD,
         AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF
  FROM (SELECT DISTINCT * FROM installments))
SELECT SK_ID_CURR, count(*) AS INSTAL_COUNT,
       max(DPD) AS INSTAL_DPD_MAX, avg(DPD) AS INSTAL_DPD_MEAN, coalesce(sum(DPD), 0) AS INSTAL_DPD_SUM,
       max(DBD) AS INSTAL_DBD_MAX, avg(DBD) AS INSTAL_DBD_MEAN, coalesce(sum(DBD), 0) AS INSTAL_DBD_SUM,
       avg(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN, var_samp(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR,
       avg(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN,
       coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
       count(*) FILTER (WHERE DPD > 0) AS INSTAL_LATE_COUNT,
       count(DISTINCT NUM_INSTALMENT_VERSION) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE
FROM i GROUP BY SK_ID_CURR
"""

MONTHLY_PAYMENT_DELINQUENCY_SQL = """
WITH per AS (
  SELECT DAYS_INSTALMENT, max(AMT_INSTALMENT) AS due, coalesce(sum(AMT_PAYMENT), 0) AS paid,
         max(DAYS_ENTRY_PAYMENT) AS last_paid, count(AMT_PAYMENT) AS payments
  FROM (SELECT DISTINCT * FROM installments)
  GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT)
SELECT floor(DAYS_INSTALMENT / 30)::BIGINT AS due_month, count(*) AS instalments,
       count(*) FILTER (WHERE last_paid > DAYS_INSTALMENT) AS late,
       count(*) FILTER (WHERE paid < due - 0.01) AS short,
       count(*) FILTER (WHERE payments = 0) AS unpaid,
       coalesce(sum(due), 0) AS amount_due, coalesce(sum(paid), 0) AS amount_paid
FROM per GROUP BY 1
"""

CLIENT_HISTORY_COVERAGE_SQL = """
WITH snap AS (SELECT DISTINCT CAST(SK_ID_CURR AS BIGINT) AS k FROM client_features
              WHERE isfinite(SK_ID_CURR) AND SK_ID_CURR = floor(SK_ID_CURR)),
     b AS (SELECT DISTINCT * FROM bureau),
     bb AS (SELECT SK_ID_BUREAU, count(*) AS n FROM (SELECT DISTINCT * FROM bureau_balance)
            GROUP BY SK_ID_BUREAU),
     cb AS (SELECT SK_ID_CURR, count(*) AS n FROM b GROUP BY SK_ID_CURR),
     cbb AS (SELECT b.SK_ID_CURR, sum(bb.n) AS n FROM b JOIN bb USING (SK_ID_BUREAU)
             GROUP BY b.SK_ID_CURR),
     cp AS (SELECT SK_ID_CURR, count(*) AS n FROM (SELECT DISTINCT * FROM previous_applications)
            GROUP BY SK_ID_CURR),
     cpos AS (SELECT SK_ID_CURR, count(*) AS n FROM (SELECT DISTINCT * FROM pos_cash_balance)
              GROUP BY SK_ID_CURR),
     ci AS (SELECT SK_ID_CURR, count(*) AS n FROM (SELECT DISTINCT * FROM installments)
            GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, snap.k IS NOT NULL AS in_snapshot,
       coalesce(cb.n, 0)::BIGINT AS bureau_rows, coalesce(cbb.n, 0)::BIGINT AS bureau_balance_rows,
       coalesce(cp.n, 0)::BIGINT AS previous_rows, coalesce(cpos.n, 0)::BIGINT AS pos_rows,
       coalesce(ci.n, 0)::BIGINT AS installment_rows,
       (coalesce(cb.n, 0) + coalesce(cbb.n, 0) + coalesce(cp.n, 0) + coalesce(cpos.n, 0)
        + coalesce(ci.n, 0)) > 0 AS has_history
FROM applications a
LEFT JOIN snap ON snap.k = a.SK_ID_CURR
LEFT JOIN cb ON cb.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN cbb ON cbb.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN cp ON cp.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN cpos ON cpos.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN ci ON ci.SK_ID_CURR = a.SK_ID_CURR
"""

CREDIT_TYPE_SHARES_SQL = """
WITH vocab AS (
  SELECT DISTINCT 'CREDIT_TYPE' AS "column", CREDIT_TYPE AS value FROM bureau
  WHERE CREDIT_TYPE IS NOT NULL
  UNION SELECT DISTINCT 'CREDIT_ACTIVE', CREDIT_ACTIVE FROM bureau WHERE CREDIT_ACTIVE IS NOT NULL),
clients AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
hits AS (
  SELECT SK_ID_CURR, 'CREDIT_TYPE' AS "column", CREDIT_TYPE AS value, count(*) AS c
  FROM bureau GROUP BY 1, 3
  UNION ALL SELECT SK_ID_CURR, 'CREDIT_ACTIVE', CREDIT_ACTIVE, count(*) FROM bureau GROUP BY 1, 3)
SELECT cl.SK_ID_CURR, v."column", v.value,
       'BURO_' || v."column" || '_' || v.value || '_MEAN' AS feature,
       coalesce(h.c, 0) / cl.n AS share
FROM clients cl CROSS JOIN vocab v
LEFT JOIN hits h ON h.SK_ID_CURR = cl.SK_ID_CURR AND h."column" = v."column" AND h.value = v.value
"""

ONE_HOT_CATEGORIES_SQL = """
WITH v AS (
  UNPIVOT (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
                  NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
                  WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE FROM applications)
  ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME "column" VALUE value),
vocab AS (SELECT DISTINCT "column", value FROM v),
cols AS (SELECT DISTINCT "column" FROM vocab)
SELECT a.SK_ID_CURR, vo."column", vo.value, vo."column" || '_' || vo.value AS feature,
       CAST(CASE WHEN v.value IS NOT NULL THEN 1 ELSE 0 END AS DOUBLE) AS indicator
FROM (SELECT SK_ID_CURR FROM applications) a CROSS JOIN vocab vo
LEFT JOIN v ON v.SK_ID_CURR = a.SK_ID_CURR AND v."column" = vo."column" AND v.value = vo.value
"""

PREVIOUS_CATEGORY_SHARES_SQL = """
WITH v AS (
  UNPIVOT (SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START,
                  NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE,
                  NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_YIELD_GROUP FROM previous_applications)
  ON COLUMNS(* EXCLUDE (SK_ID_PREV, SK_ID_CURR)) INTO NAME "column" VALUE value),
vocab AS (SELECT DISTINCT "column", value FROM v),
clients AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_applications GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, "column", value, count(*) AS c FROM v GROUP BY 1, 2, 3)
SELECT cl.SK_ID_CURR, vo."column", vo.value,
       'PREV_' || vo."column" || '_' || vo.value || '_MEAN' AS feature, coalesce(h.c, 0) / cl.n AS share
FROM clients cl CROSS JOIN vocab vo
LEFT JOIN hits h ON h.SK_ID_CURR = cl.SK_ID_CURR AND h."column" = vo."column" AND h.value = vo.value
"""


def _names_sql(names: list[str], priority: int) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS feature, {priority} AS pri" for n in names)


_APP_FIELDS = SCHEMAS["applications"].fields
_APP_STRINGS = [f.name for f in _APP_FIELDS if f.dataType.typeName() == "string"
                and f.name not in ("CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY")]
_APP_NUMBERS = [f.name for f in _APP_FIELDS if f.dataType.typeName() in ("integer", "long", "double")
                and f.name not in ("SK_ID_CURR", "TARGET")]

# The model's inputs rebuilt from the raw tables, as (SK_ID_CURR, feature,
# value) rows: a feature takes its value from the first source that has a
# column of that name -- base features, history aggregates, one-hot
# indicators named <COLUMN>_<safe value>, then the applications' own
# numeric columns.
def _rebuilt_inputs_sql(wanted: str, one_hot: bool) -> str:
    """SQL CTEs ending in ``rebuilt``: the ``wanted`` feature names built from raw tables."""
    one_hot_owner = ("UNION ALL SELECT m2.feature, 6 FROM model m2 JOIN string_cols s "
                     "ON starts_with(m2.feature, s.c || '_')") if one_hot else ""
    return f"""
base AS ({APPLICATION_BASE_FEATURES_SQL}),
bureau_f AS ({BUREAU_HISTORY_FEATURES_SQL}),
prev_f AS ({PREVIOUS_APPLICATION_FEATURES_SQL}),
pos_f AS ({POS_CASH_FEATURES_SQL}),
inst_f AS ({INSTALLMENT_PAYMENT_FEATURES_SQL}),
model AS ({wanted}),
string_cols AS ({" UNION ALL ".join(f"SELECT '{c}' AS c" for c in _APP_STRINGS)}),
numeric_cols AS ({" UNION ALL ".join(f"SELECT '{c}' AS c" for c in _APP_NUMBERS)}),
owners AS (
  SELECT m.feature, min(o.pri) AS pri FROM model m JOIN (
    {_names_sql(["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "DAYS_EMPLOYED",
                 "DAYS_EMPLOYED_PERC", "INCOME_CREDIT_PERC", "INCOME_PER_PERSON",
                 "ANNUITY_INCOME_PERC", "PAYMENT_RATE"], 1)}
    UNION ALL {_names_sql(_OUTPUT_NAMES["bureau_history_features"], 2)}
    UNION ALL {_names_sql(_OUTPUT_NAMES["previous_application_features"], 3)}
    UNION ALL {_names_sql(_OUTPUT_NAMES["pos_cash_features"], 4)}
    UNION ALL {_names_sql(_OUTPUT_NAMES["installment_payment_features"], 5)}
    {one_hot_owner}
    UNION ALL SELECT c, 7 FROM numeric_cols) o ON o.feature = m.feature
  GROUP BY m.feature),
base_long AS (
  FROM (SELECT * EXCLUDE (TARGET) FROM base)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
bureau_long AS (FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM bureau_f)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
prev_long AS (FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM prev_f)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
pos_long AS (FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM pos_f)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
inst_long AS (FROM (SELECT SK_ID_CURR, COLUMNS(* EXCLUDE (SK_ID_CURR))::DOUBLE FROM inst_f)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
str_long AS (
  FROM (SELECT SK_ID_CURR, {", ".join(_APP_STRINGS)} FROM applications)
  UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
num_long AS (
  FROM (SELECT SK_ID_CURR, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _APP_NUMBERS)}
        FROM applications)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
rebuilt AS (
  SELECT a.SK_ID_CURR, o.feature,
         CASE o.pri
           WHEN 1 THEN (SELECT value FROM base_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                        AND b.feature = o.feature)
           WHEN 2 THEN (SELECT value FROM bureau_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                          AND b.feature = o.feature)
           WHEN 3 THEN (SELECT value FROM prev_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                        AND b.feature = o.feature)
           WHEN 4 THEN (SELECT value FROM pos_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                       AND b.feature = o.feature)
           WHEN 5 THEN (SELECT value FROM inst_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                        AND b.feature = o.feature)
           WHEN 6 THEN coalesce((SELECT max(CASE WHEN regexp_replace(s.value, '[^A-Za-z0-9_]+', '_', 'g')
                                                  = substr(o.feature, length(s.col) + 2)
                                                  AND starts_with(o.feature, s.col || '_')
                                             THEN 1.0 ELSE 0.0 END)
                                 FROM str_long s WHERE s.SK_ID_CURR = a.SK_ID_CURR), 0.0)
           WHEN 7 THEN (SELECT value FROM num_long b WHERE b.SK_ID_CURR = a.SK_ID_CURR
                                                       AND b.feature = o.feature)
         END AS value
  FROM applications a, owners o)
"""


REBUILT_MODEL_INPUTS_CTES_SQL = _rebuilt_inputs_sql(
    "SELECT DISTINCT feature FROM model_nodes WHERE feature IS NOT NULL", one_hot=True)


SCORE_NEW_APPLICATIONS_SQL = "WITH RECURSIVE " + REBUILT_MODEL_INPUTS_CTES_SQL + """,
nodes AS (SELECT DISTINCT * FROM model_nodes),
cf AS (FROM (SELECT * EXCLUDE (SK_ID_CURR, index, TARGET) FROM client_features)
       UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))),
stats AS (SELECT feature, min(x) FILTER (WHERE isfinite(x)) AS lo,
                 max(x) FILTER (WHERE isfinite(x)) AS hi FROM cf GROUP BY feature),
scaled AS (
  SELECT r.SK_ID_CURR, r.feature,
         CASE WHEN r.value IS NULL OR NOT isfinite(r.value) OR s.lo IS NULL THEN NULL
              WHEN s.hi = s.lo THEN 0.0 ELSE (r.value - s.lo) / (s.hi - s.lo) END AS x
  FROM rebuilt r LEFT JOIN stats s USING (feature)),
walk(k, tree, node) AS (
  SELECT a.SK_ID_CURR, t.tree, 0 FROM applications a, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.k, w.tree,
         CASE WHEN (s.x IS NULL AND coalesce(n.missing_left, false)) OR s.x <= n.threshold
              THEN n."left" ELSE n."right" END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  LEFT JOIN scaled s ON s.SK_ID_CURR = w.k AND s.feature = n.feature
  WHERE n."left" IS NOT NULL AND n."right" IS NOT NULL),
margins AS (
  SELECT w.k, coalesce(sum(n.value), 0) AS margin
  FROM walk w LEFT JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  WHERE n.node IS NULL OR n."left" IS NULL OR n."right" IS NULL GROUP BY w.k),
p AS (SELECT k, 1 / (1 + exp(-margin)) AS p1 FROM margins)
SELECT k AS SK_ID_CURR, p1 AS proba_classe_1,
       CAST(CASE WHEN p1 >= 0.52 THEN 1 ELSE 0 END AS DOUBLE) AS y_pred,
       CASE WHEN p1 < 0.2 THEN 1 WHEN p1 < 0.52 THEN 2 WHEN p1 < 0.67 THEN 3
            WHEN p1 < 0.8 THEN 4 ELSE 5 END AS risk_band
FROM p
"""

SNAPSHOT_CONSISTENCY_CHECK_SQL = "WITH " + _rebuilt_inputs_sql(
    "SELECT column_name AS feature FROM information_schema.columns "
    "WHERE table_name = 'client_features' "
    "AND column_name NOT IN ('TARGET', 'SK_ID_CURR', 'SK_ID_BUREAU', 'SK_ID_PREV', 'index')",
    one_hot=False) + """,
firsts AS (
  SELECT c.* FROM client_features c
  JOIN (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, min(index) AS idx FROM client_features GROUP BY 1) f
    ON CAST(c.SK_ID_CURR AS BIGINT) = f.k AND c.index = f.idx
  WHERE CAST(c.SK_ID_CURR AS BIGINT) IN (SELECT SK_ID_CURR FROM applications)),
snap AS (
  FROM (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, * EXCLUDE (SK_ID_CURR, index, TARGET) FROM firsts)
  UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (k))))),
pairs AS (
  SELECT s.k AS SK_ID_CURR, s.feature, CASE WHEN isfinite(s.x) THEN s.x END AS snapshot,
         CAST(r.value AS DOUBLE) AS rebuilt
  FROM snap s JOIN owners o USING (feature)
  LEFT JOIN rebuilt r ON r.SK_ID_CURR = s.k AND r.feature = s.feature)
SELECT SK_ID_CURR, feature, snapshot, rebuilt, abs(snapshot - rebuilt) AS abs_diff,
       (snapshot IS NULL AND rebuilt IS NULL)
       OR coalesce(abs(snapshot - rebuilt) <= 1e-6 * greatest(1, abs(snapshot)), false) AS agrees
FROM pairs
"""


def installment_vintage_curve(spark: SparkSession, source: str, tolerance: float = 0.01) -> DataFrame:
    """Payment discipline by loan age: for each month since a loan's first due date,
    instalments due, and the shares paid late, paid short and never paid.

    An instalment is one (SK_ID_PREV, version, number, due day) after exact
    repeats are removed, as in the monthly delinquency report; a loan's age
    at an instalment is ``floor((due day - loan's first due day) / 30)``.
    Two grouped aggregations (per instalment, per loan start) and one join
    on the loan key; every step combines map-side.
    """
    inst = read_table(spark, source, "installments").dropDuplicates()
    keys = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    per = inst.groupBy(*keys).agg(
        F.max("AMT_INSTALMENT").alias("due"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_paid"),
        F.count("AMT_PAYMENT").alias("payments"))
    starts = inst.groupBy("SK_ID_PREV").agg(F.min("DAYS_INSTALMENT").alias("first_due"))
    aged = per.join(starts, "SK_ID_PREV").select(
        F.floor((F.col("DAYS_INSTALMENT") - F.col("first_due")) / F.lit(30.0)).cast("long")
        .alias("age_month"),
        F.coalesce(F.col("last_paid") > F.col("DAYS_INSTALMENT"), F.lit(False)).alias("late"),
        F.coalesce(F.col("paid") < F.col("due") - F.lit(tolerance), F.lit(False)).alias("short"),
        (F.col("payments") == 0).alias("unpaid"))
    return aged.groupBy("age_month").agg(
        F.count(F.lit(1)).alias("instalments"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
        F.avg(F.col("short").cast("double")).alias("short_share"),
        F.avg(F.col("unpaid").cast("double")).alias("unpaid_share"))


INSTALLMENT_VINTAGE_CURVE_SQL = """
WITH i AS (SELECT DISTINCT * FROM installments),
per AS (
  SELECT SK_ID_PREV, DAYS_INSTALMENT, max(AMT_INSTALMENT) AS due,
         coalesce(sum(AMT_PAYMENT), 0) AS paid, max(DAYS_ENTRY_PAYMENT) AS last_paid,
         count(AMT_PAYMENT) AS payments
  FROM i GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT),
starts AS (SELECT SK_ID_PREV, min(DAYS_INSTALMENT) AS first_due FROM i GROUP BY SK_ID_PREV)
SELECT CAST(floor((p.DAYS_INSTALMENT - s.first_due) / 30) AS BIGINT) AS age_month,
       count(*) AS instalments,
       avg(CASE WHEN p.last_paid > p.DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(CASE WHEN p.paid < p.due - 0.01 THEN 1.0 ELSE 0.0 END) AS short_share,
       avg(CASE WHEN p.payments = 0 THEN 1.0 ELSE 0.0 END) AS unpaid_share
FROM per p JOIN starts s USING (SK_ID_PREV)
GROUP BY 1
"""
