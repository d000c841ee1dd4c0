"""Ingestion: read deliveries with fixed schemas, validate, deduplicate, quarantine.

Outputs (when an ``output`` folder is given):

* clean feature table: ``clients`` (typed: key long, features double with
  NaN and infinities as NULL, label int) and ``quarantine`` (rejected rows
  with their reason);
* credit history: one cleaned table per history table under ``clean/`` and
  the orphan rows under ``quarantine/`` with table and reason.

Repeated-key checks are grouped aggregations (combined map-side) joined
back by key; the joins are sort-merge joins that adaptive execution splits
when one key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import feature_columns, finite_sql, is_finite, quote_name
from riskloom.sources.tables import HISTORY_TABLES, client_features_schema, read_table, table_path

def _summary(outcomes: DataFrame, col: str) -> DataFrame:
    """Rows per outcome: kept, duplicate_dropped, bad_key, bad_target, conflicting_duplicate."""
    return outcomes.groupBy(F.col(col).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def ingest_client_features(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Validate and deduplicate the delivered clean table; count rows per outcome."""
    schema = client_features_schema(spark, source)
    raw = spark.read.schema(schema).parquet(table_path(source, "client_features"))
    feats = feature_columns(raw.columns)
    key, target = F.col("SK_ID_CURR"), F.col("TARGET")
    bad_key = ~(is_finite(key) & (key == F.floor(key)))
    bad_target = is_finite(target) & ~target.isin(0.0, 1.0)
    values = ", ".join(f"'c{i}', {finite_sql(quote_name(f))}"
                       for i, f in enumerate([*feats, "TARGET"]))
    typed = raw.selectExpr("*", "CAST(SK_ID_CURR AS BIGINT) AS __key",
                           f"named_struct({values}) AS __values")
    checked = typed.withColumn(
        "__reject", F.when(bad_key, F.lit("bad_key")).when(bad_target, F.lit("bad_target")))
    valid = checked.where(F.col("__reject").isNull())
    per_key = valid.groupBy("__key").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__values").alias("__lo"),
        F.max("__values").alias("__hi"), F.min("index").alias("__first"))
    classified = valid.join(per_key, "__key").withColumn(
        "__outcome",
        F.when(F.col("__n") == 1, F.lit("kept"))
         .when(F.col("__lo") != F.col("__hi"), F.lit("conflicting_duplicate"))
         .when(F.col("index") == F.col("__first"), F.lit("kept"))
         .otherwise(F.lit("duplicate_dropped")))
    rejected = checked.where(F.col("__reject").isNotNull()).withColumn("__outcome", F.col("__reject"))
    outcomes = classified.select("__outcome").unionByName(rejected.select("__outcome"))
    if output:
        out = output.rstrip("/")
        kept = classified.where(F.col("__outcome") == "kept").selectExpr(
            "__key AS SK_ID_CURR", "index",
            *[f"{finite_sql(quote_name(f))} AS {quote_name(f)}" for f in feats],
            f"CAST({finite_sql('TARGET')} AS INT) AS TARGET")
        kept.write.mode("errorifexists").parquet(f"{out}/clients")
        conflicting = classified.where(F.col("__outcome") == "conflicting_duplicate") \
            .select(*raw.columns, F.col("__outcome").alias("reason"))
        conflicting.unionByName(rejected.select(*raw.columns, F.col("__outcome").alias("reason"))) \
            .write.mode("errorifexists").parquet(f"{out}/quarantine")
    return _summary(outcomes, "__outcome")


# Parent checks: table -> [(key column, parent table, parent key column)].
PARENTS = {
    "bureau": [("SK_ID_CURR", "applications", "SK_ID_CURR")],
    "bureau_balance": [("SK_ID_BUREAU", "bureau", "SK_ID_BUREAU")],
    "previous_applications": [("SK_ID_CURR", "applications", "SK_ID_CURR")],
    "pos_cash_balance": [("SK_ID_CURR", "applications", "SK_ID_CURR"),
                         ("SK_ID_PREV", "previous_applications", "SK_ID_PREV")],
    "installments": [("SK_ID_CURR", "applications", "SK_ID_CURR"),
                     ("SK_ID_PREV", "previous_applications", "SK_ID_PREV")],
}


def ingest_credit_history(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Deduplicate the five history tables and quarantine rows whose parent is missing."""
    parents: dict[tuple[str, str], DataFrame] = {}
    rows = []
    for name in HISTORY_TABLES:
        raw = read_table(spark, source, name)
        deduped = raw.dropDuplicates()
        flagged = deduped
        reasons = []
        for i, (col, parent, parent_key) in enumerate(PARENTS[name]):
            keyset = parents.get((parent, parent_key))
            if keyset is None:
                keyset = read_table(spark, source, parent).select(
                    F.col(parent_key).alias("__pk")).where("__pk IS NOT NULL").distinct()
                parents[(parent, parent_key)] = keyset
            flag = f"__has{i}"
            flagged = flagged.join(keyset.withColumn(flag, F.lit(True)),
                                   flagged[col] == keyset["__pk"], "left").drop("__pk")
            reasons.append(F.when(F.col(flag).isNull(), F.lit(f"missing {parent}")))
        reason = F.concat_ws("; ", *reasons)
        flagged = flagged.withColumn("__reason", F.when(reason != "", reason))
        if output:
            out = output.rstrip("/")
            flagged.where("__reason IS NULL").select(*raw.columns) \
                .write.mode("errorifexists").parquet(f"{out}/clean/{name}")
            flagged.where("__reason IS NOT NULL").select(
                F.lit(name).alias("table"), F.col("__reason").alias("reason"),
                F.to_json(F.struct(*raw.columns)).alias("row")) \
                .write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
        counts = flagged.agg(F.count(F.lit(1)).alias("kept"),
                             F.count(F.when(F.col("__reason").isNotNull(), 1)).alias("orphans")) \
            .collect()[0]
        read = raw.count()
        rows.append((name, read, read - counts.kept, counts.orphans, counts.kept - counts.orphans))
    summaries = spark.createDataFrame(
        rows, "table string, rows_read long, duplicates_removed long, orphans long, "
              "rows_written long")
    return summaries


# ----- the same results in plain SQL -----
# Over the tables registered as views under their own names; the tests run
# them in DuckDB.

_HISTORY_COUNTS_SQL = """
WITH
b AS (SELECT DISTINCT * FROM bureau), bb AS (SELECT DISTINCT * FROM bureau_balance),
pa AS (SELECT DISTINCT * FROM previous_applications), pc AS (SELECT DISTINCT * FROM pos_cash_balance),
ins AS (SELECT DISTINCT * FROM installments),
apps AS (SELECT DISTINCT SK_ID_CURR FROM applications WHERE SK_ID_CURR IS NOT NULL),
bk AS (SELECT DISTINCT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL),
pk AS (SELECT DISTINCT SK_ID_PREV FROM previous_applications WHERE SK_ID_PREV IS NOT NULL)
SELECT 'bureau' AS "table", (SELECT count(*) FROM bureau) AS rows_read,
       (SELECT count(*) FROM bureau) - (SELECT count(*) FROM b) AS duplicates_removed,
       (SELECT count(*) FROM b WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)
                                 OR SK_ID_CURR IS NULL) AS orphans
UNION ALL
SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance),
       (SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM bb),
       (SELECT count(*) FROM bb WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bk)
                                  OR SK_ID_BUREAU IS NULL)
UNION ALL
SELECT 'previous_applications', (SELECT count(*) FROM previous_applications),
       (SELECT count(*) FROM previous_applications) - (SELECT count(*) FROM pa),
       (SELECT count(*) FROM pa WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)
                                  OR SK_ID_CURR IS NULL)
UNION ALL
SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance),
       (SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM pc),
       (SELECT count(*) FROM pc WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)
                                  OR SK_ID_CURR IS NULL
                                  OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM pk)
                                  OR SK_ID_PREV IS NULL)
UNION ALL
SELECT 'installments', (SELECT count(*) FROM installments),
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM ins),
       (SELECT count(*) FROM ins WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)
                                   OR SK_ID_CURR IS NULL
                                   OR SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM pk)
                                   OR SK_ID_PREV IS NULL)
"""

INGEST_CREDIT_HISTORY_SQL = f"""
SELECT "table", rows_read, duplicates_removed, orphans,
       rows_read - duplicates_removed - orphans AS rows_written
FROM ({_HISTORY_COUNTS_SQL})
"""

INGEST_CLIENT_FEATURES_SQL = """
WITH n AS (
  SELECT SK_ID_CURR AS raw_key, TARGET AS raw_target, index,
         CASE WHEN isfinite(COLUMNS(* EXCLUDE (SK_ID_CURR, index)))
              THEN COLUMNS(* EXCLUDE (SK_ID_CURR, index)) END
  FROM client_features),
c AS (
  SELECT raw_key, raw_target, index,
         struct_pack(*COLUMNS(* EXCLUDE (raw_key, raw_target, index))) AS vals,
         CASE WHEN raw_key IS NULL OR NOT isfinite(raw_key) OR raw_key <> floor(raw_key) THEN 'bad_key'
              WHEN isfinite(raw_target) AND raw_target NOT IN (0, 1) THEN 'bad_target' END AS reject
  FROM n),
valid AS (SELECT CAST(raw_key AS BIGINT) AS k, index, vals FROM c WHERE reject IS NULL),
groups AS (SELECT k, count(*) AS n, count(DISTINCT vals) AS d, min(index) AS first
           FROM valid GROUP BY k),
outcomes AS (
  SELECT CASE WHEN g.n = 1 THEN 'kept' WHEN g.d > 1 THEN 'conflicting_duplicate'
              WHEN v.index = g.first THEN 'kept' ELSE 'duplicate_dropped' END AS outcome
  FROM valid v JOIN groups g USING (k)
  UNION ALL SELECT reject FROM c WHERE reject IS NOT NULL)
SELECT outcome, count(*) AS rows FROM outcomes GROUP BY outcome
"""
