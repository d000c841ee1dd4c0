"""Jobs over the clean feature table: selection, scaling, lookup, profiling.

The clean table is wide (one column per feature).  Per-feature statistics
are computed in one pass with one aggregate per feature and combined
map-side; long per-feature outputs are produced with ``inline`` over an
array of structs, a narrow step.  Exact order statistics work on value
counts (``riskloom.operators.quantiles``) and exact positions on a
range-partitioned sort (``riskloom.operators.ranking``), so no step needs
a whole group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.functions.columns import (NON_FEATURE_COLUMNS, col_of, feature_columns, finite,
                                        finite_sql, quote_name, sql_string)
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.ranking import positions
from riskloom.operators.scaling import (fit_minmax, fit_ranges, save_ranges, scale_columns,
                                        scaled_sql, unpivot_sql)
from riskloom.plans.common import client_key, first_row_per_client, labelled_first_rows
from riskloom.sources.tables import SCHEMAS, read_client_features, read_table

# The four profile features the dashboard compares with the population.
COMPARISON_FEATURES = ("DAYS_BIRTH", "AMT_CREDIT", "DAYS_EMPLOYED", "AMT_INCOME_TOTAL")


def _clients(spark: SparkSession, source: str) -> tuple[DataFrame, list[str]]:
    df = read_client_features(spark, source)
    return df, feature_columns(df.columns)


def _long(df: DataFrame, keep: list[str], items: list[tuple[str, str]]) -> DataFrame:
    """Unpivot: one output row per input row and (name, SQL expression) item."""
    return df.selectExpr(*[quote_name(k) for k in keep], unpivot_sql(items))


def _finite_items(names: list[str]) -> list[tuple[str, str]]:
    return [(n, finite_sql(quote_name(n))) for n in names]


# ----- selection and scaler ----------------------------------------------------

def select_feature_columns(spark: SparkSession, source: str) -> DataFrame:
    """The model inputs of the clean table, in file order, with their types."""
    schema = spark.read.parquet(f"{source.rstrip('/')}/client_features.parquet").schema
    drop = set(NON_FEATURE_COLUMNS)
    rows = [(i, f.name, f.dataType.simpleString())
            for i, f in enumerate([f for f in schema.fields if f.name not in drop], start=1)]
    return spark.createDataFrame(rows, "position int, feature string, data_type string")


def fit_scaler_statistics(spark: SparkSession, source: str,
                          output: str | None = None) -> DataFrame:
    """Per-feature finite count, min, max and range over all clean rows.

    With ``output`` the statistics are written there (next to the model),
    for batch and stream scoring to reuse.
    """
    clients, feats = _clients(spark, source)
    stats = fit_minmax(clients, feats)
    if output:
        stats.coalesce(1).write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    return stats


def scale_feature_table(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Min-max scale every feature; long output (row, feature, value, scaled).

    With ``output``, the wide scaled table keyed by ``SK_ID_CURR`` goes to
    ``output/scaled`` and the statistics to ``output/scaler_statistics``.
    """
    clients, feats = _clients(spark, source)
    ranges = fit_ranges(clients, feats)
    keyed = clients.select(client_key(clients).alias("SK_ID_CURR"), "index",
                           *[col_of(f) for f in feats])
    if output:
        out = output.rstrip("/")
        scale_columns(keyed, ranges, feats, ["SK_ID_CURR", "index"]) \
            .write.mode("errorifexists").parquet(f"{out}/scaled")
        save_ranges(spark, ranges, f"{out}/scaler_statistics")
    structs = ", ".join(
        f"named_struct('feature', {sql_string(f)}, 'value', {quote_name(f)}, "
        f"'scaled', {scaled_sql(quote_name(f), ranges.get(f))})" for f in feats)
    return keyed.selectExpr("SK_ID_CURR", "index", f"inline(array({structs}))")


# ----- rows and clients --------------------------------------------------------

def labelled_clients(spark: SparkSession, source: str) -> DataFrame:
    """Clean rows with a known label (TARGET neither NULL nor NaN)."""
    clients = read_client_features(spark, source)
    t = F.col("TARGET")
    return clients.where(t.isNotNull() & ~F.isnan(t)).select(
        client_key(clients).alias("SK_ID_CURR"), "index", "TARGET")


def client_id_list(spark: SparkSession, source: str) -> DataFrame:
    """Client keys in selector order (by index, then key), repeats kept."""
    clients = read_client_features(spark, source)
    keys = clients.select(client_key(clients).alias("SK_ID_CURR"), "index")
    return positions(keys, [], ["index", "SK_ID_CURR"]).select(
        "SK_ID_CURR", "index", "position")


def client_lookup(spark: SparkSession, source: str, ids) -> DataFrame:
    """Clean and raw values of the given client keys; every match is returned.

    ``ids`` is a list of keys or a DataFrame with an ``SK_ID_CURR`` column;
    repeats are looked up once and unknown keys match nothing.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col("SK_ID_CURR").cast("long").alias("SK_ID_CURR"))
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "SK_ID_CURR long")
    wanted = wanted.where("SK_ID_CURR IS NOT NULL").distinct()
    clients = read_client_features(spark, source)
    rows = clients.select(client_key(clients).alias("SK_ID_CURR"), "index",
                          "AMT_INCOME_TOTAL", "AMT_CREDIT").join(wanted, "SK_ID_CURR", "left_semi")
    apps = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.col("AMT_INCOME_TOTAL").alias("raw_income"),
        F.col("AMT_CREDIT").alias("raw_credit"))
    return rows.join(apps, "SK_ID_CURR", "left")


def preview_tables(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """First ``n`` rows (by key, then index) of the clean, scaled and raw tables.

    Only keys are shown, and scaling keeps each row's, so nothing is scaled.
    """
    clients = read_client_features(spark, source)
    clean = clients.select(client_key(clients).alias("SK_ID_CURR"), "index")
    raw = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.lit(None).cast("long").alias("index"))
    out = None
    for name, df in (("client_features", clean), ("scaled_features", clean),
                     ("applications", raw)):
        order = [F.col("SK_ID_CURR").asc(), F.col("index").asc()]
        top = df.select("SK_ID_CURR", "index").orderBy(*order).limit(n)
        ranked = top.select(F.lit(name).alias("table"), "SK_ID_CURR", "index", F.row_number().over(
            Window.orderBy(*order)).cast("int").alias("position"))
        out = ranked if out is None else out.unionByName(ranked)
    return out.select("table", "position", "SK_ID_CURR", "index")


def client_vs_population(spark: SparkSession, source: str,
                         features: tuple[str, ...] = COMPARISON_FEATURES) -> DataFrame:
    """Each client's profile values beside the population means."""
    clients = read_client_features(spark, source)
    means = clients.agg(*[F.avg(finite(col_of(f))).alias(f) for f in features]).collect()[0]
    items = []
    for f in features:
        v = finite(col_of(f))
        m = means[f]
        mean = F.lit(m).cast("double")
        items.append(F.struct(
            F.lit(f).alias("feature"), v.alias("value"), mean.alias("mean"),
            v.cast("long").alias("client_marker"),
            (F.lit(None).cast("long") if m is None else F.lit(int(m)).cast("long")).alias("mean_marker"),
            (v - mean).alias("diff")))
    return clients.select(client_key(clients).alias("SK_ID_CURR"), "index",
                          F.inline(F.array(*items)))


# ----- distributions -------------------------------------------------------------

def feature_histogram(spark: SparkSession, source: str,
                      features: tuple[str, ...] = COMPARISON_FEATURES) -> DataFrame:
    """Equal-width histograms with an automatically chosen bin count.

    Width ``h = min(sturges, max(fd, sqrt_width / 2))`` with the
    Freedman-Diaconis width from linearly interpolated quartiles; the bin
    count is ``ceil(range / h)``.  Bins are ``[lo, hi)`` except the last,
    which includes the maximum; a constant feature has one bin ``v +- 0.5``.
    """
    clients = read_client_features(spark, source)
    long = _long(clients, [], _finite_items(list(features))).where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"),
                                        F.max("value").alias("hi"))
    quarts = exact_percentiles(long, ["feature"], "value", {"q1": 0.25, "q3": 0.75})
    plan = {r.feature: r for r in stats.join(quarts, "feature").collect()}
    bins_rows = []
    cases = {}
    for f in features:
        r = plan.get(f)
        if r is None or not r.n:
            continue
        rng = r.hi - r.lo
        if rng == 0:
            bins_rows.append((f, 1, r.lo - 0.5, r.lo + 0.5))
            cases[f] = (r.lo, 1.0, 1)
            continue
        n = r.n
        sturges = rng / (math.log2(n) + 1.0)
        fd = 2.0 * (r.q3 - r.q1) / n ** (1.0 / 3.0)
        sqrt_w = rng / math.sqrt(n)
        h = min(sturges, max(fd, sqrt_w / 2.0))
        k = max(1, int(math.ceil(rng / h)))
        for i in range(k):
            bins_rows.append((f, i + 1, r.lo + i * rng / k, r.lo + (i + 1) * rng / k))
        cases[f] = (r.lo, rng, k)
    if not bins_rows:
        return spark.createDataFrame([], "feature string, bin int, lo double, hi double, count long")
    bin_expr = F.lit(None).cast("int")
    for f, (lo, rng, k) in cases.items():
        if k == 1:
            b = F.lit(1)
        else:
            x = F.col("value")
            raw = F.least(F.floor((x - F.lit(lo)) * F.lit(float(k)) / F.lit(rng)),
                          F.lit(k - 1)).cast("int")
            edge = F.lit(lo) + raw * F.lit(rng) / F.lit(float(k))
            nxt = F.lit(lo) + (raw + 1) * F.lit(rng) / F.lit(float(k))
            adj = F.when(x < edge, raw - 1).when((raw < k - 1) & (x >= nxt), raw + 1).otherwise(raw)
            b = F.greatest(F.least(adj, F.lit(k - 1)), F.lit(0)) + 1
        bin_expr = F.when(F.col("feature") == F.lit(f), b).otherwise(bin_expr)
    counts = long.select("feature", bin_expr.alias("bin")).groupBy("feature", "bin").count()
    bins = spark.createDataFrame(bins_rows, "feature string, bin int, lo double, hi double")
    return bins.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def approx_feature_quantiles(spark: SparkSession, source: str, rank_error: float = 0.001) -> DataFrame:
    """Deciles of every feature from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per feature and task and
    merges sketches, so the job is one pass with a tiny shuffle at any
    scale.  Its accuracy parameter bounds the rank error by ``n /
    accuracy``; ten times ``1 / rank_error`` leaves a wide margin.
    """
    clients, feats = _clients(spark, source)
    qs = [round(i / 10.0, 1) for i in range(1, 10)]
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    long = _long(clients, [], _finite_items(feats))
    sketches = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.percentile_approx("value", qs, accuracy).alias("vals"))
    return sketches.select("feature", "n", F.posexplode(
        F.coalesce("vals", F.array_repeat(F.lit(None).cast("double"), len(qs)))).alias("i", "value")) \
        .select("feature", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                "n", F.when(F.col("n") > 0, F.col("value")).alias("value"))


# ----- profiles ------------------------------------------------------------------

def feature_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per column of the clean table: nulls, NaN, infinities, distinct finite values, range, mean."""
    clients = read_client_features(spark, source)
    cols = clients.columns
    long = _long(clients, [], [(c, f"CAST({quote_name(c)} AS DOUBLE)") for c in cols]) \
        .withColumnRenamed("feature", "column")
    x = F.col("value")
    fin = finite(x)
    profile = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(x.isNull(), 1)).alias("nulls"),
        F.count(F.when(F.isnan(x), 1)).alias("nans"),
        F.count(F.when(F.abs(x) == F.lit(float("inf")), 1)).alias("infinities"),
        F.min(fin).alias("min"), F.max(fin).alias("max"), F.avg(fin).alias("mean"))
    distinct = (long.select("column", fin.alias("value")).where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.lit(1).alias("__one"))
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))
    out = profile.join(distinct, "column", "left").withColumn(
        "distinct", F.coalesce("distinct", F.lit(0)).cast("long"))
    return out.select("column", "rows", "nulls", "nans", "infinities", "distinct", "min", "max",
                      "mean", (F.col("distinct") <= 1).alias("constant"))


# The raw tables' placeholder codes: a DAYS_* number meaning "none", and the
# text meaning "not available".
DAYS_PLACEHOLDER = 365243
TEXT_PLACEHOLDER = "XNA"


def application_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per raw application column: nulls, distinct values, placeholders, blanks, top value."""
    apps = read_table(spark, source, "applications")
    fields = apps.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = col_of(f.name)
        if isinstance(f.dataType, T.StringType):
            ph = F.count(F.when(c == F.lit(TEXT_PLACEHOLDER), 1))
            blank = F.count(F.when(c.rlike(r"^\s*$"), 1))
        elif f.name.startswith("DAYS_") and isinstance(f.dataType, T.NumericType):
            ph = F.count(F.when(c.cast("double") == F.lit(float(DAYS_PLACEHOLDER)), 1))
            blank = F.lit(0).cast("long")
        else:
            ph = F.lit(0).cast("long")
            blank = F.lit(0).cast("long")
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"nl{i}"), ph.alias(f"ph{i}"),
                 blank.alias(f"bl{i}")]
    wide = apps.agg(*aggs)
    profile = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col("__rows").alias("rows"),
                 F.col(f"nl{i}").alias("nulls"), F.col(f"ph{i}").cast("long").alias("placeholders"),
                 F.col(f"bl{i}").cast("long").alias("blank"))
        for i, f in enumerate(fields)])))
    texts = _long(apps, [], [(f.name, f"CAST({quote_name(f.name)} AS STRING)") for f in fields]) \
        .where(F.col("value").isNotNull())
    counts = texts.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct"),
                                            F.max("n").alias("top_count"))
    top = (counts.join(per_col.select("feature", "top_count"), "feature")
           .where(F.col("n") == F.col("top_count"))
           .groupBy("feature").agg(F.min("value").alias("top_value")))
    stats = per_col.join(top, "feature").withColumnRenamed("feature", "column")
    out = profile.join(stats, "column", "left")
    return out.select("column", "rows", "nulls",
                      F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      "placeholders", "blank", "top_value", "top_count")


# ----- imputation ----------------------------------------------------------------

def prune_and_impute(spark: SparkSession, source: str, max_missing: float = 0.5,
                     output: str | None = None) -> DataFrame:
    """Drop mostly-missing features and fill gaps with each kept feature's median.

    With ``output``: the imputed table (kept features, gaps filled) goes to
    ``output/imputed`` and the fill values to ``output/fill_values``.
    """
    clients, feats = _clients(spark, source)
    values = _long(clients, [], _finite_items(feats))
    shares = values.groupBy("feature").agg(
        F.avg(F.when(F.col("value").isNull(), 1.0).otherwise(0.0)).alias("missing_share"))
    medians = exact_percentiles(values, ["feature"], "value", {"median": 0.5})
    report = shares.join(medians, "feature", "left").select(
        "feature", "missing_share", (F.col("missing_share") <= F.lit(max_missing)).alias("kept"),
        F.when(F.col("missing_share") <= F.lit(max_missing), F.col("median")).alias("fill_value"))
    if output:
        out = output.rstrip("/")
        report.coalesce(1).write.mode("errorifexists").parquet(f"{out}/fill_values")
        report = spark.read.parquet(f"{out}/fill_values")
        fills = {r.feature: r.fill_value for r in report.where("kept").collect()}
        keep = [c for c in clients.columns if c not in feats or c in fills]
        imputed = clients.select(*[
            (F.coalesce(finite(col_of(c)), F.lit(fills[c]).cast("double")).alias(c)
             if c in fills else col_of(c)) for c in keep])
        imputed.write.mode("errorifexists").parquet(f"{out}/imputed")
    return report


# ----- label-aware views -----------------------------------------------------------

def default_rate_by_decile(spark: SparkSession, source: str) -> DataFrame:
    """Observed default rate per decile of every feature, over labelled clients."""
    clients, feats = _clients(spark, source)
    firsts = labelled_first_rows(first_row_per_client(clients, ["index", "TARGET", *feats]))
    long = _long(firsts, ["SK_ID_CURR", "TARGET"], _finite_items(feats))
    finite_rows = long.where(F.col("value").isNotNull())
    ranked = positions(finite_rows, ["feature"], ["value", "SK_ID_CURR"], "r")
    counts = finite_rows.groupBy("feature").agg(F.count(F.lit(1)).alias("m"))
    dec = ranked.join(F.broadcast(counts), "feature").select(
        "feature", "TARGET", "value",
        (F.floor(F.lit(10.0) * (F.col("r") - 1) / F.col("m")) + 1).cast("int").alias("decile"))
    missing = long.where(F.col("value").isNull()).select(
        "feature", "TARGET", "value", F.lit(None).cast("int").alias("decile"))
    return dec.unionByName(missing).groupBy("feature", "decile").agg(
        F.count(F.lit(1)).alias("clients"), F.sum(F.col("TARGET").cast("long")).alias("defaults"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


# ----- the same results in plain SQL -----------------------------------------------------------
# Plain SQL statements of what some of these jobs compute, over the tables
# registered as views under their own names; the tests run them in DuckDB.

LABELLED_CLIENTS_SQL = """
SELECT CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR, index, TARGET
FROM client_features WHERE TARGET IS NOT NULL AND NOT isnan(TARGET)
"""

CLIENT_ID_LIST_SQL = """
SELECT CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR, index,
       row_number() OVER (ORDER BY index, CAST(SK_ID_CURR AS BIGINT)) AS position
FROM client_features
"""

FIT_SCALER_STATISTICS_SQL = """
WITH v AS (
  UNPIVOT (SELECT * EXCLUDE (SK_ID_CURR, index, TARGET) FROM client_features)
  ON COLUMNS(*) INTO NAME feature VALUE value)
SELECT feature, count(value) FILTER (WHERE isfinite(value)) AS n_finite,
       min(value) FILTER (WHERE isfinite(value)) AS min,
       max(value) FILTER (WHERE isfinite(value)) AS max,
       max(value) FILTER (WHERE isfinite(value)) - min(value) FILTER (WHERE isfinite(value)) AS range,
       coalesce(count(value) FILTER (WHERE isfinite(value)) > 0
                AND max(value) FILTER (WHERE isfinite(value))
                    = min(value) FILTER (WHERE isfinite(value)), false) AS constant
FROM v GROUP BY feature
"""

CLIENT_VS_POPULATION_SQL = """
WITH v AS (
  SELECT CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR, index, 'DAYS_BIRTH' AS feature, DAYS_BIRTH AS raw
  FROM client_features
  UNION ALL SELECT CAST(SK_ID_CURR AS BIGINT), index, 'AMT_CREDIT', AMT_CREDIT FROM client_features
  UNION ALL SELECT CAST(SK_ID_CURR AS BIGINT), index, 'DAYS_EMPLOYED', DAYS_EMPLOYED FROM client_features
  UNION ALL SELECT CAST(SK_ID_CURR AS BIGINT), index, 'AMT_INCOME_TOTAL', AMT_INCOME_TOTAL
  FROM client_features),
f AS (SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value FROM v),
m AS (SELECT feature, avg(value) AS mean FROM f GROUP BY feature)
SELECT SK_ID_CURR, index, feature, value, mean, trunc(value)::BIGINT AS client_marker,
       trunc(mean)::BIGINT AS mean_marker, value - mean AS diff
FROM f JOIN m USING (feature)
"""


def client_view(spark: SparkSession, source: str) -> DataFrame:
    """One combined row per clean-table row: raw application values and scaled features.

    The clean row is left-joined by key to its application (raw values
    prefixed ``raw_``) and carries every feature scaled (prefixed
    ``scaled_``), so a client's card, comparison and model inputs come from
    one row instead of three lookups.
    """
    clients, feats = _clients(spark, source)
    ranges = fit_ranges(clients, feats)
    scaled = clients.selectExpr(
        "CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR", "index",
        *[f"{scaled_sql(quote_name(f), ranges.get(f))} AS {quote_name('scaled_' + f)}"
          for f in feats])
    apps = read_table(spark, source, "applications")
    raw = apps.select("SK_ID_CURR", *[F.col(c).alias(f"raw_{c}") for c in apps.columns
                                      if c != "SK_ID_CURR"])
    return scaled.join(raw, "SK_ID_CURR", "left")

SELECT_FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position,
       column_name AS feature, lower(data_type) AS data_type
FROM information_schema.columns
WHERE table_name = 'client_features'
  AND column_name NOT IN ('TARGET', 'SK_ID_CURR', 'SK_ID_BUREAU', 'SK_ID_PREV', 'index')
"""

PREVIEW_TABLES_SQL = """
WITH t AS (
  SELECT 'client_features' AS "table", CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR, index
  FROM client_features
  UNION ALL SELECT 'scaled_features', CAST(SK_ID_CURR AS BIGINT), index FROM client_features
  UNION ALL SELECT 'applications', SK_ID_CURR, CAST(NULL AS BIGINT) FROM applications),
r AS (SELECT *, row_number() OVER (PARTITION BY "table" ORDER BY SK_ID_CURR, index) AS position
      FROM t)
SELECT "table", CAST(position AS INTEGER) AS position, SK_ID_CURR, index FROM r WHERE position <= 5
"""

FEATURE_QUALITY_PROFILE_SQL = """
WITH base AS (SELECT * REPLACE (CAST(index AS DOUBLE) AS index) FROM client_features),
v AS (FROM base UNPIVOT INCLUDE NULLS (x FOR "column" IN (COLUMNS(*))))
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE x IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(x)) AS nans, count(*) FILTER (WHERE isinf(x)) AS infinities,
       count(DISTINCT x) FILTER (WHERE isfinite(x)) AS "distinct",
       min(x) FILTER (WHERE isfinite(x)) AS min, max(x) FILTER (WHERE isfinite(x)) AS max,
       avg(x) FILTER (WHERE isfinite(x)) AS mean,
       count(DISTINCT x) FILTER (WHERE isfinite(x)) <= 1 AS constant
FROM v GROUP BY "column"
"""

PRUNE_AND_IMPUTE_SQL = """
WITH base AS (SELECT * EXCLUDE (SK_ID_CURR, index, TARGET) FROM client_features),
v AS (FROM base UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))),
s AS (SELECT feature, avg(CASE WHEN isfinite(x) THEN 0.0 ELSE 1.0 END) AS missing_share,
             quantile_cont(x, 0.5) FILTER (WHERE isfinite(x)) AS median
      FROM v GROUP BY feature)
SELECT feature, missing_share, missing_share <= 0.5 AS kept,
       CASE WHEN missing_share <= 0.5 THEN median END AS fill_value
FROM s
"""

DEFAULT_RATE_BY_DECILE_SQL = """
WITH firsts AS (
  SELECT c.* FROM client_features c
  JOIN (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, min(index) AS idx FROM client_features GROUP BY 1) f
    ON CAST(c.SK_ID_CURR AS BIGINT) = f.k AND c.index = f.idx
  WHERE c.TARGET IN (0, 1)),
base AS (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, CAST(TARGET AS INTEGER) AS t,
                 * EXCLUDE (SK_ID_CURR, index, TARGET) FROM firsts),
v AS (FROM base UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (k, t))))),
f AS (SELECT feature, k, t, CASE WHEN isfinite(x) THEN x END AS x FROM v),
r AS (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x, k) AS pos,
         count(*) OVER (PARTITION BY feature) AS m
  FROM f WHERE x IS NOT NULL),
d AS (
  SELECT feature, CAST(floor(10.0 * (pos - 1) / m) + 1 AS INTEGER) AS decile, t, x FROM r
  UNION ALL SELECT feature, CAST(NULL AS INTEGER), t, x FROM f WHERE x IS NULL)
SELECT feature, decile, count(*) AS clients, count(*) FILTER (WHERE t = 1) AS defaults,
       avg(t) AS default_rate, min(x) AS min_value, max(x) AS max_value
FROM d GROUP BY feature, decile
"""

SCALE_FEATURE_TABLE_SQL = """
WITH base AS (SELECT CAST(SK_ID_CURR AS BIGINT) AS k, index AS idx,
                     * EXCLUDE (SK_ID_CURR, index, TARGET) FROM client_features),
v AS (FROM base UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (k, idx))))),
s AS (SELECT feature, min(value) FILTER (WHERE isfinite(value)) AS lo,
             max(value) FILTER (WHERE isfinite(value)) AS hi FROM v GROUP BY feature)
SELECT v.k AS SK_ID_CURR, v.idx AS index, v.feature, v.value,
       CASE WHEN NOT isfinite(v.value) OR v.value IS NULL OR s.lo IS NULL THEN NULL
            WHEN s.hi = s.lo THEN 0.0 ELSE (v.value - s.lo) / (s.hi - s.lo) END AS scaled
FROM v JOIN s USING (feature)
"""

APPLICATION_QUALITY_PROFILE_SQL = """
WITH typed AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'applications'),
v AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM applications)
      UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))),
counts AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
tops AS (
  SELECT "column", count(*) AS "distinct", max(n) AS top_count,
         arg_min(value, (-n, value)) AS top_value
  FROM counts GROUP BY "column"),
stats AS (
  SELECT v."column", count(*) AS rows, count(*) FILTER (WHERE v.value IS NULL) AS nulls,
         count(*) FILTER (WHERE (t.data_type = 'VARCHAR' AND v.value = 'XNA')
                          OR (t.data_type <> 'VARCHAR' AND v."column" LIKE 'DAYS\\_%' ESCAPE '\\'
                              AND TRY_CAST(v.value AS DOUBLE) = 365243)) AS placeholders,
         count(*) FILTER (WHERE t.data_type = 'VARCHAR' AND regexp_matches(v.value, '^\\s*$'))
             AS blank
  FROM v JOIN typed t ON t.column_name = v."column" GROUP BY v."column")
SELECT s."column", s.rows, s.nulls, coalesce(t."distinct", 0) AS "distinct", s.placeholders, s.blank,
       t.top_value, t.top_count
FROM stats s LEFT JOIN tops t USING ("column")
"""

FEATURE_HISTOGRAM_SQL = """
WITH v AS (
  SELECT 'DAYS_BIRTH' AS feature, DAYS_BIRTH AS x FROM client_features
  UNION ALL SELECT 'AMT_CREDIT', AMT_CREDIT FROM client_features
  UNION ALL SELECT 'DAYS_EMPLOYED', DAYS_EMPLOYED FROM client_features
  UNION ALL SELECT 'AMT_INCOME_TOTAL', AMT_INCOME_TOTAL FROM client_features),
f AS (SELECT feature, x FROM v WHERE isfinite(x)),
s AS (SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM f GROUP BY feature),
w AS (SELECT *, hi - lo AS rng,
             least((hi - lo) / (log2(n) + 1),
                   greatest(2 * (q3 - q1) / pow(n, 1.0 / 3), (hi - lo) / sqrt(n) / 2)) AS h
      FROM s),
k AS (SELECT *, CASE WHEN rng = 0 THEN 1 ELSE CAST(ceil(rng / h) AS INTEGER) END AS k FROM w),
bins AS (
  SELECT feature, b + 1 AS bin,
         CASE WHEN rng = 0 THEN lo - 0.5 ELSE lo + b * rng / k END AS e_lo,
         CASE WHEN rng = 0 THEN lo + 0.5 ELSE lo + (b + 1) * rng / k END AS e_hi, k
  FROM k, range(0, k) r(b)),
placed AS (
  SELECT f.feature, CASE WHEN k.rng = 0 THEN 1
                         ELSE least(CAST(floor((f.x - k.lo) * k.k / k.rng) AS INTEGER), k.k - 1) + 1
                    END AS guess, f.x
  FROM f JOIN k USING (feature)),
assigned AS (
  SELECT p.feature, CASE WHEN p.x < b.e_lo AND p.guess > 1 THEN p.guess - 1
                         WHEN p.x >= b.e_hi AND p.guess < b.k THEN p.guess + 1
                         ELSE p.guess END AS bin
  FROM placed p JOIN bins b ON b.feature = p.feature AND b.bin = p.guess)
SELECT b.feature, CAST(b.bin AS INTEGER) AS bin, b.e_lo AS lo, b.e_hi AS hi,
       count(a.bin) AS count
FROM bins b LEFT JOIN assigned a ON a.feature = b.feature AND a.bin = b.bin
GROUP BY b.feature, b.bin, b.e_lo, b.e_hi
"""

_RAW_COLUMNS = ", ".join(f"a.{f.name} AS raw_{f.name}"
                         for f in SCHEMAS["applications"].fields if f.name != "SK_ID_CURR")

CLIENT_VIEW_SQL = f"""
WITH f AS (
  SELECT CAST(SK_ID_CURR AS BIGINT) AS k, index,
         CASE WHEN isfinite(COLUMNS(* EXCLUDE (SK_ID_CURR, index, TARGET)))
              THEN COLUMNS(* EXCLUDE (SK_ID_CURR, index, TARGET)) END
  FROM client_features),
s AS (
  SELECT k, index,
         CASE WHEN max(COLUMNS(* EXCLUDE (k, index))) OVER ()
                   = min(COLUMNS(* EXCLUDE (k, index))) OVER ()
              THEN CASE WHEN COLUMNS(* EXCLUDE (k, index)) IS NOT NULL THEN 0.0 END
              ELSE (COLUMNS(* EXCLUDE (k, index)) - min(COLUMNS(* EXCLUDE (k, index))) OVER ())
                   / (max(COLUMNS(* EXCLUDE (k, index))) OVER ()
                      - min(COLUMNS(* EXCLUDE (k, index))) OVER ()) END
  FROM f),
named AS (SELECT k AS SK_ID_CURR, index, COLUMNS('^([A-Z].*)$') AS 'scaled_\\1' FROM s)
SELECT n.*, {_RAW_COLUMNS}
FROM named n LEFT JOIN applications a ON a.SK_ID_CURR = n.SK_ID_CURR
"""
