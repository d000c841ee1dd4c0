"""Explanation jobs: per-client Shapley attributions and their summaries.

Attributions are computed in one narrow projection (see
``riskloom.operators.shapley``).  Per-client views (ranked reasons, adverse
action reasons) are built inside the row with array functions, so they
never shuffle.  Portfolio views (importance, distributions) aggregate with
map-side combining, and exact percentiles work on value counts rather than
on raw rows, so a hot bucket never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.columns import DECISION_THRESHOLD, col_of, sigmoid
from riskloom.operators.quantiles import exact_percentiles
from riskloom.operators.shapley import TreeShap
from riskloom.plans.common import client_key, scoring_context
from riskloom.session import new_run_location
from riskloom.sources.tables import read_client_features


def attribution_frame(spark: SparkSession, source: str, statistics: str | None = None) -> tuple[DataFrame, TreeShap]:
    """Wide frame: SK_ID_CURR, index, scaled model inputs, ``phi_<k>`` per feature.

    Features follow :attr:`TreeShap.features` (sorted names).  ``margin`` is
    the model's own score; ``output_margin`` is base value plus the
    attributions (equal to it up to rounding).
    """
    clients = read_client_features(spark, source)
    ctx = scoring_context(spark, source, clients, statistics=statistics)
    shap = TreeShap(ctx.model)
    scaled = clients.select(client_key(clients).alias("SK_ID_CURR"), "index",
                            *ctx.scaled_inputs(clients.columns))
    scored = scaled.select("*", ctx.margin().alias("margin"))
    wide = shap.explain(scored, ["SK_ID_CURR", "index", "margin"])
    phis = [F.col(f"phi_{k}") for k in range(len(shap.features))]
    total = F.lit(shap.base_value)
    for p in phis:
        total = total + p
    return wide.withColumn("output_margin", total), shap


def _entries(shap: TreeShap) -> Column:
    """Array of (feature, scaled, attribution) structs, one per model feature."""
    return F.array(*[F.struct(F.lit(f).alias("feature"), col_of(f).alias("scaled"),
                              F.col(f"phi_{k}").alias("attribution"))
                     for k, f in enumerate(shap.features)])


def attributed_rows(spark: SparkSession, source: str, attributions: str | None = None,
                    statistics: str | None = None) -> DataFrame:
    """Per row its ``attributions`` array, ``margin``, ``base_value`` and ``output_margin``.

    ``attributions`` names a table that :func:`explain_portfolio` wrote; then
    nothing is computed again.
    """
    if attributions:
        return spark.read.parquet(attributions)
    wide, shap = attribution_frame(spark, source, statistics)
    return wide.select("SK_ID_CURR", "index", "margin", _entries(shap).alias("attributions"),
                       F.lit(shap.base_value).alias("base_value"), "output_margin")


def explain_portfolio(spark: SparkSession, source: str, output: str | None = None,
                      statistics: str | None = None) -> DataFrame:
    """Long attributions: one row per clean-table row and model feature.

    With ``output``, attributions are written compactly as one array per
    row (``output/attributions``) and the long view is read back from it.
    The other explanation jobs take that table as ``attributions``.
    """
    compact = attributed_rows(spark, source, statistics=statistics)
    if output:
        path = f"{output.rstrip('/')}/attributions"
        compact.write.mode("errorifexists").parquet(path)
        compact = spark.read.parquet(path)
    return compact.select(
        "SK_ID_CURR", "index", F.inline("attributions"), "base_value", "output_margin",
    ).select("SK_ID_CURR", "index", "feature", "scaled", "attribution", "base_value",
             "output_margin", sigmoid(F.col("base_value")).alias("base_probability"),
             sigmoid(F.col("output_margin")).alias("output_probability"))


def local_explanation(spark: SparkSession, source: str, min_share: float = 0.05,
                      attributions: str | None = None) -> DataFrame:
    """Per row, the features carrying at least ``min_share`` of total |attribution|, ranked."""
    rows = attributed_rows(spark, source, attributions)
    total = F.aggregate(F.col("entries"), F.lit(0.0), lambda acc, e: acc + F.abs(e["attribution"]))
    kept = F.filter(F.col("entries"), lambda e: (F.abs(e["attribution"]) > 0)
                    & (F.abs(e["attribution"]) >= F.lit(min_share) * F.col("total")))
    ranked = F.array_sort(kept, lambda a, b: F.when(
        F.abs(a["attribution"]) > F.abs(b["attribution"]), -1).when(
        F.abs(a["attribution"]) < F.abs(b["attribution"]), 1).when(
        a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))
    return (rows.select("SK_ID_CURR", "index", F.col("attributions").alias("entries"))
            .withColumn("total", total)
            .select("SK_ID_CURR", "index", F.posexplode(ranked).alias("pos", "e"))
            .select("SK_ID_CURR", "index", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.feature").alias("feature"), F.col("e.scaled").alias("scaled"),
                    F.col("e.attribution").alias("attribution"),
                    F.when(F.col("e.attribution") > 0, F.lit("raises risk"))
                     .otherwise(F.lit("lowers risk")).alias("direction")))


def _importance(rows: DataFrame) -> DataFrame:
    """Mean |attribution| and mean attribution per feature, combined before the shuffle."""
    return rows.select(F.inline("attributions")).groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("importance"), F.avg("attribution").alias("mean_attribution"))


def global_importance(spark: SparkSession, source: str, k: int = 20,
                      attributions: str | None = None) -> DataFrame:
    """The ``k`` features with the largest mean |attribution| over all rows."""
    imp = _importance(attributed_rows(spark, source, attributions))
    order = [F.col("importance").desc(), F.col("feature").asc()]
    return (imp.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "feature", "importance", "mean_attribution"))


def attribution_distribution(spark: SparkSession, source: str, k: int = 20,
                             buckets: int = 10, attributions: str | None = None) -> DataFrame:
    """How attribution varies with the scaled value, for the top-``k`` features.

    Buckets split [0, 1] of the scaled value into ``buckets`` equal parts
    (missing values form a NULL bucket).  Quartiles are exact, computed
    from per-value counts.  Attributions are computed once and written to the
    shared storage folder, as several passes read them.
    """
    if not attributions:
        attributions = new_run_location(spark, "attribution_distribution")
        attributed_rows(spark, source).select("attributions").write.parquet(attributions)
    rows = attributed_rows(spark, source, attributions)
    top = [r.feature for r in _importance(rows)
           .orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k).collect()]
    long = rows.select(F.inline("attributions")).where(F.col("feature").isin(top))
    bucket = F.when(F.col("scaled").isNotNull(), F.least(
        F.floor(F.lit(float(buckets)) * F.col("scaled")), F.lit(buckets - 1)) + 1).cast("int")
    long = long.select("feature", bucket.alias("bucket"), "attribution")
    stats = long.groupBy("feature", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.avg("attribution").alias("mean_attribution"),
        F.min("attribution").alias("min_attribution"),
        F.max("attribution").alias("max_attribution"))
    quarts = exact_percentiles(long, ["feature", "bucket"], "attribution",
                               {"q25": 0.25, "median": 0.5, "q75": 0.75})
    cond = (stats["feature"] == quarts["feature"]) & stats["bucket"].eqNullSafe(quarts["bucket"])
    out = stats.join(quarts, cond, "left").select(
        stats["feature"], stats["bucket"], "n", "mean_attribution", "q25", "median", "q75",
        "min_attribution", "max_attribution")
    return out


def adverse_action_reasons(spark: SparkSession, source: str, reasons: int = 3,
                           threshold: float = DECISION_THRESHOLD,
                           attributions: str | None = None) -> DataFrame:
    """Up to ``reasons`` features that raised each refused row's probability most."""
    rows = attributed_rows(spark, source, attributions)
    p1 = sigmoid(F.col("margin"))
    positive = F.filter(F.col("attributions"), lambda e: e["attribution"] > 0)
    ranked = F.array_sort(positive, lambda a, b: F.when(
        a["attribution"] > b["attribution"], -1).when(a["attribution"] < b["attribution"], 1).when(
        a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0))
    return (rows.select("SK_ID_CURR", "index", p1.alias("proba_classe_1"),
                        F.slice(ranked, 1, reasons).alias("top"))
            .where(F.col("proba_classe_1") >= F.lit(threshold))
            .select("SK_ID_CURR", "index", "proba_classe_1", F.posexplode("top").alias("pos", "e"))
            .select("SK_ID_CURR", "index", "proba_classe_1",
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.feature").alias("feature"),
                    F.col("e.attribution").alias("attribution")))


def reason_code_coverage(spark: SparkSession, source: str,
                         threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per contract type: how often each feature is the top reason for a refusal.

    Built on the adverse-action reasons (rank 1 only) joined to the
    applications by key; refused rows without an application, or without a
    positive attribution, count under a NULL contract type or give no
    reason.  ``share`` is the feature's share of the segment's refusals
    that have a top reason.  Audits whether refusal letters lean on a few
    features.
    """
    from riskloom.sources.tables import read_table

    top = adverse_action_reasons(spark, source, reasons=1, threshold=threshold)
    apps = read_table(spark, source, "applications").select(
        "SK_ID_CURR", F.col("NAME_CONTRACT_TYPE").alias("contract_type"))
    per = top.join(apps, "SK_ID_CURR", "left").groupBy("contract_type", "feature").agg(
        F.count(F.lit(1)).alias("refusals"))
    total = per.groupBy(F.col("contract_type").alias("__segment")).agg(
        F.sum("refusals").alias("__total"))
    cond = F.col("contract_type").eqNullSafe(F.col("__segment"))
    return per.join(total, cond).select(
        "contract_type", "feature", "refusals",
        (F.col("refusals") / F.col("__total")).alias("share"))
