"""Min-max scaling: fit per-feature statistics once, apply them as literals.

The fit is a single pass with map-side partial aggregation grouped by
feature, so at any scale only one small row per feature and task is
shuffled.  The fitted statistics are tiny (one row per feature) and are
the only thing collected to the Spark driver; scaling is then a narrow
projection with the statistics inlined as constants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import finite_sql, quote_name, sql_double, sql_string

STATS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("n_finite", T.LongType(), False),
    T.StructField("min", T.DoubleType(), True),
    T.StructField("max", T.DoubleType(), True),
    T.StructField("range", T.DoubleType(), True),
    T.StructField("constant", T.BooleanType(), False),
])


@dataclass(frozen=True)
class FeatureRange:
    """Fitted state of one feature."""

    feature: str
    n_finite: int
    min: float | None
    max: float | None

    @property
    def range(self) -> float | None:
        return None if self.min is None else self.max - self.min


def fit_minmax(df: DataFrame, features: list[str]) -> DataFrame:
    """Per-feature finite count, minimum, maximum, range and constant flag.

    NULL, NaN and infinities are ignored; min, max and range are NULL when
    no finite value exists, and ``constant`` marks a zero range.  The table
    is unpivoted to (feature, value) inside the scan stage and aggregated by
    feature: map-side partial aggregation leaves one row per feature and
    task to shuffle, and the generated code stays small however many
    features there are (one aggregate per feature in a single ``agg``
    compiles to one huge method instead).
    """
    if not features:
        return df.sparkSession.createDataFrame([], STATS_SCHEMA)
    long = df.selectExpr(unpivot_sql([(n, finite_sql(quote_name(n))) for n in features]))
    stats = long.groupBy("feature").agg(F.count("value").alias("n_finite"),
                                        F.min("value").alias("min"), F.max("value").alias("max"))
    return stats.select(
        "feature", F.coalesce("n_finite", F.lit(0)).cast("long").alias("n_finite"), "min", "max",
        (F.col("max") - F.col("min")).alias("range"),
        ((F.coalesce(F.col("n_finite"), F.lit(0)) > 0)
         & F.coalesce(F.col("max") == F.col("min"), F.lit(False))).alias("constant"))


def unpivot_sql(items: list[tuple[str, str]], name: str = "feature",
                value: str = "value") -> str:
    """SQL text of an ``inline`` generator turning (name, expression) pairs into rows."""
    structs = ", ".join(f"named_struct('{name}', {sql_string(n)}, '{value}', {e})"
                        for n, e in items)
    return f"inline(array({structs}))"


def collect_ranges(stats: DataFrame, max_features: int = 100_000) -> dict[str, FeatureRange]:
    """Bring fitted statistics to the driver; bounded by the feature count."""
    rows = stats.select("feature", "n_finite", "min", "max").limit(max_features + 1).collect()
    if len(rows) > max_features:
        raise ValueError(f"more than {max_features} features in scaler statistics")
    return {r.feature: FeatureRange(r.feature, r.n_finite, r.min, r.max) for r in rows}


def fit_ranges(df: DataFrame, features: list[str]) -> dict[str, FeatureRange]:
    """Fit and collect in one call."""
    return collect_ranges(fit_minmax(df, features))


def scaled_sql(expr: str, fitted: FeatureRange | None) -> str:
    """SQL text of ``(x - min) / (max - min)`` with the fitted constants inlined.

    A constant feature scales to 0, a feature with no finite value (or no
    statistics) gives NULL, and NULL/NaN/infinite inputs give NULL.  Values
    outside the fitted range are not clipped.
    """
    v = finite_sql(expr)
    if fitted is None or fitted.min is None:
        return "CAST(NULL AS DOUBLE)"
    if fitted.max == fitted.min:
        return f"(CASE WHEN {v} IS NOT NULL THEN 0.0D END)"
    lo, hi = sql_double(fitted.min), sql_double(fitted.max)
    return f"(({v} - {lo}) / ({hi} - {lo}))"


def scaled_column(x: Column | str, fitted: FeatureRange | None) -> Column:
    """Column form of :func:`scaled_sql`; ``x`` is a column name or a Column."""
    if isinstance(x, str):
        return F.expr(scaled_sql(quote_name(x), fitted))
    v = F.when(F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == F.lit(float("inf"))),
               F.lit(None).cast("double")).otherwise(x.cast("double"))
    if fitted is None or fitted.min is None:
        return F.lit(None).cast("double")
    if fitted.max == fitted.min:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(fitted.min)) / (F.lit(fitted.max) - F.lit(fitted.min))


def scale_columns(df: DataFrame, ranges: dict[str, FeatureRange], features: list[str],
                  keep: list[str]) -> DataFrame:
    """Project ``keep`` columns plus every feature scaled, names unchanged."""
    return df.selectExpr(*[quote_name(k) for k in keep],
                         *[f"{scaled_sql(quote_name(f), ranges.get(f))} AS {quote_name(f)}"
                           for f in features])


def save_ranges(spark: SparkSession, ranges: dict[str, FeatureRange], path: str) -> None:
    """Write scaler statistics as a small Parquet table."""
    rows = [(r.feature, r.n_finite, r.min, r.max, r.range,
             bool(r.n_finite > 0 and r.range == 0)) for r in ranges.values()]
    spark.createDataFrame(rows, STATS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_ranges(spark: SparkSession, path: str) -> dict[str, FeatureRange]:
    """Read scaler statistics written by :func:`save_ranges` or a fit job."""
    return collect_ranges(spark.read.parquet(path))
