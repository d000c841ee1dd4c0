"""Categorical encodings: binary codes, one-hot indicators, per-client shares.

A vocabulary is a table of the distinct non-null values of each column.  It
may be of any size: rows meet it in a join, so neither the Spark driver nor
the query plan holds the values.  A table has few columns, so the join's key
is the column's name and a slice of the rows, and each slice has a copy of the
vocabulary: no task gets all rows of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import col_of
from riskloom.sources.tables import stored

VOCAB_SCHEMA = T.StructType([T.StructField("column", T.StringType(), False),
                             T.StructField("value", T.StringType(), False)])


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def categories(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key, column, own``: one row per input row and column with its value."""
    if not columns:
        return df.select(col_of(key).alias(key), F.lit("").alias("column"), F.lit("").alias("own")).limit(0)
    return df.select(col_of(key).alias(key), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), col_of(c).alias("own")) for c in columns])))


def fit_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column, as ``(column, value)`` rows."""
    if not columns:
        return df.sparkSession.createDataFrame([], VOCAB_SCHEMA)
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), col_of(c).alias("value")) for c in columns]))) \
        .where("value IS NOT NULL").distinct()


def saved_vocabulary(spark: SparkSession, path: str) -> DataFrame | None:
    """The vocabulary saved at ``path``, or None if there is none."""
    return stored(spark, path, VOCAB_SCHEMA)


def binary_code(c: Column, zero: str, one: str) -> Column:
    """0.0 for ``zero``, 1.0 for ``one`` (exact text), NULL otherwise."""
    return F.when(c == F.lit(zero), F.lit(0.0)).when(c == F.lit(one), F.lit(1.0)) \
        .otherwise(F.lit(None).cast("double"))


def _with_values(rows: DataFrame, key: str, vocab: DataFrame) -> DataFrame:
    """Each row of a column beside every value that the vocabulary has for it."""
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("__slice", F.pmod(F.xxhash64(col_of(key)), F.lit(slices)).cast("int"))
    copies = vocab.withColumn("__slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return sliced.join(copies, ["column", "__slice"]).drop("__slice")


def one_hot_long(df: DataFrame, key: str, columns: list[str], vocab: DataFrame) -> DataFrame:
    """One row per input row, column and vocabulary value with a 0/1 indicator.

    A NULL category gives 0.0 on every indicator of its column.
    """
    return _with_values(categories(df, key, columns), key, vocab).select(
        col_of(key), "column", "value", F.concat_ws("_", "column", "value").alias("feature"),
        F.coalesce((F.col("own") == F.col("value")).cast("double"), F.lit(0.0)).alias("indicator"))


def indicator_for(column: str, suffix: str) -> Column:
    """1.0 when the category's safe name equals ``suffix``, else 0.0 (NULL too)."""
    safe = F.regexp_replace(col_of(column), r"[^A-Za-z0-9_]+", "_")
    return F.coalesce((safe == F.lit(suffix)).cast("double"), F.lit(0.0))


def category_shares(df: DataFrame, key: str, columns: list[str], vocab: DataFrame,
                    prefix: str) -> DataFrame:
    """Per key, column and vocabulary value: the share of the key's rows with it.

    The denominator counts every row of the key, NULL categories included.
    Rows are counted before they are shuffled, and each key's few counts
    meet the vocabulary as a map.
    """
    counts = categories(df, key, columns).groupBy(key, "column", "own").agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy(key, "column").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(
            F.when(F.col("own").isNotNull(), F.struct("own", "n")))).alias("counts"))
    return _with_values(held, key, vocab).select(
        col_of(key), "column", "value",
        F.concat(F.lit(prefix), "column", F.lit("_"), "value", F.lit("_MEAN")).alias("feature"),
        (F.coalesce(F.try_element_at("counts", F.col("value")), F.lit(0)) / F.col("rows")).alias("share"))
