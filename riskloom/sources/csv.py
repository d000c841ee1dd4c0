"""CSV deliveries: the clean feature table and raw tables exported as text.

Exports carry a header row; column names may contain spaces, commas
(quoted), colons and slashes.  A clean-table export is read with every
column as double (the key is written ``100002.0``) and ``index`` as long,
matching :func:`riskloom.sources.tables.read_client_features`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   limit: int | None = None) -> DataFrame:
    """Read a CSV export with a header; types from ``schema`` or inferred.

    ``limit`` keeps only the first rows, for a quick look at a delivery.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("positiveInf", "inf").option("negativeInf", "-inf"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.limit(limit) if limit is not None else df


def read_client_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """A clean-table CSV export typed like the Parquet delivery (doubles, ``index`` long)."""
    header = spark.read.option("header", True).option("quote", '"').option("escape", '"') \
        .csv(path).columns
    schema = T.StructType([T.StructField(n, T.LongType() if n == "index" else T.DoubleType(), True)
                           for n in header])
    return read_csv_table(spark, path, schema)
