"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import new_run_location

# Rows that Python workers get at once take about so much memory.
BATCH_SIZE = "8m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """``mapInArrow`` with batches limited by bytes, so that long texts don't fill a worker.

    A limit that the session already sets is kept.  Workers outlive their
    tasks, so memory that Arrow would keep for later batches is given back.
    """
    def sparing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(size, None) is None:
        df.sparkSession.conf.set(size, BATCH_SIZE)
    return df.mapInArrow(lambda batches: function(sparing(batches)), schema)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    The result has a short lineage and outlives lost executors; its columns
    are pruned by whatever reads it.
    """
    path = new_run_location(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tagged(df: DataFrame, job: str) -> DataFrame:
    """``saved``, with each row's partition and order in it, for ``with_places``."""
    return saved(df.withColumn("__part", F.spark_partition_id())
                 .withColumn("__seq", F.monotonically_increasing_id()), job)


def with_places(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: places from 0, without gaps, within each value of ``group``.

    Rows are numbered where they lie.  Each partition's counts become offsets
    in a small table, so no group is gathered in one task.
    """
    counts = rows.groupBy("__part", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part", group).orderBy("__seq")
    return (rows.withColumn("__place", F.row_number().over(within) - 1).join(offsets, ["__part", group])
            .withColumn(name, (F.col("__before") + F.col("__place")).cast("long"))
            .drop("__part", "__seq", "__place", "__before"))


def text_key(text: Column) -> list[Column]:
    """Two longs that identify a text (128 bits), NULL counting as empty."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(whole).alias("text_key1"), F.xxhash64(F.lit(1), whole).alias("text_key2")]


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs_of(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it.

    Holds one run at a time, so memory follows the largest run.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for begin, end in zip(edges, edges[1:]):
            if held and values[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = values[begin]
    if held:
        yield pa.Table.from_batches(held)


def complete_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole runs of ``key``, many at a time, from batches sorted by it.

    Holds one batch and the run that it breaks off in.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or held and last != values[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        held.append(batch.slice(cut))
        last = values[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
