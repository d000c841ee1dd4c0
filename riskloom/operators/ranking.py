"""Exact 1-based positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window (or over a window whose
partition is one large group) sends every row to one task.  Instead:

1. range-partition on the grouping and ordering columns and sort within
   partitions, so the work is spread evenly even when one group holds most
   rows;
2. tag each row with its partition and a per-partition sequence number
   (``monotonically_increasing_id`` after the sort), and checkpoint to the
   shared checkpoint folder so the tags survive executor loss and
   recomputation;
3. count rows per (partition, group) -- a table of at most partitions x
   groups rows -- and turn the counts into offsets with a small window;
4. position = offset of the row's (partition, group) + its place inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import ensure_checkpoint_dir

# Offsets tables up to this many rows are broadcast; larger ones are joined.
MAX_BROADCAST_OFFSETS = 1_000_000

# Rows that one task sorts or groups in memory.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """How many partitions ``rows`` rows need for ``ROWS_PER_TASK`` each; None if they are few.

    Adaptive execution sizes partitions by their compressed bytes, which can
    be more rows than a task can hold.  With few rows that only saves tasks.
    """
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _reliable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    An eager checkpoint runs one job to count and another to write; keeping
    the rows (memory, spilling to disk) for the duration of the checkpoint
    lets the write read them back instead of recomputing the sort.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done


def positions(df: DataFrame, groups: list[str], order: list[Column | str],
              name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position of each row inside its group, in ``order``.

    ``order`` must be a total order within a group for the result to be
    unique; NULLs sort first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = _reliable(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("__part", F.spark_partition_id())
                       .withColumn("__seq", F.monotonically_increasing_id()))
    firsts = tagged.groupBy("__part", *groups).agg(
        F.min("__seq").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy(*groups).orderBy("__part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(F.col("__part").alias("__o_part"),
                            *[F.col(g).alias(f"__o_g{i}") for i, g in enumerate(groups)],
                            "__first",
                            F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__before"))
    n_offsets = offsets.count()
    side = F.broadcast(offsets) if n_offsets <= MAX_BROADCAST_OFFSETS else offsets
    cond = [F.col("__part") == F.col("__o_part")] + [
        F.col(g).eqNullSafe(F.col(f"__o_g{i}")) for i, g in enumerate(groups)]
    joined = tagged.join(side, cond, "inner")
    pos = (F.col("__before") + (F.col("__seq") - F.col("__first")) + 1).cast("long")
    return joined.select(*[F.col(c) for c in df.columns], pos.alias(name))


def running_totals(df: DataFrame, order: list[str], columns: list[str],
                   prefix: str = "cum_", groups: list[str] | None = None) -> DataFrame:
    """Inclusive running sums of ``columns`` in ``order``, restarting per group.

    Range partitioning on (groups, order) balances the rows even when one
    group holds most of them, and the running sum inside a partition is a
    window over that partition only.  A group that continues from earlier
    partitions starts from their totals; there is at most one such group per
    partition, so these offsets are few however many groups there are.
    """
    groups = groups or []
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(g) for g in groups] + [F.col(o) for o in order]
    tagged = _reliable(df.repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()))
    totals = tagged.groupBy("__part", *groups).agg(*[F.sum(c).alias(f"__t_{c}") for c in columns])
    before = Window.partitionBy(*groups).orderBy("__part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("__part").alias("__o_part"),
        *[F.col(g).alias(f"__o_g{i}") for i, g in enumerate(groups)],
        *[F.sum(f"__t_{c}").over(before).alias(f"__off_{c}") for c in columns],
        F.count(F.lit(1)).over(before).alias("__earlier")).where("__earlier > 0")
    cond = [F.col("__part") == F.col("__o_part")] + [
        F.col(g).eqNullSafe(F.col(f"__o_g{i}")) for i, g in enumerate(groups)]
    within = Window.partitionBy("__part", *groups).orderBy(*[F.col(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, 0)
    parts = partitions_for(df.sparkSession, tagged.count())
    dealt = tagged.repartition(parts, "__part", *groups) if parts else tagged
    # The offsets come after the window, which so sorts narrower rows.
    summed = dealt.select(
        "*", *[F.sum(c).over(within).alias(f"__in_{c}") for c in columns])
    return summed.join(F.broadcast(offsets), cond, "left").select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__in_{c}") + F.coalesce(f"__off_{c}", F.lit(0))).alias(prefix + c) for c in columns])


def previous_values(df: DataFrame, groups: list[str], order: list[str], column: str, name: str) -> DataFrame:
    """Add ``name``: ``column`` of the row before, in ``order`` within its group (NULL for the first).

    The rows are range-partitioned on (groups, order), so a large group is
    spread over many tasks.  The first row of a partition takes its value from
    the last row of the nearest partition before, a table of one row per
    partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = _reliable(df.repartitionByRange(*groups, *order).withColumn("__part", F.spark_partition_id()))
    ends = tagged.groupBy("__part").agg(F.max(F.struct(*groups, *order, column)).alias("__last"))
    ends = ends.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__last"))
    within = Window.partitionBy("__part", *groups).orderBy(*order)
    rows = tagged.withColumn("__place", F.row_number().over(within)).withColumn("__lag", F.lag(column).over(within))
    continued = F.lit(True)
    for g in groups:
        continued = continued & F.col(g).eqNullSafe(F.col(f"__last.{g}"))
    before = F.when(F.col("__place") > 1, F.col("__lag")).when(continued, F.col(f"__last.{column}"))
    return rows.join(F.broadcast(ends), "__part").select(*df.columns, before.alias(name))
