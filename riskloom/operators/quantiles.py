"""Exact order statistics and ranks that stay distributed.

Exact percentiles in Spark (``percentile``) buffer every value of a group
in one task.  Here the values are first reduced to ``(group, value,
count)`` with map-side combining; order statistics are then read from
cumulative counts over the distinct values, computed with balanced range
partitions (``riskloom.operators.ranking.running_totals``), so no group,
however large, has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals


def _covers(start, j):
    """True on the distinct value whose copies span 0-based position ``j``."""
    return (start <= j) & (j < F.col("__upto"))


def exact_percentiles(df: DataFrame, groups: list[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Linearly interpolated percentiles per group (NumPy's default method).

    For ``n`` values sorted ascending and quantile ``q``, the position is
    ``h = (n - 1) q``; the result is ``x[floor(h)] + (h - floor(h)) *
    (x[floor(h) + 1] - x[floor(h)])``.  NULL values are ignored; a group
    with no value gets NULL.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__c")))
    sizes = counts.groupBy(*groups).agg(F.sum("__c").alias("__n")).select(
        *[F.col(g).alias(f"__s_g{i}") for i, g in enumerate(groups)], "__n")
    cum = running_totals(counts, [value], ["__c"], prefix="__upto", groups=groups) \
        .withColumnRenamed("__upto__c", "__upto")
    cond = [F.col(g).eqNullSafe(F.col(f"__s_g{i}")) for i, g in enumerate(groups)]
    cum = cum.join(sizes, cond, "inner").drop(*[f"__s_g{i}" for i in range(len(groups))])
    start = F.col("__upto") - F.col("__c")   # 0-based index of this value's first copy
    aggs = []
    for name, q in quantiles.items():
        h = (F.col("__n") - 1) * F.lit(q)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("__n") - 1)
        aggs += [F.max(F.when(_covers(start, lo), F.col(value))).alias(f"__{name}_lo"),
                 F.max(F.when(_covers(start, hi), F.col(value))).alias(f"__{name}_hi"),
                 F.max(h - lo).alias(f"__{name}_frac")]
    picked = cum.groupBy(*groups).agg(*aggs)
    outs = [(F.col(f"__{n}_lo") + F.col(f"__{n}_frac") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo")))
            .alias(n) for n in quantiles]
    return picked.select(*groups, *outs)
