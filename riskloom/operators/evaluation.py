"""Classifier evaluation: exact ROC AUC, confusion counts, cost curves.

The AUC is computed from per-score counts of defaulters and payers: a
grouped aggregation (map-side combined) followed by a running sum over
the distinct scores, done with balanced range partitions
(``riskloom.operators.ranking.running_totals``).  No step gathers the
scores in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score: ``(s, pos, neg)``."""
    return (df.groupBy(F.col(score).alias("s"))
            .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg")))


def roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Probability that a random positive scores above a random negative.

    Ties count one half; NULL when either class is empty.
    """
    return roc_auc_from_counts(score_counts(df, score, label))


def roc_auc_from_counts(counts: DataFrame) -> float | None:
    """ROC AUC from a ``(s, pos, neg)`` table of per-score counts."""
    cum = running_totals(counts, ["s"], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    row = cum.agg(F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("num"),
                  F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()[0]
    if not row.p or not row.n:
        return None
    return float(row.num) / (float(row.p) * float(row.n))
