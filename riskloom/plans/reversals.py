"""Which single feature would have to change, and how far, to turn a refusal into a grant.

With all other features fixed, a tree's output changes only where the free
feature crosses one of the tree's own thresholds.  The margin is therefore
constant between neighbouring thresholds, and trying one value from each
interval covers every value in [0, 1].
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import DECISION_THRESHOLD, sigmoid
from riskloom.operators.scaling import FeatureRange
from riskloom.operators.trees import Node, TreeEnsemble
from riskloom.plans.common import client_key, scoring_context
from riskloom.sources.tables import read_client_features

REVERSALS_SCHEMA = ("SK_ID_CURR long, index long, feature string, scaled double, target double, "
                    "target_value double, lowest_p double")


def tree_output(nodes: dict[int, Node], values: dict[str, np.ndarray], node: int = 0) -> np.ndarray | float:
    """Leaf values that rows reach from ``node``; NaN stands for a missing value."""
    n = nodes[node]
    if n.is_leaf:
        return n.value
    if n.feature is None:
        return tree_output(nodes, values, n.left if n.missing_left else n.right)
    x = values[n.feature]
    left = x <= (np.nan if n.threshold is None else n.threshold)
    if n.missing_left:
        left = left | np.isnan(x)
    return np.where(left, tree_output(nodes, values, n.left), tree_output(nodes, values, n.right))


def thresholds(nodes: dict[int, Node], feature: str) -> list[float]:
    """Where ``feature`` changes the tree's output inside [0, 1], in order."""
    return sorted({n.threshold for n in nodes.values()
                   if n.feature == feature and n.threshold is not None and 0 <= n.threshold < 1})


def nearest_grants(model: TreeEnsemble, values: dict[str, np.ndarray], feature: str,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Lowest probability that changing ``feature`` reaches, and the nearest value that grants."""
    present = values[feature]
    using = {t: thresholds(nodes, feature) for t, nodes in model.trees.items()
             if any(n.feature == feature for n in nodes.values())}
    cuts = sorted({c for own in using.values() for c in own})
    starts, ends = np.array([0.0, *cuts]), np.array([*cuts, 1.0])
    margins = np.zeros((len(present), len(ends)))
    for t, nodes in model.trees.items():
        if t not in using:
            margins += np.broadcast_to(tree_output(nodes, values), len(present))[:, None]
            continue
        outputs = {}
        for i, end in enumerate(ends):
            side = bisect_left(using[t], end)
            if side not in outputs:
                outputs[side] = tree_output(nodes, values | {feature: np.full(len(present), end)})
            margins[:, i] += outputs[side]
    p = 1 / (1 + np.exp(-margins))
    nearest = np.clip(present[:, None], starts, ends)
    distance = np.where(p < threshold, np.abs(nearest - present[:, None]), np.inf)
    closest = distance == distance.min(axis=1, keepdims=True)
    target = np.where(closest, nearest, -np.inf).max(axis=1)
    return p.min(axis=1), np.where(np.isnan(present), np.nan, target)


def refusal_reversals(spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD,
                      statistics: str | None = None) -> DataFrame:
    """Per refused row, every feature that alone could turn the decision, and its nearest such value.

    Rows are scored where they are read; only refused ones reach Python, in
    batches.  Nothing is shuffled.
    """
    clients = read_client_features(spark, source)
    ctx = scoring_context(spark, source, clients, threshold, statistics)
    model, ranges = ctx.model, ctx.ranges
    refused = clients.select(client_key(clients).alias("SK_ID_CURR"), "index", *ctx.scaled_inputs(clients.columns)) \
        .where(sigmoid(ctx.margin()) >= F.lit(threshold))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = {f: rows[f].to_numpy(dtype=float, na_value=np.nan) for f in model.features}
            for f in model.features:
                lowest, target = nearest_grants(model, values, f, threshold)
                fitted = ranges.get(f) or FeatureRange(f, 0, None, None)
                low, width = (np.nan, np.nan) if fitted.min is None else (fitted.min, fitted.range)
                found = pd.DataFrame({
                    "SK_ID_CURR": rows["SK_ID_CURR"], "index": rows["index"], "feature": f, "scaled": values[f],
                    "target": target, "target_value": low + target * width, "lowest_p": lowest})
                yield found[lowest < threshold]

    return refused.mapInPandas(search, REVERSALS_SCHEMA)
