"""Exact path-dependent tree Shapley values, applied per Arrow batch.

For one tree, let ``v(S)`` be the expected output when only the features in
``S`` are known: at a node testing a feature in ``S`` the row's branch is
followed, otherwise both children are averaged with their cover as weight.
Expanding that recursion, a leaf with value ``v`` contributes
``v * prod_j (o_j if j in S else z_j)`` where, for every distinct feature
``j`` tested on the leaf's path, ``z_j`` is the product of the
child/parent cover ratios of the path steps on ``j`` and ``o_j`` is 1 when
the row follows every one of those steps, else 0.  A feature repeated on a
path is thus merged into one factor.

The Shapley value of that product game for feature ``i`` weighs a known set
of ``k`` others by ``k!(d-1-k)!/d!``, which is the integral of
``t^k (1-t)^(d-1-k)`` over [0, 1].  Summed over all sets this is

    v * (o_i - z_i) * integral of prod_{j != i} (z_j (1 - t) + o_j t) dt,

a polynomial of degree ``d - 1``, so Gauss-Legendre quadrature with ``d / 2``
points is exact and a path of any length costs ``d * d / 2`` steps.

For short paths the value is tabulated for every combination of ``o_j``
once, and a row looks it up.  Written as Column expressions this is tens of
thousands of terms whose shared parts the optimizer inlines, so the plan
itself explodes; the step therefore runs in ``mapInPandas`` with the compiled
model broadcast.  It is narrow (no shuffle) and follows the pruned scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.functions.columns import col_of
from riskloom.operators.trees import TreeEnsemble

# Paths testing at most so many features are tabulated (4096 entries a feature); longer ones are computed per row.
TABULATED_FEATURES = 12


@dataclass
class _Leaf:
    value: float
    features: list[int]                        # distinct features on the path, by position
    unknown: np.ndarray                        # their cover ratios, multiplied per feature
    steps: list[tuple[list[int], list[int]]]   # per feature, inner nodes that the path leaves left and right
    table: np.ndarray | None                   # attributions by agreement mask


def path_attributions(value: float, unknown: np.ndarray, agrees: np.ndarray) -> np.ndarray:
    """Attributions (rows x features) of a leaf, from which rows agree with its path on which features."""
    points, weights = np.polynomial.legendre.leggauss((len(unknown) + 1) // 2)
    total = np.zeros(agrees.shape)
    for t, weight in zip((points + 1) / 2, weights / 2):
        factors = unknown * (1 - t) + agrees * t
        others = np.ones(agrees.shape)  # the product of all factors but one's own
        others[:, 1:] = np.cumprod(factors[:, :-1], axis=1)
        others[:, :-1] *= np.cumprod(factors[:, :0:-1], axis=1)[:, ::-1]
        total += weight * others
    return value * (agrees - unknown) * total


class TreeShap:
    """Compiled Shapley attribution for a :class:`TreeEnsemble`."""

    def __init__(self, model: TreeEnsemble):
        self.model = model
        self.features = model.features
        self.base_value = 0.0
        self.leaves: list[_Leaf] = []
        self.inner: list[tuple[int, float, bool]] = []  # feature position, threshold, missing values go left
        self._position = {f: k for k, f in enumerate(self.features)}
        for tree in sorted(model.trees):
            self._compile(model.trees[tree], 0, [])

    def _compile(self, nodes: dict, at: int, path: list[tuple[int, bool, float]]) -> None:
        """Add the leaves under node ``at``; ``path`` holds (inner node, went left, cover ratio)."""
        n = nodes[at]
        if n.is_leaf:
            self._add_leaf(n.value, path)
        elif n.feature is None:
            # tests no feature: every row takes the missing-value branch
            self._compile(nodes, n.left if n.missing_left else n.right, path)
        else:
            own = len(self.inner)
            self.inner.append((self._position[n.feature], float("nan") if n.threshold is None else float(n.threshold),
                               bool(n.missing_left)))
            for child, left in ((n.left, True), (n.right, False)):
                ratio = (nodes[child].cover or 0.0) / n.cover if n.cover and n.cover > 0 else 0.5
                self._compile(nodes, child, [*path, (own, left, ratio)])

    def _add_leaf(self, value: float, path: list[tuple[int, bool, float]]) -> None:
        ratios: dict[int, float] = {}
        steps: dict[int, tuple[list[int], list[int]]] = {}
        for node, left, ratio in path:
            feature = self.inner[node][0]
            ratios[feature] = ratios.get(feature, 1.0) * ratio
            steps.setdefault(feature, ([], []))[0 if left else 1].append(node)
        unknown = np.array(list(ratios.values()))
        self.base_value += value * float(np.prod(unknown))
        if not ratios:
            return
        table = None
        if len(ratios) <= TABULATED_FEATURES:
            masks = np.arange(1 << len(ratios))[:, None] >> np.arange(len(ratios)) & 1
            table = path_attributions(value, unknown, masks)
        self.leaves.append(_Leaf(value, list(ratios), unknown, list(steps.values()), table))

    # ----- batch evaluation ---------------------------------------------------

    def compiled(self) -> dict:
        """Plain arrays describing the model, small enough to broadcast."""
        return {"inner": self.inner, "leaves": [vars(x) for x in self.leaves], "n_features": len(self.features)}

    @staticmethod
    def attributions_batch(compiled: dict, x: np.ndarray) -> np.ndarray:
        """Attributions for a batch; ``x`` is rows x features with NaN for missing."""
        left = np.empty((len(compiled["inner"]), len(x)), dtype=bool)
        for k, (feature, threshold, missing_left) in enumerate(compiled["inner"]):
            v = x[:, feature]
            left[k] = np.where(np.isnan(v), missing_left, v <= threshold)
        phi = np.zeros((len(x), compiled["n_features"]))
        for leaf in compiled["leaves"]:
            agrees = [left[lefts].all(axis=0) & ~left[rights].any(axis=0) for lefts, rights in leaf["steps"]]
            if leaf["table"] is None:
                phi[:, leaf["features"]] += path_attributions(leaf["value"], leaf["unknown"], np.stack(agrees, axis=1))
                continue
            mask = np.zeros(len(x), dtype=np.int64)
            for k, agree in enumerate(agrees):
                mask |= agree.astype(np.int64) << k
            for k, feature in enumerate(leaf["features"]):
                phi[:, feature] += leaf["table"][:, k][mask]
        return phi

    def explain(self, scaled: DataFrame, keep: list[str]) -> DataFrame:
        """Attach attributions to a frame of model inputs.

        ``scaled`` must hold one column per model feature (named as in the
        model, missing values NULL) plus the ``keep`` columns.  The result
        has ``keep``, the feature inputs, and one ``phi_<k>`` column per
        model feature in :attr:`features` order.
        """
        feats = self.features
        spark = scaled.sparkSession
        model_bc = spark.sparkContext.broadcast(self.compiled())
        inputs = scaled.select(*[col_of(k) for k in keep],
                               *[col_of(f).cast("double").alias(f) for f in feats])
        fields = list(inputs.schema.fields) + [
            T.StructField(f"phi_{k}", T.DoubleType(), True) for k in range(len(feats))]
        out_schema = T.StructType(fields)

        def run(batches):
            compiled = model_bc.value
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=np.float64, na_value=np.nan)
                phi = TreeShap.attributions_batch(compiled, x)
                extra = {f"phi_{k}": phi[:, k] for k in range(len(feats))}
                yield pdf.assign(**extra)

        return inputs.mapInPandas(run, out_schema)

    def attributions_of(self, values: dict[str, float | None]) -> dict[str, float]:
        """Attributions of one row, given as feature values."""
        x = np.array([[np.nan if values.get(f) is None else values[f] for f in self.features]], dtype=np.float64)
        return dict(zip(self.features, self.attributions_batch(self.compiled(), x)[0].tolist()))
