"""A tree-ensemble default model stored as a node table, scored in the JVM.

The model is a table with one row per node (``tree, node, feature,
threshold, left, right, missing_left, value, cover``).  A row goes left
when its value is at most the threshold; a missing value follows
``missing_left``.  The margin is the sum of the reached leaf values and
the default probability is its logistic transform.

Damaged rows are read leniently: a node is inner only when it has both
children; any other node is a leaf and a leaf without a value adds 0; an
inner node without a feature sees a missing value; a missing
``missing_left`` sends missing values right; a child id with no node row
behaves as a leaf adding 0.

The node table is a model, not data: its size is checked before it is
brought to the Spark driver, and it is compiled into nested ``CASE``
expressions, one per tree, so scoring is a narrow projection inside
whole-stage codegen with no Python worker and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import quote_name, sql_double

# A node table larger than this is refused rather than collected.
MAX_MODEL_NODES = 500_000


@dataclass(frozen=True)
class Node:
    tree: int
    node: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    missing_left: bool
    value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None


@dataclass
class TreeEnsemble:
    """An additive ensemble of binary trees, keyed by tree id and node id."""

    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @classmethod
    def from_rows(cls, rows) -> "TreeEnsemble":
        model = cls()
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else dict(r)
            left, right = d.get("left"), d.get("right")
            inner = left is not None and right is not None
            value = d.get("value")
            node = Node(int(d["tree"]), int(d["node"]), d.get("feature") if inner else None,
                        d.get("threshold") if inner else None,
                        int(left) if inner else None, int(right) if inner else None,
                        bool(d.get("missing_left")) if inner else False,
                        None if inner else float(value if value is not None else 0.0),
                        float(d["cover"]) if d.get("cover") is not None else 0.0)
            model.trees.setdefault(node.tree, {}).setdefault(node.node, node)
        model._close_dangling()
        model.validate()
        return model

    def _close_dangling(self) -> None:
        """Give every child id without a node row an empty leaf adding 0."""
        for tid, nodes in self.trees.items():
            missing = {c for n in nodes.values() if not n.is_leaf for c in (n.left, n.right)
                       if c not in nodes}
            for c in missing:
                nodes[c] = Node(tid, c, None, None, None, None, False, 0.0, 0.0)
            if 0 not in nodes:
                nodes[0] = Node(tid, 0, None, None, None, None, False, 0.0, 0.0)

    @classmethod
    def from_dataframe(cls, nodes: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> "TreeEnsemble":
        """Load a node table; repeated node rows collapse to one.

        The table is read with a row cap one above ``max_nodes`` so an
        oversized model fails before it reaches the driver; copies of a node
        are dropped while building the trees (no shuffle for a tiny table).
        """
        cols = nodes.select("tree", "node", "feature", "threshold", "left", "right",
                            "missing_left", "value", "cover")
        rows = cols.limit(max_nodes + 1).collect()
        if len(rows) > max_nodes:
            raise ValueError(f"model has more than {max_nodes} nodes; refusing to collect it")
        return cls.from_rows(rows)

    def validate(self) -> None:
        """Every tree must be a tree: no node reachable twice from the root."""
        for tid, nodes in self.trees.items():
            seen: set[int] = set()
            stack = [0]
            while stack:
                nid = stack.pop()
                if nid in seen:
                    raise ValueError(f"tree {tid} reaches node {nid} twice; not a tree")
                seen.add(nid)
                n = nodes[nid]
                if not n.is_leaf:
                    stack += [n.left, n.right]

    @property
    def features(self) -> list[str]:
        """Distinct features tested anywhere in the model, sorted by name."""
        return sorted({n.feature for t in self.trees.values() for n in t.values()
                       if not n.is_leaf and n.feature is not None})

    @property
    def node_count(self) -> int:
        return sum(len(t) for t in self.trees.values())

    # ----- scoring -------------------------------------------------------

    @staticmethod
    def goes_left(node: Node, x: Column) -> Column:
        """Never-NULL branch condition of an inner node."""
        thr = F.lit(node.threshold).cast("double")
        if node.missing_left:
            return x.isNull() | F.coalesce(x <= thr, F.lit(False))
        return x.isNotNull() & F.coalesce(x <= thr, F.lit(False))

    @staticmethod
    def _goes_left_sql(node: Node, x: str) -> str:
        if node.threshold is None:
            return f"({x} IS NULL)" if node.missing_left else "false"
        thr = sql_double(node.threshold)
        if node.missing_left:
            return f"({x} IS NULL OR {x} <= {thr})"
        return f"({x} IS NOT NULL AND {x} <= {thr})"

    def tree_sql(self, tree: int, value_of: Callable[[str], str] | None = None) -> str:
        """One tree as a nested SQL ``CASE``; ``value_of`` maps a feature to SQL."""
        value_of = value_of or quote_name
        nodes = self.trees[tree]

        def build(nid: int) -> str:
            n = nodes[nid]
            if n.is_leaf:
                return sql_double(n.value)
            if n.feature is None:
                return build(n.left if n.missing_left else n.right)
            cond = self._goes_left_sql(n, value_of(n.feature))
            return f"CASE WHEN {cond} THEN {build(n.left)} ELSE {build(n.right)} END"

        return build(0)

    def margin_sql(self, value_of: Callable[[str], str] | None = None) -> str:
        """Sum of reached leaf values as SQL text.

        The per-tree outputs are gathered in an array and summed with
        ``aggregate`` (in tree order, starting from 0).  Generated code for an
        array constructor is split into one method per element group, so a
        model of any size stays below the JVM's 64 KB method limit and keeps
        running as compiled code; one flat sum of all trees would not.
        """
        terms = [self.tree_sql(t, value_of) for t in sorted(self.trees)]
        if not terms:
            return "CAST(0 AS DOUBLE)"
        return ("aggregate(array(" + ", ".join(terms) + "), CAST(0 AS DOUBLE), "
                "(acc, x) -> acc + x)")

    def margin_column(self, value_of: Callable[[str], str] | None = None) -> Column:
        """The margin as one Column, built from SQL text in a single call.

        Building the same expression through thousands of ``F.when`` calls
        costs a gateway round trip per node; parsing one string does not.
        ``value_of`` maps a feature name to a SQL expression (default: the
        backtick-quoted column of that name).
        """
        return F.expr(self.margin_sql(value_of))

    # ----- local evaluation, used by tests and model export checks -------

    def margin_of(self, values: dict[str, float | None]) -> float:
        total = 0.0
        for nodes in self.trees.values():
            n = nodes[0]
            while not n.is_leaf:
                x = values.get(n.feature) if n.feature is not None else None
                if x is None:
                    left = n.missing_left
                else:
                    left = n.threshold is not None and x <= n.threshold
                n = nodes[n.left if left else n.right]
            total += n.value
        return total
