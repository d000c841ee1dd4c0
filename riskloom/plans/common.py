"""Building blocks shared by the batch jobs: model loading, scaling and scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import (DECISION_THRESHOLD, col_of, decision_label,
                                        finite, probability_percent,
                                        refuse_flag, risk_band, sigmoid, whole_key)
from riskloom.operators.scaling import FeatureRange, fit_ranges, load_ranges, scaled_column
from riskloom.operators.trees import TreeEnsemble
from riskloom.sources.tables import read_client_features, read_table


def load_model(spark: SparkSession, source: str) -> TreeEnsemble:
    """The fixed model of ``source``'s ``model_nodes`` table."""
    return TreeEnsemble.from_dataframe(read_table(spark, source, "model_nodes"))


def client_key(df: DataFrame) -> Column:
    """The clean table's double key as a long."""
    return whole_key(col_of("SK_ID_CURR"))


def first_row_per_client(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per client key: the row with the smallest ``index``.

    An aggregation rather than a window: ``min_by`` combines map-side, so a
    key holding a large share of the rows never lands whole in one task.
    """
    payload = F.struct(*[col_of(c).alias(c) for c in columns])
    return (df.withColumn("__key", client_key(df))
            .groupBy("__key")
            .agg(F.min_by(payload, F.col("index")).alias("__row"))
            .select(F.col("__key").alias("SK_ID_CURR"), "__row.*"))


@dataclass
class ScoringContext:
    """Everything needed to score the clean table: model and fitted ranges."""

    model: TreeEnsemble
    ranges: dict[str, FeatureRange]
    threshold: float = DECISION_THRESHOLD

    def scaled(self, name: str) -> Column:
        return scaled_column(name, self.ranges.get(name))

    def margin(self, value_of=None) -> Column:
        """Margin over columns already holding scaled inputs (named as features).

        Scale in one projection first (:meth:`scaled_inputs`), then score in
        the next: the trees then compare plain column values and the
        generated code stays small.
        """
        return self.model.margin_column(value_of)

    def scaled_inputs(self, columns: list[str]) -> list[Column]:
        """Every model feature scaled, aliased by its name."""
        present = set(columns)
        return [(self.scaled(f) if f in present else F.lit(None).cast("double")).alias(f)
                for f in self.model.features]


def scoring_context(spark: SparkSession, source: str, clients: DataFrame | None = None,
                    threshold: float = DECISION_THRESHOLD, statistics: str | None = None) -> ScoringContext:
    """Load the model and fit min/max of its features over all clean rows.

    With ``statistics``, a table of saved scaler statistics, nothing is fitted.
    """
    model = load_model(spark, source)
    if statistics:
        return ScoringContext(model, load_ranges(spark, statistics), threshold)
    clients = clients if clients is not None else read_client_features(spark, source)
    present = [f for f in model.features if f in clients.columns]
    ranges = fit_ranges(clients, present)
    return ScoringContext(model, ranges, threshold)


def scored_rows(spark: SparkSession, source: str, threshold: float = DECISION_THRESHOLD,
                extra: list[str] | None = None, one_per_client: bool = False,
                ctx: ScoringContext | None = None, clients: DataFrame | None = None) -> DataFrame:
    """Every clean-table row (or its first row per client) with model outputs.

    ``clients`` replaces the clean table of ``source``.  Rows are scored where
    they are read; picking one per client then shuffles a few columns only.

    Columns: ``SK_ID_CURR`` (long), ``index``, any ``extra`` columns,
    ``margin``, ``proba_classe_0``, ``proba_classe_1``, ``y_pred``,
    ``probability_percent``, ``decision``, ``risk_band``.
    """
    clients = clients if clients is not None else read_client_features(spark, source)
    ctx = ctx or scoring_context(spark, source, clients, threshold)
    extra = extra or []
    scaled = clients.select(client_key(clients).alias("SK_ID_CURR"), "index", *[col_of(c) for c in extra],
                            *ctx.scaled_inputs(clients.columns))
    with_margin = scaled.select("SK_ID_CURR", "index", *[col_of(c) for c in extra],
                                ctx.margin().alias("margin"))
    if one_per_client:
        with_margin = with_margin.groupBy("SK_ID_CURR").agg(
            *[F.min_by(col_of(c), F.col("index")).alias(c) for c in ["index", *extra, "margin"]])
    p1 = sigmoid(F.col("margin"))
    probs = with_margin.select("*", (F.lit(1.0) - p1).alias("proba_classe_0"),
                               p1.alias("proba_classe_1"))
    y = refuse_flag(F.col("proba_classe_1"), ctx.threshold)
    return probs.select(
        "*", y.alias("y_pred"),
        probability_percent(F.col("proba_classe_1")).alias("probability_percent"),
        decision_label(y).alias("decision"),
        risk_band(F.col("proba_classe_1")).alias("risk_band"))


def labelled_first_rows(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Keep clients whose (first-row) label is 0 or 1; adds ``TARGET`` as int."""
    t = finite(col_of(label))
    return df.where(t.isin(0.0, 1.0)).withColumn("TARGET", t.cast("int"))
