"""Train the boosted-tree default model with MLlib and export it as a node table.

Training data: labelled clients (first row per key, label 0 or 1) with
every clean feature min-max scaled over all rows.  MLlib trees do not
route missing values, so a missing scaled value is replaced by -1, below
every split threshold MLlib can choose on [0, 1] data; the exported nodes
therefore send missing values left, and scoring the node table with the
usual rules reproduces MLlib's probabilities.

The export reads the model's own saved node data (a Parquet table under
``data/``) with DataFrame operations: node ids are preorder ids with the
root at 0, a split sends ``x <= threshold`` left, and MLlib's logistic
probability is ``sigmoid(2 * sum(weight * leaf))``, so each exported leaf
value is ``2 * tree weight * prediction`` in log-odds.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import DECISION_THRESHOLD, feature_columns, quote_name, sigmoid
from riskloom.operators.evaluation import roc_auc
from riskloom.operators.ranking import positions
from riskloom.operators.scaling import fit_ranges, save_ranges, scaled_sql
from riskloom.operators.trees import TreeEnsemble
from riskloom.plans.common import first_row_per_client, labelled_first_rows
from riskloom.session import new_run_location
from riskloom.sources.tables import SCHEMAS, read_client_features, read_table

# Value given to a missing scaled feature before training (below [0, 1]).
MISSING_SENTINEL = -1.0

# Boosting settings: shallow trees; deeper ones overfit portfolios of a few hundred labelled clients.
TREES, DEPTH, STEP = 200, 1, 0.1

# Clients that are worth a task of their own while a tree is grown, and the most that one task takes.
FEWEST_PER_TASK, MOST_PER_TASK = 20_000, 200_000

# Settings tried when the model is refreshed: depth, trees and step size.
CANDIDATES = ((1, 200, 0.1), (1, 80, 0.2), (2, 50, 0.1))


def training_frame(spark: SparkSession, source: str, seed: int, folds: int = 5):
    """Labelled clients with scaled features, a fold number 1..folds and the scaler state.

    Folds are assigned by exact position in a seeded hash order, so fold
    sizes differ by at most one client and the same seed gives the same folds.
    """
    clients = read_client_features(spark, source)
    feats = feature_columns(clients.columns)
    ranges = fit_ranges(clients, feats)
    firsts = labelled_first_rows(first_row_per_client(clients, ["index", "TARGET", *feats]))
    scaled = firsts.selectExpr(
        "SK_ID_CURR", "CAST(TARGET AS DOUBLE) AS label",
        *[f"coalesce({scaled_sql(quote_name(f), ranges.get(f))}, {MISSING_SENTINEL!r}D) AS "
          f"{quote_name(f)}" for f in feats])
    keyed = scaled.withColumn("__draw", F.xxhash64(F.lit(seed), F.col("SK_ID_CURR")))
    ranked = positions(keyed, [], ["__draw", "SK_ID_CURR"], "__pos")
    with_fold = ranked.withColumn("fold", ((F.col("__pos") - 1) % folds + 1).cast("int")) \
        .drop("__draw", "__pos")
    return with_fold, feats, ranges


def spread_for_boosting(data: DataFrame) -> DataFrame:
    """``data``, kept, in as many partitions as boosting can use.

    Every tree runs jobs over all partitions, so small ones cost more to start
    than to work through.
    """
    rows = data.count()
    tasks = min(-(-rows // FEWEST_PER_TASK), data.sparkSession.sparkContext.defaultParallelism)
    return data.repartition(max(1, tasks, -(-rows // MOST_PER_TASK)), "SK_ID_CURR").persist()


def at_once(spark: SparkSession, train: Callable, models: Iterable) -> list:
    """``train`` of each of ``models``, run side by side: a tree's short jobs leave most of a cluster idle."""
    models = list(models)
    with ThreadPool(max(1, len(models))) as pool:
        return pool.map(inheritable_thread_target(spark)(train), models, chunksize=1)


def _fit(train: DataFrame, feats: list[str], seed: int, trees: int, depth: int, step: float):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=seed,
                        maxIter=trees, maxDepth=depth, stepSize=step)
    # Every job of every tree carries the plan of its input; a checkpoint has none.
    return assembler, gbt.fit(assembler.transform(train).select("label", "features").checkpoint())


def export_nodes(spark: SparkSession, model, feats: list[str], path: str) -> DataFrame:
    """Write the MLlib model under ``path/mllib`` and return its node table."""
    model.write().save(f"{path}/mllib")
    data = spark.read.parquet(f"{path}/mllib/data")
    weights = spark.createDataFrame(list(enumerate(float(w) for w in model.treeWeights)),
                                    "treeID int, weight double")
    names = F.array(*[F.lit(f) for f in feats])
    n = F.col("nodeData")
    leaf = n["leftChild"] < 0
    nodes = data.join(F.broadcast(weights), "treeID").select(
        F.col("treeID").cast("int").alias("tree"), n["id"].cast("int").alias("node"),
        F.when(~leaf, F.element_at(names, n["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(~leaf, F.element_at(n["split"]["leftCategoriesOrThreshold"], 1)).alias("threshold"),
        F.when(~leaf, n["leftChild"].cast("int")).alias("left"),
        F.when(~leaf, n["rightChild"].cast("int")).alias("right"),
        F.when(~leaf, F.lit(True)).alias("missing_left"),
        F.when(leaf, F.lit(2.0) * F.col("weight") * n["prediction"]).alias("value"),
        n["rawCount"].cast("double").alias("cover"))
    return nodes.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["model_nodes"].fields])


def train_default_model(spark: SparkSession, source: str, seed: int = 42,
                        output: str | None = None, threshold: float = DECISION_THRESHOLD,
                        trees: int = TREES, depth: int = DEPTH, step: float = STEP) -> DataFrame:
    """Train on four fifths of the labelled clients and export the node table.

    Writes, under ``output`` (a fresh folder in the shared storage root
    when not given): ``model_nodes`` (the node table), ``features`` (the
    ordered feature list), ``scaler_statistics``, ``parameters`` (cut-off,
    seed, settings) and ``report`` with the held-out ROC AUC and the
    largest gap between MLlib's probabilities and the node table's.
    """
    out = (output or new_run_location(spark, "train_default_model")).rstrip("/")
    data, feats, ranges = training_frame(spark, source, seed)
    data = spread_for_boosting(data)
    train, test = data.where("fold <> 1"), data.where("fold = 1")
    assembler, model = _fit(train, feats, seed, trees, depth, step)
    nodes = export_nodes(spark, model, feats, out)
    nodes.coalesce(1).write.mode("errorifexists").parquet(f"{out}/model_nodes")
    nodes = spark.read.parquet(f"{out}/model_nodes")
    spark.createDataFrame(list(enumerate(feats, start=1)), "position int, feature string") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}/features")
    save_ranges(spark, ranges, f"{out}/scaler_statistics")

    ensemble = TreeEnsemble.from_dataframe(nodes)
    scored = model.transform(assembler.transform(test)).select(
        "SK_ID_CURR", "label",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("p_mllib"),
        sigmoid(ensemble.margin_column()).alias("p_nodes"))
    scored = scored.persist()
    auc = roc_auc(scored, "p_nodes", "label")
    gap = scored.agg(F.max(F.abs(F.col("p_mllib") - F.col("p_nodes")))).collect()[0][0]
    scored.unpersist()
    report = [(auc, float(gap) if gap is not None else None, test.count(), train.count())]
    data.unpersist()
    spark.createDataFrame(report, "holdout_auc double, max_probability_gap double, "
                                  "holdout_clients long, training_clients long") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}/report")
    params = json.dumps({"seed": seed, "threshold": threshold, "trees": trees, "depth": depth, "step": step})
    spark.createDataFrame([(params,)], "parameters string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{out}/parameters")
    return nodes


def cross_validate_model(spark: SparkSession, source: str, seed: int = 42,
                         folds: int = 5, trees: int = TREES, depth: int = DEPTH,
                         step: float = STEP) -> DataFrame:
    """Train and test once per fold; ROC AUC and log loss of each held-out fold."""
    data, feats, _ = training_frame(spark, source, seed, folds)
    data = spread_for_boosting(data)
    total = data.count()

    def held_out(k: int) -> tuple:
        train, test = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        assembler, model = _fit(train, feats, seed, trees, depth, step)
        scored = model.transform(assembler.transform(test)).select(
            "label", F.element_at(vector_to_array(F.col("probability")), 2).alias("p"))
        p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
        loss = F.when(F.col("label") == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("d"),
                           F.avg(loss).alias("logloss")).collect()[0]
        return (k, total - int(stats.n), int(stats.n), int(stats.d or 0),
                roc_auc(scored, "p", "label"), stats.logloss)

    rows = at_once(spark, held_out, range(1, folds + 1))
    data.unpersist()
    schema = T.StructType([T.StructField("fold", T.IntegerType()),
                           T.StructField("n_train", T.LongType()),
                           T.StructField("n_test", T.LongType()),
                           T.StructField("defaulters_test", T.LongType()),
                           T.StructField("auc", T.DoubleType()),
                           T.StructField("logloss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


TRIALS_SCHEMA = ("candidate string, max_depth int, trees int, step_size double, n_train long, n_validation long, "
                 "n_test long, defaulters_test long, validation_auc double, test_auc double, chosen boolean, "
                 "promoted boolean")


def refresh_default_model(spark: SparkSession, source: str, seed: int = 42,
                          candidates: tuple[tuple[int, int, float], ...] = CANDIDATES,
                          output: str | None = None) -> DataFrame:
    """Train ``candidates``, record every trial, promote the best if it beats the current model.

    Three fifths of the labelled clients train, one fifth picks the candidate
    and the last decides whether it replaces the model of ``source``.  Writes,
    under ``output``: ``trials``, ``scaler_statistics``, every candidate's
    model and, if one is promoted, its node table as ``model_nodes``.
    """
    out = (output or new_run_location(spark, "refresh_default_model")).rstrip("/")
    data, feats, ranges = training_frame(spark, source, seed)
    data = spread_for_boosting(data)
    train, validation, test = data.where("fold <= 3"), data.where("fold = 4"), data.where("fold = 5")
    save_ranges(spark, ranges, f"{out}/scaler_statistics")

    def auc(nodes: DataFrame, rows: DataFrame) -> float | None:
        margin = TreeEnsemble.from_dataframe(nodes).margin_column(
            lambda f: f"nullif({quote_name(f)}, {MISSING_SENTINEL!r}D)" if f in feats else "CAST(NULL AS DOUBLE)")
        return roc_auc(rows.select("label", sigmoid(margin).alias("p")), "p", "label")

    settings = {f"depth {depth}, {trees} trees, step {step}": (depth, trees, float(step))
                for depth, trees, step in candidates}

    def trained(name: str) -> DataFrame:
        depth, trees, step = settings[name]
        _, model = _fit(train, feats, seed, trees, depth, step)
        return export_nodes(spark, model, feats, f"{out}/candidates/{name.replace(', ', '-').replace(' ', '_')}")

    models = {"current": read_table(spark, source, "model_nodes"),
              **dict(zip(settings, at_once(spark, trained, settings)))}
    settings["current"] = (None, None, None)
    picked = {name: auc(nodes, validation) for name, nodes in models.items()}
    chosen = min(models.keys() - {"current"}, key=lambda name: (-(picked[name] or 0.0), name))
    final = {name: auc(models[name], test) for name in ("current", chosen)}
    promoted = final[chosen] is not None and final[chosen] > final["current"]
    if promoted:
        models[chosen].coalesce(1).write.mode("errorifexists").parquet(f"{out}/model_nodes")
    sizes = (train.count(), validation.count(), test.count(), test.where("label = 1").count())
    data.unpersist()
    trials = spark.createDataFrame(
        [(name, *settings[name], *sizes, picked[name], final.get(name), name == chosen, name == chosen and promoted)
         for name in models], TRIALS_SCHEMA)
    trials.coalesce(1).write.mode("errorifexists").parquet(f"{out}/trials")
    return trials
