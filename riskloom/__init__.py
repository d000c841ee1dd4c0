"""riskloom: credit-risk scoring, explanation and monitoring as Spark jobs.

The package turns loan applications, credit histories and a tree-ensemble
model stored as a node table into scored, explained and monitored
portfolios.  Every job is a DataFrame plan: scans are pruned and filtered
at the Parquet reader, per-client work stays inside whole-stage codegen,
and only fitted state (scaler statistics, vocabularies, the model) ever
reaches the Spark driver.

Layout:

* ``sources``   -- typed table readers and the JSON request/response codecs
* ``functions`` -- Column-level helpers (finite masking, bands, decisions)
* ``operators`` -- reusable DataFrame operators (scaling, tree scoring,
  Shapley attributions, history aggregates, profiling, evaluation, drift)
* ``plans``     -- the batch jobs, each a function of a session and a
  folder of tables
* ``streaming`` -- Structured Streaming jobs over the request and
  response logs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python tasks.

    The few Arrow-batched steps (Shapley lookups, isotonic fits) run
    package code on executors; pickling it by value means executors need
    only numpy and pandas, not an installed copy of this package.
    """
    try:
        from pyspark import cloudpickle
        import sys
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
