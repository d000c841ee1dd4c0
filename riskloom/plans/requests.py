"""Batch jobs over the scoring service's request and response logs.

Requests can be delivered more than once, and deliveries may differ; a
request is identified by its ``request_id``, and its earliest delivery
counts.  That is a grouped aggregation, combined map-side.  Payload decoding and scoring are
row-local expressions (see ``riskloom.sources.messages``), shared with the
streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import (DECISION_THRESHOLD, feature_columns, label_key,
                                        quote_name, refuse_flag, sigmoid, utc_day)
from riskloom.operators.scaling import fit_ranges, scaled_sql
from riskloom.operators.trees import TreeEnsemble
from riskloom.plans.common import load_model
from riskloom.sources.messages import (encode_request_sql, feature_value_sql, labels_in_text_order,
                                       numeric_sql, payload_labels, payload_members, response_maps)
from riskloom.sources.tables import read_client_features, read_table


def _arrival() -> Column:
    """What deliveries of a request are ordered by; the first one counts."""
    return F.struct("received_at", "sent_at", "payload", "source")


def earliest_delivery(rows: DataFrame) -> DataFrame:
    """The row of each request's earliest delivery (ties: earliest sent, then smallest payload)."""
    others = [c for c in rows.columns if c != "request_id"]
    return rows.groupBy("request_id").agg(F.min_by(F.struct(*others), _arrival()).alias("first")).select(
        "request_id", "first.*")


def first_deliveries(requests: DataFrame) -> DataFrame:
    """``earliest_delivery`` of each request, with the number of its deliveries and the last arrival."""
    return (requests.groupBy("request_id")
            .agg(F.min(_arrival()).alias("r"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max("received_at").alias("last_received_at"))
            .select("request_id", "r.*", "deliveries", "last_received_at"))


def with_members(requests: DataFrame) -> DataFrame:
    """Add ``members`` (decoded payload, NULL when malformed) and ``labels``.

    Of members with equal names the last counts, as usual for JSON; Spark
    takes such a payload for malformed unless the session allows it.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.withColumn("members", payload_members("payload")) \
        .withColumn("labels", payload_labels("members"))


def request_rows(decoded: DataFrame, model: TreeEnsemble, keep: list[str]) -> DataFrame:
    """One row per well-formed request and distinct row label with the model's inputs.

    Feature values are used as sent; a feature absent, NULL or not a number
    for the label is missing.
    """
    rows = decoded.where(F.col("members").isNotNull()).select(
        *keep, "members", F.posexplode("labels").alias("label_pos", "row_label"))
    return rows.selectExpr(*[quote_name(k) for k in keep], "label_pos", "row_label",
                           *[f"{feature_value_sql('members', f, 'row_label')} AS {quote_name(f)}"
                             for f in model.features])


def score_request_rows(rows: DataFrame, model: TreeEnsemble, keep: list[str],
                       threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Margin, class probabilities and decision for decoded request rows."""
    p1 = sigmoid(model.margin_column())
    scored = rows.select(*keep, "label_pos", "row_label", p1.alias("proba_classe_1"))
    return scored.select(
        *keep, "label_pos", "row_label", label_key(F.col("row_label")).alias("SK_ID_CURR"),
        (F.lit(1.0) - F.col("proba_classe_1")).alias("proba_classe_0"), "proba_classe_1",
        refuse_flag(F.col("proba_classe_1"), threshold).alias("y_pred"))


def scored_requests(spark: SparkSession, source: str,
                    threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Every well-formed request (once) scored per row label, as a batch."""
    model = load_model(spark, source)
    reqs = with_members(first_deliveries(read_table(spark, source, "score_requests")))
    keep = ["request_id", "received_at", "sent_at", "source", "payload"]
    return score_request_rows(request_rows(reqs, model, keep), model, keep, threshold)


# ----- requests -------------------------------------------------------------------

def decode_score_requests(spark: SparkSession, source: str) -> DataFrame:
    """Long feature rows per request, member and row label of well-formed payloads."""
    reqs = with_members(first_deliveries(read_table(spark, source, "score_requests")))
    return (reqs.where(F.col("members").isNotNull())
            .select("request_id", "received_at", F.explode("members").alias("feature", "labels_map"))
            .select("request_id", "received_at", "feature",
                    F.explode("labels_map").alias("row_label", "v"))
            .selectExpr("request_id", "received_at", "feature", "row_label",
                        f"{numeric_sql('v')} AS value"))


def validate_score_requests(spark: SparkSession, source: str,
                            quarantine: str | None = None) -> DataFrame:
    """Per request: malformed, empty or ok, with counts of feature problems.

    Malformed requests are written to ``quarantine`` when given.
    """
    model = load_model(spark, source)
    reqs = with_members(first_deliveries(read_table(spark, source, "score_requests")))
    feats = "array(" + ", ".join(f"'{f}'" for f in model.features) + ")"
    model_members = f"map_filter(members, (k, v) -> array_contains({feats}, k))"
    entries = f"flatten(transform(map_values({model_members}), x -> map_values(x)))"
    numeric = numeric_sql("e")
    out = reqs.selectExpr(
        "request_id",
        "CASE WHEN members IS NULL THEN 'malformed' WHEN size(labels) = 0 THEN 'empty' "
        "ELSE 'ok' END AS status",
        "members", "labels", f"{model_members} AS mm", f"{entries} AS entries")
    ok = F.col("status") == "ok"
    result = out.select(
        "request_id", "status",
        F.when(F.col("status") == "malformed", None)
         .otherwise(F.size("labels")).cast("int").alias("n_rows"),
        F.when(ok, F.expr(f"size(array_except({feats}, map_keys(members)))")).cast("int").alias("missing"),
        F.when(ok, F.expr(f"size(array_except(map_keys(members), {feats}))")).cast("int").alias("unknown"),
        F.when(ok, F.expr(f"size(filter(entries, e -> {numeric} IS NULL))")).cast("int")
         .alias("null_values"),
        F.when(ok, F.expr(f"size(filter(entries, e -> {numeric} < 0 OR {numeric} > 1))")).cast("int")
         .alias("out_of_range"))
    if quarantine:
        bad = reqs.where(F.col("members").isNull()).select(
            "request_id", "received_at", "sent_at", "source", "payload",
            F.lit("malformed payload").alias("reason"))
        bad.write.mode("errorifexists").parquet(quarantine)
    return result


def encode_score_requests(spark: SparkSession, source: str) -> DataFrame:
    """One JSON request payload per clean-table row, from its scaled features."""
    clients = read_client_features(spark, source)
    feats = feature_columns(clients.columns)
    ranges = fit_ranges(clients, feats)
    key = "CAST(CAST(SK_ID_CURR AS BIGINT) AS STRING)"
    payload = encode_request_sql(feats, key, lambda f: scaled_sql(quote_name(f), ranges.get(f)))
    return clients.selectExpr("CAST(SK_ID_CURR AS BIGINT) AS SK_ID_CURR", "index",
                              f"{payload} AS payload")


def encode_score_responses(spark: SparkSession, source: str,
                           threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """The service's JSON response for every well-formed request with labels."""
    scored = scored_requests(spark, source, threshold)
    entry = F.struct("row_label", "y_pred", "proba_classe_0", "proba_classe_1")
    per = scored.groupBy("request_id").agg(F.collect_list(entry).alias("e"))
    body = F.expr(
        "to_json(named_struct("
        "'prediction', named_struct('y_pred', map_from_entries(transform(e, x -> struct(x.row_label, x.y_pred)))), "
        "'probability', named_struct("
        "'proba_classe_0', map_from_entries(transform(e, x -> struct(x.row_label, x.proba_classe_0))), "
        "'proba_classe_1', map_from_entries(transform(e, x -> struct(x.row_label, x.proba_classe_1))))))")
    return per.select("request_id", body.alias("body"))


# ----- responses ------------------------------------------------------------------

def usable_response() -> Column:
    """A status-200 response whose body holds predictions and both probabilities."""
    maps = response_maps("body")
    return F.coalesce((F.col("status") == 200) & maps["y_pred"].isNotNull() & maps["proba_classe_0"].isNotNull()
                      & maps["proba_classe_1"].isNotNull(), F.lit(False))


def decoded_responses(responses: DataFrame) -> DataFrame:
    """Per response: one row per label of a good 200 body, or one error row."""
    maps = response_maps("body")
    df = responses.select("request_id", "responded_at", "status", "body",
                          maps["y_pred"].alias("yp"), maps["proba_classe_0"].alias("p0"),
                          maps["proba_classe_1"].alias("p1"))
    good = (F.col("status") == 200) & F.col("yp").isNotNull() & F.col("p0").isNotNull() \
        & F.col("p1").isNotNull()
    ok = df.where(good).select("request_id", "responded_at", "status", "p0", "p1",
                               F.explode("yp").alias("row_label", "y"))
    ok = ok.selectExpr(
        "request_id", "responded_at", "status", "row_label", f"{numeric_sql('y')} AS y_pred",
        f"{numeric_sql('element_at(p0, row_label)')} AS proba_classe_0",
        f"{numeric_sql('element_at(p1, row_label)')} AS proba_classe_1",
        "CAST(NULL AS STRING) AS error")
    bad = df.where(~good).select(
        "request_id", "responded_at", "status", F.lit(None).cast("string").alias("row_label"),
        *[F.lit(None).cast("double").alias(c) for c in ("y_pred", "proba_classe_0", "proba_classe_1")],
        F.col("body").alias("error"))
    return ok.unionByName(bad)


def decode_response_log(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Split the response log into per-label predictions and error rows.

    With ``output``, results go to ``output/results`` and errors to
    ``output/errors``.
    """
    decoded = decoded_responses(read_table(spark, source, "score_responses"))
    if output:
        out = output.rstrip("/")
        decoded.where("error IS NULL").drop("error").write.mode("errorifexists").parquet(f"{out}/results")
        decoded.where("error IS NOT NULL").select("request_id", "responded_at", "status", "error") \
            .write.mode("errorifexists").parquet(f"{out}/errors")
    return decoded


def request_response_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per request: how often and how it was answered, and the first answer's latency."""
    reqs = read_table(spark, source, "score_requests").groupBy("request_id").agg(
        F.min("received_at").alias("first_received_at"))
    resp = read_table(spark, source, "score_responses").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min(F.struct("responded_at", "status")).alias("first"),
        F.max(F.struct(F.col("responded_at"), (-F.col("status")).alias("neg"))).alias("last"),
        F.max((F.col("status") == 200).cast("int")).alias("ok"))
    j = reqs.join(resp, "request_id", "left")
    latency = F.expr("(unix_micros(first.responded_at) - unix_micros(first_received_at)) div 1000")
    return j.select(
        "request_id", "first_received_at",
        F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
        F.col("first.status").alias("first_status"), (-F.col("last.neg")).cast("int").alias("last_status"),
        latency.cast("long").alias("latency_ms"),
        F.coalesce(F.col("ok") == 1, F.lit(False)).alias("answered_ok"))


def response_latency_percentiles(spark: SparkSession, source: str,
                                 rank_error: float = 0.01) -> DataFrame:
    """Daily approximate 50th, 95th and 99th latency percentiles from mergeable sketches."""
    rec = request_response_reconciliation(spark, source).where("latency_ms IS NOT NULL")
    accuracy = int(round(10.0 / rank_error))
    per_day = rec.groupBy(utc_day(F.col("first_received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"))
    return per_day.select("day", "n", *[F.col("p")[i].cast("long").alias(n)
                                        for i, n in enumerate(("p50", "p95", "p99"))])


def approx_distinct_clients_per_source(spark: SparkSession, source: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Per day of sending and source: requests naming a client, approximate distinct clients."""
    reqs = with_members(first_deliveries(read_table(spark, source, "score_requests")))
    rows = (reqs.where(F.col("members").isNotNull())
            .select("request_id", "sent_at", "source", F.explode("labels").alias("row_label"))
            .select("request_id", utc_day(F.col("sent_at")).alias("day"), "source",
                    label_key(F.col("row_label")).alias("client"))
            .where(F.col("client").isNotNull()))
    return rows.groupBy("day", "source").agg(
        F.countDistinct("request_id").alias("requests"),
        F.approx_count_distinct("client", rsd).alias("clients"))


def shadow_score_comparison(spark: SparkSession, source: str,
                            threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Old service's logged probabilities against a fresh scoring, label by label.

    The service numbered the labels of a request 0, 1, ... in payload
    order; the request's labels are ordered by first appearance in the
    payload text to pair them.
    """
    model = load_model(spark, source)
    reqs = with_members(first_deliveries(read_table(spark, source, "score_requests")))
    reqs = reqs.withColumn("labels", labels_in_text_order("members", "payload"))
    keep = ["request_id"]
    scored = score_request_rows(request_rows(reqs, model, keep), model, keep, threshold) \
        .select("request_id", "row_label", F.col("label_pos").cast("string").alias("logged_label"),
                F.col("proba_classe_1").alias("rescored_p1"))
    # One response per request before its labels become rows; of two at one time, the greater body.
    latest = (read_table(spark, source, "score_responses").where(usable_response())
              .groupBy("request_id").agg(F.max(F.struct("responded_at", "body")).alias("last"))
              .select("request_id", "last.*", F.lit(200).alias("status")))
    logged = decoded_responses(latest).select(
        "request_id", F.col("row_label").alias("logged_label"), F.col("proba_classe_1").alias("logged_p1"))
    j = scored.join(logged, ["request_id", "logged_label"])
    t = F.lit(threshold)
    return j.select("request_id", "row_label", "logged_p1", "rescored_p1",
                    F.abs(F.col("logged_p1") - F.col("rescored_p1")).alias("abs_diff"),
                    ((F.col("logged_p1") >= t) == (F.col("rescored_p1") >= t)).alias("same_decision"))


# ----- the same results in plain SQL -----------------------------------------------------------
# What the reconciliation computes, as SQL over the log tables registered as
# views under their own names; the tests run it in DuckDB.

REQUEST_RESPONSE_RECONCILIATION_SQL = """
WITH r AS (SELECT request_id, min(received_at) AS first_received_at
           FROM score_requests GROUP BY request_id),
s AS (SELECT request_id, count(*) AS n_responses,
             arg_min(status, (responded_at, status)) AS first_status,
             arg_max(status, (responded_at, -status)) AS last_status,
             min(responded_at) AS first_responded_at,
             bool_or(status = 200) AS ok
      FROM score_responses GROUP BY request_id)
SELECT r.request_id, r.first_received_at, coalesce(s.n_responses, 0) AS n_responses,
       s.first_status, s.last_status,
       CAST(trunc((epoch_us(s.first_responded_at) - epoch_us(r.first_received_at)) / 1000.0)
            AS BIGINT) AS latency_ms,
       coalesce(s.ok, false) AS answered_ok
FROM r LEFT JOIN s USING (request_id)
"""

# Type names DuckDB's JSON reader gives numbers.
_JSON_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"

DECODE_SCORE_REQUESTS_SQL = f"""
WITH f AS (SELECT request_id, min(received_at) AS received_at,
                  arg_min(payload, (received_at, sent_at, payload)) AS payload
           FROM score_requests GROUP BY request_id),
valid AS (SELECT * FROM f WHERE json_valid(payload)),
good AS (
  SELECT * FROM valid
  WHERE json_type(payload) = 'OBJECT'
    AND coalesce(list_bool_and(list_transform(
          json_keys(payload), lambda k: json_type(payload, '$."' || k || '"') = 'OBJECT')), true)),
m AS (SELECT request_id, received_at, k AS feature, json_extract(payload, '$."' || k || '"') AS member
      FROM (SELECT *, unnest(json_keys(payload)) AS k FROM good)),
l AS (SELECT request_id, received_at, feature, lbl AS row_label,
             json_extract(member, '$."' || lbl || '"') AS v
      FROM (SELECT *, unnest(json_keys(member)) AS lbl FROM m))
SELECT request_id, received_at, feature, row_label,
       CASE WHEN json_type(v) IN {_JSON_NUMBER_TYPES} THEN v::DOUBLE END AS value
FROM l
"""

DECODE_RESPONSE_LOG_SQL = f"""
WITH r AS (
  SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN
              json_type(body, '$.prediction.y_pred') = 'OBJECT'
              AND json_type(body, '$.probability.proba_classe_0') = 'OBJECT'
              AND json_type(body, '$.probability.proba_classe_1') = 'OBJECT' END, false) AS good
  FROM score_responses),
labels AS (
  SELECT request_id, responded_at, status, body,
         unnest(json_keys(json_extract(body, '$.prediction.y_pred'))) AS row_label
  FROM r WHERE good),
vals AS (
  SELECT request_id, responded_at, status, row_label,
         json_extract(body, '$.prediction.y_pred."' || row_label || '"') AS y,
         json_extract(body, '$.probability.proba_classe_0."' || row_label || '"') AS p0,
         json_extract(body, '$.probability.proba_classe_1."' || row_label || '"') AS p1
  FROM labels)
SELECT request_id, responded_at, status, row_label,
       CASE WHEN json_type(y) IN {_JSON_NUMBER_TYPES} THEN y::DOUBLE END AS y_pred,
       CASE WHEN json_type(p0) IN {_JSON_NUMBER_TYPES} THEN p0::DOUBLE END AS proba_classe_0,
       CASE WHEN json_type(p1) IN {_JSON_NUMBER_TYPES} THEN p1::DOUBLE END AS proba_classe_1,
       CAST(NULL AS VARCHAR) AS error
FROM vals
UNION ALL
SELECT request_id, responded_at, status, NULL, NULL, NULL, NULL, body FROM r WHERE NOT good
"""

VALIDATE_SCORE_REQUESTS_SQL = f"""
WITH f AS (SELECT request_id, arg_min(payload, (received_at, sent_at, payload)) AS payload
           FROM score_requests GROUP BY request_id),
v AS (SELECT request_id, payload FROM f WHERE json_valid(payload)),
shape AS (
  SELECT f.request_id, v.payload,
         coalesce(json_type(v.payload) = 'OBJECT'
                  AND coalesce(list_bool_and(list_transform(json_keys(v.payload),
                      lambda k: json_type(v.payload, '$."' || k || '"') = 'OBJECT')), true),
                  false) AS ok
  FROM f LEFT JOIN v USING (request_id)),
model AS (SELECT DISTINCT feature FROM model_nodes WHERE feature IS NOT NULL),
mem AS (SELECT request_id, payload, unnest(json_keys(payload)) AS feature FROM shape WHERE ok),
entries AS (
  SELECT request_id, feature, lbl,
         json_extract(json_extract(payload, '$."' || feature || '"'), '$."' || lbl || '"') AS val
  FROM (SELECT *, unnest(json_keys(json_extract(payload, '$."' || feature || '"'))) AS lbl FROM mem)),
mcounts AS (
  SELECT request_id, count(*) FILTER (WHERE feature IN (SELECT feature FROM model)) AS known,
         count(*) FILTER (WHERE feature NOT IN (SELECT feature FROM model)) AS unknown
  FROM mem GROUP BY request_id),
ecounts AS (
  SELECT request_id, count(DISTINCT lbl) AS n_rows,
         count(*) FILTER (WHERE feature IN (SELECT feature FROM model)
                          AND json_type(val) NOT IN {_JSON_NUMBER_TYPES}) AS null_values,
         count(*) FILTER (WHERE feature IN (SELECT feature FROM model)
                          AND json_type(val) IN {_JSON_NUMBER_TYPES}
                          AND (val::DOUBLE < 0 OR val::DOUBLE > 1)) AS out_of_range
  FROM entries GROUP BY request_id),
j AS (
  SELECT s.request_id, s.ok, coalesce(e.n_rows, 0) AS n, m.known, m.unknown, e.null_values,
         e.out_of_range
  FROM shape s LEFT JOIN mcounts m USING (request_id) LEFT JOIN ecounts e USING (request_id))
SELECT request_id,
       CASE WHEN NOT ok THEN 'malformed' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(CASE WHEN ok THEN n END AS INTEGER) AS n_rows,
       CAST(CASE WHEN ok AND n > 0 THEN (SELECT count(*) FROM model) - coalesce(known, 0) END
            AS INTEGER) AS missing,
       CAST(CASE WHEN ok AND n > 0 THEN coalesce(unknown, 0) END AS INTEGER) AS unknown,
       CAST(CASE WHEN ok AND n > 0 THEN coalesce(null_values, 0) END AS INTEGER) AS null_values,
       CAST(CASE WHEN ok AND n > 0 THEN coalesce(out_of_range, 0) END AS INTEGER) AS out_of_range
FROM j
"""

# Requests decoded and scored with the values as sent, as SQL common table
# expressions: each request once (earliest delivery), then a recursive walk
# of every tree for every row label.
REQUEST_SCORING_CTES_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT * FROM model_nodes),
f AS (SELECT request_id, min(received_at) AS received_at, arg_min(payload, (received_at, sent_at, payload)) AS payload,
             arg_min(sent_at, (received_at, sent_at)) AS sent_at,
             arg_min(source, (received_at, sent_at, payload, source)) AS source
      FROM score_requests GROUP BY request_id),
valid AS (SELECT * FROM f WHERE json_valid(payload)),
good AS (
  SELECT * FROM valid
  WHERE json_type(payload) = 'OBJECT'
    AND coalesce(list_bool_and(list_transform(
          json_keys(payload), lambda k: json_type(payload, '$."' || k || '"') = 'OBJECT')), true)),
mem AS (SELECT request_id, payload, unnest(json_keys(payload)) AS feature FROM good),
entries AS (
  SELECT request_id, feature, lbl AS row_label,
         json_extract(json_extract(payload, '$."' || feature || '"'), '$."' || lbl || '"') AS val
  FROM (SELECT *, unnest(json_keys(json_extract(payload, '$."' || feature || '"'))) AS lbl FROM mem)),
vals AS (SELECT request_id, row_label, feature,
                CASE WHEN json_type(val) IN {_JSON_NUMBER_TYPES} THEN val::DOUBLE END AS x
         FROM entries),
labels AS (SELECT DISTINCT e.request_id, e.row_label, g.received_at, g.sent_at, g.source
           FROM entries e JOIN good g USING (request_id)),
walk(request_id, row_label, tree, node) AS (
  SELECT l.request_id, l.row_label, t.tree, 0
  FROM labels l, (SELECT DISTINCT tree FROM nodes) t
  UNION ALL
  SELECT w.request_id, w.row_label, w.tree,
         CASE WHEN (v.x IS NULL AND coalesce(n.missing_left, false)) OR v.x <= n.threshold
              THEN n."left" ELSE n."right" END
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  LEFT JOIN vals v ON v.request_id = w.request_id AND v.row_label = w.row_label
                  AND v.feature = n.feature
  WHERE n."left" IS NOT NULL AND n."right" IS NOT NULL),
margins AS (
  SELECT w.request_id, w.row_label, coalesce(sum(n.value), 0) AS margin
  FROM walk w LEFT JOIN nodes n ON n.tree = w.tree AND n.node = w.node
  WHERE n.node IS NULL OR n."left" IS NULL OR n."right" IS NULL
  GROUP BY w.request_id, w.row_label),
scored AS (
  SELECT l.request_id, l.row_label,
         CASE WHEN isfinite(TRY_CAST(l.row_label AS DOUBLE))
                   AND TRY_CAST(l.row_label AS DOUBLE) = floor(TRY_CAST(l.row_label AS DOUBLE))
              THEN CAST(TRY_CAST(l.row_label AS DOUBLE) AS BIGINT) END AS SK_ID_CURR,
         l.received_at, l.sent_at, l.source,
         1 - 1 / (1 + exp(-m.margin)) AS proba_classe_0, 1 / (1 + exp(-m.margin)) AS proba_classe_1,
         CAST(CASE WHEN 1 / (1 + exp(-m.margin)) >= 0.52 THEN 1 ELSE 0 END AS DOUBLE) AS y_pred
  FROM labels l JOIN margins m USING (request_id, row_label))
"""


SHADOW_SCORE_COMPARISON_SQL = REQUEST_SCORING_CTES_SQL + f""",
ordered AS (
  SELECT s.*, CAST(row_number() OVER (
           PARTITION BY s.request_id
           ORDER BY instr(g.payload, '"' || s.row_label || '"')) - 1 AS VARCHAR) AS logged_label
  FROM scored s JOIN good g USING (request_id)),
resp AS (
  SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) THEN
              json_type(body, '$.prediction.y_pred') = 'OBJECT'
              AND json_type(body, '$.probability.proba_classe_0') = 'OBJECT'
              AND json_type(body, '$.probability.proba_classe_1') = 'OBJECT' END, false) AS ok
  FROM score_responses),
latest AS (
  SELECT request_id, arg_max(body, (responded_at, body)) AS body FROM resp WHERE ok GROUP BY request_id),
logged AS (
  SELECT request_id, lbl AS logged_label,
         json_extract(body, '$.probability.proba_classe_1."' || lbl || '"') AS p
  FROM (SELECT *, unnest(json_keys(json_extract(body, '$.prediction.y_pred'))) AS lbl FROM latest))
SELECT o.request_id, o.row_label,
       CASE WHEN json_type(l.p) IN {_JSON_NUMBER_TYPES} THEN l.p::DOUBLE END AS logged_p1,
       o.proba_classe_1 AS rescored_p1,
       abs(CASE WHEN json_type(l.p) IN {_JSON_NUMBER_TYPES} THEN l.p::DOUBLE END - o.proba_classe_1)
           AS abs_diff,
       (CASE WHEN json_type(l.p) IN {_JSON_NUMBER_TYPES} THEN l.p::DOUBLE END >= 0.52)
           = (o.proba_classe_1 >= 0.52) AS same_decision
FROM ordered o JOIN logged l ON l.request_id = o.request_id AND l.logged_label = o.logged_label
"""
