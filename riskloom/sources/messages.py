"""The scoring service's JSON messages as Column expressions.

A request payload is ``{feature: {row label: value}}``; a response body is
``{"prediction": {"y_pred": {label: y}}, "probability": {"proba_classe_0":
{label: p0}, "proba_classe_1": {label: p1}}}``.  Parsing uses Spark's
variant type (``try_parse_json``): a malformed text gives NULL instead of
failing the job, and the parsed value is cast to maps of maps, which also
checks the shape (a member that is not an object becomes NULL).  Every
helper is row-local, so the same expressions serve batch and streaming
jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import quote_name, sql_string

# Variant types that hold a JSON number.
_NUMERIC = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def numeric_sql(v: str) -> str:
    """SQL text: the variant ``v`` as a double when it holds a JSON number, else NULL."""
    kind = f"schema_of_variant({v})"
    return (f"(CASE WHEN {kind} IN {_NUMERIC} OR {kind} LIKE 'DECIMAL%' "
            f"THEN try_variant_get({v}, '$', 'double') END)")


def payload_members(payload: str) -> Column:
    """``map<feature, map<label, variant>>`` of the payload column; NULL when not well formed.

    Well formed means: valid JSON, an object, and every member an object.
    """
    m = (f"try_variant_get(try_parse_json({quote_name(payload)}), '$', "
         f"'map<string, map<string, variant>>')")
    return F.expr(f"CASE WHEN forall(map_values({m}), x -> x IS NOT NULL) THEN {m} END")


def payload_labels(members: str) -> Column:
    """Distinct row labels across all members, in order of first appearance in the map."""
    return F.expr(f"array_distinct(flatten(transform(map_values({members}), x -> map_keys(x))))")


def labels_in_text_order(members: str, payload: str) -> Column:
    """Distinct labels ordered by where they first appear in the payload text."""
    labels = f"array_distinct(flatten(transform(map_values({members}), x -> map_keys(x))))"
    pos = "instr({p}, concat('\"', {l}, '\"'))"
    a = pos.format(p=quote_name(payload), l="a")
    b = pos.format(p=quote_name(payload), l="b")
    return F.expr(f"array_sort({labels}, (a, b) -> CASE WHEN {a} < {b} THEN -1 "
                  f"WHEN {a} > {b} THEN 1 ELSE 0 END)")


def feature_value_sql(members: str, feature: str, label: str) -> str:
    """SQL text: the numeric value of ``feature`` for ``label``, NULL if absent or not a number."""
    v = f"element_at(element_at({members}, {sql_string(feature)}), {label})"
    return numeric_sql(v)


def response_maps(body: str) -> dict[str, Column]:
    """The three label maps of a response body (NULL when absent or not objects)."""
    v = f"try_parse_json({quote_name(body)})"
    out = {}
    for name, path in (("y_pred", "$.prediction.y_pred"),
                       ("proba_classe_0", "$.probability.proba_classe_0"),
                       ("proba_classe_1", "$.probability.proba_classe_1")):
        out[name] = F.expr(f"try_variant_get({v}, '{path}', 'map<string, variant>')")
    return out


def encode_request_sql(features: list[str], key: str, value_sql) -> str:
    """SQL text of a request payload with one member per feature for row label ``key``.

    ``value_sql(feature)`` gives each value's SQL text; values are rounded
    half-to-even to 10 decimals and NULL stays ``null``.
    """
    names = ", ".join(sql_string(f) for f in features)
    inner = ", ".join(f"map({key}, bround({value_sql(f)}, 10))" for f in features)
    return f"to_json(map_from_arrays(array({names}), array({inner})))"
