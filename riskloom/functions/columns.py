"""Column expressions shared by the jobs, and the constants they encode.

Helpers return ``pyspark.sql.Column`` objects built from built-in
functions, or (the ``*_sql`` helpers) SQL text for expressions repeated
once per feature, which Spark parses in one call.  Either way the work
stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that identify a row or carry the label; every other column of the
# clean feature table is a model input.
NON_FEATURE_COLUMNS = ("TARGET", "SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "index")

# Service cut-off: a client is refused when the default probability is at
# least this value.
DECISION_THRESHOLD = 0.52

# Decision labels of the service: refused, granted.
REFUSED_LABEL = "Refusé"
GRANTED_LABEL = "Accordé"

# Lower bounds (inclusive) of risk bands 2, 3, 4 and 5 on the default
# probability; band 1 lies below the first bound.
RISK_BAND_CUTS = (0.20, 0.52, 0.67, 0.80)

_INF = float("inf")


def quote_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(x: float | None) -> str:
    """A double literal that round-trips exactly (NULL for None)."""
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(x)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{v!r}D" if v >= 0 else f"({v!r}D)"


def col_of(name: str) -> Column:
    """A column reference that tolerates spaces, dots and punctuation."""
    return F.col(quote_name(name))


def finite_sql(expr: str) -> str:
    """SQL text of ``expr`` as a double with NaN and infinities turned into NULL.

    Per-feature expressions are built as SQL text and parsed once by Spark:
    assembling them call by call through the Python Column API costs a
    gateway round trip per operator, which dominates on wide tables.
    """
    x = f"CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN NULL ELSE {x} END)"


def finite(c: Column) -> Column:
    """``c`` with NaN and both infinities turned into NULL."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")) \
        .otherwise(c.cast("double"))


def is_finite(c: Column) -> Column:
    """True when ``c`` is a finite number (not NULL, NaN or infinite)."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when the divisor is 0 or an input is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def whole_key(c: Column) -> Column:
    """A key written as a whole-number double (``100002.0``) as a long.

    NULL for NULL, NaN, infinite or fractional values.
    """
    d = c.cast("double")
    return F.when(is_finite(d) & (d == F.floor(d)), d.cast("long"))


def label_key(label: Column) -> Column:
    """A row label read as a whole number ('100234' or '100234.0') as a long."""
    return F.regexp_extract(label, r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1).try_cast("long")


def sigmoid(margin: Column) -> Column:
    """The logistic link, ``1 / (1 + e^-margin)``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def refuse_flag(p1: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """1.0 when ``p1 >= threshold`` else 0.0 (NULL stays NULL)."""
    return F.when(p1.isNull(), F.lit(None).cast("double")) \
        .otherwise((p1 >= F.lit(threshold)).cast("double"))


def probability_percent(p1: Column) -> Column:
    """``p1`` as a percentage rounded half-to-even to two decimals.

    Written as ``rint(p1 * 100 * 100) / 100`` so the rounding acts on the
    binary value, as array libraries round, not on a decimal rendering.
    """
    return F.rint(p1 * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)


def decision_label(y_pred: Column) -> Column:
    """'Refusé' for a predicted default (1), 'Accordé' for 0, NULL otherwise."""
    return F.when(y_pred == 1, F.lit(REFUSED_LABEL)).when(y_pred == 0, F.lit(GRANTED_LABEL))


def risk_band(p1: Column, cuts: tuple[float, ...] = RISK_BAND_CUTS) -> Column:
    """Risk band 1..len(cuts)+1 of an unrounded probability, lower bounds inclusive."""
    expr = F.when(p1.isNull(), F.lit(None).cast("int"))
    for band, cut in enumerate(cuts, start=1):
        expr = expr.when(p1 < F.lit(cut), F.lit(band))
    return expr.otherwise(F.lit(len(cuts) + 1)).cast("int")


def age_years(days_birth: Column) -> Column:
    """Age as the nearest whole number of 365-day years (half to even)."""
    return F.rint(F.abs(days_birth.cast("double") / F.lit(365.0))).cast("int")


def feature_columns(columns: list[str], exclude: tuple[str, ...] = NON_FEATURE_COLUMNS) -> list[str]:
    """Model inputs of a clean table: every column but identifiers and label, in order."""
    drop = set(exclude)
    return [c for c in columns if c not in drop]


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
