"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("applications", "client_features", "bureau", "bureau_balance", "previous_applications",
          "pos_cash_balance", "installments", "model_nodes", "score_requests", "score_responses",
          "scores_previous_run", "scores_latest_run")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        if v == v.normalize():
            return v.date().isoformat()
        return v
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    a = sorted(rows_of(left, columns), key=_key)
    b = sorted(rows_of(right, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {ra} / {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), \
                        f"{c}: {x} vs {y} in {ra} / {rb}"
            else:
                if hasattr(x, "to_pydatetime"):
                    x = x.to_pydatetime()
                if hasattr(y, "to_pydatetime"):
                    y = y.to_pydatetime()
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {rb}"


# DuckDB result types and the Spark types they stand for.
DUCKDB_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                   "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def duckdb_types(folder: str, sql: str) -> dict[str, str]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return {c: DUCKDB_TO_SPARK.get(str(t), str(t)) for c, t in zip(rel.columns, rel.types)}
