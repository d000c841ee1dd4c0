"""Column helpers on edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions.columns import (age_years, finite, label_key, safe_ratio, utc_day,
                                        utc_hour, whole_key)


def test_keys_and_ratios(spark):
    rows = [(100002.0, "100002", 10.0, 0.0), (100003.5, "100003.0", 1.0, 4.0),
            (float("nan"), "x1", None, 2.0), (float("inf"), " ", 3.0, None)]
    df = spark.createDataFrame(rows, "k double, label string, a double, b double")
    out = df.select(whole_key(F.col("k")).alias("key"), label_key(F.col("label")).alias("lk"),
                    safe_ratio(F.col("a"), F.col("b")).alias("r"),
                    finite(F.col("k")).alias("fk")).collect()
    assert [r.key for r in out] == [100002, None, None, None]
    assert [r.lk for r in out] == [100002, 100003, None, None]
    assert [r.r for r in out] == [None, 0.25, None, None]
    assert out[2].fk is None and out[3].fk is None and out[0].fk == 100002.0


def test_age_rounds_to_nearest_year(spark):
    df = spark.createDataFrame([(-9461.0,), (-16765.0,), (None,)], "d double")
    assert [r.a for r in df.select(age_years(F.col("d")).alias("a")).collect()] == [26, 46, None]


def test_utc_buckets_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP'2026-09-01 23:30:00 UTC' AS ts")
        row = df.select(utc_day(F.col("ts")).alias("d"),
                        F.unix_micros(utc_hour(F.col("ts"))).alias("h")).collect()[0]
        assert row.d == dt.date(2026, 9, 1)
        assert row.h == int(dt.datetime(2026, 9, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
