"""Log levels, routing and formatting on records built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from sparkferry.operators.logs import log_format_lines, log_level_filter, log_route
from sparkferry.plans.logs import error_spikes

SCHEMA = "ts timestamp, filename string, lineno int, level string, message string"
T0 = dt.datetime(2026, 1, 5, 10, 0, 0, 123456, tzinfo=dt.timezone.utc)


def test_filter_route_format(spark):
    # made-up log records, one per spelling of a level
    recs = spark.createDataFrame([(T0, "a.py", 7, "debug", "d"), (T0, "a.py", None, " INFO", "line1\nline2"),
                                  (T0, "b.py", 9, "WARN", None), (T0, "b.py", 9, "bogus", "x"),
                                  (T0, "b.py", 9, "WARN", None)], SCHEMA)
    kept = log_level_filter(recs)
    assert sorted(r["level"] for r in kept.collect()) == ["INFO", "WARNING", "WARNING"]
    routes = spark.createDataFrame([("console", "DEBUG", True), ("file", "INFO", True), ("alert", "warning", True),
                                    ("off", "DEBUG", False)], "route string, min_level string, enabled boolean")
    routed = sorted((r["route"], r["level"]) for r in log_route(recs, routes).collect())
    assert routed == [("alert", "WARNING"), ("alert", "WARNING"), ("console", "INFO"), ("console", "WARNING"),
                      ("console", "WARNING"), ("file", "INFO"), ("file", "WARNING"), ("file", "WARNING")]
    lines = sorted(r["line"] for r in log_format_lines(kept).collect())
    assert lines[0] == "[2026-01-05 10:00:00,123] {a.py:null} INFO - line1\nline2"
    assert lines[1] == "[2026-01-05 10:00:00,123] {b.py:9} WARNING - null"


def test_error_spikes_baseline(spark):
    rows = []
    for h in range(30):
        for i in range(1 if h < 29 else 12):
            rows.append((T0 + dt.timedelta(hours=h, seconds=i), "f.py", i, "ERROR", f"e{i}"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.col("ts")).withColumn("host", F.lit("h"))
    got = [(r["n"], round(r["baseline"], 6)) for r in error_spikes(df).collect()]
    assert got == [(12, 1.0)]


def test_volume_model_flags_the_burst(spark):
    from sparkferry.plans.logs import hourly_volume_anomalies

    # made-up log records: steady two records an hour for two days, one hour with forty
    rows = []
    for h in range(48):
        for i in range(40 if h == 30 else 2):
            rows.append((T0 + dt.timedelta(hours=h, seconds=i), "f.py", i, "INFO", "m"))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("host", F.lit("h"))
    got = hourly_volume_anomalies(df).collect()
    assert [(r["hour"].hour, r["n"]) for r in got] == [((T0 + dt.timedelta(hours=30)).hour, 40)]
    expected = (47 * 2 + 40) / 48
    assert abs(got[0]["expected"] - expected) < 1e-9


def test_hourly_counts_with_one_record_repeated_for_a_third_of_the_rows(spark):
    from collections import Counter

    from sparkferry.plans.logs import level_counts_hourly

    # made-up log records: 1,000 copies of one record among 2,000 distinct ones
    rows = [(T0 + dt.timedelta(minutes=i), "f.py", i, ["INFO", "warn", None][i % 3], f"m{i}") for i in range(2000)]
    rows += [rows[0]] * 1000
    df = spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.col("ts")).withColumn("host", F.lit("h"))
    got = {(r["hour"].replace(tzinfo=None), r["level"]): r["n"] for r in level_counts_hourly(df).collect()}
    want = Counter()
    for ts, _, _, level, _ in set(rows):
        name = {"INFO": "INFO", "warn": "WARNING"}.get(level, "UNKNOWN")
        want[(ts.replace(minute=0, second=0, microsecond=0, tzinfo=None), name)] += 1
    assert got == dict(want)
