"""The type-driven cleaner, rule by rule, on rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkferry.operators.clean import clean_for_index, row_count_guard

D = decimal.Decimal


def test_type_matrix(spark):
    schema = T.StructType([
        T.StructField("d", T.DateType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ntz", T.TimestampNTZType()),
        T.StructField("b8", T.ByteType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("l", T.LongType()),
        T.StructField("f", T.FloatType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("dec", T.DecimalType(12, 2)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("nested", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("dates", T.ArrayType(T.DateType())),
        T.StructField("decs", T.ArrayType(T.DecimalType(3, 2))),
        T.StructField("st", T.StructType([T.StructField("xs", T.ArrayType(T.IntegerType()))])),
        T.StructField("m", T.MapType(T.StringType(), T.ArrayType(T.IntegerType()))),
        T.StructField("upd", T.StructType([T.StructField("updated", T.IntegerType())])),
        T.StructField("plain_map", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("bin", T.BinaryType()),
        T.StructField("a.b", T.StringType()),
    ])
    full = (dt.date(2024, 2, 29), dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 12, 31, 23, 59, 59, 999999), -1, -1, -1, float("nan"), float("inf"), "",
            True, D("1234567.89"), ["a", None, "b"], [[1], [2, 3]], [dt.date(2024, 2, 29)], [D("1.50")],
            ([1, 2],), {"k": [1]}, (None,), {"k": 1}, bytes([0, 255]), "x")
    empty = (None,) * 11 + ([], None, None, None, None, None, None, None, None, None)
    big = (None,) * 10 + (D("16777217.00"),) + (None,) * 10
    df = spark.createDataFrame([full, empty, big], schema)
    out = clean_for_index(df)
    assert out.columns == df.columns
    types = dict(out.dtypes)
    assert types["d"] == types["ts"] == types["ntz"] == "string"
    assert types["i"] == "int" and types["b8"] == "tinyint" and types["f"] == "float"
    assert types["dec"] == "float" and types["tags"] == "string" and types["flag"] == "boolean"
    assert types["upd"].startswith("struct") and types["plain_map"].startswith("map") and types["bin"] == "binary"
    r0, r1, r2 = out.collect()
    assert r0["d"] == "2024-02-29T00:00:00.000"
    assert r0["ts"] == "2024-12-31T23:59:59.999" and r0["ntz"] == "2024-12-31T23:59:59.999"
    assert (r0["b8"], r0["i"], r0["l"]) == (-1, -1, -1)
    assert r0["f"] == 0.0 and math.isinf(r0["x"])
    assert r0["s"] == "" and r0["flag"] is True
    assert r0["dec"] == 1234567.875
    assert r0["tags"] == "[a, null, b]" and r0["nested"] == "[[1], [2, 3]]"
    assert r0["dates"] == "[2024-02-29]" and r0["decs"] == "[1.50]"
    assert r0["st"] == "{[1, 2]}" and r0["m"] == "{k -> [1]}"
    assert r0["upd"]["updated"] is None and r0["plain_map"] == {"k": 1} and bytes(r0["bin"]) == b"\x00\xff"
    assert r0["a.b"] == "x"
    assert r1["d"] is None and r1["ts"] is None
    assert (r1["b8"], r1["i"], r1["l"], r1["f"], r1["x"]) == (0, 0, 0, 0.0, 0.0)
    assert r1["s"] == "nan" and r1["flag"] is None and r1["dec"] is None
    assert r1["tags"] == "[]" and r1["nested"] is None and r1["a.b"] == "nan"
    assert r2["dec"] == 16777216.0


def test_schema_depends_only_on_input_schema(spark):
    df = spark.createDataFrame([], "d date, n int, s string, dec decimal(5,2)")
    out = clean_for_index(df)
    assert out.dtypes == [("d", "string"), ("n", "int"), ("s", "string"), ("dec", "float")]
    assert out.count() == 0
    assert clean_for_index(df, skip_if_empty=True).dtypes == df.dtypes


def test_booleans_as_text(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    got = [r[0] for r in clean_for_index(df, booleans_as_text=True).collect()]
    assert got == ["true", "false", "nan"]


def test_cleaner_keeps_rows_and_adds_no_shuffle(spark, sf001):
    df = spark.read.parquet(f"{sf001}/products.parquet")
    out = clean_for_index(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert out.count() == df.count()


def test_cleaning_twice_fills_what_changed_type(spark):
    df = spark.createDataFrame([(None,)], "dec decimal(5,2)")
    once = clean_for_index(df)
    assert once.first()[0] is None
    assert clean_for_index(once).first()[0] == 0.0


def test_row_count_guard(spark):
    df = spark.range(7)
    assert row_count_guard(df).first().asDict() == {"row_count": 7, "is_empty": False}
    assert row_count_guard(df.where(F.col("id") < 0)).first().asDict() == {"row_count": 0, "is_empty": True}


def test_cleaner_starts_no_job(spark, sf001):
    df = spark.read.parquet(f"{sf001}/log_records.parquet")
    sc = spark.sparkContext
    sc.setJobGroup("cleaner-plan-only", "building the cleaned frame")
    try:
        out = clean_for_index(df)
        assert out.columns == df.columns
        assert list(sc.statusTracker().getJobIdsForGroup("cleaner-plan-only")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
