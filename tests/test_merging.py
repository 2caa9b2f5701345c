"""Jobs that merge or join records: customers, orders, mirrored shares and column profiles."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sparkferry.plans import orders, products, shares
from sparkferry.session import new_work_dir

FILES = "path string, content binary"


def test_orders_keep_all_orders_and_count_lines_once(spark):
    order = spark.createDataFrame([(1, 10, None, float("nan"), None), (2, None, "O", 5.0, None), (3, 99, "F", 1.0, None)],
                                  "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp")
    customer = spark.createDataFrame([(10, "Ann", 4, None)], "c_custkey long, c_name string, c_nationkey int, c_mktsegment string")
    nation = spark.createDataFrame([(5, "Chad")], "n_nationkey int, n_name string")
    lines = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 3, 3), (1, None, 4), (7, 1, 1)],
                                  "l_orderkey long, l_partkey long, l_linenumber int")
    part = spark.createDataFrame([(1, "rod"), (2, "Gear"), (3, None)], "p_partkey long, p_name string")
    got = {r["o_orderkey"]: r for r in orders.order_documents(order, customer, nation, lines, part).collect()}
    assert set(got) == {1, 2, 3} and got[1]["n_lines"] == 4 and got[1]["parts"] == ["Gear", "rod"]
    assert got[1]["customer_name"] == "Ann" and got[1]["country"] is None and got[2]["parts"] == [] and got[3]["n_lines"] == 0


def test_cleaning_loss_takes_one_scan(spark):
    df = spark.createDataFrame([(None, float("nan"), "nan", Decimal("16777217.00"), dt.datetime(2026, 1, 1, 0, 0, 0, 1500)),
                                (0, 0.0, None, Decimal("131072.13"), dt.datetime(2026, 1, 1, 0, 0, 0, 1000)), (5, None, "", None, None)],
                               "i int, d double, s string, m decimal(12,2), t timestamp").withColumn("a", F.array("s"))
    loss = products.cleaning_loss(df)
    assert {r[0]: tuple(r)[1:] for r in loss.collect()} == {
        "i": (1, 1, 0), "d": (2, 1, 0), "s": (1, 1, 0), "m": (0, 0, 2), "t": (0, 0, 1), "a": (0, 0, 0)}
    assert products.cleaning_loss(df.limit(0)).count() == 6
    table = os.path.join(new_work_dir(spark, "t-loss"), "table")
    df.write.parquet(table)
    assert products.cleaning_loss(spark.read.parquet(table))._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def _files(spark, files):
    return spark.createDataFrame([(p, bytearray(c) if c is not None else None) for p, c in files.items()], FILES)
