"""Orders as search documents: each with its customer, country and parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.operators.records import distinct_records
from sparkferry.plans.products import clean_and_index, indexed_documents
from sparkferry.session import new_work_dir, read_table
from sparkferry.sources.index_store import FileIndexStore


def order_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Per order: ``n_lines`` (repeated rows once) and ``parts``, the sorted distinct names of its known parts."""
    lines = distinct_records(lineitem, ["l_orderkey", "l_partkey"])
    return (lines.join(part.select(F.col("p_partkey").alias("l_partkey"), "p_name"), "l_partkey", "left")
                 .groupBy(F.col("l_orderkey").alias("o_orderkey"))
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set("p_name")).alias("parts")))


def order_documents(orders: DataFrame, customer: DataFrame, nation: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One row per order with what a search for it needs; none is dropped for lack of a customer, country or line.

    Lines are reduced to one row per order before the join.
    """
    customers = (customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
                         .select(F.col("c_custkey").alias("o_custkey"), F.col("c_name").alias("customer_name"),
                                 F.col("c_mktsegment").alias("market_segment"), F.col("n_name").alias("country")))
    return (orders.join(customers, "o_custkey", "left").join(order_lines(lineitem, part), "o_orderkey", "left")
                  .select("o_orderkey", "o_orderdate", "o_orderstatus", "o_totalprice", "customer_name", "market_segment",
                          "country", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                          F.coalesce("parts", F.array().cast("array<string>")).alias("parts")))


def orders_join_and_index(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2026, 4, 6)) -> DataFrame:
    """Join, clean and append all orders to the run date's index; returns the documents."""
    docs = order_documents(*(read_table(spark, folder, t) for t in ("orders", "customer", "nation", "lineitem", "part")))
    store = FileIndexStore.create(new_work_dir(spark, "index"))
    index, _ = clean_and_index(docs, store, run_date)
    return indexed_documents(store, index, docs)


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

ORDER_DOCUMENTS_SQL = """
WITH l AS (
    SELECT l_orderkey, count(*) AS n,
           '[' || coalesce(array_to_string(list_sort(list(DISTINCT p_name) FILTER (WHERE p_name IS NOT NULL)), ', '), '') || ']'
               AS parts
    FROM (SELECT DISTINCT * FROM lineitem) LEFT JOIN part ON p_partkey = l_partkey GROUP BY 1)
SELECT o_orderkey, strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S.%g') AS o_orderdate, coalesce(o_orderstatus, 'nan') AS o_orderstatus,
       CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0.0 ELSE o_totalprice END AS o_totalprice,
       coalesce(c_name, 'nan') AS customer_name, coalesce(c_mktsegment, 'nan') AS market_segment,
       coalesce(n_name, 'nan') AS country, coalesce(l.n, 0) AS n_lines, coalesce(l.parts, '[]') AS parts,
       'es_index_2026_04_06' AS index_name
FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
     LEFT JOIN l ON l_orderkey = o_orderkey"""
