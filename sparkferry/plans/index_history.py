"""Jobs that read the dated indexes as a history of each product."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkferry.functions.cleaning import MISSING_TEXT
from sparkferry.functions.index_names import INDEX_PREFIX, date_in_name
from sparkferry.operators.history import highest_so_far
from sparkferry.plans.indexes import product_id_of
from sparkferry.session import checkpoint, new_work_dir, read_table
from sparkferry.sources.index_store import FileIndexStore


# -- prices -----------------------------------------------------------------------

def price_history(docs: DataFrame) -> DataFrame:
    """Periods in which a product's price stayed the same: ``product_id``, ``valid_from``, ``valid_to``, ``price``.

    Every write of a document is a version of its product; of several at one instant the
    one with the larger document id, then index name counts. A missing price is a value like any
    other. ``valid_to`` is when the next period starts, null for the last one.
    """
    version = F.max(F.struct("doc_id", "index_name", F.from_json("source", "price double")["price"].alias("price")))
    versions = checkpoint(
        docs.select("doc_id", "index_name", "source", "written_at", product_id_of(F.col("source")).alias("product_id"))
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id", "written_at").agg(version.alias("v"))
            .select("product_id", "written_at", F.col("v.price").alias("price")))
    past = highest_so_far(versions, ["product_id"], "written_at", F.struct("written_at", "price"), "past", include_current=False)
    starts = past.where(F.col("past").isNull() | ~F.col("price").eqNullSafe(F.col("past.price")))
    following = F.lead("written_at").over(Window.partitionBy("product_id").orderBy("written_at"))
    return starts.select("product_id", F.col("written_at").alias("valid_from"), following.alias("valid_to"), "price")


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_history(read_table(spark, folder, "index_docs"))


# -- restoring --------------------------------------------------------------------

def _text(field: str) -> Column:
    text = F.get_json_object("source", f"$.{field}")
    return F.when(text != MISSING_TEXT, text)


def _number(field: str, kind: str) -> Column:
    return F.get_json_object("source", f"$.{field}").try_cast(kind)


def restored_fields() -> list[Column]:
    """Product columns read from a cleaned document, cleaning undone where it can be.

    A filled stock of 0 can't be told from a real one and stays. Values that
    don't fit their column become null.
    """
    tags = F.get_json_object("source", "$.tags")
    elements = F.split(F.substring(tags, F.lit(2), F.length(tags) - 2), ", ")
    return [
        _text("category").alias("category"),
        F.round(_number("price", "decimal(38,10)"), 2).try_cast("decimal(12,2)").alias("price"),
        _number("stock_qty", "int").alias("stock_qty"),
        _number("is_active", "boolean").alias("is_active"),
        F.when(tags == "[]", F.array().cast("array<string>"))
         .when(tags.startswith("[") & tags.endswith("]"), F.transform(elements, lambda t: F.when(t != "null", t))).alias("tags"),
        _number("updated_at", "timestamp").alias("updated_at"),
        _text("description").alias("description"),
    ]


def restore_products(docs: DataFrame, moment: dt.datetime, output: str) -> DataFrame:
    """Rebuild the product table as the indexes had it at ``moment``; writes and returns it.

    The latest document of each product up to then counts (ties: larger document id, then index name).
    Documents up to then whose source can't be read or names no product go to ``output/unreadable``.
    """
    past = docs.where(F.col("written_at") <= F.lit(moment)).withColumn("product_id", product_id_of(F.col("source")))
    past.where(F.col("product_id").isNull()).drop("product_id").distinct().write.parquet(os.path.join(output, "unreadable"))
    latest = F.max(F.struct("written_at", "doc_id", "index_name", F.struct(*restored_fields()).alias("p"))).alias("latest")
    products = past.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(latest).select("product_id", "latest.p.*")
    products.write.parquet(os.path.join(output, "products"))
    return docs.sparkSession.read.parquet(os.path.join(output, "products"))


def index_restore_products(spark: SparkSession, folder: str,
                           moment: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return restore_products(read_table(spark, folder, "index_docs"), moment, new_work_dir(spark, "restored"))


# -- monthly indexes --------------------------------------------------------------

def roll_up_months(store: FileIndexStore, run_date: dt.date) -> int:
    """Replace the daily indexes of past months by one a month, with the last document of each product.

    A document keeps its source and write time and gets the product's id (its own, where the
    source names no product). Ties go to the larger document id, then index name. Returns the number of documents moved.

    Daily indexes are deleted once all monthly ones are written. If the job stops before that,
    running it again compares what is left with the monthly documents, which win ties, so nothing is lost or set back.
    """
    spark = store.session()
    daily = [name for name in store.index_names() if (day := date_in_name(name)) and day < run_date.replace(day=1)]
    if not daily:
        return 0
    month = F.substring("index_name", 1, len(INDEX_PREFIX + "yyyy_MM"))
    months = sorted({name[:len(INDEX_PREFIX + "yyyy_MM")] for name in daily})
    docs = store.read(spark, daily + months)
    product = F.coalesce(product_id_of(F.col("source")).cast("string"), "doc_id")
    last = F.max(F.struct("written_at", (F.col("index_name") == month).alias("monthly"), "doc_id", "index_name")).alias("last")
    moved = (docs.groupBy(month.alias("month"), product.alias("product")).agg(last).where(~F.col("last.monthly"))
             .select("month", "product", "last.index_name", "last.doc_id"))
    n = store.put_documents(docs.join(moved, ["index_name", "doc_id"])
                            .select(F.col("month").alias("index_name"), F.col("product").alias("doc_id"),
                                    "source", "written_at", "run_id"))
    for name in daily:
        store.delete_index(name)
    return n


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

_PRODUCT_ID = "CAST(json_extract_string(source, '$.product_id') AS BIGINT)"
_DOCS = "(SELECT DISTINCT ON (index_name, doc_id) * FROM index_docs)"

PRICE_HISTORY_SQL = f"""
WITH v AS (
    SELECT {_PRODUCT_ID} AS product_id, written_at, CAST(json_extract_string(source, '$.price') AS DOUBLE) AS price
    FROM {_DOCS}
    QUALIFY row_number() OVER (PARTITION BY {_PRODUCT_ID}, written_at ORDER BY doc_id DESC, index_name DESC) = 1),
s AS (
    SELECT * FROM v
    WINDOW w AS (PARTITION BY product_id ORDER BY written_at)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w)
SELECT product_id, written_at AS valid_from, lead(written_at) OVER (PARTITION BY product_id ORDER BY written_at) AS valid_to, price
FROM s WHERE product_id IS NOT NULL"""

RESTORED_PRODUCTS_SQL = f"""
WITH d AS (
    SELECT {_PRODUCT_ID} AS product_id, source FROM index_docs WHERE written_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY {_PRODUCT_ID} ORDER BY written_at DESC, doc_id DESC, index_name DESC) = 1),
f AS (SELECT product_id, json_extract_string(source, '$.tags') AS t, source FROM d WHERE product_id IS NOT NULL)
SELECT product_id, nullif(json_extract_string(source, '$.category'), 'nan') AS category,
       round(TRY_CAST(json_extract_string(source, '$.price') AS DECIMAL(38, 10)), 2)::DECIMAL(12, 2) AS price,
       TRY_CAST(json_extract_string(source, '$.stock_qty') AS INTEGER) AS stock_qty,
       TRY_CAST(json_extract_string(source, '$.is_active') AS BOOLEAN) AS is_active,
       CASE WHEN t = '[]' THEN [] ELSE list_transform(string_split(t[2:-2], ', '), lambda x: nullif(x, 'null')) END AS tags,
       TRY_CAST(json_extract_string(source, '$.updated_at') AS TIMESTAMP) AS updated_at,
       nullif(json_extract_string(source, '$.description'), 'nan') AS description
FROM f"""

MONTHLY_ROLLUP_SQL = f"""
WITH d AS (SELECT *, {_PRODUCT_ID} AS product_id, left(index_name, 16) AS month FROM {_DOCS})
SELECT month AS index_name, CAST(product_id AS VARCHAR) AS doc_id, product_id, written_at, source
FROM d WHERE month < 'es_index_2026_04'
QUALIFY row_number() OVER (PARTITION BY month, product_id ORDER BY written_at DESC, doc_id DESC, index_name DESC) = 1
UNION ALL
SELECT index_name, doc_id, product_id, written_at, source FROM d WHERE month >= 'es_index_2026_04'"""
