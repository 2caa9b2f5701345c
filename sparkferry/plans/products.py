"""Jobs over the product catalogue.

Each job is a function of DataFrames; the ``(spark, folder)`` wrappers read
the named Parquet tables from ``folder`` and are what the command line and
the query registry call.
"""

from __future__ import annotations

import datetime as dt
import decimal
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkferry.functions import cleaning as C
from sparkferry.functions.index_names import index_name_for
from sparkferry.functions.text import norm_key
from sparkferry.operators.clean import clean_for_index, quoted, row_count_guard
from sparkferry.session import new_work_dir, read_table
from sparkferry.sources.index_store import FileIndexStore, parse_documents
from sparkferry.sources.jdbc import incremental_extract

log = logging.getLogger(__name__)

# Relative rank error allowed for percentile estimates is 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


# -- single cleaning rules ---------------------------------------------------

def temporal_to_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Release date and timestamps of each product as ISO text with milliseconds."""
    p = _products(spark, folder)
    return p.select("product_id", *[C.temporal_to_iso(F.col(c)).alias(c)
                                    for c in ("release_date", "created_at", "updated_at")])


def fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Stock (int) and weight (double) with missing values as zero of the same type."""
    p = _products(spark, folder)
    types = dict((f.name, f.dataType) for f in p.schema.fields)
    return p.select("product_id", *[C.fill_numeric(F.col(c), types[c]).alias(c)
                                    for c in ("stock_qty", "weight_kg")])


def fill_string(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns with missing values as ``nan``."""
    p = _products(spark, folder)
    return p.select("product_id", *[C.fill_string(F.col(c)).alias(c)
                                    for c in ("sku", "category", "brand", "description")])


def fill_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """The active flag under the default rule (unchanged) and the text option."""
    p = _products(spark, folder)
    return p.select("product_id", C.fill_boolean(F.col("is_active")).alias("is_active"),
                    C.fill_boolean(F.col("is_active"), as_text=True).alias("is_active_text"))


def decimal_to_float(spark: SparkSession, folder: str) -> DataFrame:
    """Price and cost as 32-bit floats."""
    p = _products(spark, folder)
    return p.select("product_id", *[C.decimal_to_float(F.col(c)).alias(c) for c in ("price", "cost")])


def array_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Tags as display text in brackets."""
    p = _products(spark, folder)
    return p.select("product_id", C.array_to_string(F.col("tags")).alias("tags"))


def row_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and emptiness of the catalogue, whole and filtered to nothing."""
    p = _products(spark, folder)
    whole = row_count_guard(p).select(F.lit("whole").alias("input"), "*")
    empty = row_count_guard(p.where(F.col("product_id") < 0)).select(F.lit("empty").alias("input"), "*")
    return whole.unionByName(empty)


# -- reports -------------------------------------------------------------------

def category_summary(products: DataFrame) -> DataFrame:
    """Per category (case and surrounding spaces ignored): counts and price range."""
    return (products.groupBy(norm_key(F.col("category")).alias("category"))
                    .agg(F.count(F.lit(1)).alias("n_products"),
                         F.count_if(F.col("is_active")).alias("n_active"),
                         (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
                         F.min("price").alias("min_price"),
                         F.max("price").alias("max_price")))


def product_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return category_summary(_products(spark, folder))


def tag_counts(products: DataFrame) -> DataFrame:
    """Per distinct tag: products carrying it and total occurrences.

    Two map-side-combined aggregations: first per (tag, product), then per
    tag, so a very common tag never gathers its rows in one task.
    """
    t = (products.select("product_id", F.explode("tags").alias("tag"))
                 .where(F.col("tag").isNotNull()))
    per_product = t.groupBy("tag", "product_id").agg(F.count(F.lit(1)).alias("k"))
    return per_product.groupBy("tag").agg(F.count(F.lit(1)).alias("n_products"),
                                          F.sum("k").alias("n_occurrences"))


def product_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tag_counts(_products(spark, folder))


def sku_conflicts(products: DataFrame) -> DataFrame:
    """Normalized stock codes held by two or more products, with their ids in order."""
    k = products.select("product_id", norm_key(F.col("sku")).alias("sku_norm"))
    return (k.groupBy("sku_norm")
             .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
             .where(F.col("n") >= 2))


def product_sku_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return sku_conflicts(_products(spark, folder))


def price_quantiles(products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact number of priced products, estimated median and 90th percentile."""
    p = (products.where(F.col("price").isNotNull())
                 .select(norm_key(F.col("category")).alias("category"),
                         F.col("price").cast("double").alias("price")))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (p.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def product_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return price_quantiles(_products(spark, folder))


def distinct_brands_approx(products: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category: estimated number of distinct brands (HyperLogLog++ sketch)."""
    return (products.groupBy(norm_key(F.col("category")).alias("category"))
                    .agg(F.approx_count_distinct("brand", rsd).cast("double").alias("distinct_brands")))


def product_distinct_brands_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_brands_approx(_products(spark, folder))


# -- quality checks --------------------------------------------------------------

QUALITY_RULES = ("price_missing", "stock_negative", "weight_not_finite",
                 "updated_before_created", "sku_not_canonical", "sku_shared")


def quality_violations(products: DataFrame) -> DataFrame:
    """One row per (product_id, rule) a product breaks.

    ``sku_shared`` needs the number of products per normalized code: it is
    counted with a map-side-combined aggregation and joined back on the
    code (a hot code is split by adaptive skew-join handling).
    """
    sku_norm = norm_key(F.col("sku"))
    p = products.select("product_id", "price", "stock_qty", "weight_kg", "updated_at",
                        "created_at", "sku", sku_norm.alias("sku_norm"))
    shared = (p.groupBy("sku_norm").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= 2).select("sku_norm", F.lit(True).alias("_shared")))
    p = p.join(shared, "sku_norm", "left")
    w = F.col("weight_kg")
    checks = {
        "price_missing": F.col("price").isNull(),
        "stock_negative": F.col("stock_qty") < 0,
        "weight_not_finite": F.isnan(w) | w.isin(float("inf"), float("-inf")),
        "updated_before_created": F.col("updated_at").isNotNull() & (F.col("updated_at") < F.col("created_at")),
        "sku_not_canonical": F.col("sku") != F.col("sku_norm"),
        "sku_shared": F.coalesce(F.col("_shared"), F.lit(False)),
    }
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (p.select("product_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


def run_quality_checks(products: DataFrame, violations_path: str, clean_path: str) -> DataFrame:
    """Write the rule violations and the products that break no rule; return the violations.

    Both paths must be new: existing output is never replaced.
    """
    spark = products.sparkSession
    quality_violations(products).write.parquet(violations_path)
    violations = spark.read.parquet(violations_path)
    flagged = violations.select("product_id").distinct()
    products.join(flagged, "product_id", "left_anti").write.parquet(clean_path)
    return violations


def product_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "product-quality")
    return run_quality_checks(_products(spark, folder), os.path.join(work, "violations"),
                              os.path.join(work, "clean"))


# -- clean and index ------------------------------------------------------------

def clean_and_index(df: DataFrame, store: FileIndexStore, run_date: dt.date) -> tuple[str, int]:
    """Clean ``df`` by column type and append one document per row to the run date's index.

    Returns the index name and the number of documents written; a failed
    write raises.
    """
    index = index_name_for(run_date)
    n = store.append(clean_for_index(df), index)
    log.info("wrote %d documents to %s", n, index)
    return index, n


def indexed_documents(store: FileIndexStore, index: str, like: DataFrame) -> DataFrame:
    """Documents of ``index`` parsed back with the cleaned schema of ``like``, plus ``index_name``."""
    spark = like.sparkSession
    schema = clean_for_index(like).schema
    docs = store.read(spark, [index])
    return parse_documents(docs, schema, keep=["index_name"]).select(*schema.fieldNames(), "index_name")


def products_clean_and_index(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2026, 4, 6)) -> DataFrame:
    """Clean the catalogue and append it to the run date's index; returns the documents written."""
    products = _products(spark, folder)
    store = FileIndexStore.create(new_work_dir(spark, "index"))
    index, _ = clean_and_index(products, store, run_date)
    return indexed_documents(store, index, products)


# -- what cleaning loses ------------------------------------------------------------

#: A decimal counts as inexact when its 32-bit float is off by half a cent or more.
HALF_CENT = decimal.Decimal("0.005")


def _losses(c: F.Column, dtype: T.DataType) -> list[F.Column]:
    """Whether cleaning fills a value, whether it equals the fill already, and whether it loses precision."""
    never = F.lit(False)
    if isinstance(dtype, C.FRACTIONAL_TYPES):
        return [c.isNull() | F.isnan(c), c == 0, never]
    if isinstance(dtype, C.INTEGRAL_TYPES):
        return [c.isNull(), c == 0, never]
    if isinstance(dtype, T.StringType):
        return [c.isNull(), c == C.MISSING_TEXT, never]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return [never, never, F.date_trunc("millisecond", c) != c]
    if isinstance(dtype, T.DecimalType):
        return [never, never, F.abs(C.decimal_to_float(c).cast("decimal(38,10)") - c) >= HALF_CENT]
    return [never, never, never]


def cleaning_loss(df: DataFrame) -> DataFrame:
    """Per column of ``df``: values that cleaning fills, present values that equal the fill, and values that it changes.

    All columns are counted in one pass over the table.
    """
    counts = [F.struct(F.lit(f.name).alias("column_name"),
                       *[F.count_if(loss).alias(name) for name, loss in
                         zip(("n_filled", "n_ambiguous", "n_inexact"), _losses(quoted(f.name), f.dataType))])
              for f in df.schema]
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_loss(_products(spark, folder))


# -- incremental extract -----------------------------------------------------------

def change_time() -> F.Column:
    """A product's change time: last update, or creation when never updated."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def products_incremental_extract(spark: SparkSession, folder: str,
                                 initial_mark: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
                                 ) -> DataFrame:
    """Extract products changed after the saved mark until no new rows arrive.

    The source here is the catalogue's Parquet table; for a database use a
    reader built on ``sparkferry.sources.jdbc.changed_since_relation``.
    """
    products = _products(spark, folder)
    work = new_work_dir(spark, "incremental")
    output, state = os.path.join(work, "output"), os.path.join(work, "state")
    while incremental_extract(lambda mark: products, change_time(), output, state, initial_mark) > 0:
        pass
    return spark.read.parquet(output).select(*products.columns)


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
ISO = "'%Y-%m-%dT%H:%M:%S.%g'"


def _norm_sql(c: str) -> str:
    return f"upper({STRIP.format(c=c)})"


TEMPORAL_TO_ISO_SQL = f"""
SELECT product_id, strftime(release_date, {ISO}) AS release_date,
       strftime(created_at, {ISO}) AS created_at, strftime(updated_at, {ISO}) AS updated_at
FROM products"""

FILL_NUMERIC_SQL = """
SELECT product_id, coalesce(stock_qty, 0) AS stock_qty,
       CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN 0.0 ELSE weight_kg END AS weight_kg
FROM products"""

FILL_STRING_SQL = """
SELECT product_id, coalesce(sku, 'nan') AS sku, coalesce(category, 'nan') AS category,
       coalesce(brand, 'nan') AS brand, coalesce(description, 'nan') AS description
FROM products"""

FILL_BOOLEAN_SQL = """
SELECT product_id, is_active, coalesce(CAST(is_active AS VARCHAR), 'nan') AS is_active_text FROM products"""

DECIMAL_TO_FLOAT_SQL = "SELECT product_id, price::FLOAT AS price, cost::FLOAT AS cost FROM products"

TAGS_TEXT_SQL = "'[' || array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ', ') || ']'"

ARRAY_TO_STRING_SQL = f"SELECT product_id, {TAGS_TEXT_SQL} AS tags FROM products"

ROW_COUNT_GUARD_SQL = """
SELECT 'whole' AS input, count(*) AS row_count, count(*) = 0 AS is_empty FROM products
UNION ALL
SELECT 'empty', count(*), count(*) = 0 FROM products WHERE product_id < 0"""

CATEGORY_SUMMARY_SQL = f"""
SELECT {_norm_sql('category')} AS category, count(*) AS n_products,
       count(*) FILTER (WHERE is_active) AS n_active, avg(price)::DOUBLE AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM products GROUP BY 1"""

TAG_COUNTS_SQL = """
WITH t AS (SELECT product_id, unnest(tags) AS tag FROM products)
SELECT tag, count(DISTINCT product_id) AS n_products, count(*) AS n_occurrences
FROM t WHERE tag IS NOT NULL GROUP BY tag"""

SKU_CONFLICTS_SQL = f"""
SELECT {_norm_sql('sku')} AS sku_norm, count(*) AS n, list_sort(list(product_id)) AS product_ids
FROM products GROUP BY 1 HAVING count(*) >= 2"""

QUALITY_VIOLATIONS_SQL = f"""
WITH p AS (SELECT *, {_norm_sql('sku')} AS sku_norm FROM products),
     s AS (SELECT sku_norm FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT product_id, 'price_missing' AS rule FROM p WHERE price IS NULL
UNION ALL SELECT product_id, 'stock_negative' FROM p WHERE stock_qty < 0
UNION ALL SELECT product_id, 'weight_not_finite' FROM p WHERE isnan(weight_kg) OR isinf(weight_kg)
UNION ALL SELECT product_id, 'updated_before_created' FROM p WHERE updated_at < created_at
UNION ALL SELECT product_id, 'sku_not_canonical' FROM p WHERE sku <> sku_norm
UNION ALL SELECT product_id, 'sku_shared' FROM p WHERE sku_norm IN (SELECT sku_norm FROM s)"""

INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM products WHERE coalesce(updated_at, created_at) > TIMESTAMPTZ '2026-03-01 00:00:00+00'"""

PRODUCTS_INDEX_DOCS_SQL = f"""
SELECT product_id, coalesce(sku, 'nan') AS sku, coalesce(product_name, 'nan') AS product_name,
       coalesce(category, 'nan') AS category, coalesce(brand, 'nan') AS brand,
       price::FLOAT AS price, cost::FLOAT AS cost, coalesce(stock_qty, 0) AS stock_qty,
       CASE WHEN weight_kg IS NULL OR isnan(weight_kg) THEN 0.0 ELSE weight_kg END AS weight_kg,
       is_active, {TAGS_TEXT_SQL} AS tags, dims,
       strftime(release_date, {ISO}) AS release_date, strftime(created_at, {ISO}) AS created_at,
       strftime(updated_at, {ISO}) AS updated_at, coalesce(description, 'nan') AS description,
       'es_index_2026_04_06' AS index_name
FROM products"""


_LOSSES = {
    "product_id": ("product_id IS NULL", "product_id = 0", "false"),
    "stock_qty": ("stock_qty IS NULL", "stock_qty = 0", "false"),
    "weight_kg": ("weight_kg IS NULL OR isnan(weight_kg)", "weight_kg = 0", "false"),
    **{c: (f"{c} IS NULL", f"{c} = 'nan'", "false") for c in ("sku", "product_name", "category", "brand", "description")},
    **{c: ("false", "false", f"abs({c}::FLOAT::DOUBLE::DECIMAL(38, 10) - {c}) >= 0.005") for c in ("price", "cost")},
    **{c: ("false", "false", f"epoch_us({c}) % 1000 <> 0") for c in ("created_at", "updated_at")},
    **{c: ("false", "false", "false") for c in ("is_active", "tags", "dims", "release_date")},
}

CLEANING_LOSS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {a}) AS n_filled, count(*) FILTER (WHERE {b}) AS n_ambiguous, "
    f"count(*) FILTER (WHERE {d}) AS n_inexact FROM products" for c, (a, b, d) in _LOSSES.items())
