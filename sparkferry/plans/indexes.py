"""Jobs over documents held in dated search indexes.

Documents are read in the store layout (``doc_id``, ``index_name``,
``source`` JSON, ``written_at``, ``run_id``). A document is identified by
(index_name, doc_id); rows equal in both are copies of one document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkferry.functions import cleaning as C

from sparkferry.functions.index_names import index_date, index_name_for
from sparkferry.operators.clean import clean_for_index
from sparkferry.session import checkpoint, read_table
from sparkferry.sources.index_store import FileIndexStore

RETENTION_DAYS = 30


def _index_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "index_docs")


def product_id_of(source: F.Column) -> F.Column:
    """The ``product_id`` field of a JSON document (exact for 64-bit ids)."""
    return F.get_json_object(source, "$.product_id").cast("bigint")


def distinct_documents(docs: DataFrame, columns: list | None = None) -> DataFrame:
    """One row per (index_name, doc_id); copies collapse.

    Rows equal in (index_name, doc_id) are copies equal in every column, so
    a distinct over the columns a report needs is exact and needs no
    ``first()`` buffers.
    """
    cols = columns if columns is not None else docs.columns
    return docs.select(*cols).distinct()


def doc_counts(docs: DataFrame) -> DataFrame:
    """Per index: documents, distinct products, first and last write."""
    d = distinct_documents(docs, ["index_name", "doc_id", product_id_of(F.col("source")).alias("product_id"), "written_at"])
    return (d.groupBy("index_name")
             .agg(F.count(F.lit(1)).alias("n_docs"), F.countDistinct("product_id").alias("n_products"),
                  F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written")))


def index_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    return doc_counts(_index_docs(spark, folder))


def latest_doc_per_product(docs: DataFrame) -> DataFrame:
    """For each product, its most recently written document across all indexes.

    Latest means largest ``written_at``, then larger ``doc_id``, then larger
    ``index_name``. A max over a struct in that order is an ordinary
    aggregate, combined map-side, so a product with very many documents is
    no hot spot and no sort of whole groups is needed.
    """
    latest = latest_documents(docs, "price double, category string")
    return latest.select("product_id", "index_name", "doc_id", "written_at", "d.price", "d.category")


def latest_documents(docs: DataFrame, fields: str) -> DataFrame:
    """Per product id: ``index_name``, ``doc_id``, ``written_at`` and the parsed ``fields`` (as ``d``)
    of its latest document.

    Only the named fields are parsed and carried through the aggregation,
    not the whole document text.
    """
    d = docs.select(product_id_of(F.col("source")).alias("product_id"), "written_at", "doc_id", "index_name",
                    F.from_json("source", fields).alias("d"))
    best = F.max(F.struct("written_at", "doc_id", "index_name", "d")).alias("_b")
    return (d.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(best)
             .select("product_id", "_b.index_name", "_b.doc_id", "_b.written_at", "_b.d"))


def index_latest_doc_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return latest_doc_per_product(_index_docs(spark, folder))


def rerun_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of distinct documents of one index whose sources are identical.

    Sources are compared by their SHA-256, so their text isn't shuffled.
    """
    d = distinct_documents(docs, ["index_name", "doc_id", F.sha2("source", 256).alias("digest"),
                                  product_id_of(F.col("source")).alias("product_id")])
    return (d.groupBy("index_name", "digest", "product_id")
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sort_array(F.collect_list("doc_id")).alias("doc_ids"))
             .where(F.col("n_docs") >= 2)
             .select("index_name", "product_id", "n_docs", "doc_ids"))


def index_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return rerun_duplicates(_index_docs(spark, folder))


def rerun_copies_to_delete(docs: DataFrame) -> DataFrame:
    """Documents to delete so that each (index, source) keeps only its earliest written copy."""
    d = distinct_documents(docs, ["index_name", "doc_id", F.sha2("source", 256).alias("digest"), "written_at"])
    keep = (d.groupBy("index_name", "digest")
             .agg(F.min(F.struct("written_at", "doc_id")).alias("_k"))
             .select("index_name", "digest", F.col("_k.doc_id").alias("_keep")))
    return (d.join(keep, ["index_name", "digest"])
             .where(F.col("doc_id") != F.col("_keep")).select("index_name", "doc_id"))


def remove_rerun_copies(store: FileIndexStore) -> int:
    """Delete, in every index of ``store``, all but the earliest written copy of each source text."""
    spark = store.session()
    return store.delete_documents(rerun_copies_to_delete(store.read(spark)))


def retention_plan(docs: DataFrame, run_date: dt.date, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Per index: its date, ``keep`` or ``delete`` and its number of distinct documents."""
    cutoff = run_date - dt.timedelta(days=retention_days)
    d = docs.select("index_name", "doc_id")
    return (d.groupBy("index_name").agg(F.countDistinct("doc_id").alias("n_docs"))
             .select("index_name", index_date(F.col("index_name")).alias("index_date"), "n_docs")
             .select("index_name", "index_date",
                     F.when(F.col("index_date") < F.lit(cutoff), F.lit("delete")).otherwise(F.lit("keep"))
                     .alias("action"), "n_docs"))


def apply_retention(store: FileIndexStore, run_date: dt.date, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Delete the store's indexes older than the retention period; returns the plan.

    The plan is computed from the documents and checkpointed before
    anything is deleted; the indexes marked ``delete`` (one name per index,
    a short list) are then removed. An index that is already gone counts as
    deleted, so a rerun is harmless.
    """
    spark = store.session()
    plan = checkpoint(retention_plan(store.read(spark), run_date, retention_days))
    rows = plan.where(F.col("action") == "delete").select("index_name").collect()
    for r in rows:
        store.delete_index(r["index_name"])
    return plan


def source_reconcile(products: DataFrame, docs: DataFrame) -> DataFrame:
    """Products never indexed (``missing``) or whose latest indexed price differs (``price_differs``)."""
    latest = latest_doc_per_product(docs).select("product_id", F.col("price").alias("_doc_price"))
    p = products.select("product_id", "price").join(latest.withColumn("_found", F.lit(True)), "product_id", "left")
    doc_price = F.round(F.col("_doc_price"), 2)
    price = F.col("price").cast("double")
    differs = ((doc_price.isNull() != price.isNull())
               | (doc_price.isNotNull() & price.isNotNull() & (doc_price != price)))
    status = (F.when(F.col("_found").isNull(), F.lit("missing"))
               .when(differs, F.lit("price_differs")))
    return p.select("product_id", status.alias("status")).where(F.col("status").isNotNull())


DRIFT_FIELDS = ("category", "price", "stock_qty", "is_active", "tags", "updated_at")


def field_drift(products: DataFrame, docs: DataFrame) -> DataFrame:
    """Fields of each product's latest indexed document that differ from the product now.

    The product is compared in its cleaned form, as it would be indexed
    today: category text (null as ``nan``), price rounded to cents, stock
    (null as 0), active flag, tags as display text and the ISO update time.
    Nulls compare equal to nulls. Products never indexed give no rows (see
    ``source_reconcile``). Result: one row per (product_id, field).
    """
    latest = latest_documents(docs, "category string, price double, stock_qty int, is_active boolean, "
                                    "tags string, updated_at string").select("product_id", "d")
    stock_type = dict(products.dtypes).get("stock_qty")
    now = products.select(
        "product_id",
        C.fill_string(F.col("category")).alias("category"),
        F.col("price").cast("double").alias("price"),
        C.fill_numeric(F.col("stock_qty"), T.IntegerType() if stock_type == "int" else T.LongType())
        .alias("stock_qty"),
        F.col("is_active"),
        C.array_to_string(F.col("tags")).alias("tags"),
        C.temporal_to_iso(F.col("updated_at")).alias("updated_at"))
    j = now.join(latest, "product_id")
    differs = {
        "category": ~F.col("category").eqNullSafe(F.col("d.category")),
        "price": ~F.col("price").eqNullSafe(F.round(F.col("d.price"), 2)),
        "stock_qty": ~F.col("stock_qty").eqNullSafe(F.col("d.stock_qty")),
        "is_active": ~F.col("is_active").eqNullSafe(F.col("d.is_active")),
        "tags": ~F.col("tags").eqNullSafe(F.col("d.tags")),
        "updated_at": ~F.col("updated_at").eqNullSafe(F.col("d.updated_at")),
    }
    fields = F.array(*[F.when(cond, F.lit(name)) for name, cond in differs.items()])
    return j.select("product_id", F.explode(F.filter(fields, lambda f: f.isNotNull())).alias("field"))


def index_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    return field_drift(read_table(spark, folder, "products"), _index_docs(spark, folder))


def index_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return source_reconcile(read_table(spark, folder, "products"), _index_docs(spark, folder))


# -- writing into a store ----------------------------------------------------------

UPSERT_COLUMNS = ["sku", "category", "price", "stock_qty", "updated_at"]


def upsert_products(store: FileIndexStore, products: DataFrame, run_date: dt.date, runs: int = 1) -> tuple[str, int]:
    """Write cleaned products to the run date's index under their product id.

    Documents with the same id are replaced, so running it again gives the
    same index. Returns the index name and the number of documents written.
    """
    index = index_name_for(run_date)
    cleaned = clean_for_index(products)
    n = 0
    for _ in range(runs):
        n = store.upsert(cleaned, index, "product_id")
    return index, n


def upserted_view(store: FileIndexStore, index: str, products: DataFrame) -> DataFrame:
    """Documents of ``index``: product id from each source, cleaned fields for product documents.

    Product documents are those whose id is that of one of ``products``; other
    documents show only their product id.
    """
    spark = products.sparkSession
    schema = clean_for_index(products.select("product_id", *UPSERT_COLUMNS)).schema
    docs = store.read(spark, [index])
    parsed = F.from_json(F.col("source"), schema)
    ids = products.select(F.col("product_id").cast("string").alias("_own")).distinct()
    own = F.col("_own").isNotNull()
    return docs.join(ids, F.col("doc_id") == F.col("_own"), "left").select(
        "index_name", "doc_id", product_id_of(F.col("source")).alias("product_id"),
        *[F.when(own, parsed[c]).alias(c) for c in UPSERT_COLUMNS])


def appended_view(store: FileIndexStore, index: str) -> DataFrame:
    """Documents of ``index`` with the product id held in each source."""
    spark = store.session()
    return store.read(spark, [index]).select("index_name", "doc_id",
                                             product_id_of(F.col("source")).alias("product_id"))


def document_list(store: FileIndexStore, *columns: str) -> DataFrame:
    """All documents of ``store``: index, id, product and write time, and further ``columns``."""
    return store.read(store.session()).select("index_name", "doc_id", product_id_of(F.col("source")).alias("product_id"),
                                              "written_at", *columns)


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

_DISTINCT_DOCS = "(SELECT DISTINCT ON (index_name, doc_id) * FROM index_docs)"
_PRODUCT_ID = "CAST(json_extract_string(source, '$.product_id') AS BIGINT)"

DOC_COUNTS_SQL = f"""
SELECT index_name, count(*) AS n_docs, count(DISTINCT {_PRODUCT_ID}) AS n_products,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM {_DISTINCT_DOCS} GROUP BY 1"""

LATEST_DOC_SQL = f"""
SELECT product_id, index_name, doc_id, written_at, price, category FROM (
    SELECT {_PRODUCT_ID} AS product_id, index_name, doc_id, written_at,
           CAST(json_extract_string(source, '$.price') AS DOUBLE) AS price,
           json_extract_string(source, '$.category') AS category,
           row_number() OVER (PARTITION BY {_PRODUCT_ID}
                              ORDER BY written_at DESC, doc_id DESC, index_name DESC) AS rn
    FROM index_docs)
WHERE rn = 1 AND product_id IS NOT NULL"""

RERUN_DUPLICATES_SQL = f"""
SELECT index_name, {_PRODUCT_ID} AS product_id, count(*) AS n_docs, list_sort(list(doc_id)) AS doc_ids
FROM {_DISTINCT_DOCS} GROUP BY index_name, source HAVING count(*) >= 2"""

WITHOUT_RERUN_COPIES_SQL = f"""
SELECT index_name, doc_id, {_PRODUCT_ID} AS product_id, written_at FROM {_DISTINCT_DOCS}
QUALIFY row_number() OVER (PARTITION BY index_name, source ORDER BY written_at, doc_id) = 1"""

RECONCILE_SQL = f"""
WITH latest AS ({LATEST_DOC_SQL})
SELECT p.product_id,
       CASE WHEN l.product_id IS NULL THEN 'missing' ELSE 'price_differs' END AS status
FROM products p LEFT JOIN latest l USING (product_id)
WHERE l.product_id IS NULL
   OR (round(l.price, 2) IS NULL) <> (p.price IS NULL)
   OR round(l.price, 2) <> CAST(p.price AS DOUBLE)"""

RETENTION_PLAN_SQL = """
SELECT index_name, strptime(substr(index_name, 10), '%Y_%m_%d')::DATE AS index_date,
       CASE WHEN strptime(substr(index_name, 10), '%Y_%m_%d')::DATE < DATE '2026-03-07' THEN 'delete' ELSE 'keep' END
           AS action,
       count(DISTINCT doc_id) AS n_docs
FROM index_docs GROUP BY 1"""

UPSERT_RESULT_SQL = f"""
WITH e AS (SELECT * FROM {_DISTINCT_DOCS} WHERE index_name = 'es_index_2026_03_15')
SELECT index_name, doc_id, {_PRODUCT_ID} AS product_id, NULL::VARCHAR AS sku, NULL::VARCHAR AS category,
       NULL::FLOAT AS price, NULL::INTEGER AS stock_qty, NULL::VARCHAR AS updated_at
FROM e WHERE doc_id NOT IN (SELECT CAST(product_id AS VARCHAR) FROM products)
UNION ALL
SELECT 'es_index_2026_03_15', CAST(product_id AS VARCHAR), product_id, coalesce(sku, 'nan'),
       coalesce(category, 'nan'), price::FLOAT, coalesce(stock_qty, 0),
       strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%g')
FROM products"""

FIELD_DRIFT_SQL = f"""
WITH latest AS (
    SELECT product_id, source FROM (
        SELECT {_PRODUCT_ID} AS product_id, source,
               row_number() OVER (PARTITION BY {_PRODUCT_ID}
                                  ORDER BY written_at DESC, doc_id DESC, index_name DESC) AS rn
        FROM index_docs)
    WHERE rn = 1 AND product_id IS NOT NULL),
now AS (
    SELECT product_id, coalesce(category, 'nan') AS category, CAST(price AS DOUBLE) AS price,
           coalesce(stock_qty, 0) AS stock_qty, is_active,
           '[' || array_to_string(list_transform(tags, lambda x: coalesce(x, 'null')), ', ') || ']' AS tags,
           strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%g') AS updated_at
    FROM products),
j AS (
    SELECT n.*, json_extract_string(l.source, '$.category') AS d_category,
           round(CAST(json_extract_string(l.source, '$.price') AS DOUBLE), 2) AS d_price,
           CAST(json_extract_string(l.source, '$.stock_qty') AS INTEGER) AS d_stock_qty,
           CAST(json_extract_string(l.source, '$.is_active') AS BOOLEAN) AS d_is_active,
           json_extract_string(l.source, '$.tags') AS d_tags,
           json_extract_string(l.source, '$.updated_at') AS d_updated_at
    FROM now n JOIN latest l USING (product_id))
SELECT product_id, 'category' AS field FROM j WHERE category IS DISTINCT FROM d_category
UNION ALL SELECT product_id, 'price' FROM j WHERE price IS DISTINCT FROM d_price
UNION ALL SELECT product_id, 'stock_qty' FROM j WHERE stock_qty IS DISTINCT FROM d_stock_qty
UNION ALL SELECT product_id, 'is_active' FROM j WHERE is_active IS DISTINCT FROM d_is_active
UNION ALL SELECT product_id, 'tags' FROM j WHERE tags IS DISTINCT FROM d_tags
UNION ALL SELECT product_id, 'updated_at' FROM j WHERE updated_at IS DISTINCT FROM d_updated_at"""
