"""The file-backed index store: appends, id upserts, retention and reading back."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sparkferry.plans import indexes
from sparkferry.session import new_work_dir
from sparkferry.sources.index_store import ElasticsearchTarget, FileIndexStore


def test_append_twice_doubles_and_ids_are_new(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-idx"))
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, s string")
    assert store.append(df, "es_index_2026_01_01") == 2
    assert store.append(df, "es_index_2026_01_01") == 2
    docs = store.read(spark, ["es_index_2026_01_01"]).collect()
    assert len(docs) == 4 and len({d["doc_id"] for d in docs}) == 4
    assert sorted(json.loads(d["source"]).get("id") for d in docs) == [1, 1, 2, 2]


def test_upsert_replaces_by_id_and_repeats(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-ups"))
    old = spark.createDataFrame([("es_index_2026_01_01", "1", '{"id":1,"v":"old"}'),
                                 ("es_index_2026_01_01", "zz", '{"id":9}'),
                                 ("es_index_2026_01_02", "1", '{"id":1}')],
                                "index_name string, doc_id string, source string")
    store.load_documents(old.withColumn("written_at", F.current_timestamp()).withColumn("run_id", F.lit("r0")))
    new = spark.createDataFrame([(1, "new"), (2, "two")], "id long, v string")
    for _ in range(2):
        store.upsert(new, "es_index_2026_01_01", "id")
    got = {(r["index_name"], r["doc_id"]): json.loads(r["source"]) for r in store.read(spark).collect()}
    assert got == {("es_index_2026_01_01", "1"): {"id": 1, "v": "new"},
                   ("es_index_2026_01_01", "2"): {"id": 2, "v": "two"},
                   ("es_index_2026_01_01", "zz"): {"id": 9},
                   ("es_index_2026_01_02", "1"): {"id": 1}}


def test_retention_deletes_old_indexes_once(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-ret"))
    docs = spark.createDataFrame([("es_index_2026_03_06", "a"), ("es_index_2026_03_07", "b"),
                                  ("es_index_2026_03_07", "c")], "index_name string, doc_id string")
    store.load_documents(docs.select("*", F.lit("{}").alias("source"), F.current_timestamp().alias("written_at"),
                                     F.lit("r").alias("run_id")))
    plan = {r["index_name"]: (r["action"], r["n_docs"]) for r in
            indexes.apply_retention(store, dt.date(2026, 4, 6)).collect()}
    assert plan == {"es_index_2026_03_06": ("delete", 1), "es_index_2026_03_07": ("keep", 2)}
    assert store.index_names() == ["es_index_2026_03_07"]
    again = indexes.apply_retention(store, dt.date(2026, 4, 6)).collect()
    assert {r["action"] for r in again} == {"keep"}


def test_failed_write_raises(spark):
    # made up for the test: the target does not exist and the password is not real
    target = ElasticsearchTarget(nodes="localhost", port=9, user="u", password="secret", format="no.such.format")
    with pytest.raises(Exception):
        target.append(spark.range(1), "es_index_2026_01_01")
    assert "secret" not in repr(target)
    assert target.options("id")["es.mapping.id"] == "id"
    tuned = ElasticsearchTarget(extra=(("es.batch.size.entries", "5000"),))
    assert tuned.options()["es.batch.size.entries"] == "5000"


def test_remove_rerun_copies_keeps_the_earliest(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-rerun"))
    t = [dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(3)]
    docs = spark.createDataFrame([("es_index_2026_01_01", "a", '{"product_id":1}', t[1]),
                                  ("es_index_2026_01_01", "b", '{"product_id":1}', t[0]),
                                  ("es_index_2026_01_01", "c", '{"product_id":1}', t[2]),
                                  ("es_index_2026_01_01", "d", '{"product_id":2}', t[2]),
                                  ("es_index_2026_01_02", "a", '{"product_id":1}', t[2])],
                                 "index_name string, doc_id string, source string, written_at timestamp")
    store.load_documents(docs.withColumn("run_id", F.lit("r")))
    assert indexes.remove_rerun_copies(store) == 2
    left = sorted((r["index_name"], r["doc_id"]) for r in store.read(spark).collect())
    assert left == [("es_index_2026_01_01", "b"), ("es_index_2026_01_01", "d"), ("es_index_2026_01_02", "a")]
    assert indexes.remove_rerun_copies(store) == 0


def test_upsert_into_an_empty_store(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-empty"))
    assert store.read(spark).count() == 0
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert store.upsert(df, "es_index_2026_01_01", "id") == 2
    assert sorted(r["doc_id"] for r in store.read(spark).collect()) == ["1", "2"]


def test_retention_keeps_indexes_without_a_date(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-nodate"))
    docs = spark.createDataFrame([("products_live", "a"), ("es_index_2020_01_01", "b")],
                                 "index_name string, doc_id string")
    store.load_documents(docs.select("*", F.lit("{}").alias("source"), F.current_timestamp().alias("written_at"),
                                     F.lit("r").alias("run_id")))
    plan = {r["index_name"]: (r["index_date"], r["action"]) for r in
            indexes.apply_retention(store, dt.date(2026, 4, 6)).collect()}
    assert plan == {"products_live": (None, "keep"), "es_index_2020_01_01": (dt.date(2020, 1, 1), "delete")}
    assert store.index_names() == ["products_live"]


def test_upsert_into_a_store_of_an_earlier_process(spark, monkeypatch):
    store = FileIndexStore.create(new_work_dir(spark, "t-again"))
    store.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "es_index_2026_01_01", "id")
    monkeypatch.setattr("sparkferry.sources.ownership._CLAIMED", set())
    store.upsert(spark.createDataFrame([(2, "c")], "id long, v string"), "es_index_2026_01_01", "id")
    assert {r["doc_id"]: json.loads(r["source"])["v"] for r in store.read(spark).collect()} == {"1": "a", "2": "c"}
    with pytest.raises(PermissionError):
        store.delete_index("es_index_2026_01_01")


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_upsert_refuses_repeated_and_missing_ids(spark, ids):
    store = FileIndexStore.create(new_work_dir(spark, "t-ids"))
    with pytest.raises(ValueError):
        store.upsert(spark.createDataFrame([(i,) for i in ids], "id long"), "es_index_2026_01_01", "id")
    assert store.read(spark).count() == 0


def test_documents_of_former_products_show_no_cleaned_columns(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-former"))
    row = "product_id long, sku string, category string, price double, stock_qty int, updated_at timestamp"
    both = spark.createDataFrame([(1, "a", "x", 1.0, 1, None), (2, "b", "x", 1.0, 1, None)], row)
    index, _ = indexes.upsert_products(store, both, dt.date(2026, 1, 1))
    got = indexes.upserted_view(store, index, both.where("product_id = 1")).collect()
    assert {(r["product_id"], r["sku"]) for r in got} == {(1, "a"), (2, None)}


def test_an_index_without_versions_is_a_plain_scan(spark):
    store = FileIndexStore.create(new_work_dir(spark, "t-plain"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    store.append(df, "es_index_2026_01_01")
    store.upsert(df, "es_index_2026_01_02", "id")
    plan = store.read(spark, ["es_index_2026_01_01"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert store.read(spark).count() == 4 and store.index_names() == ["es_index_2026_01_01", "es_index_2026_01_02"]


def test_merging_versions_keeps_documents_and_deletions(spark):
    store, index = FileIndexStore.create(new_work_dir(spark, "t-merge")), "es_index_2026_01_01"
    one = [("es_index_2026_01_01", "9", '{"v":"old"}')]
    store.load_documents(spark.createDataFrame(one, "index_name string, doc_id string, source string")
                         .withColumns({"written_at": F.current_timestamp(), "run_id": F.lit("r")}))
    for v in "abc":
        store.upsert(spark.createDataFrame([(1, v), (2, v)], "id long, v string"), index, "id")
    keys = spark.createDataFrame([(index, "2"), (index, "9"), (index, "7"), ("other", "1")], "index_name string, doc_id string")
    assert store.delete_documents(keys) == 2 and store.delete_documents(keys) == 0
    before = sorted(map(tuple, store.read(spark).collect()))
    assert [r[0] for r in before] == ["1"]
    assert store.merge_versions(spark, index) == 3
    assert sorted(map(tuple, store.read(spark).collect())) == before
    assert store._versions(spark).count() == 3
    store.upsert(spark.createDataFrame([(2, "again")], "id long, v string"), index, "id")
    assert {r["doc_id"] for r in store.read(spark).collect()} == {"1", "2"}
