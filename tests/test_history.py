"""Histories read from dated indexes, and the ordered look-back behind them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sparkferry.operators.history import highest_so_far
from sparkferry.plans import index_history as H
from sparkferry.plans import indexes, logs
from sparkferry.session import new_work_dir
from sparkferry.sources.index_store import FileIndexStore

DOCS = "index_name string, doc_id string, source string, written_at timestamp, run_id string"


def _at(month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, second, tzinfo=dt.timezone.utc)


def _doc(day: dt.datetime, doc_id: str, written: dt.datetime | None = None, **source):
    return f"es_index_{day:%Y_%m_%d}", doc_id, json.dumps(source), written or day, "r"


def _plain(rows):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


def test_a_returning_price_starts_a_new_period(spark):
    docs = [_doc(_at(1, d), f"d{d}", product_id=1, price=p) for d, p in [(1, 5.0), (2, 5.0), (3, None), (4, 5.0), (31, 5.0)]]
    docs += [_doc(_at(2, 10), "x", product_id=1, price=6.0), _doc(_at(2, 10), "y", product_id=1, price=7.0),  # same instant
             _doc(_at(2, 11), "z", product_id=1), _doc(_at(2, 12), "z", product_id=1, price=None),  # missing is null
             _doc(_at(1, 1), "n", price=1.0), _doc(_at(1, 1), "o", product_id=2)]
    got = H.price_history(spark.createDataFrame(docs + docs[:3], DOCS)).orderBy("product_id", "valid_from").collect()
    day = lambda m, d: dt.datetime(2026, m, d)
    assert _plain(got) == [(1, day(1, 1), day(1, 3), 5.0), (1, day(1, 3), day(1, 4), None), (1, day(1, 4), day(2, 10), 5.0),
                           (1, day(2, 10), day(2, 11), 7.0), (1, day(2, 11), None, None), (2, day(1, 1), None, None)]


def test_highest_so_far_crosses_periods(spark):
    rows = [("a", _at(1, d, h), v) for d, h, v in [(1, 0, 3), (1, 5, 1), (4, 0, 2), (9, 0, 9), (9, 1, 4)]] + [("b", _at(1, 4), 1)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    for current, want in ((True, [3, 3, 3, 9, 9, 1]), (False, [None, 3, 3, 3, 9, None])):
        got = highest_so_far(df, ["k"], "t", F.col("v"), "best", include_current=current, period="day").orderBy("k", "t")
        assert [r["best"] for r in got.collect()] == want


def test_restored_products_undo_cleaning(spark, tmp_path):
    source = dict(product_id=7, category="nan", price=12.345, stock_qty=0, is_active=None, tags="[a, null, b,c]",
                  updated_at="2026-01-01T10:00:00.123", description="nan ")
    docs = [_doc(_at(1, 1), "a", **source), _doc(_at(1, 2), "b", product_id=8, stock_qty="many", tags="[]", price=None),
            _doc(_at(3, 2), "c", product_id=7, category="too late"), _doc(_at(1, 3), "d", category="no product"),
            ("es_index_2026_01_04", "e", "{broken", _at(1, 4), "r")]
    got = H.restore_products(spark.createDataFrame(docs, DOCS), _at(3, 1), str(tmp_path)).orderBy("product_id").collect()
    first, second = (r.asDict() for r in got)
    assert (first["category"], str(first["price"]), first["stock_qty"], first["description"]) == (None, "12.35", 0, "nan ")
    assert first["tags"] == ["a", None, "b,c"] and first["updated_at"].microsecond == 123000
    assert second["stock_qty"] is None and second["tags"] == [] and second["price"] is None
    assert {r["doc_id"] for r in spark.read.parquet(str(tmp_path / "unreadable")).collect()} == {"d", "e"}


def _store(spark, docs):
    store = FileIndexStore.create(new_work_dir(spark, "t-months"))
    store.load_documents(spark.createDataFrame(docs, DOCS))
    return store


def test_months_are_rolled_up_once_and_after_a_stop(spark, monkeypatch):
    docs = [_doc(_at(2, 1), "a", product_id=1, v="old"), _doc(_at(2, 2), "b", product_id=1, v="new"),
            _doc(_at(2, 2), "c", product_id=2), _doc(_at(2, 3), "own", nothing=1), _doc(_at(3, 1), "a", product_id=1),
            _doc(_at(4, 2), "a", product_id=1), _doc(_at(4, 2), "b", product_id=1)]
    store = _store(spark, docs)
    deleted = []
    with monkeypatch.context() as patch:
        def stop_early(self, name):
            if deleted:
                raise RuntimeError("stopped")
            deleted.append(name)
            return FileIndexStore_delete(self, name)
        FileIndexStore_delete = FileIndexStore.delete_index
        patch.setattr(FileIndexStore, "delete_index", stop_early)
        try:
            H.roll_up_months(store, dt.date(2026, 4, 6))
        except RuntimeError:
            pass
    assert deleted and H.roll_up_months(store, dt.date(2026, 4, 6)) == 0 and H.roll_up_months(store, dt.date(2026, 4, 6)) == 0
    left = {(r["index_name"], r["doc_id"]): json.loads(r["source"]) for r in indexes.document_list(store, "source").collect()}
    assert set(left) == {("es_index_2026_02", "1"), ("es_index_2026_02", "2"), ("es_index_2026_02", "own"),
                         ("es_index_2026_03", "1"), ("es_index_2026_04_02", "a"), ("es_index_2026_04_02", "b")}
    assert left["es_index_2026_02", "1"]["v"] == "new"
    assert store.index_names() == ["es_index_2026_02", "es_index_2026_03", "es_index_2026_04_02"]


def test_incidents_end_after_more_than_ten_minutes(spark):
    # made-up log records
    times = [_at(1, 1, 23, 55), _at(1, 2, 0, 5), _at(1, 2, 0, 5), _at(1, 2, 0, 15), _at(1, 2, 0, 25, 1)]
    rows = [(t, t, f"h{i % 2}", "etl", "a.py", i, "error" if i else "FATAL", m, None)
            for i, (t, m) in enumerate(zip(times, ["b 1", "a 2", "a 3", "b 4", None]))]
    rows += rows[:2] + [(times[0], times[0], "h", "etl", "a.py", 1, "INFO", "x", None)]
    schema = "ts timestamp, received_at timestamp, host string, logger string, filename string, lineno int, level string, message string, context string"
    got = _plain(logs.error_incidents(spark.createDataFrame(rows, schema)).orderBy("started_at").collect())
    assert got == [("a.py", dt.datetime(2026, 1, 1, 23, 55), dt.datetime(2026, 1, 2, 0, 15), 4, 2, "a #"),
                   ("a.py", dt.datetime(2026, 1, 2, 0, 25, 1), dt.datetime(2026, 1, 2, 0, 25, 1), 1, 1, None)]
