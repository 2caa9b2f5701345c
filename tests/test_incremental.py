"""Incremental extract: marks advance only after a successful write, and a
stopped run repeats its batch without leaving a second copy."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import sparkferry.sources.jdbc as J
from sparkferry.session import new_work_dir

UTC = dt.timezone.utc


def _rows(spark, n0, n1, day):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, day, i % 24, tzinfo=UTC), None) for i in range(n0, n1)],
                                 "id long, created_at timestamp, updated_at timestamp")


def test_stop_before_saving_then_resume(spark, monkeypatch):
    work = new_work_dir(spark, "t-incr")
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    initial = dt.datetime(2026, 3, 1, tzinfo=UTC)
    change = F.coalesce(F.col("updated_at"), F.col("created_at"))
    batch1 = _rows(spark, 0, 50, 2)

    def crash(*_a, **_k):
        raise RuntimeError("stopped before saving the mark")

    monkeypatch.setattr(J, "save_mark", crash)
    with pytest.raises(RuntimeError):
        J.incremental_extract(lambda m: batch1, change, out, state, initial)
    monkeypatch.undo()
    assert J.read_mark(state, initial) == initial
    assert J.incremental_extract(lambda m: batch1, change, out, state, initial) == 50
    both = batch1.unionByName(_rows(spark, 50, 80, 3))
    assert J.incremental_extract(lambda m: both, change, out, state, initial) == 30
    assert J.incremental_extract(lambda m: both, change, out, state, initial) == 0
    ids = [r["id"] for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == list(range(80))
    assert J.read_mark(state, initial) == dt.datetime(2026, 3, 3, 23, tzinfo=UTC)
