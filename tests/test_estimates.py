"""Approximate reports stay inside their promised error against exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq

from sparkferry.plans import logs, products, shares


def _rank_ok(values, got, q, tol):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= tol * n + 1e-9 for r in ranks)


def _norm(c):
    return None if c is None else c.strip().upper()


def test_price_quantiles(spark, sf01):
    t = pq.read_table(f"{sf01}/products.parquet", columns=["category", "price"]).to_pylist()
    groups = {}
    for r in t:
        if r["price"] is not None:
            groups.setdefault(_norm(r["category"]), []).append(float(r["price"]))
    for r in products.product_price_quantiles(spark, sf01).collect():
        vals = groups[r["category"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.01) and _rank_ok(vals, r["p90"], 0.9, 0.01)


def test_distinct_brands_within_five_percent(spark, sf01):
    t = pd.read_parquet(f"{sf01}/products.parquet", columns=["category", "brand"])
    t["category"] = t["category"].map(_norm, na_action="ignore")
    exact = t.dropna(subset=["brand"]).groupby(t["category"].fillna("<null>"))["brand"].nunique()
    for r in products.product_distinct_brands_approx(spark, sf01).collect():
        e = exact.get(r["category"] if r["category"] is not None else "<null>", 0)
        assert abs(r["distinct_brands"] - e) <= 0.05 * e


def test_lag_quantiles_and_distinct_messages(spark, sf01):
    t = pd.read_parquet(f"{sf01}/log_records.parquet")
    d = t.loc[~t.astype(str).duplicated()].copy()
    d["lag"] = (d["received_at"] - d["ts"]).dt.total_seconds()
    for r in logs.log_ingest_lag_quantiles(spark, sf01).collect():
        vals = d.loc[d["host"] == r["host"], "lag"].tolist()
        assert r["n"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95")]:
            assert _rank_ok(vals, r[col], q, 0.005)
    t["day"] = t["ts"].dt.date
    exact = t.dropna(subset=["message"]).groupby("day")["message"].nunique()
    for r in logs.log_distinct_messages_approx(spark, sf01).collect():
        e = exact.get(r["day"], 0)
        assert abs(r["distinct_messages"] - e) <= 0.05 * e


def test_file_size_quantiles(spark, sf01):
    t = pq.read_table(f"{sf01}/share_files.parquet", columns=["share", "is_dir", "length"]).to_pylist()
    groups = {}
    for r in t:
        if not r["is_dir"]:
            groups.setdefault(r["share"], []).append(float(r["length"]))
    for r in shares.share_file_size_quantiles(spark, sf01).collect():
        vals = groups[r["share"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.005) and _rank_ok(vals, r["p90"], 0.9, 0.005)


def test_tag_counts_with_a_hot_tag(spark):
    from collections import Counter

    from sparkferry.plans.products import tag_counts

    # made-up products: a third carry the same tag, some twice
    rows = [(i, ["hot", "hot"] if i % 6 == 0 else ["hot"] if i % 3 == 0 else [f"t{i % 7}", None]) for i in range(600)]
    df = spark.createDataFrame(rows, "product_id long, tags array<string>")
    got = {r["tag"]: (r["n_products"], r["n_occurrences"]) for r in tag_counts(df).collect()}
    occ = Counter(t for _, tags in rows for t in tags if t is not None)
    prods = Counter(t for _, tags in rows for t in {x for x in tags if x is not None})
    assert got == {t: (prods[t], occ[t]) for t in occ}
