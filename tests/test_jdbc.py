"""JDBC options and relation texts (no database is started by these tests)."""

from __future__ import annotations

import datetime as dt

from sparkferry.sources.jdbc import (JdbcSource, RangePartitioning, changed_since_relation, jdbc_options,
                                     limit_relation, read_mark, save_mark, subquery)


def test_postgres_and_mysql_options():
    # made up for the test: host, user and password are not real credentials
    pg = JdbcSource.postgres("db.example", 5432, "catalog_db", "reader", "s3cret")
    opts = jdbc_options(pg, "products", RangePartitioning("product_id", 1, 1000, 8))
    assert opts["url"] == "jdbc:postgresql://db.example:5432/catalog_db"
    assert opts["driver"] == "org.postgresql.Driver"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == \
        ("product_id", "1", "1000", "8")
    assert "s3cret" not in repr(pg)
    my = JdbcSource.mysql("db.example", 3306, "", "reader", None)
    assert jdbc_options(my, "shop.customers")["url"] == "jdbc:mysql://db.example:3306/"
    assert "password" not in jdbc_options(my, "shop.customers")


def test_relation_texts():
    assert subquery("SELECT 1", "t") == "(SELECT 1) AS t"
    assert limit_relation("products", 1000, ["product_id"]) == \
        "(SELECT * FROM products ORDER BY product_id LIMIT 1000) AS t"
    assert limit_relation("products", 5, ["product_id"], dialect="fetch").endswith("FETCH FIRST 5 ROWS ONLY) AS t")
    mark = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    assert changed_since_relation("products", "COALESCE(updated_at, created_at)", mark) == \
        ("(SELECT * FROM products WHERE COALESCE(updated_at, created_at) > "
         "TIMESTAMP '2026-03-01 00:00:00.000000') AS t")


def test_mark_round_trip(tmp_path):
    initial = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    assert read_mark(str(tmp_path), initial) == initial
    later = dt.datetime(2026, 3, 5, 1, 2, 3, 4, tzinfo=dt.timezone.utc)
    save_mark(str(tmp_path), later)
    assert read_mark(str(tmp_path), initial) == later


def test_named_scans_build_the_right_relations(spark, monkeypatch):
    import sparkferry.sources.jdbc as J

    # made up for the test: no real server or credentials
    seen = []
    monkeypatch.setattr(J, "read_jdbc", lambda s, src, rel, partitioning=None: seen.append((rel, partitioning)))
    src = JdbcSource.mysql("h", 3306, "", "u", "p")
    J.jdbc_subquery_scan(spark, src, "SELECT a FROM shop.customers WHERE b > 0")
    J.jdbc_limit_scan(spark, src, "products", 1000, ["product_id"])
    assert seen == [("(SELECT a FROM shop.customers WHERE b > 0) AS t", None),
                    ("(SELECT * FROM products ORDER BY product_id LIMIT 1000) AS t", None)]
    import pytest
    with pytest.raises(ValueError):
        J.mysql_table_scan(spark, src, "customers")


def test_inline_table_keeps_types_of_all_null_columns(spark):
    from sparkferry.sources.inline import inline_table

    df = inline_table(spark, [("Ann", 30), ("Bo", None)], "Name string, Age bigint")
    assert df.dtypes == [("Name", "string"), ("Age", "bigint")]
    assert [r["Age"] for r in df.collect()] == [30, None]
