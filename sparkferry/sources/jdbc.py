"""Relational sources over JDBC: whole tables, database-evaluated subqueries,
database-side limits and incremental extracts.

Every read is a Spark JDBC scan. For large tables pass a
``RangePartitioning``: Spark then issues one query per id range, in
parallel, and the bounds only spread the work (rows outside them land in the
first or last range, none are lost or repeated). Filters written on the
returned frame are pushed into the database where the dialect allows.
"""

from __future__ import annotations

import json
import os
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparkferry.session import local_path


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to connect; the password is kept out of ``repr``."""

    url: str
    driver: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    fetchsize: int = 10_000
    extra: tuple[tuple[str, str], ...] = ()

    @classmethod
    def postgres(cls, host: str = "localhost", port: int = 5432, database: str = "postgres",
                 user: str | None = None, password: str | None = None) -> JdbcSource:
        return cls(f"jdbc:postgresql://{host}:{port}/{database}", "org.postgresql.Driver", user, password)

    @classmethod
    def mysql(cls, host: str = "localhost", port: int = 3306, database: str = "",
              user: str | None = None, password: str | None = None) -> JdbcSource:
        """MySQL; with no database in the URL, tables are addressed as ``db.table``."""
        return cls(f"jdbc:mysql://{host}:{port}/{database}", "com.mysql.jdbc.Driver", user, password)

    @classmethod
    def postgres_from_env(cls, database: str) -> JdbcSource:
        """From POSTGRES_HOST (localhost), POSTGRES_PORT (5432), POSTGRES_USER, POSTGRES_PASSWORD."""
        return cls.postgres(os.environ.get("POSTGRES_HOST", "localhost"),
                            int(os.environ.get("POSTGRES_PORT", "5432")), database,
                            os.environ.get("POSTGRES_USER"), os.environ.get("POSTGRES_PASSWORD"))

    @classmethod
    def mysql_from_env(cls, database: str = "") -> JdbcSource:
        """From MYSQL_HOST (localhost), MYSQL_PORT (3306), MYSQL_USER, MYSQL_PASSWORD."""
        return cls.mysql(os.environ.get("MYSQL_HOST", "localhost"),
                         int(os.environ.get("MYSQL_PORT", "3306")), database,
                         os.environ.get("MYSQL_USER"), os.environ.get("MYSQL_PASSWORD"))


@dataclass(frozen=True)
class RangePartitioning:
    """Split a read into ``num_partitions`` ranges of a numeric or date column."""

    column: str
    lower: int | str
    upper: int | str
    num_partitions: int


def subquery(sql: str, alias: str = "t") -> str:
    """Relation text that makes the database evaluate ``sql``: ``(sql) AS alias``."""
    return f"({sql}) AS {alias}"


def limit_relation(table: str, n: int, order_by: Sequence[str] = (), dialect: str = "limit",
                   alias: str = "t") -> str:
    """Relation text that has the database cut the result to ``n`` rows.

    ``dialect`` is ``limit`` (Postgres, MySQL) or ``fetch`` (SQL standard
    ``FETCH FIRST n ROWS ONLY``). Give ``order_by`` for a repeatable result.
    """
    order = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    if dialect == "limit":
        cut = f" LIMIT {int(n)}"
    elif dialect == "fetch":
        cut = f" FETCH FIRST {int(n)} ROWS ONLY"
    else:
        raise ValueError(f"unknown limit dialect {dialect!r}")
    return subquery(f"SELECT * FROM {table}{order}{cut}", alias)


def jdbc_options(source: JdbcSource, relation: str,
                 partitioning: RangePartitioning | None = None) -> dict[str, str]:
    """The exact options handed to Spark's JDBC data source."""
    opts = {"url": source.url, "driver": source.driver, "dbtable": relation,
            "fetchsize": str(source.fetchsize)}
    if source.user is not None:
        opts["user"] = source.user
    if source.password is not None:
        opts["password"] = source.password
    if partitioning is not None:
        opts.update({
            "partitionColumn": partitioning.column,
            "lowerBound": str(partitioning.lower),
            "upperBound": str(partitioning.upper),
            "numPartitions": str(partitioning.num_partitions),
        })
    opts.update(dict(source.extra))
    return opts


def read_jdbc(spark: SparkSession, source: JdbcSource, relation: str, *,
              partitioning: RangePartitioning | None = None) -> DataFrame:
    """Rows of a table or aliased subquery, read in parallel when partitioned."""
    return spark.read.format("jdbc").options(**jdbc_options(source, relation, partitioning)).load()


def column_bounds(spark: SparkSession, source: JdbcSource, table: str, column: str) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    rel = subquery(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", "b")
    row = read_jdbc(spark, source, rel).first()
    return row["lo"], row["hi"]


def table_scan(spark: SparkSession, source: JdbcSource, table: str, *, split_column: str | None = None,
               num_partitions: int = 1) -> DataFrame:
    """All rows and columns of ``table``; split into id ranges when asked.

    With ``split_column`` the bounds are read from the database first, so
    ranges are even for evenly spread ids.
    """
    if split_column is None or num_partitions <= 1:
        return read_jdbc(spark, source, table)
    lo, hi = column_bounds(spark, source, table, split_column)
    if lo is None:
        return read_jdbc(spark, source, table)
    return read_jdbc(spark, source, table,
                     partitioning=RangePartitioning(split_column, lo, hi, num_partitions))


def extract_table(spark: SparkSession, source: JdbcSource, table: str, output: str, *,
                  split_column: str | None = None, num_partitions: int = 1) -> int:
    """Copy a database table unchanged into a new Parquet folder; returns rows written."""
    df = table_scan(spark, source, table, split_column=split_column, num_partitions=num_partitions)
    obs = Observation("extract")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(output)
    return int(obs.get["n"])


# -- incremental extract ------------------------------------------------------

def read_mark(state_dir: str, initial: dt.datetime) -> dt.datetime:
    """The saved high-water mark, or ``initial`` before the first success."""
    path = os.path.join(local_path(state_dir), "mark.json")
    if not os.path.exists(path):
        return initial
    with open(path, encoding="utf-8") as fh:
        return dt.datetime.fromisoformat(json.load(fh)["mark"])


def save_mark(state_dir: str, mark: dt.datetime) -> None:
    """Save the mark atomically: write a new file, then rename it into place."""
    folder = local_path(state_dir)
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".mark-{os.getpid()}.json")
    with open(tmp, "w", encoding="utf-8") as fh:
        json.dump({"mark": mark.isoformat()}, fh)
    os.replace(tmp, os.path.join(folder, "mark.json"))


def changed_since_relation(table: str, change_time_sql: str, mark: dt.datetime, alias: str = "t") -> str:
    """Relation text selecting rows changed after ``mark``, evaluated by the database.

    Change times are stored in UTC; a mark of another zone is converted, and
    one without a zone is taken as UTC.
    """
    mark = mark.astimezone(dt.timezone.utc) if mark.tzinfo else mark
    stamp = mark.strftime("%Y-%m-%d %H:%M:%S.%f")
    return subquery(f"SELECT * FROM {table} WHERE {change_time_sql} > TIMESTAMP '{stamp}'", alias)


def incremental_extract(read_changed: Callable[[dt.datetime], DataFrame], change_time: Column,
                        output: str, state_dir: str, initial_mark: dt.datetime) -> int:
    """Append rows changed since the saved mark, then advance the mark.

    ``read_changed(mark)`` returns the source rows changed after ``mark``
    (for a database, a relation from ``changed_since_relation``, so the
    filter runs there). The batch is written to a folder named after its
    starting mark, overwriting any earlier attempt of the same batch, so a
    run that stopped before saving the mark repeats the batch without
    leaving a second copy. The new mark, the largest change time taken, is
    measured while writing and saved only after the write succeeded.
    Returns the number of rows taken.
    """
    mark = read_mark(state_dir, initial_mark)
    batch = read_changed(mark).where(change_time > F.lit(mark))
    obs = Observation("increment")
    batch = batch.observe(obs, F.count(F.lit(1)).alias("n"),
                          F.max(F.unix_micros(change_time)).alias("hi_us"))
    folder = os.path.join(output, f"batch={mark.strftime('%Y%m%dT%H%M%S%f')}")
    batch.write.mode("overwrite").parquet(folder)
    got = obs.get
    n = int(got["n"])
    if n > 0:
        hi = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(got["hi_us"]))
        save_mark(state_dir, hi)
    return n


# -- named scans ----------------------------------------------------------------

def postgres_table_scan(spark: SparkSession, source: JdbcSource, table: str, *, split_column: str | None = None,
                        num_partitions: int = 1) -> DataFrame:
    """All rows and columns of a table in the Postgres database named by ``source``."""
    return table_scan(spark, source, table, split_column=split_column, num_partitions=num_partitions)


def mysql_table_scan(spark: SparkSession, source: JdbcSource, qualified_table: str, *,
                     split_column: str | None = None, num_partitions: int = 1) -> DataFrame:
    """All rows of ``db.table``; the MySQL URL names no database, so the table is qualified."""
    if "." not in qualified_table:
        raise ValueError("address MySQL tables as database.table")
    return table_scan(spark, source, qualified_table, split_column=split_column, num_partitions=num_partitions)


def jdbc_subquery_scan(spark: SparkSession, source: JdbcSource, sql: str, alias: str = "t", *,
                       partitioning: RangePartitioning | None = None) -> DataFrame:
    """Result of ``sql`` evaluated by the database, in its own dialect.

    The query is passed as an aliased relation rather than with the
    ``query`` option, so it can still be split with ``partitioning`` (the
    split column must be an output column of the query).
    """
    return read_jdbc(spark, source, subquery(sql, alias), partitioning=partitioning)


def jdbc_limit_scan(spark: SparkSession, source: JdbcSource, table: str, n: int,
                    order_by: Sequence[str] = (), dialect: str = "limit") -> DataFrame:
    """At most ``n`` rows of ``table``, cut by the database before they reach the cluster."""
    return read_jdbc(spark, source, limit_relation(table, n, order_by, dialect))
