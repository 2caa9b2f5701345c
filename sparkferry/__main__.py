"""Command line: ``spark-submit sparkferry/__main__.py <command> ...``.

Commands
  clean-and-index      read a table (Parquet folder or JDBC), clean it by column
                       type and write it to the index of the run date
  incremental-extract  append rows changed since the saved mark, then advance it
  route-logs           filter, route and format log records into one folder per route
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession


def _jdbc(args):
    from sparkferry.sources.jdbc import JdbcSource

    return JdbcSource(args.jdbc_url, args.jdbc_driver, os.environ.get("JDBC_USER"), os.environ.get("JDBC_PASSWORD"))


def _source(spark: SparkSession, args) -> DataFrame:
    if args.jdbc_url:
        from sparkferry.sources.jdbc import table_scan

        src = _jdbc(args)
        return table_scan(spark, src, args.table, split_column=args.split_column, num_partitions=args.partitions)
    from sparkferry.session import read_table

    return read_table(spark, args.tables, args.table)


def clean_and_index(spark: SparkSession, args) -> int:
    from sparkferry.functions.index_names import index_name_for
    from sparkferry.operators.clean import clean_for_index
    from sparkferry.sources.index_store import ElasticsearchTarget, FileIndexStore

    cleaned = clean_for_index(_source(spark, args))
    index = index_name_for(dt.date.fromisoformat(args.run_date))
    if args.es_nodes:
        target = ElasticsearchTarget.from_env()
        target = ElasticsearchTarget(args.es_nodes, target.port, target.user, target.password)
        n = target.append(cleaned, index, args.id_column)
    elif args.id_column:
        n = FileIndexStore.create(args.index_root).upsert(cleaned, index, args.id_column)
    else:
        n = FileIndexStore.create(args.index_root).append(cleaned, index)
    print(f"{n} documents written to {index}")
    return 0


def incremental(spark: SparkSession, args) -> int:
    from pyspark.sql import functions as F

    from sparkferry.sources.jdbc import changed_since_relation, incremental_extract, table_scan

    columns = args.change_columns.split(",")
    change = F.coalesce(*[F.col(c) for c in columns])
    mark = dt.datetime.fromisoformat(args.initial_mark)
    if args.jdbc_url:
        change_sql = f"COALESCE({', '.join(columns)})"

        def read_changed(m):
            return table_scan(spark, _jdbc(args), changed_since_relation(args.table, change_sql, m),
                              split_column=args.split_column, num_partitions=args.partitions)
    else:
        source = _source(spark, args)

        def read_changed(m):
            return source
    n = incremental_extract(read_changed, change, args.output, args.state, mark)
    print(f"{n} changed rows appended")
    return 0


def route_logs(spark: SparkSession, args) -> int:
    from sparkferry.functions.levels import level_from_env
    from sparkferry.plans.logs import write_routed_lines
    from sparkferry.session import read_table

    write_routed_lines(read_table(spark, args.tables, "log_records"), read_table(spark, args.tables, "log_routes"),
                       args.output, args.level or level_from_env())
    return 0


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="sparkferry")
    sub = p.add_subparsers(dest="command", required=True)

    def source_args(sp):
        sp.add_argument("--table", required=True)
        sp.add_argument("--tables", help="folder holding <table>.parquet")
        sp.add_argument("--jdbc-url")
        sp.add_argument("--jdbc-driver", default="org.postgresql.Driver")
        sp.add_argument("--split-column")
        sp.add_argument("--partitions", type=int, default=1)

    ci = sub.add_parser("clean-and-index")
    source_args(ci)
    ci.add_argument("--run-date", required=True, help="yyyy-mm-dd; names the index")
    ci.add_argument("--index-root", help="file-backed index store folder")
    ci.add_argument("--es-nodes", help="Elasticsearch nodes (credentials from ELASTICSEARCH_*)")
    ci.add_argument("--id-column", help="replace documents by this id instead of appending")
    ie = sub.add_parser("incremental-extract")
    source_args(ie)
    ie.add_argument("--output", required=True)
    ie.add_argument("--state", required=True)
    ie.add_argument("--initial-mark", required=True, help="ISO time, e.g. 2026-03-01T00:00:00+00:00")
    ie.add_argument("--change-columns", default="updated_at,created_at")
    rl = sub.add_parser("route-logs")
    rl.add_argument("--tables", required=True)
    rl.add_argument("--output", required=True)
    rl.add_argument("--level", default=None, help="threshold level; LOGLEVEL or INFO when omitted")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"sparkferry {args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    run = {"clean-and-index": clean_and_index, "incremental-extract": incremental, "route-logs": route_logs}
    return run[args.command](spark, args)


if __name__ == "__main__":
    sys.exit(main())
