"""Log-record operators: level filter, routing and line formatting.

A log record is a row with at least ``ts``, ``filename``, ``lineno``,
``level`` and ``message``. Levels are read the way Python's logging module
reads them (trim, upper-case, WARN and FATAL as aliases).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkferry.functions.levels import LEVEL_RANKS, format_line, level_rank, normalize_level, rank_of


def log_level_filter(df: DataFrame, level: str = "INFO") -> DataFrame:
    """Rows whose level ranks at least ``level``, with ``level`` normalized.

    Rows whose level is not a known level (other text, empty, null) are
    dropped. Every other column is kept unchanged and in place.
    """
    threshold = rank_of(level)
    norm = normalize_level(F.col("level"))
    return (df.withColumn("level", norm)
              .where(level_rank(F.col("level")) >= F.lit(threshold)))


def enabled_routes(routes: DataFrame) -> DataFrame:
    """Enabled routes, one row per record rank each route takes.

    A route with minimum rank r takes records of every level ranked r or
    higher, so routing becomes an equality join on the record's rank.
    """
    ranks = F.array(*[F.lit(r) for r in sorted(LEVEL_RANKS.values())])
    route_rank = level_rank(normalize_level(F.col("min_level")))
    return (routes.where(F.col("enabled"))
                  .select("route", route_rank.alias("_route_rank"), F.explode(ranks).alias("_rank"))
                  .where(F.col("_rank") >= F.col("_route_rank"))
                  .select("route", "_rank"))


def log_route(df: DataFrame, routes: DataFrame, level: str = "INFO") -> DataFrame:
    """One row per (kept record, enabled route) whose minimum level it meets.

    ``routes`` has ``route``, ``min_level`` and ``enabled``. The join is an
    equality join on the record's rank. Spark broadcasts the routing table if
    its size in bytes allows, and then never shuffles the records.
    """
    kept = log_level_filter(df, level).withColumn("_rank", level_rank(F.col("level")))
    return kept.join(enabled_routes(routes), "_rank", "inner").drop("_rank")


def log_format_lines(df: DataFrame) -> DataFrame:
    """Adds ``line``: ``[yyyy-MM-dd HH:mm:ss,SSS] {file:line} LEVEL - message``."""
    return df.withColumn(
        "line",
        format_line(F.col("ts"), F.col("filename"), F.col("lineno"), F.col("level"), F.col("message")),
    )
