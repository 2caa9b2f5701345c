"""Jobs over application log records.

Reports that count *distinct records* remove exact repeats (rows the
shipper sent twice) with record fingerprints, so only the handful of
columns a report needs are shuffled, never the full message text.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkferry.functions.index_names import dated_index_name
from sparkferry.functions.levels import is_error, known_level, level_rank, normalize_level
from sparkferry.functions.text import message_template
from sparkferry.operators.clean import clean_for_index
from sparkferry.operators.history import highest_so_far
from sparkferry.operators.logs import log_format_lines, log_level_filter, log_route
from sparkferry.operators.records import distinct_records
from sparkferry.plans.products import clean_and_index, indexed_documents
from sparkferry.session import checkpoint, new_work_dir, read_table
from sparkferry.sources.index_store import FileIndexStore

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
LATE_AFTER_US = 10 * 60 * 1_000_000
ROUTE_COLUMNS = ["route", "ts", "host", "filename", "lineno", "level", "message"]


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_records")


def _routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_routes")


def lag_seconds() -> F.Column:
    """Delivery lag (received minus event time) in seconds, microsecond precision."""
    return (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def hour_of(ts: str = "ts") -> F.Column:
    return F.date_trunc("hour", F.col(ts))


# -- cleaning and indexing -------------------------------------------------------

def clean_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The log table cleaned by column type, every row, name and position kept."""
    return clean_for_index(_logs(spark, folder))


def log_index_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct calendar date of the records (session time zone) with its index name."""
    d = _logs(spark, folder).select(F.to_date("ts").alias("event_date")).distinct()
    return d.select("event_date", dated_index_name(F.col("event_date")).alias("index_name"))


def logs_clean_and_index(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2026, 4, 6)) -> DataFrame:
    """Clean the log table and append it to the run date's index; returns the documents."""
    logs = _logs(spark, folder)
    store = FileIndexStore.create(new_work_dir(spark, "index"))
    index, _ = clean_and_index(logs, store, run_date)
    return indexed_documents(store, index, logs)


# -- filtering, routing, formatting ----------------------------------------------

def filter_log_records(spark: SparkSession, folder: str, level: str = "INFO") -> DataFrame:
    return log_level_filter(_logs(spark, folder), level)


def route_log_records(spark: SparkSession, folder: str, level: str = "INFO") -> DataFrame:
    return log_route(_logs(spark, folder), _routes(spark, folder), level).select(*ROUTE_COLUMNS)


def format_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with a known level rendered as one line."""
    kept = log_level_filter(_logs(spark, folder), "DEBUG")
    return log_format_lines(kept).select("ts", "host", "line")


def write_routed_lines(records: DataFrame, routes: DataFrame, output: str, level: str = "INFO") -> None:
    """Filter, route and format records, then write one folder per route."""
    routed = log_format_lines(log_route(records, routes, level))
    routed.select("route", "line").write.partitionBy("route").parquet(output)


def read_routed_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines that ``write_routed_lines`` wrote; none if no route is enabled."""
    return spark.read.schema("line string, route string").parquet(output).select("route", "line")


def log_route_write(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(new_work_dir(spark, "routes"), "routes")
    write_routed_lines(_logs(spark, folder), _routes(spark, folder), out)
    return read_routed_lines(spark, out)


# -- repeats and delivery -----------------------------------------------------------

def dedupe_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record, all columns compared (null equal to null)."""
    return _logs(spark, folder).dropDuplicates()


def late_arrivals(logs: DataFrame) -> DataFrame:
    """Per host: distinct records that arrived more than ten minutes late, and the largest lag.

    Lateness is a property of the row, so the filter runs before repeats
    are removed and only late rows are shuffled.
    """
    lag_us = F.unix_micros("received_at") - F.unix_micros("ts")
    late = logs.where(lag_us > LATE_AFTER_US)
    d = distinct_records(late, ["host", lag_seconds().alias("lag_s")])
    return d.groupBy("host").agg(F.count(F.lit(1)).alias("n_late"), F.max("lag_s").alias("max_lag_s"))


def log_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(_logs(spark, folder))


def ingest_lag_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per host: distinct records and estimated 50th, 90th and 95th percentile lag."""
    d = distinct_records(logs, ["host", lag_seconds().alias("lag_s")])
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.95], accuracy)
    return (d.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("host", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                     F.col("_q")[2].alias("p95")))


def log_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_lag_quantiles(_logs(spark, folder))


def distinct_messages_approx(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: estimated number of distinct message texts (HyperLogLog++)."""
    return (logs.groupBy(F.to_date("ts").alias("day"))
                .agg(F.approx_count_distinct("message", rsd).cast("double").alias("distinct_messages")))


def log_distinct_messages_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages_approx(_logs(spark, folder))


# -- counts ---------------------------------------------------------------------------

def level_counts_hourly(logs: DataFrame) -> DataFrame:
    """Distinct records per hour of event time and normalized level (UNKNOWN for others)."""
    d = distinct_records(logs, [hour_of().alias("hour"),
                                known_level(normalize_level(F.col("level"))).alias("level")])
    return d.groupBy("hour", "level").agg(F.count(F.lit(1)).alias("n"))


def log_level_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return level_counts_hourly(_logs(spark, folder))


def _distinct_errors(logs: DataFrame, keep: list) -> DataFrame:
    errors = logs.where(is_error(normalize_level(F.col("level"))))
    return distinct_records(errors, keep)


def error_top_files(logs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` files with most distinct error records, ranked 1..n (ties by name)."""
    counts = (_distinct_errors(logs, ["filename"])
              .groupBy("filename").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("filename").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("filename").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "filename", "n")


def log_error_top_files(spark: SparkSession, folder: str) -> DataFrame:
    return error_top_files(_logs(spark, folder))


def error_spikes(logs: DataFrame, min_errors: int = 10, factor: float = 3.0, window_hours: int = 24) -> DataFrame:
    """(file, hour) pairs with at least ``min_errors`` errors and more than ``factor``
    times the file's average hourly errors over the preceding ``window_hours``.

    Errors are first counted per (file, hour); the sliding window then runs
    over those counts, which are few per file however many records there are.
    """
    per_hour = (_distinct_errors(logs, ["filename", hour_of().alias("hour")])
                .groupBy("filename", "hour").agg(F.count(F.lit(1)).alias("n")))
    h = (F.unix_seconds("hour") / 3600).cast("long")
    w = Window.partitionBy("filename").orderBy(h).rangeBetween(-window_hours, -1)
    with_base = per_hour.select("filename", "hour", "n",
                                (F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(window_hours)))
                                .alias("baseline"))
    return with_base.where((F.col("n") >= min_errors) & (F.col("n") > F.lit(factor) * F.col("baseline")))


def log_error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return error_spikes(_logs(spark, folder))


def error_incidents(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Error records of each file, grouped while no more than ``gap`` passes between two.

    Per incident: start, end, distinct records, hosts, and the message template that most of
    its records have (ties: the smaller; null when none has one).
    """
    template = F.nullif(message_template(F.col("message")), F.lit(""))
    errors = checkpoint(_distinct_errors(logs, ["filename", "ts", "host", template.alias("template")]))
    past = highest_so_far(errors, ["filename"], "ts", F.col("ts"), "past", include_current=False, period="day")
    starts = F.when(F.col("past").isNull() | (F.col("ts") - F.col("past") > F.lit(gap)), F.col("ts"))
    begun = checkpoint(past.withColumn("start", starts))
    placed = highest_so_far(begun, ["filename"], "ts", F.col("start"), "started_at", period="day")
    templates = placed.groupBy("filename", "started_at", "template").agg(
        F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n"))
    incidents = templates.groupBy("filename", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("n").alias("n_errors"),
        F.min(F.when(F.col("template").isNotNull(), F.struct(-F.col("n"), "template")))["template"].alias("top_template"))
    hosts = placed.groupBy("filename", "started_at").agg(F.countDistinct("host").alias("n_hosts"))
    return (incidents.join(hosts, ["filename", "started_at"])
                     .select("filename", "started_at", "ended_at", "n_errors", "n_hosts", "top_template"))


def log_error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return error_incidents(_logs(spark, folder))


def message_templates(logs: DataFrame) -> DataFrame:
    """Distinct records per (level, template), where a template is the first line
    of the message with digit runs masked."""
    known = logs.select("*", normalize_level(F.col("level")).alias("_lvl"))
    known = known.where(level_rank(F.col("_lvl")).isNotNull() & F.col("message").isNotNull())
    d = distinct_records(known,
                         [F.col("_lvl").alias("level"), message_template(F.col("message")).alias("template")])
    return (d.where(F.col("template") != "")
             .groupBy("level", "template").agg(F.count(F.lit(1)).alias("n")))


def log_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    return message_templates(_logs(spark, folder))


def run_summaries(logs: DataFrame) -> DataFrame:
    """Per job run id: time span, distinct records, error records and indexes named."""
    runs = logs.where(F.col("context").isNotNull() & F.col("context.run_id").isNotNull())
    d = distinct_records(runs, [F.col("context.run_id").alias("run_id"), "ts",
                                is_error(normalize_level(F.col("level"))).alias("_err"),
                                F.col("context.index_name").alias("_index")])
    return (d.groupBy("run_id")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                  F.count(F.lit(1)).alias("n"), F.count_if("_err").alias("n_errors"),
                  F.countDistinct("_index").alias("n_indexes")))


def log_run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return run_summaries(_logs(spark, folder))


# -- volume model ------------------------------------------------------------------------

def hourly_volume_anomalies(logs: DataFrame, threshold: float = 4.0, min_count: int = 5) -> DataFrame:
    """Hours in which a (host, file) logs far more than its normal hourly volume.

    Model: for each (host, file), the mean and standard deviation of its
    hourly record count over every hour from its first to its last record,
    hours without records counting as zero. Those zero hours are accounted
    for in closed form (from the number of hours in the span) instead of
    being generated. An hour is flagged when its count is at least
    ``min_count`` and lies more than ``threshold`` standard deviations
    above the mean. Result: host, filename, hour, n, expected, stddev, score.
    """
    hourly = (logs.groupBy("host", "filename", hour_of().alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n")))
    span_h = ((F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))) / 3600 + 1)
    model = (hourly.groupBy("host", "filename")
                   .agg(span_h.alias("_hours"), F.sum("n").alias("_s"),
                        F.sum(F.col("n").cast("double") * F.col("n")).alias("_ss")))
    model = model.select("host", "filename", (F.col("_s") / F.col("_hours")).alias("expected"),
                         F.sqrt(F.greatest(F.col("_ss") / F.col("_hours")
                                           - (F.col("_s") / F.col("_hours")) ** 2, F.lit(0.0))).alias("stddev"))
    scored = hourly.join(model, ["host", "filename"]).withColumn(
        "score", F.when(F.col("stddev") > 0, (F.col("n") - F.col("expected")) / F.col("stddev")))
    return (scored.where((F.col("n") >= min_count) & (F.col("score") > threshold))
                  .select("host", "filename", "hour", "n", "expected", "stddev", "score"))


def log_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_volume_anomalies(_logs(spark, folder))


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

_STRIPPED = r"upper(regexp_replace(level, '^\s+|\s+$', '', 'g'))"
NORM_LEVEL_SQL = (f"CASE {_STRIPPED} WHEN 'WARN' THEN 'WARNING' WHEN 'FATAL' THEN 'CRITICAL' "
                  f"ELSE {_STRIPPED} END")
LEVEL_RANK_SQL = ("CASE {lvl} WHEN 'DEBUG' THEN 10 WHEN 'INFO' THEN 20 WHEN 'WARNING' THEN 30 "
                  "WHEN 'ERROR' THEN 40 WHEN 'CRITICAL' THEN 50 END")
ISO = "'%Y-%m-%dT%H:%M:%S.%g'"
LINE_SQL = ("'[' || strftime(ts, '%Y-%m-%d %H:%M:%S,%g') || '] {' || filename || ':' || "
            "coalesce(CAST(lineno AS VARCHAR), 'null') || '} ' || level || ' - ' || coalesce(message, 'null')")

CLEAN_LOG_RECORDS_SQL = f"""
SELECT strftime(ts, {ISO}) AS ts, strftime(received_at, {ISO}) AS received_at,
       coalesce(host, 'nan') AS host, coalesce(logger, 'nan') AS logger,
       coalesce(filename, 'nan') AS filename, coalesce(lineno, 0) AS lineno,
       coalesce(level, 'nan') AS level, coalesce(message, 'nan') AS message, context
FROM log_records"""

LOGS_INDEX_DOCS_SQL = f"""
SELECT *, 'es_index_2026_04_06' AS index_name FROM ({CLEAN_LOG_RECORDS_SQL})"""

LOG_INDEX_NAMES_SQL = """
SELECT DISTINCT ts::DATE AS event_date, 'es_index_' || strftime(ts::DATE, '%Y_%m_%d') AS index_name
FROM log_records"""

_NORMALIZED = f"""SELECT * REPLACE ({NORM_LEVEL_SQL} AS level) FROM log_records"""

LEVEL_FILTER_SQL = f"""
SELECT * FROM ({_NORMALIZED}) WHERE level IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL')"""

ROUTED_SQL = f"""
SELECT r.route, l.ts, l.host, l.filename, l.lineno, l.level, l.message
FROM ({LEVEL_FILTER_SQL}) l
JOIN (SELECT route, {LEVEL_RANK_SQL.format(lvl=NORM_LEVEL_SQL.replace('level', 'min_level'))} AS rank
      FROM log_routes WHERE enabled) r
  ON {LEVEL_RANK_SQL.format(lvl='l.level')} >= r.rank"""

FORMAT_LINES_SQL = f"""
SELECT ts, host, {LINE_SQL} AS line
FROM ({_NORMALIZED}) WHERE level IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')"""

ROUTE_WRITE_SQL = f"SELECT route, {LINE_SQL} AS line FROM ({ROUTED_SQL})"

DEDUPE_SQL = "SELECT DISTINCT * FROM log_records"

LATE_ARRIVALS_SQL = """
SELECT host, count(*) AS n_late, max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_s
FROM (SELECT DISTINCT * FROM log_records)
WHERE epoch_us(received_at) - epoch_us(ts) > 600000000 GROUP BY host"""

LEVEL_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour,
       CASE WHEN level IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL') THEN level ELSE 'UNKNOWN' END AS level,
       count(*) AS n
FROM ({_NORMALIZED.replace('FROM log_records', 'FROM (SELECT DISTINCT * FROM log_records)')})
GROUP BY 1, 2"""

_ERRORS = f"""
SELECT * FROM ({_NORMALIZED.replace('FROM log_records', 'FROM (SELECT DISTINCT * FROM log_records)')})
WHERE level IN ('ERROR', 'CRITICAL')"""

ERROR_TOP_FILES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, filename) AS INTEGER) AS rank, filename, n
FROM (SELECT filename, count(*) AS n FROM ({_ERRORS}) GROUP BY filename)
ORDER BY n DESC, filename LIMIT 10"""

ERROR_SPIKES_SQL = f"""
WITH c AS (SELECT filename, date_trunc('hour', ts) AS hour, count(*) AS n FROM ({_ERRORS}) GROUP BY 1, 2),
b AS (SELECT filename, hour, n,
             coalesce(sum(n) OVER (PARTITION BY filename ORDER BY epoch(hour) / 3600
                                   RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) / 24.0 AS baseline
      FROM c)
SELECT filename, hour, n, baseline FROM b WHERE n >= 10 AND n > 3 * baseline"""

ERROR_INCIDENTS_SQL = f"""
WITH e AS (
    SELECT filename, ts, host, nullif(regexp_replace(regexp_replace(split_part(message, chr(10), 1),
               '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '[0-9]+', '#', 'g'), '') AS template
    FROM ({_ERRORS})),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY filename ORDER BY ts) > INTERVAL 10 MINUTE, true) AS starts FROM e),
i AS (SELECT *, sum(starts::INT) OVER (PARTITION BY filename ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM s),
t AS (SELECT filename, n, template FROM i WHERE template IS NOT NULL GROUP BY filename, n, template
      QUALIFY row_number() OVER (PARTITION BY filename, n ORDER BY count(*) DESC, template) = 1)
SELECT filename, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_errors, count(DISTINCT host) AS n_hosts,
       any_value(t.template) AS top_template
FROM i LEFT JOIN t USING (filename, n) GROUP BY filename, n"""

MESSAGE_TEMPLATES_SQL = f"""
WITH d AS (SELECT * FROM ({_NORMALIZED.replace('FROM log_records', 'FROM (SELECT DISTINCT * FROM log_records)')})
           WHERE level IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL') AND message IS NOT NULL),
t AS (SELECT level, regexp_replace(regexp_replace(split_part(message, chr(10), 1),
                                                  '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '[0-9]+', '#', 'g') AS template
      FROM d)
SELECT level, template, count(*) AS n FROM t WHERE template <> '' GROUP BY 1, 2"""

RUN_SUMMARIES_SQL = f"""
SELECT context.run_id AS run_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS n_errors,
       count(DISTINCT context.index_name) AS n_indexes
FROM ({_NORMALIZED.replace('FROM log_records', 'FROM (SELECT DISTINCT * FROM log_records)')})
WHERE context IS NOT NULL AND context.run_id IS NOT NULL GROUP BY 1"""
