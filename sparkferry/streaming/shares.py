"""Continuous ingest of student CSV files landing on the share.

New files under the watched root, hidden names included, are noted in a
manifest and streamed from there, each exactly once across restarts. Each
micro-batch is parsed with the same rules as the batch ingest and written to the typed table and the
quarantine table under a folder named by the batch id, overwritten if the
batch is replayed, so neither table ever holds a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.operators.student_records import (ACCEPTED_COLUMNS, PARSED_SCHEMA, QUARANTINE_COLUMNS, parse_student_lines,
                                                  student_lines)
from sparkferry.sources.files import read_files
from sparkferry.streaming.landing import landed_files, note_new_files
from sparkferry.streaming.logs import run_until_caught_up


def student_csv_stream(spark: SparkSession, watched: str, output: str, progress: str) -> None:
    """Parse every new file under ``watched`` once; runs until caught up, then stops.

    Typed rows land in ``output/kind=accepted``, rejected lines in
    ``output/kind=quarantine``, each micro-batch in its own ``batch=<id>``
    folder that a replay of the batch overwrites. The folder ``progress`` keeps
    the manifest and the stream's checkpoint.
    """
    manifest = os.path.join(progress, "manifest")
    note_new_files(spark, watched, manifest)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        files = read_files(batch.sparkSession, watched, batch).withColumn("name", F.substring_index("path", "/", -1))
        parsed = parse_student_lines(student_lines(files))
        kind = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
        parsed = parsed.withColumn("kind", kind).withColumn("batch", F.lit(epoch))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("kind", "batch").parquet(output))

    q = (landed_files(spark, manifest).writeStream.option("checkpointLocation", os.path.join(progress, "stream"))
         .foreachBatch(write_batch).trigger(availableNow=True).start())
    run_until_caught_up(q)


def _parsed_lines(spark: SparkSession, output: str, kind: str) -> DataFrame:
    return spark.read.schema(f"{PARSED_SCHEMA}, kind string, batch long").parquet(output).where(F.col("kind") == kind)


def read_students(spark: SparkSession, output: str) -> DataFrame:
    return _parsed_lines(spark, output, "accepted").select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return _parsed_lines(spark, output, "quarantine").select(*QUARANTINE_COLUMNS)
