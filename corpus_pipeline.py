"""Prepare a corpus for training: filter, deduplicate, redact and pack documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read again as the next
one's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkferry.llm.near_duplicates import keep_one_of_each_group
from sparkferry.llm.packing import pack_documents
from sparkferry.llm.quality_classifier import keep_good_documents
from sparkferry.llm.secret_scan import redact_secrets
from sparkferry.llm.toxicity import drop_toxic_documents
from sparkferry.session import read_table, shared_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the table ``labels``, accepts."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier, fitted on the table ``labels``, rejects."""
    return drop_toxic_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024, neighbours in content together."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; results lie in the shared folder."""
    docs, results = read_table(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
