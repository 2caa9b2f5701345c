"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkferry.operators.clean import quoted


def crc_remainder(key: str, divisor: int) -> Column:
    """``crc32`` of the key as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(quoted(key).cast("string")) % divisor


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, *, key: str = "doc_id",
                   text: str = "text", max_rows: int = 20_000) -> DataFrame:
    """Texts with their 0/1 label: columns ``text`` and ``label``.

    At most ``max_rows`` labelled documents are taken, in the order of a hash
    of their key. Only these keys are broadcast to the scan of the documents,
    so the texts are never shuffled and the broadcast has a fixed bound.
    Labels other than 0 and 1 and rows without a key are left out; of a key
    with several labels one is taken, the largest.
    """
    chosen = (labels.select(quoted(key).alias("_key"), quoted(label).cast("int").alias("label"))
              .where(F.col("_key").isNotNull() & F.col("label").isin(0, 1))
              .groupBy("_key").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    return (docs.select(quoted(key).alias("_key"), quoted(text).alias("text"))
            .join(F.broadcast(chosen), "_key").select("text", "label"))
