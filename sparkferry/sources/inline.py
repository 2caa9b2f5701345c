"""Small literal tables, such as routing settings or parameters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame from literal rows with an explicit schema.

    The schema is required: a column that is null in every row cannot have
    its type inferred, and ``None`` becomes null.
    """
    return spark.createDataFrame(list(rows), schema)
