"""The type-driven cleaner and the small frame utilities around it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkferry.functions.cleaning import clean_column


def quoted(name: str) -> Column:
    """Column expression that is safe for names holding dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_for_index(df: DataFrame, *, booleans_as_text: bool = False,
                    skip_if_empty: bool = False) -> DataFrame:
    """Clean every column of ``df`` by its type, keeping rows, names and order.

    The whole rewrite is one projection, so it adds no shuffle and no Python
    evaluation, and it works on streaming frames too. The output schema
    depends only on the input schema. ``skip_if_empty=True`` returns an empty
    batch input unchanged instead (this runs one ``isEmpty`` job).
    """
    if skip_if_empty and not df.isStreaming and df.isEmpty():
        return df
    return df.select(*[
        clean_column(quoted(f.name), f.dataType, booleans_as_text=booleans_as_text).alias(f.name)
        for f in df.schema.fields
    ])


def row_count_guard(df: DataFrame) -> DataFrame:
    """One row with ``row_count`` and ``is_empty`` of ``df`` (a global count)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") == 0).alias("is_empty")
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """First ``n`` rows; with ``order_by`` they are repeatable (a top-n, not a sort)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
