"""Looking back along an ordered history without sorting all of a key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def highest_so_far(df: DataFrame, keys: Sequence[str], time: str, value: Column, name: str, *,
                   include_current: bool = True, period: str = "month") -> DataFrame:
    """Add ``name``: the highest ``value`` among rows of the same keys up to each row's ``time``.

    Without the current row it covers the rows before it, and is null for the
    first one. With a struct that begins with the time as ``value``, this is the row before.

    Rows are sorted within one ``period`` of a key. What earlier periods
    contribute is one value for each, so a key with a large share of all rows is
    spread over its periods. ``df`` is read twice and should be stored; keys and time aren't null.
    """
    df = df.withColumn("_period", F.date_trunc(period, F.col(time)))
    before = (df.groupBy(*keys, "_period").agg(F.max(value).alias("_highest"))
              .withColumn("_earlier", F.max("_highest").over(
                  Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1))))
    within = Window.partitionBy(*keys, "_period").orderBy(time)
    frame = within if include_current else within.rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.max(value).over(frame))
            .join(before.drop("_highest"), [*keys, "_period"])
            .withColumn(name, F.greatest("_within", "_earlier")).drop("_within", "_earlier", "_period"))
