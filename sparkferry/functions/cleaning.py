"""Cleaning rules that make a column safe to send to a search index.

Each rule maps a column of a given input type to its cleaned form. The rules
look at the *input* type only, so a column that a rule turned into text is
not filled a second time. All rules are built-in expressions: no Python runs
per row and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text layout of dates and timestamps in indexed documents: ISO 8601 with
# milliseconds and no zone. The fraction is truncated, not rounded.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Text written for a missing string value.
MISSING_TEXT = "nan"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def temporal_to_iso(c: Column) -> Column:
    """Date or timestamp to ``yyyy-MM-ddTHH:mm:ss.SSS`` text; dates print at midnight.

    The text shows wall time in the session time zone, so run in UTC to get
    UTC text. Null stays null.
    """
    return F.date_format(c, ISO_MILLIS)


def fill_numeric(c: Column, dtype: T.DataType) -> Column:
    """Null (and NaN for floating types) to a zero of the same type."""
    zero = F.lit(0).cast(dtype)
    if isinstance(dtype, FRACTIONAL_TYPES):
        return F.coalesce(F.nanvl(c, zero), zero)
    return F.coalesce(c, zero)


def fill_string(c: Column) -> Column:
    """Null text to the literal ``nan``; empty and padded text is kept."""
    return F.coalesce(c, F.lit(MISSING_TEXT))


def fill_boolean(c: Column, as_text: bool = False) -> Column:
    """Booleans are unchanged by default; with ``as_text`` they become true/false/nan."""
    if not as_text:
        return c
    return F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))


def decimal_to_float(c: Column) -> Column:
    """Decimal to the nearest 32-bit float; null stays null."""
    return c.cast("float")


def array_to_string(c: Column) -> Column:
    """Array to display text such as ``[a, null, b]`` or ``[]``; null stays null."""
    return c.cast("string")


def contains_array(dtype: T.DataType) -> bool:
    """True when ``dtype`` is an array or holds one anywhere inside it."""
    if isinstance(dtype, T.ArrayType):
        return True
    if isinstance(dtype, T.StructType):
        return any(contains_array(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.MapType):
        return contains_array(dtype.keyType) or contains_array(dtype.valueType)
    return False


def clean_column(c: Column, dtype: T.DataType, *, booleans_as_text: bool = False) -> Column:
    """Apply the cleaning rule for ``dtype`` to ``c``.

    Dates and timestamps become ISO text; integers and floats lose nulls (and
    NaN); strings lose nulls; booleans are kept (or become text); decimals
    become 32-bit floats; arrays, and structs or maps holding an array, become
    display text. Other types (structs and maps without arrays, binary,
    intervals) pass through unchanged.
    """
    if isinstance(dtype, TEMPORAL_TYPES):
        return temporal_to_iso(c)
    if isinstance(dtype, INTEGRAL_TYPES + FRACTIONAL_TYPES):
        return fill_numeric(c, dtype)
    if isinstance(dtype, T.StringType):
        return fill_string(c)
    if isinstance(dtype, T.BooleanType):
        return fill_boolean(c, booleans_as_text)
    if isinstance(dtype, T.DecimalType):
        return decimal_to_float(c)
    if contains_array(dtype):
        return array_to_string(c)
    return c
