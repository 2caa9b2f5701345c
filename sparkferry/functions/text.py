"""Small text expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space removed around keys: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\v"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def norm_key(c: Column) -> Column:
    """Grouping key that ignores case and surrounding white space."""
    return F.upper(strip_ws(c))


def phone_key(c: Column) -> Column:
    """Last ten decimal digits of a phone number; null when fewer than ten."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def email_key(c: Column) -> Column:
    """Trimmed, lower-cased e-mail address; null when missing or empty."""
    e = F.lower(strip_ws(c))
    return F.when(e != "", e)


def message_template(c: Column) -> Column:
    """First line of a message, trimmed of spaces, tabs and carriage returns,
    with every run of ASCII digits replaced by ``#``."""
    first = F.substring_index(c, "\n", 1)
    first = F.regexp_replace(first, r"^[ \t\r]+|[ \t\r]+$", "")
    return F.regexp_replace(first, r"[0-9]+", "#")
