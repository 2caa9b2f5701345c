"""Names of dated search indexes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dated indexes are named prefix + yyyy_MM_dd, for example es_index_2026_01_05.
INDEX_PREFIX = "es_index_"
INDEX_DATE_FORMAT = "yyyy_MM_dd"


def dated_index_name(date_col: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Index name for each date (or timestamp) of ``date_col``."""
    return F.concat(F.lit(prefix), F.date_format(date_col, INDEX_DATE_FORMAT))


def index_name_for(run_date: dt.date, prefix: str = INDEX_PREFIX) -> str:
    """Index name for one run date, fixed once per job on the driver."""
    return f"{prefix}{run_date:%Y_%m_%d}"


def index_date(name: Column, prefix: str = INDEX_PREFIX) -> Column:
    """Date encoded in a dated index name; null for names that do not carry one."""
    pattern = "^" + re.escape(prefix) + r"(\d{4}_\d{2}_\d{2})$"
    return F.to_date(F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")), INDEX_DATE_FORMAT)


def date_in_name(name: str, prefix: str = INDEX_PREFIX) -> dt.date | None:
    """Date that one index name carries, or None."""
    match = re.fullmatch(re.escape(prefix) + r"(\d{4})_(\d{2})_(\d{2})", name)
    try:
        return dt.date(*map(int, match.groups())) if match else None
    except ValueError:  # no such day
        return None
