"""Row keys for wide-column cell tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_key(parts: Column, sep: str = "|") -> Column:
    """Key parts joined by ``sep``, a null part written as the empty string."""
    return F.array_join(F.transform(parts, lambda p: F.coalesce(p, F.lit(""))), sep)


def salted_key(joined: Column) -> Column:
    """``<first 8 lower-case hex digits of md5(joined)>_<joined>``: spreads sequential keys over regions."""
    return F.concat(F.substring(F.md5(joined), 1, 8), F.lit("_"), joined)


def salted_row_key(parts: Column, sep: str = "|") -> Column:
    return salted_key(joined_key(parts, sep))
