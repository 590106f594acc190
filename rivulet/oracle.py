"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Used by the test-suite: each table ``<root>/<name>.parquet`` is registered in DuckDB as a view
named ``<name>`` and the two results are compared as multisets of rows.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{root}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(df: DataFrame, root: str, sql: str) -> str | None:
    """None when equal as multisets (floats to 6 places); else a short description of the difference."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(root, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} vs sql {dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (
        f"rows differ: spark {len(srows)} vs sql {len(drows)}; "
        f"only in spark {only_a}; only in sql {only_b}"
    )
