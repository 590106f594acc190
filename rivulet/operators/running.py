"""Running counts in arrival order that stay balanced when one key dominates.

A window partitioned by the key alone would sort all rows of a hot key in one task. Arrival order
here is ``(file, position...)``, and files are cut into blocks of so many positions. The count has two levels:

1. rows per (key, file, block) are pre-aggregated, and a window over that much smaller table gives the
   number of the key's rows in earlier blocks;
2. a window partitioned by (key, file, block) numbers the rows inside one block.

The largest sorted group is then one key's rows within one block, or one row per block of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, key: str, file_col: str, order_cols: list[str], out: str = "running", block: int = 100_000, start: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the number of rows with the same ``key`` up to and including this one, in order
    ``(file_col, *order_cols)``, the first of ``order_cols`` being a number that is cut into blocks of ``block``.
    Rows equal in the whole order (exact copies) get consecutive numbers. ``start`` has the columns ``key`` and
    ``start``: how many rows of a key have been counted before."""
    df = df.withColumn("_block", F.floor(F.col(order_cols[0]) / block))
    per_block = df.groupBy(key, file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = per_block.select(
        key,
        file_col,
        "_block",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(key).orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    if start is not None:
        before = F.col("_before") + F.coalesce("start", F.lit(0))
        earlier = earlier.join(start.select(key, "start"), key, "left").withColumn("_before", before).drop("start")
    inside = Window.partitionBy(key, file_col, "_block").orderBy(*order_cols)
    return (
        df.join(earlier, [key, file_col, "_block"], "inner")
        .withColumn(out, F.col("_before") + F.row_number().over(inside))
        .drop("_before", "_block")
    )


def count_changelog(running: DataFrame, count_col: str = "running") -> DataFrame:
    """Retract/add changelog of a running count: for the n-th row of a key, withdraw n - 1 (when
    n > 1) and add n. Summing +cnt for adds and -cnt for withdrawals per key gives the final count."""
    n = F.col(count_col)
    changes = F.filter(
        F.array(
            F.struct(F.lit(False).alias("add"), (n - 1).alias("cnt")),
            F.struct(F.lit(True).alias("add"), n.alias("cnt")),
        ),
        lambda c: c["add"] | (c["cnt"] > 0),
    )
    return running.withColumn("_c", F.explode(changes)).select("*", "_c.add", "_c.cnt").drop("_c")
