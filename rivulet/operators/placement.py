"""Row placement: by key, at random (repeatably), round robin, rescaled, replicated or user-chosen.

Each operator returns the rows unchanged plus ``partition`` = the partition that holds the row
after the exchange (``spark_partition_id()``), so placement laws can be checked on the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("partition", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash placement: equal keys always share a partition (a shuffle on the keys)."""
    return _with_partition(df.repartition(n, *keys))


def by_id(df: DataFrame, n: int, pid: Column) -> DataFrame:
    """Placement by a computed partition id (taken modulo ``n``; nulls go to 0)."""
    return _with_partition(df.repartitionById(n, pid.cast("int")))


def random(df: DataFrame, n: int, seed: int, id_cols: list[str]) -> DataFrame:
    """Uniform placement from a seeded hash of the row's identity: random-looking, but a retried task
    or a rerun places every row the same way (unlike ``rand()``)."""
    pid = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(n))
    return by_id(df, n, pid)


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even spread regardless of keys (Spark sorts rows first, so retries are repeatable)."""
    return _with_partition(df.repartition(n))


def rescale(df: DataFrame, n: int, held_in: int) -> DataFrame:
    """Change the partition count from ``held_in``; shrinking merges neighbouring partitions with no exchange."""
    if n <= held_in:
        return df.coalesce(n)
    return df.repartition(n)


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Copy every row to every one of ``n`` partitions (n times the rows)."""
    copies = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return copies.repartitionById(n, F.col("_copy")).drop("_copy").withColumn(
        "partition", F.spark_partition_id()
    )


def custom(df: DataFrame, n: int, pid: Column) -> DataFrame:
    """User-chosen placement: ``pid`` is any integer expression of the row."""
    return by_id(df, n, pid)
