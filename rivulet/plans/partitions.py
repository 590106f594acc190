"""Placement jobs over ticks, orders and the sync config."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import INTEGER_TEXT, valid_orders, valid_ticks
from rivulet.operators import placement
from rivulet.plans.orders import VALID_ORDERS_SQL, order_lines
from rivulet.plans.ticks import TICKS_SQL, key_ticks
from rivulet.session import held_in_files
from rivulet.sources.tables import read_table

# Keys containing this text are gateway keys, all placed in partition 0.
GATEWAY_MARK = "gw-"

PARTITION_ROW_COUNTS_SQL = f"""WITH {VALID_ORDERS_SQL},
placed AS (SELECT CAST(((TRY_CAST(order_no AS BIGINT) % 4) + 4) % 4 AS INTEGER) AS p FROM valid_orders
           WHERE regexp_full_match(order_no, '[+-]?[0-9]+') AND TRY_CAST(order_no AS BIGINT) IS NOT NULL)
SELECT r.range::INTEGER AS partition, count(p.p) AS cnt FROM range(4) r LEFT JOIN placed p ON p.p = r.range
GROUP BY r.range"""

PARTITION_REPLICATE_SQL = """
SELECT flow_id, r.range::INTEGER AS partition FROM sync_flows, range(4) r"""

TICK_SEQS_SQL = f"""WITH {TICKS_SQL} SELECT seq, key FROM ticks"""


def partition_by_key(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Ticks placed so that all ticks of one key share a partition."""
    ticks = valid_ticks(key_ticks(spark, root)).select("seq", "key")
    return placement.by_key(ticks, n, "key").select("seq", "key", "partition")


def partition_random(spark: SparkSession, root: str, n: int = 8, seed: int = 17) -> DataFrame:
    """Valid order lines spread at random over ``n`` partitions, the same way on every rerun."""
    orders = valid_orders(order_lines(spark, root)).select("path", "line_no")
    return placement.random(orders, n, seed, ["path", "line_no"]).select("path", "line_no", "partition")


def partition_round_robin(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Every tick row evened out over ``n`` partitions, whatever its key."""
    rows = key_ticks(spark, root).select("seq")
    return placement.round_robin(rows, n).select("seq", "partition")


def partition_rescale(spark: SparkSession, root: str, n: int = 4, held_in: int = 16) -> DataFrame:
    """The tick table, held in ``held_in`` files, narrowed to ``n`` partitions without an exchange: each reads
    neighbouring files."""
    ticks = key_ticks(spark, root).select("seq", "channel", "line", "received_at")
    return placement.rescale(held_in_files(ticks, "held_ticks", held_in), n, held_in)


def partition_rescale_grow(spark: SparkSession, root: str, n: int = 16, held_in: int = 4) -> DataFrame:
    """The tick table, held in ``held_in`` partitions, dealt out evenly over ``n``, whatever its keys."""
    ticks = key_ticks(spark, root).select("seq", "channel", "line", "received_at").coalesce(held_in)
    return placement.rescale(ticks, n, held_in).withColumn("partition", F.spark_partition_id())


def partition_replicate(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Every sync config row copied to each of ``n`` partitions."""
    flows = read_table(spark, root, "sync_flows").select("flow_id")
    return placement.replicate(flows, n).select("flow_id", "partition")


def partition_custom(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Gateway ticks (key contains 'gw-') in partition 0; other keys hashed over all partitions."""
    ticks = valid_ticks(key_ticks(spark, root)).select("seq", "key")
    pid = F.when(F.col("key").contains(GATEWAY_MARK), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    )
    return placement.custom(ticks, n, pid).select("seq", "key", "partition")


def partition_row_counts(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Rows per partition after placing orders by orderNo modulo n; empty partitions show 0.

    Counting happens per placed partition (``spark_partition_id``) and is joined to the declared
    partition list, which has ``n`` rows.
    """
    orders = valid_orders(order_lines(spark, root))
    numbered = orders.where(F.col("order_no").rlike(INTEGER_TEXT)).select(
        F.col("order_no").try_cast("bigint").alias("no")
    ).where(F.col("no").isNotNull())
    placed = placement.by_id(numbered, n, F.pmod(F.col("no"), F.lit(n)))
    counts = placed.groupBy("partition").agg(F.count(F.lit(1)).alias("cnt"))
    declared = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return declared.join(F.broadcast(counts), "partition", "left").select(
        "partition", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )
