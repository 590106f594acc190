"""Figures that stay current while the rows behind them are added, changed and withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.messages import decode_change_messages
from rivulet.functions.parsing import parse_order_lines
from rivulet.plans.orders import VALID_ORDERS_SQL
from rivulet.plans.warehouse import CURRENT_ORDERS_SQL, latest_changes, order_changes
from rivulet.session import work_dir
from rivulet.sources.topics import stream_topic
from rivulet.streaming.batch_table import BatchTable
from rivulet.streaming.deliveries import first_copies, new_messages, with_totals
from rivulet.streaming.orders import stream_lines_table
from rivulet.streaming.runner import pace, read_batches, run_available, run_until_read, write_batch

ORDER_INDICATORS_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT CAST(create_time AS DATE) AS day, province, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(goods_money) AS DECIMAL(28, 2)) AS goods_money, CAST(sum(real_money) AS DECIMAL(28, 2)) AS real_money
FROM current_orders GROUP BY ALL"""

BUYERS_BY_ORDER_COUNT_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT orders, count(*) AS users FROM (SELECT user_id, count(*) AS orders FROM valid_orders GROUP BY user_id) GROUP BY orders"""

_ORDERS = (
    "order_id string, place struct<partition: int, offset: bigint, pos: int>, is_delete boolean, day date, province string, "
    "user_id bigint, goods_money decimal(18,2), real_money decimal(18,2)"
)
_REFERENCES = "day date, province string, user_id bigint, orders bigint, goods bigint, goods_money decimal(28,2), reals bigint, real_money decimal(28,2)"
_INDICATORS = "day date, province string, orders bigint, buyers bigint, goods_money decimal(28,2), real_money decimal(28,2)"


def _references(rows: DataFrame) -> DataFrame:
    """How many orders, and how much money, stand behind each buyer of a day and province."""
    sums = {c: F.sum(c).cast("bigint" if c in ("orders", "goods", "reals") else "decimal(28,2)") for c in ("orders", "goods", "goods_money", "reals", "real_money")}
    return rows.groupBy("day", "province", "user_id").agg(*[s.alias(c) for c, s in sums.items()]).where("orders <> 0 or goods <> 0 or reals <> 0 or goods_money <> 0 or real_money <> 0")


def _signed(image: str, sign: int) -> Column:
    def amount(c: str) -> Column:
        return F.coalesce(F.col(f"{image}.{c}") * sign, F.lit(0)).cast("decimal(28,2)").alias(c)

    def known(c: str, name: str) -> Column:
        return F.when(F.col(f"{image}.{c}").isNotNull(), sign).otherwise(0).alias(name)

    group = [F.col(f"{image}.{c}").alias(c) for c in ("day", "province", "user_id")]
    return F.struct(*group, F.lit(sign).alias("orders"), known("goods_money", "goods"), amount("goods_money"), known("real_money", "reals"), amount("real_money"))


def _between(column: str, low, high) -> Column:
    """Rows that the scan need not skip; null is outside every range and stays."""
    return F.col(column).isNull() | F.col(column).between(F.lit(low), F.lit(high))


class OrderIndicators:
    """Orders, buyers and money per day and province, in a table that every batch of changes updates.

    A changed order withdraws what it counted for before and counts anew. The buyers of a group are kept with
    the number of their orders in it, so one leaves when the last of them does.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_every: int = 100):
        self.spark, self.folder = spark, folder
        self.orders = BatchTable(spark, f"{folder}/orders", _ORDERS, latest_changes, merge_every)
        self.references = BatchTable(spark, f"{folder}/references", _REFERENCES, _references, merge_every)
        self.results = BatchTable(spark, f"{folder}/indicators", f"{_INDICATORS}, changed bigint", self._latest, merge_every)

    @staticmethod
    def _latest(results: DataFrame) -> DataFrame:
        values = ("orders", "buyers", "goods_money", "real_money", "changed")
        return results.groupBy("day", "province").agg(F.max_by(F.struct(*values), "changed").alias("last")).select("day", "province", "last.*")

    def update(self, messages: DataFrame, batch_id: int) -> None:
        """Apply the changes in decoded messages."""
        changes = order_changes(messages).withColumn("day", F.to_date("create_time"))
        columns = ["order_id", "place", "is_delete", "day", "province", "user_id", "goods_money", "real_money"]
        fresh = latest_changes(changes.select(columns)).persist()
        try:
            # Changes are mostly about recent orders, so the range of their ids spares most of the stored files.
            low, high = fresh.agg(F.min("order_id"), F.max("order_id")).first()
            known = self.orders.read(batch_id).where(_between("order_id", low, high)).join(fresh.select("order_id"), "order_id", "left_semi")
            images = [c for c in columns if c != "order_id"]
            both = fresh.select("order_id", F.struct(*images).alias("new")).join(
                latest_changes(known).select("order_id", F.struct(*images).alias("old")), "order_id", "left"
            )
            newer = both.where("old is null or new.place > old.place")
            self.orders.write(newer.select("order_id", "new.*").sortWithinPartitions("order_id"), batch_id)
            withdrawn = newer.where("not old.is_delete").select(_signed("old", -1).alias("r"))
            added = newer.where("not new.is_delete").select(_signed("new", 1).alias("r"))
            self.references.write(_references(withdrawn.unionByName(added).select("r.*")).sortWithinPartitions("day"), batch_id)
        finally:
            fresh.unpersist()
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        """New figures for the groups that the batch has changed; 0 orders: the group is gone."""
        touched = read_batches(self.spark, f"{self.folder}/references/added", _REFERENCES).where(F.col("batch_id") == batch_id)
        touched = touched.select(F.col("day").alias("_day"), F.col("province").alias("_province")).distinct()
        low, high = touched.agg(F.min("_day"), F.max("_day")).first()
        buyers = self.references.read(batch_id + 1).where(_between("day", low, high))
        buyers = buyers.join(touched, buyers["day"].eqNullSafe(touched["_day"]) & buyers["province"].eqNullSafe(touched["_province"]), "right")
        buyers = buyers.groupBy(F.col("_day").alias("day"), F.col("_province").alias("province"), "user_id").agg(
            *[F.sum(c).alias(c) for c in ("orders", "goods", "goods_money", "reals", "real_money")]
        )
        figures = buyers.groupBy("day", "province").agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count_if((F.col("orders") > 0) & F.col("user_id").isNotNull()).alias("buyers"),
            F.when(F.sum("goods") > 0, F.sum("goods_money")).cast("decimal(28,2)").alias("goods_money"),
            F.when(F.sum("reals") > 0, F.sum("real_money")).cast("decimal(28,2)").alias("real_money"),
            F.lit(batch_id).cast("bigint").alias("changed"),
        )
        self.results.write(figures, batch_id)

    def current(self) -> DataFrame:
        return self._latest(self.results.read()).where("orders > 0").drop("changed")

    def start(self, root: str, checkpoint: str, interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Follow the change topic. With an ``interval``, such as "10 seconds", it runs until it is stopped."""
        return (
            new_messages(stream_topic(self.spark, root, "canal_topic", max_files_per_trigger))
            .writeStream.foreachBatch(lambda batch, batch_id: self.update(decode_change_messages(first_copies(batch)), batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(**pace(interval))
            .start()
        )


def order_indicators_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The indicators after all changes, by a stream with a checkpoint every 10 seconds."""
    work = work or work_dir(spark, "order_indicators")
    indicators = OrderIndicators(spark, f"{work}/store")
    run_until_read(indicators.start(root, f"{work}/checkpoint", "10 seconds"))
    return indicators.current()


# ---------------------------------------------------------------- counts of counts


def _net(changes: DataFrame) -> DataFrame:
    return changes.groupBy("orders").agg(F.sum("users").alias("users")).where("users <> 0")


def _replaced(old: Column, new: Column, name: str) -> Column:
    """Two entries of a changelog: the old value is withdrawn, the new one added."""
    return F.array(*[F.struct(F.lit(add).alias("add"), value.alias(name)) for add, value in ((False, old), (True, new))])


class BuyersByOrderCount:
    """How many users have how many orders, from a running count of orders per user.

    A user's new count withdraws the old one, so one result withdraws rows of the other. Both changelogs are
    kept under the batch id: ``<folder>/users`` (add, user_id, orders) and ``<folder>/changelog`` (add, orders, users).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.net = BatchTable(spark, f"{folder}/net", "orders bigint, users bigint", _net)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("user_id").agg(F.max("total").alias("new"), F.count_if(F.col("total").isNull()).alias("rows"))
        changes = _replaced(F.col("new") - F.col("rows"), F.col("new"), "orders")
        users = counts.select("user_id", F.explode(changes).alias("c")).select("c.add", "user_id", "c.orders").where("orders > 0")
        write_batch(users, f"{self.folder}/users", batch_id)
        users = read_batches(self.spark, f"{self.folder}/users", "add boolean, user_id bigint, orders bigint").where(F.col("batch_id") == batch_id)
        moved = users.groupBy("orders").agg(F.sum(F.when(F.col("add"), 1).otherwise(-1)).alias("users")).where("users <> 0")
        before = _net(self.net.read(batch_id)).withColumnRenamed("users", "old")
        results = moved.join(before, "orders", "left").withColumn("old", F.coalesce("old", F.lit(0)))
        changes = _replaced(F.col("old"), F.col("old") + F.col("users"), "users")
        changelog = results.select("orders", F.explode(changes).alias("c")).select("c.add", "orders", "c.users").where("users > 0")
        write_batch(changelog, f"{self.folder}/changelog", batch_id)
        self.net.write(moved, batch_id)

    def current(self) -> DataFrame:
        return _net(self.net.read())

    def start(self, lines: DataFrame, checkpoint: str) -> StreamingQuery:
        orders = parse_order_lines(lines).where("is_valid").select("user_id")
        return (
            with_totals(orders, "user_id").writeStream.outputMode("update").foreachBatch(self.update)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )


def buyers_by_order_count(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or work_dir(spark, "buyers_by_order_count")
    counts = BuyersByOrderCount(spark, f"{work}/counts")
    run_available(counts.start(stream_lines_table(spark, root, "order_lines", max_files_per_trigger), f"{work}/checkpoint"))
    return counts.current()
