"""What a stream must remember of earlier batches, kept in Spark's own keyed state.

Messages that a topic delivers more than once are recognised by it. The state holds one digest for each distinct message, so a batch looks up its own messages and never reads
the earlier ones. Which copy of a message the state lets through is left to chance, but its place in the topic
decides the order of changes. So the places of all copies travel beside the messages, and
:func:`first_copies` puts each new message at the first of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """State of the queries that start from now on may outgrow the memory of the executors. A query that was
    started before keeps the kind of state that its checkpoint names."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _PROVIDER)


def new_messages(topic: DataFrame) -> DataFrame:
    """A topic stream as ``digest``, ``value`` (only for messages whose exact bytes did not come in an earlier
    batch) and ``place`` (of every copy). Messages without a value are left out."""
    keep_state_on_disk(topic.sparkSession)
    rest = [c for c in topic.columns if c not in ("partition", "offset", "value")]
    rows = topic.where("value is not null").select(
        F.unhex(F.sha2("value", 256)).alias("digest"), "value", F.struct("partition", "offset", *rest).alias("place")
    )
    nowhere = F.lit(None).cast(rows.schema["place"].dataType).alias("place")
    once = rows.select("digest", "value", nowhere).dropDuplicates(["digest"])
    return once.unionByName(rows.select("digest", F.lit(None).cast("binary").alias("value"), "place"))


def first_copies(batch: DataFrame) -> DataFrame:
    """The new messages of a batch of :func:`new_messages`, as topic records at their first place."""
    found = batch.groupBy("digest").agg(F.max("value").alias("value"), F.min("place").alias("place"))
    return found.where("value is not null").select("place.*", "value")


def with_totals(rows: DataFrame, key: str) -> DataFrame:
    """A stream as two kinds of rows: the rows themselves, and for each ``key`` in a batch one row with ``total``,
    the number of its rows so far. Less those in the batch, it is what the total was before."""
    keep_state_on_disk(rows.sparkSession)
    totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return totals.unionByName(rows.withColumn("total", F.lit(None).cast("bigint")), allowMissingColumns=True)
