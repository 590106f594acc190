"""Message topics kept in Kafka's column layout: topic, partition, offset, timestamp, key, value.

Topic archives are Parquet folders with that layout, read in batch or as a file stream. With a live
broker the same transforms apply to ``spark.readStream.format("kafka")``, which yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
)


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A topic archive as a batch DataFrame."""
    return read_table(spark, root, name)


def stream_topic(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic archive ``<root>/<name>.parquet`` (file or folder of files) as a stream.

    The stream's checkpoint plays the consumer group: it records the files (offsets) consumed, and a
    restart with the same checkpoint resumes after them.
    """
    from rivulet.streaming.runner import stream_table

    return stream_table(spark, root, name, TOPIC_SCHEMA, max_files_per_trigger)


def start_offsets_at(topic: DataFrame, t_ms: int) -> DataFrame:
    """Per partition, the smallest offset whose record timestamp is at least ``t_ms``.

    One row per topic partition: a table bounded by the partition count.
    """
    since = F.timestamp_millis(F.lit(t_ms))
    return (
        topic.where(F.col("timestamp") >= since)
        .groupBy("partition")
        .agg(F.min("offset").alias("_start"))
    )


def from_time(topic: DataFrame, t_ms: int) -> DataFrame:
    """Records from each partition's first offset at or after ``t_ms`` onward, older times included.

    This is an offset seek, not a time filter. ``t_ms = 0`` reads every record from the start, and a
    partition without such a record gives nothing. Works on batch and streaming ``topic`` (the start
    offsets then come from the batch archive ``starts`` given by the caller).
    """
    if t_ms == 0:
        return topic
    starts = start_offsets_at(topic, t_ms)
    return topic.join(starts, "partition").where(F.col("offset") >= F.col("_start")).drop("_start")


def seek(topic: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep records at or after per-partition start offsets (``partition, _start``); stream-safe."""
    return topic.join(F.broadcast(starts), "partition").where(F.col("offset") >= F.col("_start")).drop("_start")
