"""Helpers to run Structured Streaming jobs to the end of the available input, and to keep
per-batch outputs replay-safe.

A micro-batch writes its results under ``<out>/batch_id=<n>`` with overwrite, so when a batch is
re-run after a failure (same id, same input, as the offset log guarantees) it replaces its own
earlier attempt instead of adding to it. Readers then combine the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.paths import exists, is_folder, remove

# Folders that this run has written. It deletes no others.
_written: set[str] = set()


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Idempotent per-batch write."""
    write_folder(df, batch_path(out_dir, batch_id))


def write_folder(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
    _written.add(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that is no longer read, if this run has written it. Others stay for their owner."""
    if path in _written:
        remove(spark, path)
        _written.remove(path)


def pace(interval: str | None) -> dict:
    """Trigger options: a batch (and a checkpoint) every ``interval``, such as "10 seconds", until the
    query is stopped; without one, all input that is there now."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def run_until_read(query: StreamingQuery) -> StreamingQuery:
    """Let a query that runs at intervals read all input that is there, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query has consumed everything present at its start."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def read_batches(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """All batch folders of an output, with their ``batch_id`` column; empty when nothing was written."""
    path = out_dir.rstrip("/")
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema + ", batch_id bigint")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, root: str, name: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet`` as a file stream.

    When the table is a folder of files, new files in it are new input. A micro-batch takes all files
    that are there, or ``max_files_per_trigger`` of them in modification order. A single-file table is
    read through a name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
