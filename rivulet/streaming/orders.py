"""Streaming order jobs: status totals over arriving order files, and continuous SQL with
insert-only output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import work_dir
from rivulet.functions.parsing import parse_order_lines
from rivulet.streaming.runner import read_batches, run_available, stream_table, write_batch

LINES_SCHEMA = "path string, line_no bigint, value string"


def stream_order_files(spark: SparkSession, orders_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of order text files as they arrive under ``orders_dir`` (any depth), with their file path."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(orders_dir).select(F.col("_metadata.file_path").alias("path"), "value")


def start_status_totals(
    spark: SparkSession,
    orders_dir: str,
    out_dir: str,
    checkpoint: str,
    status: int = 1,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per micro-batch: partial money sums per user for the status, and the batch's invalid lines.

    Both outputs are written under the batch id (replay-safe); the checkpoint records which files
    were consumed, so a restart continues with the next file and no file is counted twice.
    """
    lines = stream_order_files(spark, orders_dir, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_lines(batch).persist()
        try:
            sums = (
                parsed.where(F.col("is_valid") & (F.col("order_status") == status))
                .groupBy("user_id")
                .agg(F.sum("goods_money").alias("money"))
            )
            write_batch(sums, f"{out_dir}/partials", batch_id)
            write_batch(
                parsed.where(~F.col("is_valid")).select("path", "value", "reason"), f"{out_dir}/quarantine", batch_id
            )
        finally:
            parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_status_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals so far: the exact decimal sum of every batch's partial sums, returned as double."""
    partials = read_batches(spark, f"{out_dir}/partials", "user_id bigint, money decimal(28,2)")
    return partials.groupBy("user_id").agg(F.sum("money").cast("double").alias("all_money"))


def stream_lines_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table ``<root>/<name>.parquet`` (path, line_no, value) as a file stream."""
    return stream_table(spark, root, name, LINES_SCHEMA, max_files_per_trigger)


PAID_ORDERS_ABOVE_500 = """
SELECT order_no, user_id, CAST(goods_money AS DOUBLE) AS goods_money
FROM {view} WHERE order_status = 1 AND goods_money > 500"""


def start_continuous_sql(
    spark: SparkSession, lines: DataFrame, sql: str, out_dir: str, checkpoint: str, view: str = "orders_stream"
) -> StreamingQuery:
    """Register the stream of valid orders as ``view`` and run ``sql`` over it with append output.

    Spark refuses to start append mode for queries that would change earlier rows (for example an
    aggregation without a watermark); that refusal is raised to the caller.
    """
    parsed = parse_order_lines(lines).where("is_valid")
    parsed.createOrReplaceTempView(view)
    result = spark.sql(sql.format(view=view))
    return (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_sql_orders_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Paid orders above 500 from the order lines read as a stream; returns the appended rows."""
    work = work or work_dir(spark, "stream_sql_orders_append")
    out, ckpt = f"{work}/out", f"{work}/checkpoint"
    run_available(start_continuous_sql(spark, stream_lines_table(spark, root, "order_lines"), PAID_ORDERS_ABOVE_500, out, ckpt))
    return spark.read.schema("order_no string, user_id bigint, goods_money double").parquet(out)
