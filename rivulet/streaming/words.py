"""Streaming word count over a folder of note files, with running totals kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import work_dir
from rivulet.functions.text import nonword_tokens
from rivulet.plans.words import running_word_tokens, word_occurrences
from rivulet.streaming.deliveries import with_totals
from rivulet.streaming.orders import stream_lines_table
from rivulet.streaming.runner import batch_path, read_batches, run_available, write_batch


def start_word_count(
    spark: SparkSession, notes_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count non-word-split, lower-cased tokens of every line of every file under ``notes_dir``.

    Totals live in the state store; each micro-batch writes the words whose totals changed. The
    checkpoint holds the consumed files and the state, so a restart resumes without recounting.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(notes_dir)
    counts = lines.select(F.explode(nonword_tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total per word over all written batches."""
    batches = read_batches(spark, out_dir, "word string, cnt bigint")
    return batches.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def stream_word_count(spark: SparkSession, notes_dir: str, work: str | None = None) -> DataFrame:
    """Run the word count over everything under ``notes_dir`` and return the totals."""
    work = work or work_dir(spark, "stream_word_count")
    out, ckpt = f"{work}/counts", f"{work}/checkpoint"
    run_available(start_word_count(spark, notes_dir, out, ckpt))
    return current_word_counts(spark, out)


def start_running_word_text(
    spark: SparkSession, lines: DataFrame, out_dir: str, state_dir: str, checkpoint: str
) -> StreamingQuery:
    """Per-occurrence running word counts over a stream of (path, line_no, value) lines.

    Each micro-batch numbers its own tokens in arrival order (skew-safe, see
    :func:`rivulet.operators.running.running_count`) and adds the word's total from earlier batches, which
    Spark's keyed state holds. The ``(word,count)`` lines go to ``<out_dir>/text`` and the
    full rows to ``<out_dir>/rows``, both under the batch id, so a re-run batch replaces itself.
    A batch takes all files that are there and is put in (path, line_no) order itself; a later batch that
    reaches back before the last path read stops the stream with an error.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            reach = batch.agg(F.min("path").alias("first"), F.max("path").alias("last")).first()
            read = read_batches(spark, f"{state_dir}/reach", "last string").where(F.col("batch_id") < batch_id)
            position = read.agg(F.max("last")).first()[0]
            if position is not None and reach["first"] is not None and reach["first"] <= position:
                raise ValueError(f"batch {batch_id} starts at {reach['first']}, but {position} was already read")
            write_batch(spark.createDataFrame([(reach["last"],)], "last string"), f"{state_dir}/reach", batch_id)
            before = F.max("total") - F.count_if(F.col("total").isNull())
            start = batch.groupBy("word").agg(before.alias("start"))
            rows = running_word_tokens(batch.where("total is null").drop("total"), start)
            write_batch(rows, f"{out_dir}/rows", batch_id)
            written = spark.read.schema(rows.schema).parquet(batch_path(f"{out_dir}/rows", batch_id))
            written.select("line").write.mode("overwrite").text(batch_path(f"{out_dir}/text", batch_id))
        finally:
            batch.unpersist()

    return (
        with_totals(word_occurrences(lines), "word").writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def running_word_count_text_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the per-occurrence running count over the note lines read as a stream; returns its rows."""
    work = work or work_dir(spark, "running_word_count_text_stream")
    lines = stream_lines_table(spark, root, "word_lines")
    run_available(start_running_word_text(spark, lines, f"{work}/out", f"{work}/state", f"{work}/checkpoint"))
    rows = read_batches(spark, f"{work}/out/rows", "path string, line_no bigint, pos int, word string, running bigint, line string")
    return rows.drop("batch_id")
