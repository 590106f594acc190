"""Change messages as a stream into kept stores.

Each micro-batch drops messages whose exact value was delivered before
(:mod:`rivulet.streaming.deliveries`) and adds its changes under its batch id. A store is resolved on read: the
largest change order wins. A re-run batch overwrites its own changes, and redelivered messages are skipped, so
replays change nothing. There are two kinds:

- a *cell store*, to which inserts add cells one by one;
- an *image store*, which keeps whole rows. A delete stays there as a tombstone until ``compact`` writes the
  surviving rows anew, as the next version, with the position that each topic partition had reached. From
  then on changes up to that position count as replays, so an older insert can't bring a deleted row back.
  What a version replaced is deleted with the next one, so that readers have time to finish.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.messages import decode_change_messages
from rivulet.operators.cells import CELL_COLUMNS, explode_cells, latest_row_images, put_cells
from rivulet.plans.cdc import (
    REPLICA_KEYS,
    ROUTED_CELLS_SQL,
    RUNNING,
    change_rows,
    config_row_key,
    incremental_cells,
    replica_changes,
    route_by_config,
    row_image_changes,
)
from rivulet.session import work_dir
from rivulet.sources.paths import children, exists
from rivulet.sources.tables import read_table
from rivulet.sources.topics import stream_topic
from rivulet.streaming.deliveries import first_copies, new_messages
from rivulet.streaming.runner import batch_path, discard, pace, read_batches, run_available, write_batch, write_folder

CELL_ROW_KEYS = ["target", "row_key"]


def _start(
    spark: SparkSession, root: str, store_dir: str, output: str, changes: Callable[[DataFrame], DataFrame], checkpoint: str, max_files: int | None,
    interval: str | None = None,
) -> StreamingQuery:
    """Write ``changes`` of all messages that were not delivered before to ``<store_dir>/<output>``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(changes(decode_change_messages(first_copies(batch))), f"{store_dir}/{output}", batch_id)

    return (
        new_messages(stream_topic(spark, root, "canal_topic", max_files))
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**pace(interval))
        .start()
    )


def _routed(spark: SparkSession, config_root: str, messages: DataFrame) -> DataFrame:
    """Rows of synced tables with their row keys. The sync config is read anew for every batch."""
    flows = read_table(spark, config_root, "sync_flows")
    return route_by_config(change_rows(messages), flows).where(F.col("status") == RUNNING).withColumn("row_key", config_row_key())


def start_incremental_sync(
    spark: SparkSession, root: str, config_root: str, store_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Inserts of synced tables into a cell store."""
    return _start(spark, root, store_dir, "puts", lambda m: incremental_cells(_routed(spark, config_root, m)), checkpoint, max_files_per_trigger)


def current_cells(spark: SparkSession, store_dir: str) -> DataFrame:
    puts = read_batches(spark, f"{store_dir}/puts")
    return put_cells(puts).select(*CELL_COLUMNS)


def cdc_incremental_sync_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "cdc_incremental_sync_stream")
    store = f"{work}/store"
    run_available(start_incremental_sync(spark, root, root, store, f"{work}/checkpoint"))
    return current_cells(spark, store)


# ---------------------------------------------------------------- image stores


def start_synced_rows(
    spark: SparkSession, root: str, config_root: str, store_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Inserts, updates and deletes of synced tables into an image store with ``CELL_ROW_KEYS``. With an
    ``interval`` it runs until it is stopped."""
    return _start(spark, root, store_dir, "changes", lambda m: row_image_changes(_routed(spark, config_root, m)), checkpoint, max_files_per_trigger, interval)


def start_replicas(spark: SparkSession, root: str, store_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """All row changes into an image store with ``REPLICA_KEYS``."""
    return _start(spark, root, store_dir, "changes", replica_changes, checkpoint, max_files_per_trigger)


_POSITIONS = "partition int, offset bigint, batches bigint"


def _compacted(spark: SparkSession, store_dir: str) -> tuple[int, dict[int, int], int]:
    """Last version (0: none), the offset that it reached in each topic partition, and its last batch."""
    path = f"{store_dir}/positions"
    if not exists(spark, path):
        return 0, {}, -1
    rows = spark.read.schema(f"{_POSITIONS}, version int").parquet(path)
    last = rows.agg(F.max("version")).first()[0] or 0
    current = rows.where(F.col("version") == last).collect()
    return last, {r["partition"]: r["offset"] for r in current}, max((r["batches"] for r in current), default=-1)


def stored_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of the last compaction and all changes since, tombstones included."""
    version, reached, _ = _compacted(spark, store_dir)
    if not version:
        return read_batches(spark, f"{store_dir}/changes").drop("batch_id")
    rows = spark.read.parquet(f"{store_dir}/rows/version={version}")
    changes = spark.read.schema(rows.schema).parquet(f"{store_dir}/changes").select(rows.columns)
    partition, offset = F.col("order.partition"), F.col("order.offset")
    later = reduce(lambda a, b: a | b, [(partition == p) & (offset > o) for p, o in reached.items()], ~partition.isin(list(reached)))
    return rows.unionByName(changes.where(later))


def current_rows(spark: SparkSession, store_dir: str, keys: list[str]) -> DataFrame:
    """Latest image of every row that is not deleted."""
    return latest_row_images(stored_changes(spark, store_dir), keys)


def compact(spark: SparkSession, store_dir: str, keys: list[str]) -> None:
    """Write the surviving rows as a table and leave the tombstones out.

    A compaction counts once its positions are written; one that fails before changes nothing. Partitions
    must arrive in offset order. The files that the version before had replaced are deleted, as far as this
    run has written them; readers skip the others.
    """
    version, reached, merged = _compacted(spark, store_dir)
    batches = {int(path.rsplit("=", 1)[1]) for path in children(spark, f"{store_dir}/changes") if "batch_id=" in path}
    changes = stored_changes(spark, store_dir)
    rows = latest_row_images(changes.withColumn("_at", F.col("order")), keys).withColumnRenamed("_at", "order")
    write_folder(rows.withColumn("is_delete", F.lit(False)), f"{store_dir}/rows/version={version + 1}")
    ends = changes.groupBy(F.col("order.partition").alias("partition")).agg(F.max("order.offset").alias("offset")).collect()
    reached = reached | {r["partition"]: max(r["offset"], reached.get(r["partition"], -1)) for r in ends}
    if not reached:
        return
    positions = [(partition, offset, max(batches, default=-1)) for partition, offset in reached.items()]
    spark.createDataFrame(positions, _POSITIONS).coalesce(1).write.mode("overwrite").parquet(f"{store_dir}/positions/version={version + 1}")
    discard(spark, f"{store_dir}/rows/version={version - 1}")
    for batch in batches:
        if batch <= merged:
            discard(spark, batch_path(f"{store_dir}/changes", batch))


def cdc_apply_changes_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Cells of all synced rows after inserts, updates (which replace the row) and deletes."""
    work = work or work_dir(spark, "cdc_apply_changes_stream")
    store = f"{work}/store"
    run_available(start_synced_rows(spark, root, root, store, f"{work}/checkpoint"))
    return explode_cells(current_rows(spark, store, CELL_ROW_KEYS)).select(*CELL_COLUMNS)


CDC_UPDATE_CELLS_SQL = f"""WITH {ROUTED_CELLS_SQL},
latest AS (SELECT target, row_key, max((partition, "offset", pos)) AS place FROM routed WHERE op IN ('INSERT', 'UPDATE', 'DELETE') GROUP BY ALL)
SELECT c.target, c.row_key, c.family, c.qualifier, c.value, c.partition, c."offset", c.pos
FROM cells c JOIN latest l ON l.target = c.target AND l.row_key = c.row_key AND l.place = (c.partition, c."offset", c.pos)
WHERE c.op <> 'DELETE'"""


def stored_cells(spark: SparkSession, store_dir: str) -> DataFrame:
    """The cells of every row that is not deleted, with the place in the topic of the change that wrote them."""
    changes = stored_changes(spark, store_dir).withColumn("place", F.col("order"))
    rows = latest_row_images(changes, CELL_ROW_KEYS)
    place = [F.col(f"place.{c}").alias(c) for c in ("partition", "offset", "pos")]
    return explode_cells(rows.select(*CELL_ROW_KEYS, "cells", *place), [*CELL_ROW_KEYS, "partition", "offset", "pos"]).select(*CELL_COLUMNS, "partition", "offset", "pos")


def cdc_update_cells_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """A cell store that follows its source tables and is compacted when all messages have been read."""
    work = work or work_dir(spark, "cdc_update_cells_stream")
    store = f"{work}/store"
    run_available(start_synced_rows(spark, root, root, store, f"{work}/checkpoint"))
    compact(spark, store, CELL_ROW_KEYS)
    return stored_cells(spark, store)


def cdc_latest_row_images_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replicas of all source tables, written as a table: the latest image per primary key."""
    work = work or work_dir(spark, "cdc_latest_row_images_stream")
    store = f"{work}/store"
    run_available(start_replicas(spark, root, store, f"{work}/checkpoint"))
    compact(spark, store, REPLICA_KEYS)
    return current_rows(spark, store, REPLICA_KEYS).select(*REPLICA_KEYS, "row")
