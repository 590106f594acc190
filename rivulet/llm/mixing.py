"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare

#: The words that a text counts for.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source by hash; only the part in which its last repetition ends is put in order.
PARTS = 1024


def _weighted(sources: DataFrame, weights: list[float], work: Workspace) -> DataFrame:
    """``weight`` by the place of each source in code point order, null last. Ranges are numbered in
    parallel; only their sizes reach the driver."""
    n = 8
    ranges = sources.repartitionByRange(n, F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id())
    ranges = work.save(ranges, "ranges")
    sizes = {r["range"]: r["count"] for r in ranges.groupBy("range").count().collect()}
    before = F.array(*[F.lit(sum(sizes.get(j, 0) for j in range(i))) for i in range(n)])
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])
    return ranges.withColumn("weight", F.get(weight, F.pmod(place + F.get(before, F.col("range")), F.lit(len(weights))).cast("int"))).drop("range")


def _filled(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``target``: shares of the total by weight, at most ``max_epochs`` times ``source_size``.

    Each round gives the open sources what the full ones leave; those that it fills are full from then on.
    Only sums reach the driver.
    """
    cap, total, full = F.col("source_size") * F.lit(float(max_epochs)), None, -1
    level = 0.0
    while True:
        closed = cap <= F.col("weight") * level
        row = sources.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(closed, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~closed, F.col("weight"))), F.lit(0.0)), F.count_if(closed)
        ).first()
        total = row[0] or 0
        if row[3] == full or not row[2]:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level) if row[2] else cap)
        full, level = row[3], (total - row[1]) / row[2]


def plan_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """What the mix takes of every row of ``docs``: ``doc_id``, ``text_hash``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words of its source), ``whole`` (times the text is taken whole), ``part``
    (words taken once more) and ``taken`` (all words taken).

    The sources weigh ``weights`` in turn and share as many words as there are. A source takes each of its
    texts equally often, whole, and spends the rest on texts in a seeded order; the last of them is cut, so a
    source meets its target to a word. Reruns agree.

    Only ``doc_id``, ``text`` and ``source`` are read. A null text has no words and takes none; a null source
    is a source of its own. Rows that are equal in all three take turns in any order. An empty table gives an
    empty result.
    """
    work = Workspace(prepare(docs.sparkSession), "mixing")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("text_hash"), "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    rows = work.save(rows.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash")).withColumn("slot", F.pmod("turn", F.lit(PARTS)).cast("int")), "sizes")
    slots = work.save(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "slots")
    sources = work.save(_weighted(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), list(weights), work), "sources")
    sources = _filled(sources, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs + 1e-12)).withColumn("rest", F.greatest(F.lit(0), F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))
    before = F.coalesce(F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = slots.withColumn("before", before).join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    left = F.col("rest") - F.col("before")
    slots = work.save(slots.select(F.col("source").alias("_source"), F.col("slot").alias("_slot"), "slot_size", "source_size", "target", "whole", left.alias("left")), "plan")
    rows = rows.join(slots, rows["source"].eqNullSafe(slots["_source"]) & (rows["slot"] == slots["_slot"]))
    split = (F.col("left") > 0) & (F.col("left") < F.col("slot_size"))
    earlier = F.sum("size").over(Window.partitionBy("source", "slot").orderBy("turn", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1))
    cut = rows.where(split).withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("left") - F.coalesce(earlier, F.lit(0)))))
    rows = rows.where(~split).withColumn("part", F.when(F.col("left") > 0, F.col("size")).otherwise(0)).unionByName(cut)
    return rows.select("doc_id", "text_hash", "source", "size", "source_size", "target", "whole", "part", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))
