"""Shared steps of the two substring-dedup jobs: from runs of windows to the texts that need a closer look."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace

RUN_SCHEMA = "doc_id long, text_hash int, start int, n int, anchor long, content long"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def shared_runs(runs: DataFrame, work: Workspace) -> DataFrame:
    """Runs whose anchor stands at several places, with ``places`` (how many) and ``plain``: all of them
    have the same content, so each window of the run is repeated as often as the run.

    The counts are written first: a join of two plain tables is one whose large keys Spark can split."""
    anchors = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("places"), (F.min("content") == F.max("content")).alias("plain"))
        .where("places > 1")
    )
    anchors = work.save(anchors, "anchors")
    return runs.join(anchors, "anchor")


def distinct_runs(shared: DataFrame) -> DataFrame:
    """One row per (anchor, content) among runs that are not plain: ``copies`` and the ``first`` place."""
    place = F.struct("doc_id", "start", "text_hash", "n")
    return (
        shared.where("not plain")
        .groupBy("anchor", "content")
        .agg(F.count("*").alias("copies"), F.max("places").alias("places"), F.min(place).alias("first"))
    )


def marks(rows: DataFrame, name: str, *cols: str) -> DataFrame:
    """Gather rows by text into one array column. A text has at most as many rows as it has symbols."""
    return rows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*cols)).alias(name))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans of one text, joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out

