"""Remove repeated passages with a De Bruijn graph of words.

The edges of the graph are the windows of ``window`` words; two windows meet in a node if one follows the
other. Almost all edges lie on paths without a branch, so the graph is never built edge by edge:

1. Each text is reduced to runs, paths of consecutive edges with one minimizer (``windows``).
2. Spark joins runs with the counts of their anchor. If all places of an anchor have the same content,
   no branch lies inside the run: it stays compact and one row stands for the whole path.
3. Only runs at branches are taken apart into edges, once per distinct content.
4. Every path and edge keeps the coordinates of its first place. A later place is repeated text; places
   that follow each other at the same distance from their source join into one long span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, attach, prepare, texts
from rivulet.llm.repeats import RUN_SCHEMA, marks, merged, shared_runs
from rivulet.llm.windows import CHUNK, Roller, parts

_REMOVED = "array<struct<start: int, end: int, source_doc: long, source_start: int>>"
_EDGES = "anchor long, edge long, doc_id long, start int, text_hash int"


def _word_hashes(roller: Roller, body: list[bytes]) -> list[np.ndarray]:
    """Hashes of the words of each text; short texts are hashed together."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(body):
        end, held = at + 1, len(body[at])
        while end < len(body) and held + len(body[end]) < CHUNK:
            held += len(body[end]) + 1
            end += 1
        words = roller.words(b" ".join(body[at:end]))
        counts = [len(x.split()) for x in body[at:end]] if end > at + 1 else [len(words)]
        out += np.split(words, np.cumsum(counts)[:-1])
        at = end
    return out


def _find_paths(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in batches:
            words = _word_hashes(roller, batch["text"].to_pylist())
            for lot in parts([len(x) for x in words], window):
                starts = np.cumsum([0, *(b - a for _, a, b in lot)])
                text, start, n, anchor, content = roller.runs(np.concatenate([words[i][a:b] for i, a, b in lot]), starts, window, gram)
                rows = pa.array(np.array([i for i, _, _ in lot])[text])
                start = start + np.array([a for _, a, _ in lot])[text]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(anchor), pa.array(content)],
                    names=["doc_id", "text_hash", "start", "n", "anchor", "content"],
                )

    return run


def _take_apart(window: int):
    """The edges of runs at branches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in batches:
            words = _word_hashes(roller, batch["text"].to_pylist())
            for row, (all_words, runs) in enumerate(zip(words, batch["runs"].to_pylist(), strict=True)):
                edges, starts, anchors = [], [], []
                for r in runs:
                    piece = all_words[r["start"] : r["start"] + r["n"] + window - 1]
                    edges.append(roller.grams(roller.sums(piece), window))
                    starts.append(np.arange(r["start"], r["start"] + r["n"], dtype=np.int32))
                    anchors.append(np.full(r["n"], r["anchor"], dtype=np.int64))
                start = np.concatenate(starts)
                same = pa.array(np.full(len(start), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(edges).view(np.int64)), batch["doc_id"].take(same), pa.array(start), batch["text_hash"].take(same)],
                    names=["anchor", "edge", "doc_id", "start", "text_hash"],
                )

    return run


def joined(spans: list[dict] | None) -> list[dict]:
    """Spans that touch or overlap and have the same distance from one source, as single spans."""
    out: dict[tuple, list[dict]] = {}
    for s in sorted(spans or (), key=lambda s: s["start"]):
        line = out.setdefault((s["source_doc"], s["start"] - s["source_start"]), [])
        if line and s["start"] <= line[-1]["end"]:
            line[-1]["end"] = max(line[-1]["end"], s["end"])
        else:
            line.append(dict(s))
    return sorted((s for line in out.values() for s in line), key=lambda s: (s["start"], s["end"]))


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())]))
    for batch in batches:
        total, gone, kept, removed = [], [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            words = text.split()
            cut = merged(spans)
            edges = [0, *(x for span in cut for x in span), len(words)]
            rest = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]] if cut else words
            total.append(len(words))
            gone.append(len(words) - len(rest))
            kept.append(b" ".join(rest))
            removed.append(joined(spans))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, kind)],
            names=["doc_id", "text_hash", "n_words", "n_removed", "kept", "removed"],
        )


def remove_repeated_words(docs: DataFrame, window: int = 20, gram: int = 6) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``n_removed``, ``kept`` (words joined by one space) and
    ``removed`` (word spans with the place they repeat) for every row of ``docs``.

    A word goes if some window of ``window`` words that covers it also starts earlier: in a text with a
    smaller ``doc_id``, or earlier in its own. Windows are judged on the input. Only ``doc_id`` and
    ``text`` are read.

    - A null text has no words; texts shorter than a window are kept whole.
    - A null ``doc_id`` comes before all others; texts that share an id are ordered by position, then by
      a hash of their text. Rows that are equal in both columns are one text and get the same result.
    - An empty table gives an empty result.
    """
    if not 1 <= gram < window:
        raise ValueError("gram must be less than window")
    spark = prepare(docs.sparkSession)
    work = Workspace(spark, "path_dedup")
    docs = texts(docs)
    runs = work.save(docs.mapInArrow(_find_paths(window, gram), RUN_SCHEMA), "runs")
    shared = work.save(shared_runs(runs, work), "shared")
    work.drop("runs")
    work.drop("anchors")
    place = F.struct("doc_id", "start", "text_hash")
    paths = work.save(
        shared.groupBy("anchor", "content").agg(
            F.min(place).alias("source"), F.first("n").alias("n"), F.first("plain").alias("plain"), F.count("*").alias("copies")
        ),
        "paths",
    )
    wanted = marks(paths.where("not plain").select("source.*", "anchor", "n"), "runs", "start", "n", "anchor")
    edges = work.save(attach(docs, wanted, "inner").mapInArrow(_take_apart(window), _EDGES), "edges")

    later = ~place.eqNullSafe(F.col("source"))
    span = ["doc_id", "text_hash", "start", "end", F.col("source.doc_id").alias("source_doc"), F.col("source.start").alias("source_start")]
    copies = (
        shared.drop("plain", "places", "n")
        .join(paths.where("copies > 1").select("anchor", "content", "source", "n"), ["anchor", "content"])
        .where(later)
        .withColumn("end", (F.col("start") + F.col("n") + (window - 1)).cast("int"))
    )
    first = edges.groupBy("anchor", "edge").agg(F.min(place).alias("source"), F.count("*").alias("copies")).where("copies > 1")
    first = work.save(first, "first")
    single = edges.join(first, ["anchor", "edge"]).where(later).withColumn("end", (F.col("start") + window).cast("int"))
    spans = marks(copies.select(span).unionByName(single.select(span)), "spans", "start", "end", "source_doc", "source_start")
    spans = work.save(spans, "spans")
    for name in ("shared", "paths", "edges", "first"):
        work.drop(name)
    schema = f"doc_id long, text_hash int, n_words long, n_removed long, kept string, removed {_REMOVED}"
    return attach(docs, spans).mapInArrow(_keep_rest, schema)
