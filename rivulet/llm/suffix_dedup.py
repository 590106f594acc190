"""Remove every byte that lies in a string of ``window`` bytes which also starts anywhere else.

1. Each text is reduced to runs of windows (``windows``), and Spark counts anchors and contents. Runs
   that are repeated as a whole are settled by these counts: that is nearly all of a copied passage.
2. What is left are the edges of copies, where an anchor has several contents. One piece of text per
   distinct content goes to the task of its anchor, which builds a suffix array over its pieces by
   two-stage sorting: only suffixes smaller than their successors are sorted directly, bucket scans
   induce the rest, and neighbours with a common prefix of a window are repeats.
3. An anchor at very many places would overload a task. Its windows are counted one by one instead, as
   rows that Spark aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import Workspace, attach, prepare, texts
from rivulet.llm.repeats import RUN_SCHEMA, SPANS_SCHEMA, distinct_runs, marks, merged, shared_runs
from rivulet.llm.windows import Roller, parts

#: Anchors at more places than this are counted window by window, so no task gets an unbounded group.
CROWDED = 10_000
#: Bytes of text that one suffix array covers (whole anchors; at most CROWDED pieces more).
BLOCK = 1 << 20

_PIECES = "anchor long, window_hash long, doc_id long, text_hash int, start int, n int, lone boolean, piece binary"


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least."""
    t = np.frombuffer(text, dtype=np.uint8).astype(np.int64)
    n = len(t)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # Where the letter next changes decides whether a suffix is smaller than its successor.
    change = np.append(np.flatnonzero(t[1:] != t[:-1]), n - 1)
    turn = change[np.searchsorted(change, np.arange(n))]
    after = np.append(t, -1)[turn + 1]
    small = t < after
    count = np.bincount(t, minlength=256)
    bucket = np.cumsum(count) - count
    larger = np.bincount(t[~small], minlength=256)

    order = np.empty(n, dtype=np.int64)
    rank = np.full(n + 1, -1, dtype=np.int64)
    direct = np.array(sorted(np.flatnonzero(small).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    if len(direct):
        letters = t[direct]
        seen = np.arange(len(direct)) - np.searchsorted(letters, letters)
        rank[direct] = bucket[letters] + larger[letters] + seen
        order[rank[direct]] = direct
    # In a bucket, suffixes with fewer repeats of its letter come first, each ordered by its successor.
    rest = np.flatnonzero(~small)
    repeats = (turn - np.arange(n))[rest]
    by = np.lexsort((repeats, t[rest]))
    rest, repeats = rest[by], repeats[by]
    letters = t[rest]
    edges = np.flatnonzero((letters[1:] != letters[:-1]) | (repeats[1:] != repeats[:-1])) + 1
    at = bucket.copy()
    for group in np.split(rest, edges) if len(rest) else ():
        group = group[np.argsort(rank[group + 1])]
        letter = t[group[0]]
        places = at[letter] + np.arange(len(group))
        order[places], rank[group] = group, places
        at[letter] += len(group)
    return order


def repeated_starts(text: bytes, valid: np.ndarray, depth: int) -> np.ndarray:
    """The ``valid`` starts whose first ``depth`` bytes also begin at another valid start."""
    order = suffix_order(text, depth)
    order = order[valid[order]]
    words = np.zeros(len(text), dtype=np.uint64)
    for i in range(min(8, max(0, len(text) - 7))):
        some = np.frombuffer(text, dtype="<u8", offset=i, count=(len(text) - i) // 8)
        words[i::8][: len(some)] = some
    a, b = order[:-1], order[1:]
    for at in [*range(0, depth - 8, 8), depth - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    return np.union1d(a, b)


def _find_runs(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in batches:
            body, ids, hashes = batch["text"].to_pylist(), batch["doc_id"], batch["text_hash"]
            for lot in parts([len(x) for x in body], window):
                data = b"".join(body[i][a:b] for i, a, b in lot)
                starts = np.cumsum([0, *(b - a for _, a, b in lot)])
                values = roller.byte[np.frombuffer(data, dtype=np.uint8)]
                text, start, n, anchor, content = roller.runs(values, starts, window, gram)
                rows = pa.array(np.array([i for i, _, _ in lot])[text])
                start = start + np.array([a for _, a, _ in lot])[text]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), hashes.take(rows), pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(anchor), pa.array(content)],
                    names=["doc_id", "text_hash", "start", "n", "anchor", "content"],
                )

    return run


def _cut_pieces(window: int):
    """Text of each wanted run; for crowded anchors a hash of each of its windows."""
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller = Roller()
        for batch in batches:
            out: list[tuple] = []
            for doc, key, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text", "runs")), strict=True):
                for r in runs:
                    piece = text[r["start"] : r["start"] + r["n"] + window - 1]
                    if r["crowded"]:
                        sums = roller.sums(roller.byte[np.frombuffer(piece, dtype=np.uint8)])
                        for i, h in enumerate(roller.grams(sums, window).view(np.int64).tolist()):
                            out.append((r["anchor"], h, doc, key, r["start"] + i, 1, r["lone"], None))
                    else:
                        out.append((r["anchor"], None, doc, key, r["start"], r["n"], r["lone"], piece))
                if len(out) > 20_000:
                    yield _rows(out, names)
                    out = []
            if out:
                yield _rows(out, names)

    return run


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _sort_pieces(window: int):
    """Spans of repeated windows of lone pieces. Rows come ordered by anchor; a block never splits one."""

    def spans(block: list[tuple]) -> pa.RecordBatch:
        _, doc, key, start, n, lone, piece = zip(*block, strict=True)
        begins = np.cumsum([0, *map(len, piece)])
        n = np.array(n)
        valid = np.zeros(begins[-1], dtype=bool)
        for a, k in zip(begins.tolist(), n.tolist(), strict=False):
            valid[a : a + k] = True
        found = repeated_starts(b"".join(piece), valid, window)
        owner = np.searchsorted(begins, found, side="right") - 1
        keep = np.array(lone)[owner]
        found, owner = found[keep], owner[keep]
        first = np.append(True, (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])) if len(found) else np.zeros(0, dtype=bool)
        last = np.append(first[1:], True) if len(found) else first
        who = owner[first]
        shift = np.array(start)[who] - begins[who]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()).take(pa.array(who)), pa.array(key, pa.int32()).take(pa.array(who)), pa.array(found[first] + shift, pa.int32()), pa.array(found[last] + shift + window, pa.int32())],
            names=["doc_id", "text_hash", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "text_hash", "start", "n", "lone", "piece")), strict=True):
                if held >= BLOCK and row[0] != block[-1][0]:
                    yield spans(block)
                    block, held = [], 0
                block.append(row)
                held += len(row[-1])
        if block:
            yield spans(block)

    return run


def _keep_rest(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                cut = merged(spans)
                if cut:
                    edges = [0, *(x for span in cut for x in span), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    if whole_characters:
                        text = text.decode("utf-8", "ignore").encode()
                kept.append(text)
                removed.append([{"start": a, "end": b} for a, b in cut])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            carried = [c for c in batch.schema.names if c == "carried"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind), *(batch[c] for c in carried)],
                names=["doc_id", "n_bytes", "kept", "removed", *carried],
            )

    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 200, gram: int = 72, whole_characters: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (bytes) and ``removed`` (spans) for every row of ``docs``.

    A byte goes if some string of ``window`` bytes that covers it also starts anywhere else, in the same
    text or another; all strings are judged on the input. Only ``doc_id``, ``text`` and the columns ``carry``
    are read; these come back unchanged in a struct ``carried``.

    - A null text counts as empty and stays empty; texts shorter than a window are kept whole.
    - Of repeated texts every copy goes, as each also stands elsewhere. Repeated rows are such copies.
    - ``whole_characters`` also drops what is left of characters whose bytes were cut apart.
    - An empty table gives an empty result.
    """
    if not 8 <= gram < window:
        raise ValueError("gram must be at least 8 bytes and less than window")
    spark = prepare(docs.sparkSession)
    work = Workspace(spark, "suffix_dedup")
    whole_rows, docs = texts(docs, carry), texts(docs)
    runs = work.save(docs.mapInArrow(_find_runs(window, gram), RUN_SCHEMA), "runs")
    shared = work.save(shared_runs(runs, work), "shared")
    work.drop("runs")
    work.drop("anchors")
    distinct = work.save(distinct_runs(shared), "distinct")

    wanted = distinct.select("first.*", "anchor", (F.col("copies") == 1).alias("lone"), (F.col("places") > CROWDED).alias("crowded"))
    wanted = marks(wanted, "runs", "start", "n", "anchor", "lone", "crowded")
    pieces = work.save(attach(docs, wanted, "inner").mapInArrow(_cut_pieces(window), _PIECES), "pieces")

    # A passage may stand in a large part of all texts: its runs are dealt in shares of about CROWDED.
    shares = F.floor(F.col("places") / CROWDED).cast("int") + 1
    repeated = distinct.where("copies > 1").select("anchor", "content", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    runs = shared.where("not plain").withColumn("share", F.pmod(F.hash("doc_id", "start"), shares))
    whole = shared.where("plain").unionByName(runs.join(repeated, ["anchor", "content", "share"], "left_semi").drop("share").select(shared.columns))
    whole = whole.select("doc_id", "text_hash", "start", (F.col("start") + F.col("n") + (window - 1)).cast("int").alias("end"))
    edges = (
        pieces.where("piece is not null")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sort_pieces(window), "doc_id long, text_hash int, start int, end int")
    )
    single = pieces.where("piece is null")
    again = work.save(single.groupBy("anchor", "window_hash").count().where("count > 1"), "again")
    crowded = (
        single.where("lone")
        .join(again, ["anchor", "window_hash"], "left_semi")
        .select("doc_id", "text_hash", "start", (F.col("start") + window).cast("int").alias("end"))
    )
    spans = work.save(marks(whole.unionByName(edges).unionByName(crowded), "spans", "start", "end"), "spans")
    for name in ("shared", "distinct", "pieces", "again"):
        work.drop(name)
    schema = StructType.fromDDL(f"doc_id long, n_bytes long, kept binary, removed {SPANS_SCHEMA}")
    if carry:
        schema = schema.add(whole_rows.schema["carried"])
    return attach(whole_rows, spans).mapInArrow(_keep_rest(whole_characters), schema)
