"""Compress vectors to one byte for each of their parts, by codebooks that k-means finds.

Nearly all parts keep their codebook entry from round to round, and bounds prove it without a comparison
with every entry. A part keeps two distances, to its own entry and to the nearest other one, each with the
round in which it was measured. All codebooks since the first are kept too, so what has changed since is the
plain distance between an entry then and now. The sum of that way is bounded by its ends: an entry that went
forth and back costs nothing, whereas adding up the steps of the rounds would widen the bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare_long_texts

#: Vectors are kept as whole numbers: components times this, rounded down.
SCALE = 4096
# Share of a distance that is more than what rounding can add to it.
_SLACK = 1e-9
_STATE = {"entry": np.int32, "near": np.float64, "near_round": np.int32, "far": np.float64, "far_round": np.int32}


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).reshape(-1)))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


class Codebooks:
    """The codebooks of all rounds so far, each as (part, entry, component), and how far entries have moved."""

    def __init__(self, rounds: list[np.ndarray]):
        self.now, self.round = rounds[-1], len(rounds) - 1
        #: By (earlier round, part, entry): the distance between the entry then and now.
        self.moved = np.sqrt(_squares(np.stack(rounds), self.now).astype(np.float64))
        own = np.eye(self.now.shape[1], dtype=bool)
        #: The same, of that one of the other entries which moved furthest.
        self.others_moved = np.where(own, 0.0, self.moved[:, :, None, :]).max(axis=3)

    def assign(self, parts: np.ndarray, entry: np.ndarray, near: np.ndarray, near_round: np.ndarray, far: np.ndarray, far_round: np.ndarray) -> int:
        """Bring the state of ``parts`` (row, part, component) up to date in place; the other arrays are (row, part).
        Of equally near entries the first counts. Returns how many parts were compared with every entry."""
        which = np.arange(parts.shape[1])
        upper = near + self.moved[near_round, which, entry]
        lower = far - self.others_moved[far_round, which, entry] - _SLACK * (upper + far)
        row, part = np.nonzero(upper >= lower)
        near[row, part] = np.sqrt(_squares(parts[row, part], self.now[part, entry[row, part]]))
        near_round[row, part] = self.round
        unsure = np.zeros(near.shape, dtype=bool)
        unsure[row, part] = near[row, part] >= lower[row, part]
        for p, book in enumerate(self.now):
            rows = np.flatnonzero(unsure[:, p])
            own = parts[rows, p]
            distances = (own * own).sum(axis=1)[:, None] - 2 * own @ book.T + (book * book).sum(axis=1)
            best = distances.argmin(axis=1)
            every = np.arange(len(rows))
            entry[rows, p], near[rows, p] = best, np.sqrt(distances[every, best])
            distances[every, best] = np.iinfo(np.int64).max
            far[rows, p] = np.sqrt(distances.min(axis=1))
            near_round[rows, p] = far_round[rows, p] = self.round
        return int(unsure.sum())


def _round(books: Codebooks, last: bool):
    """One round over a table: the new state of each vector, and behind the vectors of a task one row with the
    sums and numbers of the parts at each entry. The last round gives codes and errors in their place."""
    parts, count, width = books.now.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((parts, count, width + 1), dtype=np.int64), None
        for batch in batches:
            own = _matrix(batch["vector"], parts * width).astype(np.int64).reshape(-1, parts, width)
            state = [_matrix(batch[name], parts).astype(kind) for name, kind in _STATE.items()]
            books.assign(own, *state)
            if last:
                error = _squares(own, books.now[np.arange(parts), state[0]]).sum(axis=1)
                codes = pa.array([row.tobytes() for row in state[0].astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(error)], names=["vec_id", "label", "code", "error"])
                continue
            chosen = (state[0][:, :, None] == np.arange(count)).astype(np.int64)
            sums[:, :, :width] += np.einsum("npk,npd->pkd", chosen, own)
            sums[:, :, width] += chosen.sum(axis=0)
            columns = [batch["vec_id"], batch["label"], batch["vector"], *map(_lists, state), pa.nulls(len(own), pa.list_(pa.int64()))]
            out = pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", *_STATE, "sums"])
            schema = out.schema
            yield out
        if schema is not None:
            nothing = [pa.nulls(1, field.type) for field in schema][:-1]
            yield pa.RecordBatch.from_arrays([*nothing, _lists(sums.reshape(1, -1))], schema=schema)

    return run


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, of all vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(2.0**30)), F.lit(-(2.0**30)))).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), "label", scaled.alias("vector"))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors, and the codebooks they refer to as (part, entry, component) in units of 1 / ``SCALE``.

    Vectors are cut into ``parts`` of equal length. The codebook of each starts as that part of the vectors with
    the least ``vec_id``; each of ``rounds`` takes the mean of the parts nearest to an entry, rounded down, as the
    new entry. An entry without parts stays. The table has ``vec_id``, ``label``, ``code`` (one byte for each part)
    and ``error`` (the squared distances of all parts from their entries).

    Only ``vec_id``, ``embedding`` and ``label`` are read. Vectors that are null or hold null or non-finite
    components are left out. Shorter vectors are filled up with zeros, as are lengths that ``parts`` does not divide.
    Components so large that squares would not fit 64 bits are cut to the largest that do. Repeated rows
    count as often as they stand; rows without a ``vec_id`` start no codebook unless too few others are there.
    An empty table gives an empty result and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so there are 1 to 256 entries")
    spark = prepare_long_texts(vectors.sparkSession)
    work = Workspace(spark, "vector_codes")
    table = work.save(_whole_numbers(vectors), "vectors")
    label = table.schema["label"].dataType.simpleString()
    longest = table.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, math.ceil((longest or 0) / parts))
    largest = min(math.isqrt(2**60 // width), 2**30)
    inside = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(largest)), F.lit(-largest)))
    filled = F.concat(inside, F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("vector")))
    kinds = {np.int32: "int", np.float64: "double"}
    # All distances start at 0, which proves nothing: the first round compares every part with every entry.
    start = [F.array_repeat(F.lit(0).cast(kinds[kind]), parts).alias(name) for name, kind in _STATE.items()]
    state = table.select("vec_id", "label", filled.alias("vector"), *start)
    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = [np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, parts, width).transpose(1, 0, 2)]
    codes = f"vec_id long, label {label}, code binary, error long"
    if not first:
        return spark.createDataFrame([], codes), books[0]
    columns = f"vec_id long, label {label}, vector array<int>, " + ", ".join(f"{name} array<{kinds[kind]}>" for name, kind in _STATE.items())
    before = "vectors"
    for i in range(rounds):
        table = work.save(state.mapInArrow(_round(Codebooks(books), last=False), columns + ", sums array<long>"), f"round_{i}")
        work.drop(before)
        before = f"round_{i}"
        state = table.where("sums is null").drop("sums")
        sums = table.where("sums is not null").select(F.posexplode("sums").alias("at", "value"))
        totals = dict(sums.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
        flat = [int(totals[at]) for at in range(len(totals))]
        new = books[-1].copy()
        for at, entry in enumerate(np.ndindex(new.shape[:2])):
            *total, number = flat[at * (width + 1) : (at + 1) * (width + 1)]
            if number:
                new[entry] = [t // number for t in total]
        books.append(new)
    out = work.save(state.mapInArrow(_round(Codebooks(books), last=True), codes), "codes")
    work.drop(before)
    return out, books[-1]
