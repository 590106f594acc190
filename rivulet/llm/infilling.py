"""Move a middle part of a text to its end, so that a model learns to fill gaps.

The cuts are places between characters, but texts are bytes in UTF-8. Only characters of several bytes
shift the two counts against each other, so a sparse index keeps these alone: where they stand, and how
many bytes beyond one per character have gathered up to there. A binary search in it turns character
positions into byte positions and back; ASCII text needs no entries and is plain addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import prepare_long_texts

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_DRAWS = ["a", "b", "c", "d"]


class WideCharacters:
    """Index of the characters in ``data`` (UTF-8) that take more than one byte."""

    def __init__(self, data: np.ndarray):
        at = np.flatnonzero(data >= 0xC0)
        first = data[at]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        #: Bytes beyond one per character, in the first i of these characters.
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.byte = at
        self.point = at - self.excess[:-1]

    def points(self, at: np.ndarray) -> np.ndarray:
        """Number of characters before the byte positions ``at``, which start a character or end the data."""
        return at - self.excess[np.searchsorted(self.byte, at)]

    def bytes(self, points: np.ndarray) -> np.ndarray:
        """Byte positions of the characters with the numbers ``points``."""
        return points + self.excess[np.searchsorted(self.point, points)]


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and where each text starts; the last entry is the end."""
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[edges[0] : edges[-1]], edges - edges[0]


def cut(texts: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of each text, and its two cuts in characters and in bytes from the text's start.

    The cuts are the draws ``one`` and ``two`` modulo the number of places, the smaller first.
    """
    data, edges = _buffer(texts)
    index = WideCharacters(data)
    starts = index.points(edges)
    sizes = np.diff(starts)
    points = np.sort(np.stack([one % (sizes + 1), two % (sizes + 1)]), axis=0)
    return sizes, points, index.bytes(starts[:-1] + points) - edges[:-1]


def _rearrange(marks: tuple[bytes, ...], plain: int, suffix_first: int):
    p, s, m = marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [batch[c].to_numpy() for c in _DRAWS]
            sizes, points, places = cut(batch["text"], *draws[:2])
            texts, forms, out = batch["text"].to_pylist(), [], []
            for text, keep, turn, a, b in zip(texts, draws[2] % 100 >= 100 - plain, draws[3] % 100 < suffix_first, *places.tolist(), strict=True):
                if keep or not text or any(mark in text for mark in marks):
                    forms.append("plain")
                    out.append(text)
                elif turn:
                    forms.append("spm")
                    out.append(b"".join((s, text[b:], p, text[:a], m, text[a:b])))
                else:
                    forms.append("psm")
                    out.append(b"".join((p, text[:a], s, text[b:], m, text[a:b])))
            moved = pa.array([f == "plain" for f in forms], pa.bool_()).to_numpy(zero_copy_only=False)
            columns = {
                "n": pa.array(sizes, pa.int64()),
                "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(points[0], pa.int64(), mask=moved),
                "middle_chars": pa.array(points[1] - points[0], pa.int64(), mask=moved),
                "output": pa.array(out, pa.binary()),
            }
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns.values()], names=["doc_id", *columns])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Every text with a part from its middle moved to the end, behind marks that tell the parts apart.

    Returns ``doc_id``, ``n`` (characters of the text), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for
    ``suffix_first`` percent of the texts, or ``plain`` (unchanged, without lengths) for ``plain`` percent and for
    texts that are empty or hold a mark. ``seed`` and ``doc_id`` alone decide about form and cuts.

    Only ``doc_id`` and ``text`` are read. A null text is empty. Repeated rows come out alike. A null ``doc_id``
    draws like an empty one. An empty table gives an empty result.
    """
    if any(a[i:] == b[: len(a) - i] for a in marks for b in marks for i in range(1, len(a))) or len(set(marks)) < 3:
        raise ValueError("no mark may end as another one begins, else a text could not be restored")
    prepare_long_texts(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(c) for i, c in enumerate(_DRAWS)]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col("doc_id").cast("long"), text, digest.alias("digest")).select("doc_id", "text", *draws)
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    out = rows.mapInArrow(_rearrange(tuple(m.encode() for m in marks), plain, suffix_first), schema)
    return out.withColumn("output", F.col("output").cast("string"))


def restored(output: str | Column = "output", form: str | Column = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = marks

    def between(first: str, last: str) -> Column:
        return F.substring_index(F.substring_index(output, last, 1), first, -1)

    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )
