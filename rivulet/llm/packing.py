"""Pack tokenised texts into sequences by vector best fit."""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare, texts

#: Pieces that one task packs, about. Sequences don't cross tasks, so each task leaves about one half-full.
GROUP = 100_000
#: Words that a task remembers the ids of, at most.
KNOWN = 1_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# The split pattern of byte-level vocabularies.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LATE_LETTERS = re.compile("[^\x00-՗]")


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds(dict):
    """Ids of texts, as little-endian unsigned 32-bit numbers, under a byte-level BPE file of ``tokenizers``.

    Between single spaces a text can be encoded word by word, and most words come again, so the ids of
    words are kept. New words go through a faster encoder with the same vocabulary, letters that Unicode
    added late through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path, self.exact = path, None
        letters = _byte_letters()
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        special = {t["content"] for t in file["added_tokens"]}
        ranks = {bytes([letters[c] for c in word]): i for word, i in file["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if _LATE_LETTERS.search(text):
            if self.exact is None:
                from tokenizers import Tokenizer

                self.exact = Tokenizer.from_file(self.path)
                self.exact.encode_special_tokens = True
            ids = self.exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | None:
        """Ids of a word after a space; None if more white space stands beside that space."""
        packed = None if not word or word[0].isspace() or word[-1].isspace() else self.encode(" " + word)
        if len(word) < 64:
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        if len(self) > KNOWN:
            self.clear()
        body = text.rstrip(" \n\r\t")
        first, *rest = body.split(" ")
        words = [*map(self.__getitem__, rest)]
        if None in words or rest and (not first or first[-1].isspace()):
            return self.encode(text)
        return b"".join([self.encode(first), *words, self.encode(text[len(body) :])])


def _cut(tokenizer: str, end_id: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds(tokenizer)
        end = struct.pack("<I", end_id)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.string()).to_pylist(), strict=True):
                body = ids.of(text) + end
                n = len(body) // 4
                edges = [0, *range(n % limit or limit, n + 1, limit)]
                out += [(doc, i, a, b - a, zlib.crc32(body[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in _PIECES.split(", ")])

    return run


def best_fit(lengths: np.ndarray, tokens: int, documents: int | None = None, attention: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first.

    A bin has room for ``tokens``, for so many ``documents``, and for an ``attention`` cost, the sum of
    squared lengths; None leaves a limit out. Among the bins with room in every respect a piece goes to the
    one that keeps the smallest residual: the norm of its free shares. Bins with equal room are one state.
    """
    limits = [(tokens, lengths), (documents, np.ones_like(lengths)), (attention, lengths.astype(np.int64) ** 2)]
    limits = [(cap, size) for cap, size in limits if cap is not None]
    caps = np.array([cap for cap, _ in limits], dtype=np.int64)
    sizes = np.stack([size for _, size in limits], axis=1).astype(np.int64)
    if len(lengths) and (sizes > caps).any():
        raise ValueError("a piece exceeds the limits of an empty sequence")
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room = np.zeros((64, len(caps)), dtype=np.int64)  # one row for each state, -1: unused
    room[:] = -1
    states: dict[tuple, int] = {}
    held: list[list[int]] = [[] for _ in range(64)]
    free, filled = list(range(64)), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        left = room - sizes[i]
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin(((left[fits] / caps) ** 2).sum(axis=1))]
            target, rest = held[at].pop(), left[at]
            if not held[at]:
                del states[tuple(room[at].tolist())]
                room[at] = -1
                free.append(int(at))
        else:
            target, rest = len(filled), caps - sizes[i]
            filled.append(0)
        bins[i], offsets[i] = target, filled[target]
        filled[target] += int(lengths[i])
        if (rest > 0).all():
            key = tuple(rest.tolist())
            if key not in states:
                if not free:
                    free = list(range(len(room), 2 * len(room)))
                    held += [[] for _ in free]
                    room = np.concatenate([room, np.full_like(room, -1)])
                states[key] = free.pop()
                room[states[key]] = rest
            held[states[key]].append(target)
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, limit: int = 1024, end_id: int = 2, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Places of all texts in as few sequences of at most ``limit`` tokens as best fit finds.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` for each
    piece. ``tokenizer`` is the path of a byte-level BPE file, found under that path on every executor; each
    text ends with ``end_id``. Longer texts are cut into pieces of ``limit`` tokens, the first may be shorter.
    ``documents`` and ``attention`` limit the pieces and the sum of squared lengths in a sequence.

    Only ``doc_id`` and ``text`` are read. A null or empty text is its end token. Repeated rows are packed as
    often as they stand. An empty table gives an empty result.
    """
    work = Workspace(prepare(docs.sparkSession), "packing")
    pieces = work.save(texts(docs).mapInArrow(_cut(tokenizer, end_id, limit), _PIECES), "pieces")
    groups = max(1, round(pieces.count() / GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = best_fit(rows["length"].to_numpy(np.int64), limit, documents, attention)
        return rows.assign(sequence_id=(rows["group"].to_numpy(np.int64) << 32) + bins, offset=offsets).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, f"{_PIECES}, sequence_id long, offset long")
