"""Byte-level BPE: texts to token ids and back, with merges found by a segment tree."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import prepare_long_texts

#: Parts of a text that are encoded on their own, as byte-level vocabularies define them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits that Unicode added after version 16. Vocabularies count them among the other characters.
_LATE = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
#: Parts that a task remembers the ids of, at most, and their greatest length.
KNOWN, SHORT = 500_000, 64
# Parts merged at a time, and the value of a leaf without a pair.
_TREES, _NONE = 4096, 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids, which are also the order of merging, from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``part``: the pair of neighbours with the least rank merges, the leftmost first, until
    no pair is a token.

    A segment tree over the byte positions holds the rank of the pair that starts at each, joined with the
    position, so that its root is the next merge. A merge changes three leaves and the nodes above them.
    """
    n = len(part)
    shift = (n - 1).bit_length()
    size, rank_of, none = 1 << shift, ranks.get, _NONE
    after, before = array("q", range(1, n + 2)), array("q", range(-1, n))
    ids = array("q", [ranks[part[i : i + 1]] for i in range(n)])
    tree = array("q", [none]) * (2 * size)
    for i in range(n - 1):
        rank = rank_of(part[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << shift | i
    for node in range(size - 1, 0, -1):
        one, two = tree[2 * node], tree[2 * node + 1]
        tree[node] = one if one < two else two
    while (least := tree[1]) < none:
        i = least & size - 1
        ids[i] = least >> shift
        gone = after[i]
        end = after[i] = after[gone]
        before[end] = i
        changed = [(gone, None), (i, rank_of(part[i : after[end]]) if end < n else None)]
        if i:
            changed.append((before[i], rank_of(part[before[i] : end])))
        for at, rank in changed:
            node = size + at
            value = tree[node] = none if rank is None else rank << shift | at
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    out, i = [], 0
    while i < n:
        out.append(ids[i])
        i = after[i]
    return out


class Merger:
    """``merge`` for many short parts at a time: one row of a table for each part, which holds its segment tree."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        cuts = ((ranks.get(token[:i]), ranks.get(token[i:]), rank) for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = np.array([c for c in cuts if None not in c[:2]], dtype=np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.merged = np.append(keys[order], -1), np.append(pairs[order, 2], -1)

    def rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """Leaves of the pairs that start at the positions ``at``; an id of -1 makes no pair."""
        key = left << 32 | right
        found = np.searchsorted(self.keys[:-1], key)
        known = (self.keys[found] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.merged[found] << shift | at, _NONE)

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Packed ids of each part."""
        size = 1 << max(map(len, parts)).bit_length()
        shift, rows = size.bit_length() - 1, np.arange(len(parts))
        single = np.array([self.ranks[bytes([b])] for b in range(256)])
        ids = np.full((len(parts), size), -1, dtype=np.int64)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ids[np.arange(size) < lengths[:, None]] = single[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        # Position -1, the last one, always is free: it stands for "nothing there".
        after = np.tile(np.append(np.arange(1, size), -1), (len(parts), 1))
        before = np.tile(np.arange(-1, size - 1), (len(parts), 1))
        tree = np.full((len(parts), 2 * size), _NONE)
        tree[:, size:-1] = self.rank(ids[:, :-1], ids[:, 1:], np.arange(size - 1), shift)
        for level in range(shift - 1, -1, -1):
            tree[:, 1 << level : 2 << level] = tree[:, 2 << level : 4 << level].reshape(len(parts), -1, 2).min(axis=2)
        while len(rows := rows[tree[rows, 1] < _NONE]):
            least = tree[rows, 1]
            i = least & size - 1
            gone, left = after[rows, i], before[rows, i]
            end = after[rows, gone]
            ids[rows, i], ids[rows, gone] = least >> shift, -1
            after[rows, i], before[rows, end] = end, i
            one, two, three = ids[rows, left], ids[rows, i], ids[rows, end]
            changed = ((gone, np.full(len(rows), _NONE)), (i, self.rank(two, three, i, shift)), (left, self.rank(one, two, left, shift)))
            for at, value in changed:
                node = size + at % size
                tree[rows, node] = value
                for _ in range(shift):
                    value = np.minimum(value, tree[rows, node ^ 1])
                    node >>= 1
                    tree[rows, node] = value
        kept = ids >= 0
        packed, ends = ids[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Encoder(dict):
    """Ids of texts as little-endian unsigned 32-bit numbers. Most parts of texts come again, so the ids of
    short ones are kept."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merger = Merger(ranks)
        self.split = regex.compile(SPLIT)
        self.late = regex.compile(f"[{_LATE}]")
        letters, digits = (rf"[\p{{{kind}}}--[{_LATE}]]" for kind in "LN")
        others = rf"[[^\s\p{{L}}\p{{N}}]||[{_LATE}]]"
        exact = SPLIT.replace(r"[^\s\p{L}\p{N}]", others).replace(r"\p{L}+", letters + "+").replace(r"\p{N}+", digits + "+")
        self.split_late = regex.compile("(?V1)" + exact)

    def __missing__(self, part: str) -> bytes:
        """Ids of a long part; those of short ones are there already."""
        ids = merge(part.encode(), self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, parts: set[str]) -> None:
        """Find and keep the ids of all short parts among ``parts``. A part that is a token is not merged."""
        new: dict[int, list[str]] = {}
        for part in parts:
            if part not in self:
                body = part.encode()
                if body in self.ranks:
                    self[part] = struct.pack("<I", self.ranks[body])
                elif len(body) < SHORT:
                    new.setdefault(len(body).bit_length(), []).append(part)
        for same in new.values():
            for i in range(0, len(same), _TREES):
                some = same[i : i + _TREES]
                self.update(zip(some, self.merger.merge([p.encode() for p in some]), strict=True))

    def parts(self, text: str) -> list[str]:
        late = not text.isascii() and max(text) >= _LATE[0] and self.late.search(text)
        return (self.split_late if late else self.split).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > KNOWN:
            self.clear()
        parts = [self.parts(text) for text in texts]
        self.learn(set(chain.from_iterable(parts)))
        return [b"".join(map(self.__getitem__, p)) for p in parts]


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each text: token ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a rank file, found under that path on every executor. Special tokens are never
    made. Only ``doc_id`` and ``text`` are read. A null or empty text has no tokens. Repeated rows come out
    alike. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks))
        for batch in batches:
            ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    prepare_long_texts(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` of ``encode`` with ``text``, the bytes of its tokens one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids binary, text binary")
