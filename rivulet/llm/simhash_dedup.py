"""Near-duplicate texts by SimHash fingerprints, found with covering locality-sensitive hashing.

Every bit position gets a non-zero vector of r + 1 bits; each of the 2**(r+1) - 1 non-zero vectors v gives a
table, whose mask keeps the positions with an odd inner product with v. Any r positions leave some v
orthogonal to all of them, so two fingerprints that differ in at most r bits collide in some table: none
is missed. Candidates are then verified without listing pairs: two fingerprints are within r bits exactly
if flipping r / 2 bits or fewer in each can make them equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare, texts
from rivulet.llm.components import components

BITS = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Bit i is 1 if it is set in over half of the shingles' hashes. A-Z count as a-z; no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(first, last, strict=True)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))], names=["doc_id", "text_hash", "code"])

    return run


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one keeps none of any ``radius`` chosen bit positions."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def near_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct values of ``code`` that differ in at most ``radius`` bits."""
    tables = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)])).alias("table", "key"))
    shared = tables.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = tables.join(shared, ["table", "key"], "left_semi").select("code").distinct()
    flips = [_signed(sum(1 << i for i in some)) for n in range(radius // 2 + 1) for some in combinations(range(BITS), n)]
    around = met.select("code", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("code").bitwiseXOR(f))).alias("point"))
    # A point has at most as many codes around it as there are flips.
    groups = around.groupBy("point").agg(F.sort_array(F.collect_list("code")).alias("codes")).where("size(codes) > 1")
    return groups.select(F.explode("codes").alias("a"), F.col("codes")[0].alias("b")).where("a <> b").distinct()


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``: the smallest
    ``doc_id`` that links of at most ``radius`` differing bits (0, 2 or 4) reach. ``text_hash`` and
    ``group_code``, which is one of the fingerprints in the group, follow.

    Only ``doc_id`` and ``text`` are read. A null or empty text has fingerprint zero and links like any
    other. A null ``doc_id`` is in its group, but is never its smallest; a group of such rows only has
    ``component_id`` null. Repeated rows each keep their row. Rows that repeat an id with another text are
    linked by their texts alone. An empty table gives an empty result.
    """
    if radius not in (0, 2, 4):
        raise ValueError("radius must be 0, 2 or 4")
    work = Workspace(prepare(docs.sparkSession), "simhash")
    codes = work.save(texts(docs).mapInArrow(_fingerprints(shingle), "doc_id long, text_hash int, code long"), "codes")
    nodes = work.save(codes.groupBy("code").agg(F.min("doc_id").alias("least")), "nodes")
    groups = nodes.withColumn("group_code", F.col("code"))
    if radius:
        found = components(near_codes(nodes, radius), work).withColumnRenamed("node", "code")
        groups = nodes.join(found, "code", "left").withColumn("group_code", F.coalesce("component", "code"))
    groups = work.save(groups.select("code", "least", "group_code"), "groups")
    least = groups.groupBy("group_code").agg(F.min("least").alias("component_id"))
    found = codes.join(groups.select("code", "group_code").join(least, "group_code"), "code")
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "text_hash", "group_code")
