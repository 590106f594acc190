"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare
from rivulet.llm.components import components

#: Vectors that the rotation is learned from, at most; every vector is then coded and compared.
SAMPLE = 20_000
BITS = 64
#: Steps a unit of length in the coordinates that pairs are tried by: -1 to 1 fits in a byte.
STEPS = 127


def usable(vector: str):
    """True for vectors with finite components only, not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def dot(a: str, b: str):
    """Inner product in double precision."""
    both = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(both, F.lit(0.0), lambda s, x: s + x)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotation(x: np.ndarray, bits: int, rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean, and a projection to ``bits`` directions whose signs lose least of the centred vectors.

    Starts from the principal directions. Each round fixes the signs, then turns the axes to meet them.
    """
    mean = x.mean(axis=0)
    x = x - mean
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :bits]
    seen = x @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(seen @ turn >= 0, 1.0, -1.0).T @ seen)
        turn = (u @ v).T
    return mean, axes @ turn


def _code(mean: np.ndarray, axes: np.ndarray):
    def run(batches):
        for x in batches:
            vectors = unit(np.stack(x["vector"].to_numpy()))
            seen = (vectors - mean) @ axes >= 0
            bits = np.zeros((len(x), BITS), dtype=bool)
            bits[:, : seen.shape[1]] = seen
            some = vectors @ axes[:, ::8]
            place = np.zeros((len(x), 8), dtype=np.uint8)
            place[:, : some.shape[1]] = np.clip(np.floor((some + 1) * STEPS), 0, 2 * STEPS)
            code = np.packbits(bits, axis=1, bitorder="little")
            yield x[["node", "label"]].assign(code=code.view("<i8").ravel(), place=place.view("<i8").ravel())

    return run


def _may_link(a: str, b: str, min_cosine: float):
    """False only for pairs whose cosine is below ``min_cosine``.

    Vectors of length 1 are at most ``sqrt(2 - 2 * cosine)`` apart, and no farther along a few of the axes.
    Whole steps can add less than one step to a difference.
    """
    total = F.lit(0)
    for i in range(0, 64, 8):
        x, y = (F.shiftrightunsigned(c, i).bitwiseAND(F.lit(255)).cast("int") for c in (a, b))
        more = F.greatest(F.abs(x - y) - 1, F.lit(0))
        total = total + more * more
    return total <= STEPS**2 * (2 - 2 * min_cosine) + 0.01


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, tables: int = 4, seed: int = 0
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``
    (``vec_id``, ``embedding``, ``label``).

    Two vectors link if their labels are equal and not null and their cosine is at least ``min_cosine``.
    Candidates are vectors whose codes of 64 bits have one of ``tables`` equal parts that differs in one bit at
    most: a table of that part finds them. This holds for all codes that differ in fewer than ``2 * tables``
    bits, and for many others. The original vectors decide. Codes are taken from the directions, as lengths don't count for the cosine. ``tables`` trades recall for work; nothing found is left out.

    Equal vectors of a label are one entry with a count, so copies cost no pairs. Vectors that are null,
    zero or hold null or non-finite components, and rows with a null label, link with nothing. Vectors of
    another length than the most common one in the sample also count as unusable. A repeated ``vec_id``
    counts as another vector. An empty table gives an empty result.
    """
    work = Workspace(prepare(vectors.sparkSession), "itq_dedup")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), "label")
    good = rows.where(usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    entries = work.save(good.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "entries")
    sample = entries.orderBy(F.xxhash64("node", F.lit(seed))).limit(SAMPLE).select("vector").toPandas()["vector"]
    lengths = np.array([len(v) for v in sample])
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(np.bincount(lengths).argmax())
    mean, axes = learn_rotation(unit(np.stack(sample[lengths == size])), min(BITS, size))
    entries = entries.where(F.size("vector") == size)
    codes = work.save(entries.select("node", "label", "vector").mapInPandas(_code(mean, axes), f"node long, label {dict(entries.dtypes)['label']}, code long, place long"), "codes")

    width = BITS // tables
    part = [F.shiftrightunsigned("code", i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(tables)]
    index = codes.select("node", "label", "place", F.posexplode(F.array(*part)).alias("table", "part"))
    flips = F.array(*[F.lit(x) for x in (0, *(1 << i for i in range(width)))])
    asks = index.withColumn("flip", F.explode(flips)).withColumn("part", F.col("part").bitwiseXOR(F.col("flip")))
    asks = asks.select("label", "table", "part", F.col("node").alias("a"), F.col("place").alias("place_a"))
    met = asks.join(index.withColumnRenamed("node", "b"), ["label", "table", "part"])
    met = met.where((F.col("a") < F.col("b")) & _may_link("place_a", "place", min_cosine))
    full = entries.select("node", "vector", "copies", F.sqrt(dot("vector", "vector")).alias("norm"))
    a = full.select(*[F.col(c).alias(d) for c, d in zip(full.columns, ("a", "va", "copies_a", "norm_a"), strict=True)])
    b = full.select(*[F.col(c).alias(d) for c, d in zip(full.columns, ("b", "vb", "copies_b", "norm_b"), strict=True)])
    links = met.select("a", "b").distinct().join(a, "a").join(b, "b")
    links = links.where(dot("va", "vb") / (F.col("norm_a") * F.col("norm_b")) >= min_cosine)
    links = work.save(links.select("a", "b", "copies_a", "copies_b"), "links")

    other = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).unionByName(links.select(F.col("b").alias("node"), F.col("copies_a").alias("n")))
    other = other.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(links.select("a", "b"), work)
    entries = entries.join(other, "node", "left").join(groups, "node", "left")
    entries = entries.select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    out = rows.join(entries, (rows["label"] == entries["_label"]) & (rows["vector"] == entries["_vector"]) & rows["vec_id"].isNotNull(), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
