"""Approximate nearest neighbours with an adaptive scan of the dimensions.

Vectors are dealt to lists by their nearest centre and turned by a random rotation, so that any few
dimensions tell as much as any others. A query visits the lists with the nearest centres. In a list it
adds up squared differences block of columns by block of columns; after each block a candidate is given
up if its partial distance, scaled to all dimensions, exceeds the best known k-th distance by more than
chance explains. What is left is measured on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace, prepare
from rivulet.llm.itq_dedup import usable

#: Vectors that centres are fitted on, at most; every vector is then put in a list and searched.
SAMPLE = 20_000
#: Vectors or queries that one packed row holds, about.
BLOCK = 2048


def fit_centres(x: np.ndarray, lists: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Centres of ``lists`` groups by Lloyd's rounds; empty groups keep their centre."""
    centres = x[np.random.default_rng(seed).choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(rounds):
        near = nearest_lists(x, centres, 1)[:, 0]
        count = np.bincount(near, minlength=len(centres))
        for i in np.flatnonzero(count):
            centres[i] = x[near == i].mean(axis=0)
    return centres


def nearest_lists(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    far = (centres**2).sum(axis=1) - 2 * x @ centres.T
    return np.argsort(far, axis=1)[:, :n]


def scan(query: np.ndarray, turned: np.ndarray, k: int, columns: int, doubt: float) -> np.ndarray:
    """Rows of ``turned`` that may be among the ``k`` nearest to ``query`` (turned too)."""
    size = turned.shape[1]
    alive = np.arange(len(turned))
    if len(alive) <= k:
        return alive
    seen = np.zeros(len(turned))
    limit = np.inf
    for at in range(0, size, columns):
        end = min(size, at + columns)
        seen += ((turned[alive, at:end] - query[at:end]) ** 2).sum(axis=1)
        if at == 0:  # the k best so far, measured in full, bound the k-th distance
            best = np.argpartition(seen, k - 1)[:k]
            limit = ((turned[best] - query) ** 2).sum(axis=1).max()
        slack = 1.0 if end == size else (1 + doubt / np.sqrt(end)) ** 2
        keep = seen * (size / end) <= limit * slack * (1 + 1e-9)
        alive, seen = alive[keep], seen[keep]
    return alive


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    return pd.DataFrame({"list": [rows["list"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(rows["vector"]).astype(np.float64).tobytes()]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int = 64, visit: int = 40, columns: int = 16, doubt: float = 2.1) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` (both ``vec_id``, ``embedding``) by
    Euclidean distance: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``, ties to the smaller ``vec_id``.

    A query is no candidate of its own. ``visit`` of ``lists`` lists are scanned; more of them, or a larger
    ``doubt``, find more of the true neighbours for more work.

    Of equal vectors only the ``k + 1`` smallest ids can be in a result, and equal queries have equal
    neighbours, so copies are searched once. Null, zero and non-finite vectors, those of a length other than
    the most common one, and rows without ``vec_id`` take no part. Rows that repeat an id and vector count
    once. Fewer than ``k`` candidates are all returned. An empty table gives an empty result.
    """
    spark = prepare(vectors.sparkSession)
    work = Workspace(spark, "nearest")
    take = [F.col("vec_id").cast("long"), F.col("embedding").alias("vector")]
    rows = vectors.select(take).where(usable("vector") & F.col("vec_id").isNotNull()).distinct()
    order = Window.partitionBy("vector").orderBy("vec_id")
    rows = work.save(rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1), "vectors")
    asked = queries.select(take).where(usable("vector") & F.col("vec_id").isNotNull()).distinct()
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    schema = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], schema)
    lengths = np.array([len(v) for v in sample])
    size = int(np.bincount(lengths).argmax())
    centres = fit_centres(np.stack(sample[lengths == size]).astype(np.float64), lists)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
    visit = min(visit, len(centres))

    def deal(n: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for x in batches:
                x["list"] = list(nearest_lists(np.stack(x["vector"]).astype(np.float64), centres, n).astype(np.int32))
                yield x

        return run

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, dtype=np.int64)
                body = np.frombuffer(row.vectors).reshape(-1, size)
                turned = body @ turn
                asks, query = np.frombuffer(row.ask_ids, dtype=np.int64), np.frombuffer(row.ask_vectors).reshape(-1, size)
                out = []
                for ask, q, t in zip(asks, query, query @ turn, strict=True):
                    near = scan(t, turned, k + 1, columns, doubt)
                    score = np.sqrt(((body[near] - q) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[: k + 1]
                    out.append(pd.DataFrame({"ask": ask, "vec_id": ids[near][best], "score": score[best]}))
                yield pd.concat(out)

    fit = F.size("vector") == size
    parts = max(1, total // (len(centres) * BLOCK))
    packed = "list int, ids binary, vectors binary"
    listed = rows.where(fit).select("vec_id", "vector").mapInPandas(deal(1), "vec_id long, vector array<double>, list array<int>")
    blocks = listed.withColumn("list", F.col("list")[0]).groupBy("list", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).applyInPandas(_pack, packed)
    asked = work.save(asked.where(fit), "queries")
    unique = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")
    visits = unique.mapInPandas(deal(visit), "vec_id long, vector array<double>, list array<int>").withColumn("list", F.explode("list"))
    chunks = max(1, asked.count() // BLOCK)
    asks = visits.groupBy("list", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).alias("part")).applyInPandas(_pack, packed)
    asks = asks.withColumnsRenamed({"ids": "ask_ids", "vectors": "ask_vectors"})
    found = blocks.join(asks, "list").select("ids", "vectors", "ask_ids", "ask_vectors").repartition(max(1, min(parts * len(centres), 10_000))).mapInPandas(search, "ask long, vec_id long, score double")
    near = Window.partitionBy("ask").orderBy("score", "vec_id")
    found = work.save(found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k + 1).drop("rank"), "found")

    # Back from one query for all its copies to every query, each without itself.
    copies = asked.join(unique.withColumnRenamed("vec_id", "ask"), "vector").select("ask", F.col("vec_id").alias("query_id"))
    near = Window.partitionBy("query_id").orderBy("score", "vec_id")
    out = copies.join(found, "ask").where("vec_id <> query_id").withColumn("rank", F.row_number().over(near))
    return out.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
