"""Toxicity scores from a bag of subwords.

A text is the average of the embeddings of its subwords, the letter sequences of ``SIZES`` bytes within its
words and their edges; a linear softmax layer reads the average. Both are trained together in numpy. A
misspelled or inflected word shares most subwords with those seen in training, and so their vectors.

The layer is linear, so each subword's share of the result is one number. Scoring needs only a table of
them, which has a fixed size and travels with the tasks, and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, texts
from rivulet.llm.windows import CHUNK, Roller

SIZES = (4, 5)
#: Subwords share 2**BUCKETS embeddings by hash.
BUCKETS = 17
#: Labelled texts that the model is trained on, at most, by class: the ones with the smallest hashes.
SAMPLE = {0: 4_000, 1: 2_000}


@dataclass
class Model:
    weight: np.ndarray  # of each bucket, for class 1 against class 0
    bias: float


def subwords(roller: Roller, text: bytes) -> np.ndarray:
    """Buckets of all subwords of ``text``, repeats included. A-Z count as a-z."""
    line = b" " + b" ".join(text.lower().split()) + b" "
    found = [np.zeros(0, dtype=np.int32)]
    step = CHUNK - max(SIZES)
    for at in range(0, len(line), step):
        data = np.frombuffer(line[at : at + CHUNK], dtype=np.uint8)
        sums = roller.sums(roller.byte[data])
        gaps = np.cumsum(np.append(0, data == 32))
        for size in SIZES:
            n = min(len(data) - size + 1, step)
            if n > 0:
                hashes = (sums[size : size + n] - sums[:n]) * roller.down[:n]
                inside = gaps[size - 1 : size - 1 + n] == gaps[1 : n + 1]
                found.append((hashes[inside] >> np.uint64(64 - BUCKETS)).astype(np.int32))
    return np.concatenate(found)


def train(bodies: list[bytes], toxic: np.ndarray, width: int = 8, steps: int = 400, batch: int = 64, rate: float = 0.015, seed: int = 0) -> Model:
    """Fit embeddings and layer to the cross-entropy by gradient steps with momentum. One step size for all
    subwords keeps rare ones from being learned by heart, and it falls to zero, so that the last batches don't
    decide the result. A third of every batch is toxic, however rare that is. Without both classes every score is their share."""
    share = float(np.mean(toxic)) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(1 << BUCKETS), 20.0 if share else -20.0)
    roller = Roller()
    bags = [np.unique(subwords(roller, x), return_counts=True) for x in bodies]
    random = np.random.default_rng(seed)
    params = [random.normal(0, 0.1, (width, 1 << BUCKETS)).astype(np.float32), random.normal(0, 0.5, (width, 2)), np.zeros(2)]
    mean, power = [np.zeros_like(p) for p in params], [0.0] * len(params)
    classes = [np.flatnonzero(toxic == x) for x in (0, 1)]
    for turn in range(1, steps + 1):
        some = np.concatenate([random.choice(classes[1], batch // 3), random.choice(classes[0], batch - batch // 3)])
        index = np.concatenate([bags[i][0] for i in some])
        size = [len(bags[i][0]) for i in some]
        part = np.concatenate([bags[i][1] / max(1, bags[i][1].sum()) for i in some]).astype(np.float32)
        owner = np.repeat(np.arange(len(some)), size)
        table, layer, bias = params
        hidden = np.stack([np.bincount(owner, part * table[j][index], len(some)) for j in range(width)], axis=1)
        score = hidden @ layer + bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        wrong = score / score.sum(axis=1, keepdims=True) - np.eye(2)[toxic[some]]
        wrong /= len(some)
        back = wrong @ layer.T
        slopes = [
            np.stack([np.bincount(index, part * back[owner, j], 1 << BUCKETS) for j in range(width)]).astype(np.float32),
            hidden.T @ wrong,
            wrong.sum(axis=0),
        ]
        for i, g in enumerate(slopes):
            mean[i] += 0.1 * (g - mean[i])
            power[i] += 0.01 * (float((g * g).mean()) - power[i])
            params[i] -= rate * (1 - turn / steps) * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(power[i] / (1 - 0.99**turn)) + 1e-12)
    table, layer, bias = params
    return Model((layer[:, 1] - layer[:, 0]) @ table, float(bias[1] - bias[0]))


def score(model: Model, roller: Roller, text: bytes) -> float:
    bag = subwords(roller, text)
    logit = model.bias + (float(model.weight[bag].mean()) if len(bag) else 0.0)
    return 1 / (1 + float(np.exp(-np.clip(logit, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on rows of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1, as many as ``SAMPLE`` allows.

    Of several texts under one ``doc_id`` the last in byte order counts, so repeated rows don't add to the sample."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    some = [known.where(F.col("toxic") == x).orderBy(*order).limit(SAMPLE[x]) for x in (0, 1)]
    chosen = F.broadcast(some[0].unionByName(some[1]))  # at most as many rows of two numbers as SAMPLE says
    bodies = texts(docs).join(chosen, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    rows = bodies.join(chosen, "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "toxic"])
    return train([bytes(x) for x in rows["text"]], rows["toxic"].to_numpy(dtype=np.int64))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1; higher: toxic is likelier), which replaces a column of that name.

    Only ``text`` is read, whole. A null or empty text gets the score of no evidence. Every row keeps its
    place, repeated ones too. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    weight, bias = model.weight.astype(np.float32), model.bias

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        roller, own = Roller(), Model(weight, bias)
        for part in parts:
            yield pd.Series([score(own, roller, x) for x in part], dtype="float64")

    return docs.withColumn("toxicity", scored(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
