"""The jobs of this package over stored tables, each with the settings that it has in production.

Every function reads ``<root>/<table>.parquet`` whole. ``documents`` has (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding, label) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import byte_pairs, infilling, licenses, toxicity, unigram_tokens
from rivulet.llm.itq_dedup import near_vectors
from rivulet.llm.mixing import plan_mix
from rivulet.llm.nearest import nearest
from rivulet.llm.packing import pack
from rivulet.llm.path_dedup import remove_repeated_words
from rivulet.llm.simhash_dedup import simhash_groups
from rivulet.llm.suffix_dedup import remove_repeated_bytes
from rivulet.llm.vector_codes import compress
from rivulet.sources.tables import read_table

#: A text counts as toxic from this score on.
TOXIC = 0.7
#: Room of a sequence: tokens, documents, and the sum of squared lengths that attention costs.
SEQUENCE = {"limit": 1024, "documents": 1024, "attention": 1024**2}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, exact and near."""
    return licenses.summary(licenses.find_notices(read_table(spark, root, "documents")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with one label whose cosine is 0.98 or more."""
    return near_vectors(read_table(spark, root, "embeddings"), min_cosine=0.98)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when strings of 200 bytes that stand twice are removed."""
    out = remove_repeated_bytes(read_table(spark, root, "documents"), window=200)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unigram tokens of each document."""
    return unigram_tokens.count_tokens(read_table(spark, root, "documents"), unigram_tokens.piece_scores(tokenizer_file("piece_bpe_32k.model")))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in 2 bits or fewer."""
    return simhash_groups(read_table(spark, root, "documents"), shingle=3, radius=2)


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when later copies of 20 consecutive words are removed."""
    out = remove_repeated_words(read_table(spark, root, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources by weights 5, 2 and 1 takes of each document, repeats included."""
    plan = plan_mix(read_table(spark, root, "documents"), weights=[5, 2, 1], max_epochs=3)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "whole", "part")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences of at most 1024 tokens."""
    return pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, **SEQUENCE)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, by a model that a third of the labels never reaches."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~_held_out()))
    score = toxicity.toxicity(docs.select("doc_id", "text"), model)
    return score.select("doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector as 8 codebook entries, with its error, that of its label, and a hash of the codebooks."""
    codes, books = compress(read_table(spark, root, "embeddings"), parts=8, entries=16, rounds=6)
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    rows = codes.join(labels, codes["label"].eqNullSafe(labels["_label"]))
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(numbers).alias("codebooks_sha256"))


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode(byte_pairs.encode(read_table(spark, root, "documents"), ranks), ranks)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def middle_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its middle moved to the end, and the text that this restores to."""
    rows = infilling.fill_in_middle(read_table(spark, root, "documents"))
    digests = [F.sha2(text.cast("binary"), 256) for text in (F.col("output"), infilling.restored())]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"))
