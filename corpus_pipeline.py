"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next step's documents. All steps but the last return the columns of the
``documents`` table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import toxicity
from rivulet.llm.common import Workspace, attach, prepare, text_hash
from rivulet.llm.mixing import plan_mix
from rivulet.llm.packing import pack
from rivulet.llm.queries import SEQUENCE, TOXIC, tokenizer_file
from rivulet.llm.simhash_dedup import simhash_groups
from rivulet.llm.suffix_dedup import remove_repeated_bytes
from rivulet.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go. It learns from all labels of the documents at hand."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id stays; one without a doc_id
    stays only if none has any. Equal rows count as one document."""
    groups = simhash_groups(docs, shingle=3, radius=2)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"))
    kept = groups.groupBy("group_code").agg(first.alias("first")).select("first.doc_id", "first.text_hash")
    rows = attach(docs.withColumn("text_hash", text_hash()), kept, "left_semi")
    return rows.dropDuplicates(["doc_id", "text_hash"]).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strings of 200 bytes that stand more than once are cut out; every document stays, some of them shorter.
    A null text comes back empty."""
    kept = remove_repeated_bytes(docs, window=200, whole_characters=True, carry=["lang", "source"])
    text = F.col("kept").cast("string")
    return kept.select("doc_id", text.alias("text"), "carried.lang", "carried.source", F.length(text).cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every source takes its share of words: its documents stand as often as the mix takes them, and the last
    repetition of a source may end within a document. Equal rows are all taken alike. A document without
    words stands as often as its source is taken whole."""
    plan = plan_mix(docs, weights=[5, 2, 1], max_epochs=3)
    plan = plan.groupBy("doc_id", "text_hash", F.col("source").alias("_source")).agg(*[F.max(c).alias(c) for c in ("size", "whole", "part")])
    rows = attach(docs.withColumn("text_hash", text_hash()), plan, "inner").where(F.col("source").eqNullSafe(F.col("_source")))
    times = F.col("whole") + F.when(F.col("part") == F.col("size"), F.sign("size")).otherwise(0).cast("long")
    whole = rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    words = F.slice(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")), 1, F.col("part").cast("int"))
    begun = rows.where("part > 0 and part < size").withColumn("text", F.array_join(words, " ")).withColumn("n_chars", F.length("text").cast("long"))
    return whole.select(COLUMNS).unionByName(begun.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 tokens: which piece of which document stands where."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, **SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is a table in the shared folder."""
    work = Workspace(prepare(spark), "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
