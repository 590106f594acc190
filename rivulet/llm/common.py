"""Tables kept between steps, and the columns by which a text is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import configure, work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows of text in one Arrow batch: bounds the memory of a Python worker, also for long texts.
_BATCH_ROWS = 1000
# Bytes in one Arrow batch, for jobs that handle a batch as a whole. A single longer text is a batch of its own.
_BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings that the jobs of this package rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(_BATCH_ROWS))
    # Where every partition of a side is known to be smaller, join by hash and spare the sort.
    spark.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
    return spark


def prepare_long_texts(spark: SparkSession) -> SparkSession:
    """``prepare``, and batches that are also bounded by bytes."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    return spark


class Workspace:
    """Tables of one run of one job, in a folder of its own below the shared checkpoint folder.

    ``save`` cuts the lineage: what follows reads the table, whatever executors are lost, and the
    shuffle files of the step are released as soon as it is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and that no later step reads."""
        if name in self._made:
            self._made.remove(name)
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_hash() -> Column:
    """Tells rows apart that repeat an id with another text; equal texts stay equal, null counts as empty."""
    return F.hash(F.coalesce(F.col("text"), F.lit("")))


def texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` as UTF-8 bytes (null: empty), and the columns ``carry`` in one
    struct ``carried``, if there are any."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    carried = [F.struct(*carry).alias("carried")] if carry else []
    return docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), text, *carried)


def attach(docs: DataFrame, marks: DataFrame, how: str = "left") -> DataFrame:
    """``docs`` of ``texts`` with the columns of ``marks``, which has one row per (doc_id, text_hash)."""
    m = marks.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = docs["doc_id"].eqNullSafe(m["_id"]) & (docs["text_hash"] == m["_hash"])
    return docs.join(m, same, how).drop("_id", "_hash")
