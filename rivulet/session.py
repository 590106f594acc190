"""Session settings shared by every job and scratch locations for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.paths import children

# Settings every job relies on: UTC wall clock for all time rendering, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast conversion).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rivulet") -> SparkSession:
    """A local session for development and tests. Clusters pass their own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("RIVULET_DRIVER_MEMORY", "8g"))
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path that every executor can reach. Only when the
    session leaves it unset and runs in local mode do we create a private folder for it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rivulet jobs")
        root = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/rivulet/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the checkpoint root and read back, for jobs that pass over it several times.

    Unlike a cache it takes no memory and outlives lost executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_in_files(df: DataFrame, name: str, files: int) -> DataFrame:
    """``df`` written once to the checkpoint root as that many files of equal size, and read back with a partition for
    each at least. Spark alone would read small files together."""
    path = work_dir(df.sparkSession, name)
    df.repartition(files).write.parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    parts = [reader.parquet(f) for f in children(df.sparkSession, path) if f.endswith(".parquet")]
    return reduce(DataFrame.union, parts)


def write_counts(df: DataFrame, valid: str, path: str) -> None:
    """One row with the numbers of ``kept`` and ``dropped`` rows, by the boolean column ``valid``."""
    kept = F.coalesce(F.col(valid), F.lit(False))
    df.agg(F.count_if(kept).alias("kept"), F.count_if(~kept).alias("dropped")).write.mode("overwrite").parquet(path)
