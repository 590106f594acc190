"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Workspace


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node of the links (``a``, ``b``: long).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the smallest node
    it knows, then its smaller ones. Rounds grow with the logarithm of the longest chain; each is written
    to the shared folder, and only a count and a checksum reach the driver.
    """
    stars = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links0")
    before, turn = None, 0
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, turn = state, turn + 1
        if not state[0]:
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = work.save(least.withColumnRenamed("m", "b").unionByName(small).distinct(), f"links{turn}")
        work.drop(f"links{turn - 1}")
    own = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return own.unionByName(stars.select(F.col("a").alias("node"), F.col("b").alias("component")))
