"""A table that a stream adds to batch by batch, merged from time to time so that it stays small."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.paths import children
from rivulet.streaming.runner import batch_path, discard, read_batches, write_batch


class BatchTable:
    """Rows under ``path``, which ``merge`` turns into fewer rows that mean the same.

    Every so many batches (``every``) all rows so far are merged into one folder. What this replaces is deleted
    with the next merge, so that readers have time to finish. A batch that runs again reads what was there
    before it and overwrites its own rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 100):
        self.spark, self.path, self.schema, self.merge, self.every = spark, path, schema, merge, every

    def _merges(self, before: int) -> list[int]:
        """Batches up to which all rows are merged, in order."""
        folders = (f.rsplit("=", 1) for f in children(self.spark, f"{self.path}/merged"))
        return sorted(int(f[1]) for f in folders if len(f) == 2 and int(f[1]) < before)

    def read(self, before: int = 1 << 62) -> DataFrame:
        """The rows of all batches before that one, merged or not."""
        last = max(self._merges(before), default=-1)
        batch = F.col("batch_id")
        added = read_batches(self.spark, f"{self.path}/added", self.schema).where((batch > last) & (batch < before))
        merged = read_batches(self.spark, f"{self.path}/merged", self.schema).where(batch == last)
        return merged.unionByName(added)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.path}/added", batch_id)
        if (batch_id + 1) % self.every:
            return
        earlier = self._merges(batch_id)
        write_batch(self.merge(self.read(batch_id + 1)), f"{self.path}/merged", batch_id)
        for merge in earlier[:-1]:
            discard(self.spark, batch_path(f"{self.path}/merged", merge))
        if earlier:
            for batch in range(earlier[-1] + 1 - self.every, earlier[-1] + 1):
                discard(self.spark, batch_path(f"{self.path}/added", batch))
