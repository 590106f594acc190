"""Second outputs and arrival order: what a job does not return is in the output meant for it."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rivulet.plans import cdc, orders, partitions, ticks
from rivulet.streaming.orders import stream_lines_table
from rivulet.streaming.runner import run_available
from rivulet.streaming.words import running_word_count_text_stream


@pytest.fixture
def fresh():
    return lambda: tempfile.mkdtemp(prefix="run-out-", dir="/tmp")


def _in_files(spark, root, name, order, target, parts=3, late_first=True):
    """A table as a folder of files in ``order``; with ``late_first`` the last rows have the oldest file."""
    rows = spark.read.parquet(f"{root}/{name}.parquet")
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    made = tempfile.mkdtemp(prefix="run-part-", dir="/tmp")
    rows.repartitionByRange(parts, order).write.mode("overwrite").parquet(made)
    for i, part in enumerate(sorted(f for f in os.listdir(made) if f.endswith(".parquet"))):
        file = f"{target}/{name}.parquet/part-{i}.parquet"
        os.replace(f"{made}/{part}", file)
        os.utime(file, (1_700_000_000 - 60 * i,) * 2 if late_first else (1_700_000_000 + 60 * i,) * 2)
    return f"file://{target}"


def test_bad_tick_lines_stop_the_job_or_are_set_aside(spark, sf001, fresh):
    bad = ticks.parse_ticks(ticks.key_ticks(spark, sf001)).where("not is_valid")
    with pytest.raises(ticks.BadTickLine, match=f"seq {bad.agg(F.min('seq')).first()[0]} "):
        ticks.parse_ticks_with_policy(spark, sf001, "fail")
    good = fresh()
    valid = ticks.key_ticks(spark, sf001).join(bad.select("seq"), "seq", "left_anti")
    valid.write.parquet(f"{good}/key_ticks.parquet")
    assert ticks.parse_ticks_with_policy(spark, good, "fail").count() == valid.count()


def test_redelivered_sentcount_once(spark):
    sent = spark.createDataFrame([("a", 1, 0), ("a", 0, 1), ("b", 2, 5)], "value string, partition int, offset bigint")
    assert sorted((r.value, r.partition, r.offset) for r in cdc.first_deliveries(sent).collect()) == [("a", 0, 1), ("b", 2, 5)]


def test_rows_spread_evenly_when_partitions_grow(spark, sf001):
    for job, n in ((partitions.partition_rescale_grow, 16), (partitions.partition_round_robin, 8)):
        sizes = [r["count"] for r in job(spark, sf001).groupBy("partition").count().collect()]
        assert len(sizes) == n and max(sizes) <= 1.2 * sum(sizes) / n and min(sizes) >= 0.8 * sum(sizes) / n


def test_partitions_are_merged_from_files_without_an_exchange(spark, sf001):
    rows = partitions.partition_rescale(spark, sf001)
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) <= 1.2 * sum(sizes) / 4
    assert sorted(rows.collect()) == sorted(partitions.key_ticks(spark, sf001).select(rows.columns).collect())


def test_updating_sql_is_refused(spark, sf001, fresh):
    from pyspark.errors import AnalysisException

    from rivulet.streaming.orders import start_continuous_sql

    lines = stream_lines_table(spark, sf001, "order_lines")
    with pytest.raises(AnalysisException):
        run_available(start_continuous_sql(spark, lines, "SELECT user_id, count(*) FROM {view} GROUP BY user_id", fresh(), fresh()))
