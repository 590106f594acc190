"""Streams over several micro-batches equal the batch jobs; restarts and replays change nothing."""

import json
import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from rivulet.oracle import compare
from rivulet.plans import cdc, orders
from rivulet.sources.topics import TOPIC_SCHEMA
from rivulet.streaming import cdc as stream_cdc
from rivulet.streaming import orders as stream_orders
from rivulet.streaming.indicators import BUYERS_BY_ORDER_COUNT_SQL, ORDER_INDICATORS_SQL, OrderIndicators, buyers_by_order_count
from rivulet.streaming.runner import run_available


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def _split_table(spark, src_root, name, order_col, parts, dest_root):
    """Copy a table into ``<dest>/<name>.parquet/`` as ``parts`` files in ``order_col`` order, each file
    newer than the one before, so a file stream reads them as successive batches."""
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder)
    if dict(df.dtypes)[order_col] == "string":
        ranks = df.select(order_col).distinct().withColumn("_r", F.row_number().over(Window.orderBy(order_col)))
        df = df.join(ranks, order_col)
        bounds = df.approxQuantile("_r", [i / parts for i in range(1, parts)], 0.0)
        order_col = "_r"
    else:
        bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    now = time.time() - 1000
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        tmp = _fresh("part")
        df.where(cond).drop("_r").coalesce(1).write.mode("overwrite").parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:03d}.parquet")
                os.replace(os.path.join(tmp, f), target)
                os.utime(target, (now + i * 10, now + i * 10))
    return dest_root


def test_order_totals_stream_survives_restart(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").dropDuplicates(["path", "line_no"])
    paths = sorted(r[0] for r in lines.select("path").distinct().collect())
    incoming, work = _fresh("orders"), _fresh("work")

    def drop_files(selected):
        for p in selected:
            rows = lines.where(F.col("path") == p).orderBy("line_no").select("value").collect()
            full = os.path.join(incoming, p)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w", encoding="utf-8", newline="") as fh:
                fh.write("\n".join(r[0] for r in rows))

    half = len(paths) // 2
    drop_files(paths[:half])
    run_available(stream_orders.start_status_totals(spark, incoming, f"{work}/out", f"{work}/ckpt"))
    drop_files(paths[half:])
    run_available(stream_orders.start_status_totals(spark, incoming, f"{work}/out", f"{work}/ckpt"))
    run_available(stream_orders.start_status_totals(spark, incoming, f"{work}/out", f"{work}/ckpt"))
    batch = orders.status_totals(spark, orders.valid_orders(lines))
    streamed = stream_orders.current_status_totals(spark, f"{work}/out")
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_incremental_sync_over_batches_and_replay(spark, sf001):
    root = _split_table(spark, sf001, "canal_topic", "offset", 3, _fresh("canal"))
    for f in ("sync_flows.parquet",):
        spark.read.parquet(f"{sf001}/{f}").coalesce(1).write.parquet(os.path.join(root, f))
    store = _fresh("store")
    run_available(stream_cdc.start_incremental_sync(spark, root, root, store, f"{store}/ckpt1", max_files_per_trigger=1))
    assert spark.read.parquet(f"{store}/puts").select("batch_id").distinct().count() == 3
    first = stream_cdc.current_cells(spark, store)
    assert compare(first, sf001, cdc.CDC_INCREMENTAL_SYNC_SQL) is None
    run_available(stream_cdc.start_incremental_sync(spark, root, root, store, f"{store}/ckpt2", max_files_per_trigger=1))
    assert compare(stream_cdc.current_cells(spark, store), sf001, cdc.CDC_INCREMENTAL_SYNC_SQL) is None


def _made_up_change(offset, kind, **row):
    """A change message of the made-up table shop.parts, as a topic record."""
    value = json.dumps({"database": "shop", "table": "parts", "type": kind, "pkNames": ["id"], "isDdl": False, "data": [row], "id": offset, "ts": 0})
    return "canal", 0, offset, datetime(2024, 1, 1), b"shop.parts", value.encode()


def _add_file(spark, root, records):
    spark.createDataFrame(records, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/canal_topic.parquet")


def test_replica_keeps_deletes_through_restart_replay_and_compaction(spark):
    root, store = _fresh("parts"), _fresh("store")
    keys = cdc.REPLICA_KEYS

    def sync(checkpoint="ckpt"):
        run_available(stream_cdc.start_replicas(spark, root, store, f"{store}/{checkpoint}"))
        return {r["pk"]: r["row"]["n"] for r in stream_cdc.current_rows(spark, store, keys).collect()}

    first = [_made_up_change(1, "INSERT", id="1", n="a"), _made_up_change(2, "INSERT", id="2", n="b")]
    _add_file(spark, root, first)
    assert sync() == {"1": "a", "2": "b"}
    _add_file(spark, root, [_made_up_change(3, "DELETE", id="1", n="a"), _made_up_change(4, "UPDATE", id="2", n="c")])
    assert sync() == {"2": "c"}
    # The same bytes at a later offset, and an insert older than the delete that arrives after it.
    again = ("canal", 0, 5, *first[0][3:])
    _add_file(spark, root, [again, _made_up_change(0, "INSERT", id="1", n="old")])
    assert sync() == {"2": "c"}
    assert stream_cdc.stored_changes(spark, store).where("is_delete").count() == 1

    stream_cdc.compact(spark, store, keys)
    assert [r["pk"] for r in stream_cdc.stored_changes(spark, store).collect()] == ["2"]
    assert sync("ckpt2") == {"2": "c"}  # everything is read again
    _add_file(spark, root, [_made_up_change(6, "INSERT", id="1", n="new")])
    assert sync() == {"1": "new", "2": "c"}
    stream_cdc.compact(spark, store, keys)
    assert sync() == {"1": "new", "2": "c"}


def test_cell_store_follows_its_tables(spark, sf001):
    """Three batches, a config that changes between them, a restart, a batch that runs again, and compaction."""
    root, work = _split_table(spark, sf001, "canal_topic", "offset", 3, _fresh("canal")), _fresh("work")
    topic, store, away = f"{root}/canal_topic.parquet", f"{work}/store", _fresh("away")
    flows = spark.read.parquet(f"{sf001}/sync_flows.parquet")
    held = [f"part-00{i}.parquet" for i in (1, 2)]
    for f in held:
        os.replace(f"{topic}/{f}", f"{away}/{f}")
    # At first no table is synced, by a made-up config; then the real one comes.
    flows.withColumn("status", F.lit(0)).coalesce(1).write.parquet(f"{work}/flows-0")
    flows.coalesce(1).write.parquet(f"{work}/flows-1")
    config = _fresh("config")

    def sync(version):
        os.symlink(f"{work}/flows-{version}", f"{config}/sync_flows.parquet.new")
        os.replace(f"{config}/sync_flows.parquet.new", f"{config}/sync_flows.parquet")
        run_available(stream_cdc.start_synced_rows(spark, root, config, store, f"{work}/ckpt", max_files_per_trigger=1))
        return stream_cdc.stored_cells(spark, store)

    assert sync(0).count() == 0
    os.replace(f"{away}/{held[0]}", f"{topic}/{held[0]}")
    assert sync(1).count() > 0
    stream_cdc.compact(spark, store, stream_cdc.CELL_ROW_KEYS)
    assert stream_cdc.stored_changes(spark, store).where("is_delete").count() == 0
    os.replace(f"{away}/{held[1]}", f"{topic}/{held[1]}")
    first = sorted(map(str, sync(1).collect()))
    for name in ("2", ".2.crc"):  # as if the last batch had not been finished
        os.replace(f"{work}/ckpt/commits/{name}", f"{away}/{name}")
    assert sorted(map(str, sync(1).collect())) == first
    for rows, changes in (({"version=1", "version=2"}, {"batch_id=2"}), ({"version=2", "version=3"}, set())):
        stream_cdc.compact(spark, store, stream_cdc.CELL_ROW_KEYS)
        assert sorted(map(str, stream_cdc.stored_cells(spark, store).collect())) == first
        assert set(os.listdir(f"{store}/rows")) == rows and set(os.listdir(f"{store}/changes")) == changes
    # The messages of the first file came before the config; none of them is in the store, nor is a repeat of one.
    values = spark.read.parquet(f"{topic}/part-000.parquet").select("value").distinct()
    late = spark.read.parquet(*[f"{topic}/{f}" for f in held]).join(values, "value", "left_anti")
    late.coalesce(1).write.parquet(f"{work}/late/canal_topic.parquet")
    flows.coalesce(1).write.parquet(f"{work}/late/sync_flows.parquet")
    assert first == sorted(map(str, stream_cdc.cdc_update_cells_stream(spark, f"{work}/late").collect()))


def test_cell_store_equals_sql_and_needs_row_keys(spark, sf001, odd_root):
    for root in (sf001, odd_root):
        assert compare(stream_cdc.cdc_update_cells_stream(spark, root), root, stream_cdc.CDC_UPDATE_CELLS_SQL) is None
    config = _fresh("config")
    spark.read.parquet(f"{sf001}/sync_flows.parquet").withColumn("row_key", F.lit(None).cast("string")).write.parquet(f"{config}/sync_flows.parquet")
    with pytest.raises(StreamingQueryException, match="no row_key"):
        run_available(stream_cdc.start_synced_rows(spark, sf001, config, _fresh("store"), f"{config}/ckpt"))


def _one_file_per(spark, source, name, target, column):
    """A table as one file per value of ``column``, each newer than the one before."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    made = f"{_fresh('part')}/rows"
    rows.withColumn("_by", column).repartition(1).write.partitionBy("_by").parquet(made)
    os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
    now = time.time() - 1000
    values = sorted((f[4:] for f in os.listdir(made) if f.startswith("_by=")), key=int)
    for i, value in enumerate(values):
        file = next(f for f in os.listdir(f"{made}/_by={value}") if f.endswith(".parquet"))
        os.replace(f"{made}/_by={value}/{file}", f"{target}/{name}.parquet/part-{value}.parquet")
        os.utime(f"{target}/{name}.parquet/part-{value}.parquet", (now + i,) * 2)
    return target


def _largest_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def _made_up_order(offset, kind, order, **row):
    """A change message of a made-up order."""
    row = {"orderId": order, "userId": "7", "goodsMoney": "1.50", "realTotalMoney": None, "createTime": "2024-01-01 10:00:00", "province": "A"} | row
    value = json.dumps({"database": "shop", "table": "order_info", "type": kind, "pkNames": ["orderId"], "data": [row], "id": offset})
    return "canal", 0, offset, datetime(2024, 1, 1), None, value.encode()


def test_indicators_withdraw_what_an_order_counted_for(spark):
    root, work = _fresh("orders"), _fresh("work")
    indicators = OrderIndicators(spark, f"{work}/store", merge_every=2)

    def after(*records):
        _add_file(spark, root, records)
        run_available(indicators.start(root, f"{work}/ckpt"))
        return sorted((r.province, r.orders, r.buyers, float(r.goods_money), r.real_money) for r in indicators.current().collect())

    first = _made_up_order(1, "INSERT", "1")
    assert after(first, _made_up_order(2, "INSERT", "2"), _made_up_order(3, "INSERT", "3", userId="8")) == [("A", 3, 2, 4.5, None)]
    assert after(_made_up_order(4, "UPDATE", "1", province="B")) == [("A", 2, 2, 3.0, None), ("B", 1, 1, 1.5, None)]
    assert after(_made_up_order(5, "delete", "3", userId="8")) == [("A", 1, 1, 1.5, None), ("B", 1, 1, 1.5, None)]
    # The first message once more: order 1 does not come back to A.
    assert after(("canal", 0, 6, *first[3:])) == [("A", 1, 1, 1.5, None), ("B", 1, 1, 1.5, None)]
    assert after(_made_up_order(7, "DELETE", "1"), _made_up_order(8, "INSERT", "3", userId="9")) == [("A", 2, 2, 3.0, None)]
    assert sorted(os.listdir(f"{work}/store/orders/merged")) == ["batch_id=1", "batch_id=3"]
    assert sorted(os.listdir(f"{work}/store/orders/added")) == ["batch_id=2", "batch_id=3", "batch_id=4"]


def test_indicators_over_batches_and_a_repeated_batch_equal_sql(spark, sf001):
    root, work = _split_table(spark, sf001, "canal_topic", "offset", 4, _fresh("canal")), _fresh("work")
    indicators = OrderIndicators(spark, f"{work}/store", merge_every=3)
    run_available(indicators.start(root, f"{work}/ckpt", max_files_per_trigger=1))
    assert compare(indicators.current(), sf001, ORDER_INDICATORS_SQL) is None
    for name in ("3", ".3.crc"):  # as if the last batch had not been finished
        os.replace(f"{work}/ckpt/commits/{name}", f"{root}/{name}")
    run_available(OrderIndicators(spark, f"{work}/store", merge_every=3).start(root, f"{work}/ckpt"))
    assert compare(indicators.current(), sf001, ORDER_INDICATORS_SQL) is None


def test_changelogs_of_order_counts_equal_the_batch_result(spark, sf001):
    """Three batches, the last after a restart: added less withdrawn rows are the result, for users and for counts."""
    root, work = _split_table(spark, sf001, "order_lines", "line_no", 3, _fresh("lines")), _fresh("work")
    last = f"{root}/order_lines.parquet/part-002.parquet"
    os.replace(last, f"{work}/away")
    buyers_by_order_count(spark, root, work, max_files_per_trigger=1)
    os.replace(f"{work}/away", last)
    assert compare(buyers_by_order_count(spark, root, work), sf001, BUYERS_BY_ORDER_COUNT_SQL) is None
    sign = F.when(F.col("add"), 1).otherwise(-1)
    changes = spark.read.parquet(f"{work}/counts/changelog")
    assert changes.select("batch_id").distinct().count() == 3 and changes.where("not add").count() > 0
    net = changes.groupBy("orders", "users").agg(F.sum(sign).alias("n")).where("n <> 0")
    assert net.where("n <> 1").count() == 0
    assert compare(net.select("orders", "users"), sf001, BUYERS_BY_ORDER_COUNT_SQL) is None
    users = spark.read.parquet(f"{work}/counts/users").groupBy("user_id", "orders").agg(F.sum(sign).alias("n")).where("n <> 0")
    counts = orders.valid_orders(orders.order_lines(spark, sf001)).groupBy("user_id").count()
    assert sorted((r.user_id, r.orders, r.n) for r in users.collect()) == sorted((*r, 1) for r in counts.collect())
