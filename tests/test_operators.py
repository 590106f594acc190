import os
import random
import tempfile

from pyspark.sql import functions as F

from rivulet.operators import placement
from rivulet.operators.iterate import iterate_rows
from rivulet.operators.joins import lookup, outer_join_filled, salted_join
from rivulet.operators.running import count_changelog, running_count
from rivulet.plans.files import read_delimited, write_delimited


def test_lookup_defaults_only_on_miss(spark):
    facts = spark.createDataFrame([(i,) for i in range(100, 106)], "id bigint")
    dim = spark.createDataFrame([(101, "a"), (102, None), (103, "c"), (104, "d")], "id bigint, name string")
    got = dict(lookup(facts, dim, ["id"], {"name": "unknown"}).collect())
    assert got == {100: "unknown", 101: "a", 102: None, 103: "c", 104: "d", 105: "unknown"}


def test_outer_joins_fill_only_missing_sides(spark):
    people = spark.createDataFrame([(101, "a"), (102, "b"), (104, "d")], "id int, name string")
    courses = spark.createDataFrame([(101, "x"), (102, "y"), (103, "z")], "cid int, course string")
    for how, n in (("left", 3), ("right", 3), ("full", 4)):
        j = outer_join_filled(people, courses, "id", "cid", how)
        rows = j.select(
            F.coalesce("id", "cid").alias("k"),
            F.when(F.col("_right_present"), F.col("course")).otherwise(F.lit("null")).alias("course"),
        ).collect()
        assert len(rows) == n
    full = {r["k"]: r["course"] for r in rows}
    assert full[104] == "null" and full[101] == "x"


def test_salted_join_equals_plain_join(spark):
    facts = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)], "k bigint, v bigint")
    dim = spark.createDataFrame([(1, "hot"), (3, "c")], "k bigint, label string")
    plain = sorted(facts.join(dim, "k", "left").collect())
    salted = sorted(salted_join(facts, dim, "k", "left", rows_per_salt=20, min_share=0.1, spread_cols=["v"]).collect())
    assert plain == salted


def test_running_count_matches_order_with_hot_key(spark):
    rows = [("hot" if i % 4 else f"k{i % 7}", f"f{i % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, file string, pos int")
    got = {(r["file"], r["pos"]): r["running"] for r in running_count(df, "key", "file", ["pos"]).collect()}
    seen = {}
    for key, file, pos in sorted(rows, key=lambda r: (r[1], r[2])):
        seen[key] = seen.get(key, 0) + 1
        assert got[(file, pos)] == seen[key]


def test_a_frequent_word_in_one_file_spreads_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("the").alias("word"), F.lit("one file").alias("file"), F.col("id").alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = running_count(rows, "word", "file", ["line"], block=500).withColumn("task", F.spark_partition_id())
        tasks = [r["count"] for r in counted.where("running = line + 1").groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(tasks) == 20_000 and len(tasks) > 4 and max(tasks) < 10_000


def test_changelog_nets_to_count(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "k string, running int")
    net = count_changelog(df).groupBy("k").agg(F.sum(F.when(F.col("add"), F.col("cnt")).otherwise(-F.col("cnt"))))
    assert dict(net.collect()) == {"a": 3, "b": 1}


def test_placement_laws(spark):
    df = spark.createDataFrame([(i, f"gw-{i % 3}" if i % 2 else f"m-{i % 11}") for i in range(2000)], "seq int, key string")
    by_key = placement.by_key(df, 8, "key")
    assert by_key.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    custom = placement.custom(df, 8, F.when(F.col("key").contains("gw-"), 0).otherwise(F.pmod(F.xxhash64("key"), F.lit(8))))
    assert custom.where(F.col("key").contains("gw-") & (F.col("partition") != 0)).count() == 0
    rep = placement.replicate(df.limit(5), 4)
    assert rep.count() == 20 and rep.groupBy("partition").count().where("count != 5").count() == 0
    big = spark.range(16000).select(F.col("id").alias("seq"))
    r1 = placement.random(big, 8, 7, ["seq"])
    sizes = [r["count"] for r in r1.groupBy("partition").count().collect()]
    assert len(sizes) == 8 and all(0.8 * 2000 <= s <= 1.2 * 2000 for s in sizes)
    assert sorted(r1.collect()) == sorted(placement.random(big, 8, 7, ["seq"]).collect())
    shrunk = placement.rescale(big.repartition(16), 4, 16)
    assert shrunk.rdd.getNumPartitions() == 4 and shrunk.count() == 16000
    assert "Exchange" not in shrunk._jdf.queryExecution().executedPlan().toString().split("Coalesce")[0]


def test_iterate_rows_leave_or_circle(spark):
    df = spark.createDataFrame([("echo", "f", 1), ("ann", "male", 1), ("bo", "female", 1)], "name string, gender string, age int")
    out = iterate_rows(
        df, ["name", "gender", "age"], lambda s: s["name"].eqNullSafe("echo") | s["gender"].eqNullSafe("male"),
        {"age": lambda s: s["age"] + 1}, 5,
    )
    got = {r["name"]: (r["age"], r["rounds"], r["left"]) for r in out.collect()}
    assert got == {"echo": (6, 5, False), "ann": (6, 5, False), "bo": (1, 1, True)}


def test_csv_roundtrip_keeps_nulls_and_awkward_text(spark):
    # made-up names for the test: separators, quotes, a line break, accents and empty text
    rows = [(1, 'a,b', 'x"y', 3), (2, "line\nbreak", "", None), (3, None, "é ø", 5), (4, "", None, 0)]
    df = spark.createDataFrame(rows, "id bigint, name string, password string, age int")
    out = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "students")
    write_delimited(df, out)
    back = read_delimited(spark, out, "id bigint, name string, password string, age int")
    assert sorted(back.collect()) == sorted(df.collect())


def test_latest_earlier_event_matches_a_loop(spark):
    """Made-up profiles: ties in time, several slices, a user with half of all rows, missing users and times."""
    from datetime import datetime, timedelta

    from rivulet.operators.asof import join_latest_earlier

    draw, start = random.Random(5), datetime(2024, 1, 1)

    def user():
        return draw.choice([1, 1, 1, 2, 3, None])

    def time():
        return start + timedelta(minutes=draw.randrange(600))

    facts = [(i, user(), time() if i % 9 else None) for i in range(300)]
    events = [(user(), time(), i, draw.choice([i, None])) for i in range(60)]
    stamped = spark.createDataFrame(events, "user int, stamp timestamp, n int, age int").withColumn("at", F.struct("stamp", "n"))
    asked = spark.createDataFrame(facts, "id int, user int, time timestamp")
    for seconds in (60, 3600, 10**9):
        got = join_latest_earlier(asked, stamped, "user", "time", "at", ["age"], seconds).collect()
        want = []
        for i, who, when in facts:
            earlier = [e for e in events if who is not None and when is not None and e[0] == who and e[1] <= when]
            want.append((i, max(earlier, key=lambda e: (e[1], e[2]))[3] if earlier else None))
        assert sorted((r.id, r.age) for r in got) == want
