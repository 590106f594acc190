from decimal import Decimal

from pyspark.sql import functions as F

from rivulet.functions.keys import salted_row_key
from rivulet.functions.messages import decode_user_messages
from rivulet.functions.parsing import masked_user_rows, parse_order_lines, parse_ticks
from rivulet.functions.text import TOKENIZERS, nonword_tokens


def test_order_lines_validity(spark):
    rows = [
        ("p", 1, "1,99,0,30,0,3"),
        ("p", 2, " 42, 479 ,2, 105.69 ,0, 1 "),
        ("p", 3, "308,1037,1,417,1,3\r"),
        ("p", 4, "753,1,1,154,1,0,"),
        ("p", 5, "35,767,1,341"),
        ("p", 6, ""),
        ("p", 7, "478,8,1,N/A,1,0"),
        ("p", 8, "1319,20,0,,1,2"),
        ("p", 9, "189,432,2,-812.60,1,0"),
        ("p", 10, ",5,1,10,1,1"),
        ("p", 11, "9,x,1,10,1,1"),
        ("p", 12, "1120,536,1,1e3x,1,1"),
    ]
    out = parse_order_lines(spark.createDataFrame(rows, "path string, line_no bigint, value string"))
    got = {r["line_no"]: r for r in out.collect()}
    assert [n for n in sorted(got) if got[n]["is_valid"]] == [1, 2, 3, 4, 9]
    assert got[2]["user_id"] == 479 and got[2]["goods_money"] == Decimal("105.69")
    assert got[9]["goods_money"] == Decimal("-812.60")
    assert got[5]["reason"] == "fewer than six fields"
    assert got[10]["reason"] == "empty orderNo"


def test_masked_user_rows_skip_header_comments_and_bad_rows(spark):
    rows = [
        ("u.csv", 1, "uid,age,sex,career,city"),
        ("u.csv", 2, "## comment"),
        ("u.csv", 3, "101,23,male,IT,A"),
        ("u.csv", 4, "104,null,female,IT,B"),
        ("u.csv", 5, " 105 , 30 ,,x,y"),
        ("u.csv", 6, "   "),
        ("u.csv", 7, "106,40"),
    ]
    out = masked_user_rows(spark.createDataFrame(rows, "path string, line_no bigint, value string"))
    valid = sorted((r["uid"], r["age"], r["sex"]) for r in out.where("is_valid").collect())
    assert valid == [(101, 23, "male"), (105, 30, "")]
    assert out.where(~F.col("is_valid")).count() == 2


def test_tick_parse(spark):
    rows = [(1, 0, "k,100"), (2, 0, " K2 , 200 ,0"), (3, 0, ""), (4, 0, "k,abc"), (5, 0, ",5"), (6, 0, "k,-30")]
    out = parse_ticks(spark.createDataFrame(rows, "seq bigint, channel int, line string"))
    got = {r["seq"]: (r["key"], r["t"], r["is_marker"], r["is_valid"]) for r in out.collect()}
    assert got[1] == ("k", 100, False, True)
    assert got[2] == ("K2", 200, True, True)
    assert not got[3][3] and not got[4][3] and not got[5][3]
    assert got[6] == ("k", -30, False, True)


def test_salted_row_keys(spark):
    df = spark.createDataFrame([(["1"],), (["1", "a"],), (["1", None],)], "parts array<string>")
    keys = [r[0] for r in df.select(salted_row_key(F.col("parts"))).collect()]
    assert keys == ["c4ca4238_1", "866e5fe4_1|a", "77529b68_1|"]


def test_user_message_integer_rules(spark):
    # made-up messages for the test, including malformed JSON
    values = [
        '{"id":34,"name":"A","age":"5","gender":"male"}',
        '{"id":"12","age":4.5}',
        '{"id":-3,"age":"-3"}',
        '{"id":"x1","name":null}',
        '{"id":1',
        "[1,2]",
    ]
    rows = [("t", 0, i, None, None, v.encode()) for i, v in enumerate(values)]
    topic = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    got = {r["offset"]: r for r in decode_user_messages(topic).collect()}
    assert (got[0]["id"], got[0]["age"], got[0]["name"]) == (34, 5, "A")
    assert (got[1]["id"], got[1]["age"]) == (12, None)
    assert (got[2]["id"], got[2]["age"]) == (-3, None)
    assert got[3]["id"] is None and got[3]["parsed"]
    assert not got[4]["parsed"] and not got[5]["parsed"]


def test_tokenizers(spark):
    lines = ["  Hé,llo  World\tX  ", "", " \t ", "a\t\x0b b", "..A-b.", "\r\n"]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, v string")
    columns = [tokens(F.col("v")).alias(mode) for mode, tokens in TOKENIZERS.items()]
    got = rows.orderBy("i").select(*columns, nonword_tokens(F.col("v")).alias("words")).collect()
    assert [r.ws for r in got] == [["", "Hé,llo", "World", "X"], [""], [], ["a", "b"], ["..A-b."], []]
    assert [r.ws_lower for r in got] == [["hé,llo", "world", "x"], [], [], ["a", "b"], ["..a-b."], []]
    assert [r.nonword for r in got] == [["", "h", "llo", "world", "x"], [""], [], ["a", "b"], ["", "a", "b"], []]
    assert [r.words for r in got] == [["h", "llo", "world", "x"], [], [], ["a", "b"], ["a", "b"], []]
