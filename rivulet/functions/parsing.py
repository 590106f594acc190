"""Parsers for the shop's raw text records: order lines, user CSV rows and event-time ticks.

Every parser is a pure column expression (split, regex, try_cast), so it runs inside whole-stage
code generation and never fails the job on a bad row; each returns a validity flag and a reason so
callers can quarantine rather than silently drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed from both ends of a field: space, tab, new line, carriage return, form feed and
# vertical tab (Java's \s set).
_EDGE_SPACE = " \t\n\r\f\u000b"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DIGITS_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

ORDER_FIELDS = ["order_no", "user_id", "order_status", "goods_money", "pay_type", "pay_from"]


def strip(col: Column) -> Column:
    """Trim white space (including tabs and carriage returns) from both ends, without a regex."""
    return F.btrim(col, F.lit(_EDGE_SPACE))


def int_or_null(text: Column, type_name: str = "int") -> Column:
    """The integer in ``text`` (optional sign, digits only), or null; overflow gives null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def field(parts: Column, i: int) -> Column:
    """Zero-based field ``i`` of a split array, null when the array is shorter."""
    return F.try_element_at(parts, F.lit(i + 1))


# ---------------------------------------------------------------- order lines


def parse_order_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``orderNo,userId,orderStatus,goodsMoney,payType,payFrom`` lines.

    Fields are split on commas without quoting and trimmed. A line is valid with at least six fields,
    a non-empty orderNo, integer userId/orderStatus/payType/payFrom and a plain signed decimal amount.
    Trailing empty fields never change validity: any empty field among the first six already makes the
    line invalid, and fields past the sixth are ignored. Adds the six parsed columns, ``is_valid`` and
    ``reason`` (null when valid). ``goods_money`` is ``decimal(18,2)`` so sums stay exact.
    """
    parts = F.split(F.col(value_col), ",", -1)
    f = [strip(field(parts, i)) for i in range(6)]
    order_no = f[0]
    user_id = int_or_null(f[1], "bigint")
    status = int_or_null(f[2])
    money = F.when(f[3].rlike(DECIMAL_TEXT), f[3].try_cast("decimal(18,2)"))
    pay_type = int_or_null(f[4])
    pay_from = int_or_null(f[5])
    reason = (
        F.when(F.size(parts) < 6, F.lit("fewer than six fields"))
        .when(order_no == "", F.lit("empty orderNo"))
        .when(user_id.isNull(), F.lit("userId is not an integer"))
        .when(status.isNull(), F.lit("orderStatus is not an integer"))
        .when(money.isNull(), F.lit("goodsMoney is not a decimal number"))
        .when(pay_type.isNull(), F.lit("payType is not an integer"))
        .when(pay_from.isNull(), F.lit("payFrom is not an integer"))
    )
    return lines.select(
        "*",
        order_no.alias("order_no"),
        user_id.alias("user_id"),
        status.alias("order_status"),
        money.alias("goods_money"),
        pay_type.alias("pay_type"),
        pay_from.alias("pay_from"),
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())


def valid_orders(lines: DataFrame) -> DataFrame:
    """Valid order lines only, with path, line_no and the six parsed fields."""
    return parse_order_lines(lines).where("is_valid").select("path", "line_no", *ORDER_FIELDS)


# ---------------------------------------------------------------- user CSV rows


def user_csv_body(lines: DataFrame) -> DataFrame:
    """User CSV lines minus each file's header (line 1), ``##`` comment lines and blank lines."""
    value = F.col("value")
    return lines.where(
        (F.col("line_no") != 1) & ~value.startswith("##") & (strip(value) != "")
    )


def split_user_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_f`` (comma fields, no quoting), ``uid`` (bigint) and ``age`` (int) parsed from trimmed text."""
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(
        "*",
        parts.alias("_f"),
        int_or_null(strip(field(parts, 0)), "bigint").alias("uid"),
        int_or_null(strip(field(parts, 1))).alias("age"),
    )


def masked_user_rows(lines: DataFrame) -> DataFrame:
    """Column mask ``11100`` over the CSV body: ``uid, age, sex`` plus ``is_valid``.

    Valid rows have at least three fields with integer uid and age; sex is kept exactly as written.
    """
    rows = split_user_fields(user_csv_body(lines))
    return rows.select(
        "path",
        "line_no",
        "value",
        "uid",
        "age",
        field(F.col("_f"), 2).alias("sex"),
        ((F.size("_f") >= 3) & F.col("uid").isNotNull() & F.col("age").isNotNull()).alias("is_valid"),
    )


def full_user_rows(lines: DataFrame) -> DataFrame:
    """Rows with at least five fields and integer uid and age: uid, age, sex, career, city as written."""
    rows = split_user_fields(user_csv_body(lines))
    return rows.where(
        (F.size("_f") >= 5) & F.col("uid").isNotNull() & F.col("age").isNotNull()
    ).select(
        "path",
        "line_no",
        "uid",
        "age",
        field(F.col("_f"), 2).alias("sex"),
        field(F.col("_f"), 3).alias("career"),
        field(F.col("_f"), 4).alias("city"),
    )


# ---------------------------------------------------------------- event-time ticks


def parse_ticks(ticks: DataFrame) -> DataFrame:
    """Parse ``key,epoch_ms[,flag]`` lines: adds key, t, marker flag, ``is_valid`` and ``reason``.

    The key is trimmed and case is kept; t is a trimmed signed integer of epoch milliseconds.
    """
    parts = F.split(F.col("line"), ",", -1)
    key = strip(field(parts, 0))
    t = int_or_null(strip(field(parts, 1)), "bigint")
    reason = (
        F.when(F.size(parts) < 2, F.lit("fewer than two fields"))
        .when(key == "", F.lit("empty key"))
        .when(t.isNull(), F.lit("time is not an integer"))
    )
    return ticks.select(
        "*",
        key.alias("key"),
        t.alias("t"),
        F.coalesce(strip(field(parts, 2)) == "0", F.lit(False)).alias("is_marker"),
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Valid ticks: seq, channel, key, t, is_marker."""
    return parse_ticks(ticks).where("is_valid").select("seq", "channel", "key", "t", "is_marker")
