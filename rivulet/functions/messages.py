"""Decoders for JSON message values held in topic archives (user updates, metric points, change messages).

Values are parsed once into Spark's VARIANT type with ``try_parse_json``: malformed text gives null,
so a message "parses" exactly when the variant is a JSON object. Members are then read with
``try_variant_get``, which keeps the JSON type visible, e.g. to tell the integer ``34`` from ``34.5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def value_text(col: str | Column = "value") -> Column:
    """Binary topic value as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_object(text: Column) -> Column:
    """JSON text as a variant when it is a JSON object, else null."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def member(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def member_text(obj: Column, name: str) -> Column:
    """A member as text: strings unquoted, numbers and booleans as JSON text, JSON null as null."""
    return F.try_variant_get(obj, f"$.{name}", "string")


def member_integer(obj: Column, name: str, type_name: str = "bigint") -> Column:
    """An integer member: a JSON integer literal or a string of digits; anything else is null."""
    m = member(obj, name)
    kind = F.schema_of_variant(m)
    as_text = F.try_variant_get(m, "$", "string")
    return (
        F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(m, "$", type_name))
        .when((kind == "STRING") & as_text.rlike(r"^[0-9]+$"), as_text.try_cast(type_name))
    )


def member_string_map(obj: Column, name: str) -> Column:
    """An object member as ``map<string,string>``, each value rendered as its JSON text."""
    m = F.try_variant_get(obj, f"$.{name}", "map<string,variant>")
    return F.transform_values(m, lambda _k, v: F.try_variant_get(v, "$", "string"))


# ---------------------------------------------------------------- user update messages


def decode_user_messages(topic: DataFrame) -> DataFrame:
    """User profile messages ``{id, name, age, gender}``: one row per record, ``parsed`` flags valid JSON objects."""
    obj = parse_object(value_text())
    return topic.select(
        "partition",
        "offset",
        "timestamp",
        obj.isNotNull().alias("parsed"),
        member_integer(obj, "id").alias("id"),
        member_text(obj, "name").alias("name"),
        member_integer(obj, "age", "int").alias("age"),
        member_text(obj, "gender").alias("gender"),
    )


# ---------------------------------------------------------------- metric points


_MAPS_SCHEMA = "fields map<string,string>, tags map<string,string>"


def decode_metric_points(topic: DataFrame) -> DataFrame:
    """Metric points ``{name, timestamp, fields, tags}``; ``ts`` is null unless an integer or digit string.

    Field and tag values keep their JSON number text (``58.0`` stays ``58.0``), so the two maps are
    read with ``from_json`` while validity and scalar members come from the variant parse.
    """
    text = value_text()
    obj = parse_object(text)
    maps = F.when(obj.isNotNull(), F.from_json(text, _MAPS_SCHEMA))
    return topic.select(
        "partition",
        "offset",
        "timestamp",
        obj.alias("point"),
        obj.isNotNull().alias("parsed"),
        member_text(obj, "name").alias("name"),
        member_integer(obj, "timestamp").alias("ts"),
        maps["fields"].alias("fields"),
        maps["tags"].alias("tags"),
    )


def encode_metric_point(point: Column) -> Column:
    """Re-encode a parsed point as JSON text with its four members; absent members stay absent."""
    return F.to_json(
        F.struct(
            member(point, "name").alias("name"),
            member(point, "timestamp").alias("timestamp"),
            member(point, "fields").alias("fields"),
            member(point, "tags").alias("tags"),
        )
    )


# ---------------------------------------------------------------- change-data messages


def decode_change_messages(topic: DataFrame) -> DataFrame:
    """Flat change messages: database, table, op (type upper-cased), data rows, pkNames and ``parsed``."""
    obj = parse_object(value_text())
    return topic.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        obj.isNotNull().alias("parsed"),
        member_text(obj, "database").alias("database"),
        member_text(obj, "table").alias("table"),
        F.upper(member_text(obj, "type")).alias("op"),
        F.try_variant_get(obj, "$.data", "array<map<string,string>>").alias("data"),
        F.try_variant_get(obj, "$.pkNames", "array<string>").alias("pk_names"),
    )
