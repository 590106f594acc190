"""Join each row to the latest earlier event of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_earlier(facts: DataFrame, events: DataFrame, key: str, time: str, at: str, columns: list[str], slice_seconds: int = 3600) -> DataFrame:
    """``facts`` with ``columns`` of the last event of the same ``key`` that is not later than ``time``.

    ``at`` is a struct that orders the events; its first field is their timestamp. Facts without a key, a time or an
    earlier event get nulls. Facts are never dropped or doubled, and no event is compared with every fact:
    both sides are laid into one order of time, where the event wanted is the last one passed.

    One key may hold a large part of all rows, so its time is cut into slices of ``slice_seconds``. A slice
    is searched alone; what it starts with comes from a small table with one row for each key and slice.
    """
    stamp = events.schema[at].dataType.fieldNames()[0]

    def placed(rows: DataFrame, when, place, event, fact) -> DataFrame:
        part = F.floor(F.unix_seconds(when) / slice_seconds).alias("_slice")
        return rows.select(F.col(key).alias("_key"), part, when.alias("_time"), place.alias("_at"), event.alias("_event"), fact.alias("_fact"))

    event, fact = F.struct(*columns), F.struct(*[F.col(c) for c in facts.columns])
    kinds = {"event": events.select(event.alias("x")).schema["x"].dataType, "fact": facts.select(fact.alias("x")).schema["x"].dataType}
    happened = placed(events.where(F.col(key).isNotNull()), F.col(f"{at}.{stamp}"), F.col(at), event, F.lit(None).cast(kinds["fact"]))
    asked = placed(facts, F.col(time), F.lit(None).cast(events.schema[at].dataType), F.lit(None).cast(kinds["event"]), fact)
    rows = happened.unionByName(asked)

    passed = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_fact").isNotNull(), "_at").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_event", F.last("_event", ignorenulls=True).over(passed)).where("_fact is not null")
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy("_key", "_slice").agg(F.max_by("_event", "_at").alias("_last"))
    carry = carry.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_before")).where("_before is not null")
    both = found.join(carry, ["_key", "_slice"], "left").withColumn("_event", F.coalesce("_event", "_before"))
    return both.select("_fact.*", "_event.*")
