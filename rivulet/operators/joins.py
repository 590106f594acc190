"""Join operators: lookups, outer joins with explicit fill, and salted skew joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCH = "_rv_matched"


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: list[str],
    defaults: dict[str, object],
) -> DataFrame:
    """Left lookup of ``dim`` (one row per key) into ``facts``; rows never multiply.

    Spark broadcasts ``dim`` if its size in bytes allows.

    A column of ``defaults`` takes its default only when the key has no match, so a real null in a
    matched dimension row stays null.
    """
    marked = dim.select(*on, *defaults.keys()).withColumn(_MATCH, F.lit(True))
    facts = facts.drop(*[c for c in defaults if c not in on])
    joined = facts.join(marked, on, "left")
    for name, default in defaults.items():
        joined = joined.withColumn(
            name, F.when(F.col(_MATCH).isNull(), F.lit(default)).otherwise(F.col(name))
        )
    return joined.drop(_MATCH)


def outer_join_filled(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
) -> DataFrame:
    """Outer join that marks each side's presence: ``_left_present`` and ``_right_present`` say which side
    a row has.

    It is an inner join plus the unmatched rows of each side. Spark can split a large key in each of these
    joins, but not in a full outer join.
    """
    lm = left.withColumn("_left_present", F.lit(True))
    rm = right.withColumn("_right_present", F.lit(True))
    out = lm.join(rm, lm[left_key] == rm[right_key])
    if how in ("left", "full"):
        keys = right.select(F.col(right_key).alias("_key"))
        out = out.unionByName(lm.join(keys, lm[left_key] == keys["_key"], "left_anti"), allowMissingColumns=True)
    if how in ("right", "full"):
        keys = left.select(F.col(left_key).alias("_key"))
        out = out.unionByName(rm.join(keys, rm[right_key] == keys["_key"], "left_anti"), allowMissingColumns=True)
    return out.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("_left_present", "_right_present")})


def hot_keys(facts: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys that hold at least ``min_share`` of the rows of ``facts``, with their ``count``.

    At most ``1 / min_share`` keys qualify, so the result has a proven size bound and can be broadcast.
    The count per key is pre-aggregated on the map side before the shuffle.
    """
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(max(1.0, total * min_share)))


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    rows_per_salt: int = 1_000_000,
    min_share: float = 0.01,
    spread_cols: list[str] | None = None,
) -> DataFrame:
    """Equi-join on ``key`` that splits hot keys, about ``rows_per_salt`` rows to a salt.

    Fact rows of a hot key (one holding at least ``min_share`` of all rows) get a salt from a hash of
    ``spread_cols`` (stable across task retries); the matching dimension rows are copied once per salt.
    Cold keys keep salt 0 and join as usual, so no row is dropped or doubled.
    """
    salts = F.ceil(F.col("count") / F.lit(rows_per_salt)).cast("bigint")
    hot = F.broadcast(hot_keys(facts, key, min_share).select(key, salts.alias("_salts")))
    spread = [F.col(c) for c in (spread_cols or facts.columns)]
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.coalesce(F.pmod(F.xxhash64(*spread), F.col("_salts")), F.lit(0)),
        )
        .drop("_salts")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_salts", F.lit(1)) - 1)),
        )
        .drop("_salts")
    )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
