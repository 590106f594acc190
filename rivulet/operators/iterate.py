"""Feedback loops over rows: rows matching a predicate take a step and re-enter; the rest leave.

When the step and the predicate only read the row itself, every row's loop is independent, so the
whole loop is one expression (``aggregate`` over the round numbers) evaluated row by row inside
whole-stage code generation: no driver-side loop, no growing lineage. ``max_rounds`` bounds the
loop; rows still circling then are reported with ``left = false``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate_rows(
    df: DataFrame,
    state_cols: list[str],
    feedback: Callable[[Column], Column],
    step: dict[str, Callable[[Column], Column]],
    max_rounds: int,
) -> DataFrame:
    """Run the loop for every row. Adds ``rounds`` (passes made) and ``left`` (the row exited).

    ``feedback(s)`` and the ``step`` functions receive the loop state struct ``s`` with the fields
    ``state_cols``; columns named in ``step`` are replaced by the final state.
    """
    init = F.struct(
        *[F.col(c).alias(c) for c in state_cols],
        F.lit(0).alias("rounds"),
        F.lit(False).alias("left"),
    )

    def one_round(s: Column, _i: Column) -> Column:
        again = F.coalesce(feedback(s), F.lit(False))
        fields = [
            F.when(~s["left"] & again, step[c](s) if c in step else s[c]).otherwise(s[c]).alias(c)
            for c in state_cols
        ]
        return F.struct(
            *fields,
            F.when(s["left"], s["rounds"]).otherwise(s["rounds"] + 1).alias("rounds"),
            (s["left"] | ~again).alias("left"),
        )

    looped = df.withColumn("_loop", F.aggregate(F.sequence(F.lit(1), F.lit(max_rounds)), init, one_round))
    out = looped
    for c in state_cols:
        out = out.withColumn(c, F.col(f"_loop.{c}"))
    return out.withColumn("rounds", F.col("_loop.rounds")).withColumn("left", F.col("_loop.left")).drop("_loop")
