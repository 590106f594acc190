"""Event-time jobs over arriving ``key,epoch_ms`` tick lines (``key_ticks``).

Every job defines lateness exactly from the arrival column ``seq`` (see
:mod:`rivulet.operators.event_time`), so results do not depend on how input is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_ticks, valid_ticks
from rivulet.operators.event_time import (
    arrival_bounds,
    closed_window_summary,
    prefix_max_before,
    tag_rows,
    time_text,
    window_firings,
    window_start,
)
from rivulet.session import stored, work_dir
from rivulet.sources.tables import read_table

SIZE_MS = 3000
DELAY_MS = 10000
GRACE_MS = 2000

# DuckDB: valid ticks as a CTE named ticks.
TICKS_SQL = r"""
ticks AS (
  SELECT seq, channel, key, TRY_CAST(tt AS BIGINT) AS t, coalesce(third = '0', false) AS is_marker
  FROM (SELECT seq, channel, len(f) AS n,
               regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS key,
               regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS tt,
               regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS third
        FROM (SELECT seq, channel, string_split(line, ',') AS f FROM key_ticks))
  WHERE n >= 2 AND key <> '' AND regexp_full_match(tt, '[+-]?[0-9]+') AND TRY_CAST(tt AS BIGINT) IS NOT NULL)"""


def tagged_ticks_sql(size: int, delay: int, grace: int) -> str:
    """DuckDB CTEs ``ticks`` and ``tagged`` (global ordered window: fine for a test oracle)."""
    return f"""{TICKS_SQL},
tagged AS (
  SELECT seq, key, t, max_before, wm, ws AS window_start, ws + {size} AS window_end,
         CASE WHEN wm IS NULL OR wm < ws + {size} - 1 THEN 'on_time'
              WHEN wm < ws + {size} - 1 + {grace} THEN 'allowed' ELSE 'late' END AS tag
  FROM (SELECT *, max_before - {delay} AS wm, t - (((t % {size}) + {size}) % {size}) AS ws
        FROM (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
              FROM ticks)))"""


TICK_LATENESS_TAGS_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, DELAY_MS, GRACE_MS)}
SELECT seq, key, t, max_before, wm, window_start, window_end, tag FROM tagged"""

_FMT = "'%Y-%m-%d %H:%M:%S.%g'"
WINDOW_WATERMARK_SUMMARY_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, DELAY_MS, 0)},
fin AS (SELECT max(t) - {DELAY_MS} AS fwm FROM ticks)
SELECT key, window_start, window_end, count(*) AS cnt, min(t) AS first_t, max(t) AS last_t,
       strftime(epoch_ms(min(t)), {_FMT}) AS first_time, strftime(epoch_ms(max(t)), {_FMT}) AS last_time,
       strftime(epoch_ms(window_start), {_FMT}) AS start_time, strftime(epoch_ms(window_end), {_FMT}) AS end_time
FROM tagged, fin WHERE tag = 'on_time' AND window_end - 1 <= fwm
GROUP BY key, window_start, window_end"""

WINDOW_LATE_FIRINGS_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, DELAY_MS, GRACE_MS)},
fin AS (SELECT max(t) - {DELAY_MS} AS fwm FROM ticks),
counted AS (SELECT tagged.* FROM tagged, fin WHERE tag IN ('on_time', 'allowed') AND window_end - 1 <= fwm),
with_on_time AS (SELECT DISTINCT key, window_start FROM counted WHERE tag = 'on_time')
SELECT key, window_start, window_end, 1 AS firing, count(*) AS cnt, min(t) AS first_t, max(t) AS last_t
FROM counted WHERE tag = 'on_time' GROUP BY key, window_start, window_end
UNION ALL
SELECT a.key, a.window_start, a.window_end,
       count(*) FILTER (WHERE b.tag = 'allowed') + CASE WHEN o.key IS NULL THEN 0 ELSE 1 END,
       count(*), min(b.t), max(b.t)
FROM counted a JOIN counted b ON b.key = a.key AND b.window_start = a.window_start AND b.seq <= a.seq
LEFT JOIN with_on_time o ON o.key = a.key AND o.window_start = a.window_start
WHERE a.tag = 'allowed'
GROUP BY a.key, a.window_start, a.window_end, a.seq, o.key"""

LATE_TICK_SIDE_OUTPUT_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, DELAY_MS, GRACE_MS)}
SELECT seq, key, t, wm, window_start FROM tagged WHERE tag = 'late'"""

TICK_ORDER_VIOLATIONS_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, DELAY_MS, 0)}
SELECT seq, key, t, max_before AS prior_max, max_before - t AS behind_ms FROM tagged WHERE t < max_before"""

TICK_WINDOW_COUNTS_10S_SQL = f"""WITH {tagged_ticks_sql(10000, 1, 0)},
fin AS (SELECT max(t) - 1 AS fwm FROM ticks)
SELECT key, window_start, count(*) AS cnt FROM tagged, fin
WHERE tag = 'on_time' AND window_end - 1 <= fwm GROUP BY key, window_start"""

FINAL_FLUSH_WINDOWS_SQL = f"""WITH {tagged_ticks_sql(SIZE_MS, 1, 0)}
SELECT key, window_start, window_end, count(*) AS cnt, min(t) AS first_t, max(t) AS last_t
FROM tagged WHERE tag = 'on_time' GROUP BY key, window_start, window_end"""

PUNCTUATED_WATERMARK_TAGS_SQL = f"""WITH {TICKS_SQL},
m AS (SELECT *, max(CASE WHEN is_marker THEN t END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             t - (((t % 3000) + 3000) % 3000) + 3000 AS window_end FROM ticks)
SELECT seq, key, t, is_marker, wm, CASE WHEN wm IS NULL OR wm < window_end - 1 THEN 'on_time' ELSE 'late' END AS tag
FROM m"""

SLOWEST_CHANNEL_PROGRESS_SQL = f"""WITH {TICKS_SQL},
ch AS (SELECT c.channel, max(t.t) - 10000 AS cwm FROM range(8) r(channel)
       JOIN (SELECT range::INTEGER AS channel FROM range(8)) c ON c.channel = r.channel
       LEFT JOIN ticks t ON t.channel = c.channel GROUP BY c.channel),
overall AS (SELECT CASE WHEN count(cwm) = 8 THEN min(cwm) END AS o,
                   arg_min(channel, (cwm IS NOT NULL, cwm, channel)) AS blocking FROM ch)
SELECT DISTINCT t - (((t % 3000) + 3000) % 3000) AS window_start,
       coalesce(o >= t - (((t % 3000) + 3000) % 3000) + 3000 - 1, false) AS complete,
       blocking AS blocking_channel
FROM ticks, overall"""

TICK_WINDOW_SORTED_TIMES_SQL = f"""WITH {TICKS_SQL}
SELECT key, t - (((t % 3000) + 3000) % 3000) AS window_start, list(t ORDER BY t) AS times
FROM ticks GROUP BY ALL"""

TICK_TIME_TEXT_SQL = f"""WITH {TICKS_SQL}
SELECT seq, t, strftime(epoch_ms(t), {_FMT}) AS time_text FROM ticks"""


def key_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "key_ticks")


def parsed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks, parsed once and written for the several passes of the exact watermark: bounds,
    per-bucket maxima and the bucket windows."""
    return stored(valid_ticks(key_ticks(spark, root)), "parsed_ticks")


def _tagged(spark: SparkSession, root: str, size: int, delay: int, grace: int) -> tuple[DataFrame, dict]:
    ticks = parsed_ticks(spark, root)
    bounds = arrival_bounds(ticks, "seq", "t")
    return tag_rows(ticks, size, delay, grace, bounds=bounds), bounds


def tick_lateness_tags(
    spark: SparkSession, root: str, size: int = SIZE_MS, delay: int = DELAY_MS, grace: int = GRACE_MS
) -> DataFrame:
    """Per tick: the largest earlier time, the watermark before it, its window and its lateness tag."""
    tagged, _ = _tagged(spark, root, size, delay, grace)
    return tagged.select("seq", "key", "t", "max_before", "wm", "window_start", "window_end", "tag")


def window_watermark_summary(
    spark: SparkSession, root: str, size: int = SIZE_MS, delay: int = DELAY_MS
) -> DataFrame:
    """Per key and window closed by the final watermark: count, earliest and latest on-time tick."""
    tagged, bounds = _tagged(spark, root, size, delay, 0)
    final_wm = None if bounds["vmax"] is None else bounds["vmax"] - delay
    summary = closed_window_summary(tagged, final_wm, ["key"])
    return summary.select(
        "key",
        "window_start",
        "window_end",
        "cnt",
        "first_t",
        "last_t",
        time_text(F.col("first_t")).alias("first_time"),
        time_text(F.col("last_t")).alias("last_time"),
        time_text(F.col("window_start")).alias("start_time"),
        time_text(F.col("window_end")).alias("end_time"),
    )


def window_late_firings(
    spark: SparkSession, root: str, size: int = SIZE_MS, delay: int = DELAY_MS, grace: int = GRACE_MS
) -> DataFrame:
    """One row per window firing: the first at the watermark, then one per allowed late tick."""
    tagged, bounds = _tagged(spark, root, size, delay, grace)
    final_wm = None if bounds["vmax"] is None else bounds["vmax"] - delay
    return window_firings(tagged, final_wm, ["key"])


def late_ticks(
    spark: SparkSession, root: str, size: int = SIZE_MS, delay: int = DELAY_MS, grace: int = GRACE_MS
) -> DataFrame:
    """Ticks too late for their window even with grace: the side output of the window job."""
    tagged, _ = _tagged(spark, root, size, delay, grace)
    return tagged.where(F.col("tag") == "late").select("seq", "key", "t", "wm", "window_start")


def tick_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Ticks older than the newest earlier tick (an ascending-time watermark would call them late)."""
    ticks = parsed_ticks(spark, root)
    with_max = prefix_max_before(ticks, "seq", F.col("t"), "prior_max")
    return with_max.where(F.col("t") < F.col("prior_max")).select(
        "seq", "key", "t", "prior_max", (F.col("prior_max") - F.col("t")).alias("behind_ms")
    )


def tick_window_counts_10s(spark: SparkSession, root: str, size: int = 10000) -> DataFrame:
    """Count per key and 10 s window under an ascending watermark (newest time - 1 ms); late ticks dropped."""
    tagged, bounds = _tagged(spark, root, size, 1, 0)
    final_wm = None if bounds["vmax"] is None else bounds["vmax"] - 1
    return closed_window_summary(tagged, final_wm, ["key"]).select("key", "window_start", "cnt")


def final_flush_windows(spark: SparkSession, root: str, size: int = SIZE_MS) -> DataFrame:
    """Windows under a watermark trailing the newest time by 1 ms, all fired at end of input."""
    tagged, _ = _tagged(spark, root, size, 1, 0)
    return closed_window_summary(tagged, None, ["key"], flush=True)


def punctuated_watermark_tags(spark: SparkSession, root: str, size: int = SIZE_MS) -> DataFrame:
    """Lateness when only marker ticks (third field '0') advance event time, with no delay."""
    ticks = parsed_ticks(spark, root)
    marker_t = F.when(F.col("is_marker"), F.col("t"))
    with_wm = prefix_max_before(ticks, "seq", marker_t, "wm")
    end = window_start(F.col("t"), size) + F.lit(size)
    tag = F.when(F.col("wm").isNull() | (F.col("wm") < end - 1), F.lit("on_time")).otherwise(F.lit("late"))
    return with_wm.select("seq", "key", "t", "is_marker", "wm", tag.alias("tag"))


def slowest_channel_progress(
    spark: SparkSession, root: str, channels: int = 8, size: int = SIZE_MS, delay: int = DELAY_MS
) -> DataFrame:
    """Which windows are complete when progress is the minimum over declared channels.

    A channel's watermark is its newest time minus the delay; a silent channel has none and stalls
    every window. The per-channel table has one row per declared channel, so the overall watermark
    and the blocking channel are two scalars applied to the distinct windows.
    """
    ticks = valid_ticks(key_ticks(spark, root))
    declared = spark.range(channels).select(F.col("id").cast("int").alias("channel"))
    per_channel = declared.join(
        ticks.groupBy("channel").agg((F.max("t") - F.lit(delay)).alias("cwm")), "channel", "left"
    )
    summary = per_channel.agg(
        F.when(F.count("cwm") == F.count(F.lit(1)), F.min("cwm")).alias("overall"),
        F.min_by("channel", F.struct(F.col("cwm").isNotNull(), F.col("cwm"), F.col("channel"))).alias("blocking"),
    ).first()
    overall, blocking = summary["overall"], summary["blocking"]
    windows = ticks.select(window_start(F.col("t"), size).alias("window_start")).distinct()
    complete = (
        F.lit(False)
        if overall is None
        else F.lit(overall) >= F.col("window_start") + F.lit(size - 1)
    )
    return windows.select(
        "window_start",
        complete.alias("complete"),
        F.lit(blocking).cast("int").alias("blocking_channel"),
    )


def tick_window_sorted_times(spark: SparkSession, root: str, size: int = SIZE_MS) -> DataFrame:
    """Per key and window, every tick time in ascending order (collected after a partial aggregate)."""
    ticks = valid_ticks(key_ticks(spark, root))
    return ticks.groupBy("key", window_start(F.col("t"), size).alias("window_start")).agg(
        F.sort_array(F.collect_list("t")).alias("times")
    )


def tick_time_text(spark: SparkSession, root: str) -> DataFrame:
    """Each tick's epoch-millisecond time as ``yyyy-MM-dd HH:mm:ss.SSS`` text (UTC session)."""
    ticks = valid_ticks(key_ticks(spark, root))
    return ticks.select("seq", "t", time_text(F.col("t")).alias("time_text"))


class BadTickLine(ValueError):
    """Raised by the fail policy; names the first bad arrival position."""


def parse_ticks_with_policy(
    spark: SparkSession, root: str, policy: str = "fail", quarantine_dir: str | None = None
) -> DataFrame:
    """Parse tick lines under a fail or quarantine policy.

    ``fail`` checks the whole input first and raises :class:`BadTickLine` naming the smallest bad seq
    before anything is written. ``quarantine`` writes bad rows (seq, line, reason) to
    ``quarantine_dir`` when given and returns the valid rows (seq, key, t).
    """
    parsed = parse_ticks(key_ticks(spark, root))
    if policy == "fail":
        first_bad = parsed.where(~F.col("is_valid")).agg(F.min("seq")).first()[0]
        if first_bad is not None:
            raise BadTickLine(f"tick line at seq {first_bad} does not parse as key,millis")
    elif policy == "quarantine":
        if quarantine_dir is not None:
            parsed.where(~F.col("is_valid")).select("seq", "line", "reason").write.mode("overwrite").parquet(
                quarantine_dir
            )
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return parsed.where("is_valid").select("seq", "key", "t")


def tick_parse_quarantine(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid ticks under the quarantine policy; bad lines go to ``quarantine_dir``."""
    return parse_ticks_with_policy(spark, root, "quarantine", quarantine_dir or work_dir(spark, "tick_quarantine"))


TICK_PARSE_QUARANTINE_SQL = f"""WITH {TICKS_SQL} SELECT seq, key, t FROM ticks"""
