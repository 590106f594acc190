"""Batch jobs over order text lines (``order_lines``: path, line_no, value) and their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import ORDER_FIELDS, parse_order_lines, strip, valid_orders
from rivulet.operators.joins import lookup
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

# Session setting that can carry the order threshold as a job-wide parameter.
THRESHOLD_CONF = "rivulet.orders.threshold"

# Payment source codes and their labels.
PAY_FROM_LABELS = [(0, "web"), (1, "app"), (2, "mini"), (3, "store")]

# DuckDB: valid order lines with their six parsed fields, as a CTE named valid_orders.
VALID_ORDERS_SQL = r"""
valid_orders AS (
  SELECT path, line_no, value,
         c1 AS order_no,
         TRY_CAST(c2 AS BIGINT) AS user_id,
         TRY_CAST(c3 AS INTEGER) AS order_status,
         TRY_CAST(c4 AS DECIMAL(18,2)) AS goods_money,
         TRY_CAST(c5 AS INTEGER) AS pay_type,
         TRY_CAST(c6 AS INTEGER) AS pay_from
  FROM (
    SELECT path, line_no, value, len(f) AS n,
           regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS c1,
           regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS c2,
           regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS c3,
           regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS c4,
           regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS c5,
           regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS c6
    FROM (SELECT path, line_no, value, string_split(value, ',') AS f FROM order_lines)
  )
  WHERE n >= 6 AND c1 <> ''
    AND regexp_full_match(c2, '[+-]?[0-9]+') AND TRY_CAST(c2 AS BIGINT) IS NOT NULL
    AND regexp_full_match(c3, '[+-]?[0-9]+') AND TRY_CAST(c3 AS INTEGER) IS NOT NULL
    AND regexp_full_match(c4, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(c4 AS DECIMAL(18,2)) IS NOT NULL
    AND regexp_full_match(c5, '[+-]?[0-9]+') AND TRY_CAST(c5 AS INTEGER) IS NOT NULL
    AND regexp_full_match(c6, '[+-]?[0-9]+') AND TRY_CAST(c6 AS INTEGER) IS NOT NULL
)"""

STATUS_TOTALS_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT user_id, CAST(SUM(goods_money) AS DOUBLE) AS all_money
FROM valid_orders WHERE order_status = 1 GROUP BY user_id"""

FIRST_ORDER_PER_USER_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT user_id, order_no, order_status, CAST(goods_money AS DOUBLE) AS goods_money, pay_type, pay_from,
       path, line_no
FROM valid_orders QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY path, line_no) = 1"""

ORDER_POSITIONS_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT user_id, CAST(goods_money AS DOUBLE) AS goods_money FROM valid_orders"""

ORDERS_ABOVE_ZERO_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT order_no, user_id, CAST(goods_money AS DOUBLE) AS goods_money FROM valid_orders WHERE goods_money > 0"""

ORDER_PARITY_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT order_no, order_status, CASE WHEN abs(order_status) % 2 = 1 THEN 'odd' ELSE 'even' END AS tag
FROM valid_orders"""

PAY_FROM_LABELS_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT order_no, pay_from,
       CASE pay_from WHEN 0 THEN 'web' WHEN 1 THEN 'app' WHEN 2 THEN 'mini' WHEN 3 THEN 'store' ELSE 'other' END AS label
FROM valid_orders"""

ORDER_USER_NAMES_SQL = f"""WITH {VALID_ORDERS_SQL},
names AS (
  SELECT id, name FROM (
    SELECT TRY_CAST(regexp_replace(split_part(value, ',', 1), '^\\s+|\\s+$', '', 'g') AS BIGINT) AS id,
           regexp_replace(substr(value, strpos(value, ',') + 1), '^\\s+|\\s+$', '', 'g') AS name,
           regexp_full_match(regexp_replace(split_part(value, ',', 1), '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') AS ok,
           line_no, path
    FROM lookup_lines WHERE strpos(value, ',') > 0)
  WHERE ok AND id IS NOT NULL AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC, path DESC) = 1)
SELECT o.order_no, o.user_id, coalesce(n.name, 'unknown') AS name
FROM valid_orders o LEFT JOIN names n ON o.user_id = n.id"""



def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def order_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid order lines with their location and the first rule they break."""
    return parse_order_lines(lines).where(~F.col("is_valid")).select("path", "line_no", "value", "reason")


def status_totals(spark: SparkSession, orders: DataFrame, status: int = 1, view: str = "shop_orders") -> DataFrame:
    """Total money per user for one order status, as SQL over a named view of parsed orders.

    The amount is summed as ``decimal(18,2)`` (exact) and returned as double. Spark plans a partial
    aggregate before the shuffle on user_id, so a user holding many orders costs one row per task.
    """
    orders.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT user_id, CAST(SUM(goods_money) AS DOUBLE) AS all_money FROM {view} "
        "WHERE order_status = :status GROUP BY user_id",
        args={"status": status},
    )


def order_status_totals(spark: SparkSession, root: str, status: int = 1, quarantine_dir: str | None = None) -> DataFrame:
    """Order money per user for orders with the given status (default 1). Invalid lines go to
    ``quarantine_dir`` with their place and reason."""
    lines = order_lines(spark, root)
    order_quarantine(lines).write.mode("overwrite").parquet(quarantine_dir or work_dir(spark, "order_quarantine"))
    return status_totals(spark, valid_orders(lines), status)


def first_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The valid order line with the smallest (path, line_no) per user.

    ``min_by`` is a partial aggregate, so even a user holding a tenth of all lines is reduced on the
    map side before the shuffle; no group is ever sorted whole.
    """
    orders = valid_orders(order_lines(spark, root))
    rest = [c for c in ORDER_FIELDS if c != "user_id"] + ["path", "line_no"]
    first = orders.groupBy("user_id").agg(
        F.min_by(F.struct(*rest), F.struct("path", "line_no")).alias("o")
    )
    return first.select(
        "user_id",
        "o.order_no",
        "o.order_status",
        F.col("o.goods_money").cast("double").alias("goods_money"),
        "o.pay_type",
        "o.pay_from",
        "o.path",
        "o.line_no",
    )


def order_positions(spark: SparkSession, root: str, positions: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Keep parsed order fields by zero-based position among the six fields."""
    orders = valid_orders(order_lines(spark, root)).withColumn(
        "goods_money", F.col("goods_money").cast("double")
    )
    return orders.select(*[ORDER_FIELDS[i] for i in positions])


def orders_above_threshold(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Valid orders with money strictly above a threshold.

    The threshold comes from the argument, else the session setting ``rivulet.orders.threshold``,
    else 0. It is bound as a SQL parameter, so every route gives the same plan.
    """
    if threshold is None:
        threshold = float(spark.conf.get(THRESHOLD_CONF, "0"))
    orders = valid_orders(order_lines(spark, root))
    return spark.sql(
        "SELECT order_no, user_id, CAST(goods_money AS DOUBLE) AS goods_money FROM {orders} "
        "WHERE goods_money > CAST(:threshold AS DECIMAL(38,6))",
        args={"threshold": str(threshold)},
        orders=orders,
    )


def order_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order tagged 'odd' or 'even' by its status (negative values by absolute value)."""
    orders = valid_orders(order_lines(spark, root))
    return orders.select(
        "order_no",
        "order_status",
        F.when(F.abs(F.col("order_status")) % 2 == 1, F.lit("odd")).otherwise(F.lit("even")).alias("tag"),
    )


def run_order_parity_split(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Deliver each tag to its own output folder. The tagged rows are computed once and persisted,
    so the two writes do not parse the input twice."""
    tagged = order_parity(spark, root).persist()
    paths = {}
    try:
        for tag in ("odd", "even"):
            paths[tag] = f"{out_dir}/{tag}"
            tagged.where(F.col("tag") == tag).write.mode("overwrite").parquet(paths[tag])
    finally:
        tagged.unpersist()
    return paths


def pay_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label each order's payment source from a literal code table; unknown codes get 'other'."""
    labels = spark.createDataFrame(PAY_FROM_LABELS, "pay_from int, label string")
    orders = valid_orders(order_lines(spark, root))
    return lookup(orders, labels, ["pay_from"], {"label": "other"}).select("order_no", "pay_from", "label")


def name_lookup_table(lines: DataFrame) -> DataFrame:
    """``id,name`` side-file lines as one name per id: the line with the largest (line_no, path) wins.

    Lines without a comma, with a non-integer id or an empty name are ignored.
    """
    value = F.col("value")
    id_text = strip(F.substring_index(value, ",", 1))
    name = strip(F.regexp_extract(value, r"^[^,]*,(.*)$", 1))
    parsed = lines.where(value.contains(",")).select(
        F.when(id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("bigint")).alias("id"),
        name.alias("name"),
        "line_no",
        "path",
    )
    return (
        parsed.where(F.col("id").isNotNull() & (F.col("name") != ""))
        .groupBy("id")
        .agg(F.max_by("name", F.struct("line_no", "path")).alias("name"))
    )


def order_user_names(spark: SparkSession, root: str) -> DataFrame:
    """Each valid order with the user's name from the side file; 'unknown' when the id is absent."""
    orders = valid_orders(order_lines(spark, root))
    names = name_lookup_table(read_table(spark, root, "lookup_lines")).withColumnRenamed("id", "user_id")
    return lookup(orders, names, ["user_id"], {"name": "unknown"}).select("order_no", "user_id", "name")


ORDER_COUNT_CHANGELOG_SQL = f"""WITH {VALID_ORDERS_SQL},
r AS (SELECT path, line_no, user_id, row_number() OVER (PARTITION BY user_id ORDER BY path, line_no) AS n FROM valid_orders)
SELECT path, line_no, false AS add, user_id, n - 1 AS cnt FROM r WHERE n > 1
UNION ALL
SELECT path, line_no, true AS add, user_id, n AS cnt FROM r"""


def order_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Changelog of the running order count per user, in arrival order (path, line_no).

    The n-th order of a user withdraws the count n - 1 and adds n. Counting is balanced for the
    user holding a tenth of the orders (see :func:`rivulet.operators.running.running_count`).
    """
    from rivulet.operators.running import count_changelog, running_count

    orders = valid_orders(order_lines(spark, root)).select("path", "line_no", "user_id")
    changes = count_changelog(running_count(orders, "user_id", "path", ["line_no"]))
    return changes.select("path", "line_no", "add", "user_id", F.col("cnt").cast("bigint").alias("cnt"))


PAID_ORDERS_ABOVE_500_SQL = f"""WITH {VALID_ORDERS_SQL}
SELECT order_no, user_id, CAST(goods_money AS DOUBLE) AS goods_money FROM valid_orders
WHERE order_status = 1 AND goods_money > 500"""
