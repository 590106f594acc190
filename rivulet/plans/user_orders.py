"""Jobs joining user CSV rows with order lines: outer joins with explicit fill, and a skew-salted lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import full_user_rows, valid_orders
from rivulet.operators.joins import outer_join_filled, salted_join
from rivulet.plans.orders import VALID_ORDERS_SQL, order_lines
from rivulet.plans.users import FULL_USER_ROWS_SQL, user_lines, user_profiles

def _cancelled_orders(spark: SparkSession, root: str, status: int) -> DataFrame:
    orders = valid_orders(order_lines(spark, root))
    return orders.where(F.col("order_status") == status).select("user_id", "order_no")


def users_orders_outer(
    spark: SparkSession, root: str, how: str, max_age: int | None, status: int = 3
) -> DataFrame:
    """User rows outer-joined to orders of one status on uid = userId.

    The unmatched side's text columns become the four-letter string 'null'; values of matched rows are
    never replaced. The uid comes from the user side when present, else from the order.
    """
    users = full_user_rows(user_lines(spark, root))
    if max_age is not None:
        users = users.where(F.col("age") < max_age)
    users = users.select("uid", "career")
    orders = _cancelled_orders(spark, root, status)
    j = outer_join_filled(users, orders, "uid", "user_id", how)
    return j.select(
        F.coalesce(F.col("uid"), F.col("user_id")).alias("uid"),
        F.when(F.col("_left_present"), F.col("career")).otherwise(F.lit("null")).alias("career"),
        F.when(F.col("_right_present"), F.col("order_no")).otherwise(F.lit("null")).alias("order_no"),
    )


def users_left_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every user row, with its cancelled orders or 'null'."""
    return users_orders_outer(spark, root, "left", None)


def users_right_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every cancelled order, with the career of matching users under 30 or 'null'."""
    return users_orders_outer(spark, root, "right", 30)


def users_full_orders(spark: SparkSession, root: str) -> DataFrame:
    """Users under 30 and cancelled orders, full outer join; each unmatched side filled with 'null'."""
    return users_orders_outer(spark, root, "full", 30)


USERS_ORDERS_SQL_TEMPLATE = """WITH {users}, {orders},
u AS (SELECT uid, career FROM full_users {age_filter}),
o AS (SELECT user_id, order_no FROM valid_orders WHERE order_status = 3)
SELECT coalesce(u.uid, o.user_id) AS uid,
       CASE WHEN u.uid IS NULL THEN 'null' ELSE u.career END AS career,
       CASE WHEN o.user_id IS NULL THEN 'null' ELSE o.order_no END AS order_no
FROM u {join} JOIN o ON u.uid = o.user_id"""

USERS_LEFT_ORDERS_SQL = USERS_ORDERS_SQL_TEMPLATE.format(
    users=FULL_USER_ROWS_SQL, orders=VALID_ORDERS_SQL, age_filter="", join="LEFT"
)
USERS_RIGHT_ORDERS_SQL = USERS_ORDERS_SQL_TEMPLATE.format(
    users=FULL_USER_ROWS_SQL, orders=VALID_ORDERS_SQL, age_filter="WHERE age < 30", join="RIGHT"
)
USERS_FULL_ORDERS_SQL = USERS_ORDERS_SQL_TEMPLATE.format(
    users=FULL_USER_ROWS_SQL, orders=VALID_ORDERS_SQL, age_filter="WHERE age < 30", join="FULL"
)

ORDERS_WITH_CAREER_SQL = f"""WITH {FULL_USER_ROWS_SQL}, {VALID_ORDERS_SQL},
profiles AS (SELECT uid, career, city FROM full_users
             QUALIFY row_number() OVER (PARTITION BY uid ORDER BY path DESC, line_no DESC) = 1)
SELECT o.order_no, o.user_id, o.order_status, p.career, p.city
FROM valid_orders o LEFT JOIN profiles p ON o.user_id = p.uid"""


def orders_with_career(spark: SparkSession, root: str, rows_per_salt: int = 1_000_000) -> DataFrame:
    """Every valid order joined to its user's latest profile (career, city), nulls when none.

    One user holds about a tenth of the orders. Keys above 1% of the rows are dealt out over
    tasks of about ``rows_per_salt`` rows, with the profile row copied to each.
    """
    orders = valid_orders(order_lines(spark, root)).select("path", "line_no", "order_no", "user_id", "order_status")
    profiles = user_profiles(spark, root).select(
        F.col("uid").alias("user_id"), "career", "city"
    )
    joined = salted_join(orders, profiles, "user_id", "left", rows_per_salt, 0.01, ["path", "line_no"])
    return joined.select("order_no", "user_id", "order_status", "career", "city")
