"""Reports on users over all their visits: lifetime value and retention by month of first visit.

A user's sessions and orders are reduced to few rows before users are joined, so one user
with a large share of all visits does not land in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio
from shoplens.plans.web.facts import ORDERS, REFUNDS, SESSIONS, SID, conversion_fact, load

DAY = 86_400_000_000


def first_two_visits(sessions: DataFrame) -> DataFrame:
    """Per user, the time of the earliest session and the whole 24-hour days until the next.

    Spark keeps only the two earliest sessions of each user before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("created_at"))
    first, second = F.min("created_at"), F.max("created_at")
    days = F.floor((F.unix_micros(second) - F.unix_micros(first)) / DAY).cast("int")
    return (sessions.select("user_id", "created_at", place.alias("place")).where("place <= 2")
            .groupBy("user_id").agg(first.alias("first_session_at"),
                                    F.when(F.count("*") == 2, days).alias("days_to_return")))


def refunds_by_order(refunds: DataFrame) -> DataFrame:
    """Refunded amount per order; an item with several refunds counts once, at its largest."""
    items = refunds.groupBy("order_id", "order_item_id").agg(F.max("refund_amount_usd").alias("refunded"))
    return items.groupBy("order_id").agg(F.sum("refunded").alias("refunded"))


def user_lifetime_value(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per user seen in sessions or orders: visits, days until the second visit,
    orders, revenue, refunds and the margin left after refunds.

    Amounts are NULL for users without orders. Refunds count whatever their date.
    """
    visits = sessions.groupBy("user_id").agg(F.count("*").alias("sessions")).join(first_two_visits(sessions), "user_id")
    bought = (orders.join(refunds_by_order(refunds), "order_id", "left").groupBy("user_id")
              .agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue_usd"),
                   F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(22,2)").alias("refunded_usd"),
                   F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin")))
    return visits.join(bought, "user_id", "full").select(
        "user_id", "first_session_at", F.coalesce("sessions", F.lit(0)).alias("sessions"), "days_to_return",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.col("revenue_usd").cast("decimal(22,2)").alias("revenue_usd"),
        "refunded_usd", (F.col("margin") - F.col("refunded_usd")).cast("decimal(24,2)").alias("net_margin_usd"))


def user_cohort_retention(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Users grouped by the month of their first session and followed over the months after.

    One row per first month and later month with visits: how many users came back, their
    share of the cohort, and their sessions, orders and revenue. Orders belong to the month
    of their session.
    """
    visits = conversion_fact(sessions.select(SID, "user_id", "created_at"), orders)
    month = F.trunc("created_at", "month").alias("month")
    active = visits.groupBy("user_id", month).agg(F.count("*").alias("sessions"), F.sum("orders").alias("orders"),
                                                  F.sum("revenue_usd").alias("revenue_usd"))
    # A user is active in each month once, and always in the first one.
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    months = active.withColumn("cohort_month", cohort).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count("*").alias("active_users"), F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"),
        F.sum("revenue_usd").cast("decimal(22,2)").alias("revenue_usd"))
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (months.withColumn("cohort_users", users)
            .select("cohort_month", "months_since", "cohort_users", "active_users",
                    ratio("active_users", "cohort_users").alias("retention_rate"), "sessions", "orders", "revenue_usd"))


def run_user_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return user_lifetime_value(*load(spark, root, SESSIONS, ORDERS, REFUNDS))


def run_user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return user_cohort_retention(*load(spark, root, SESSIONS, ORDERS))
