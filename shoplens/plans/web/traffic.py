"""Traffic source reports: where sessions come from and how paid search converts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio
from shoplens.plans.web.facts import (
    ORDERS, SESSIONS, SID, conversion_fact, is_paid_search, load, within, year_week,
)


def top_traffic_sources(sessions: DataFrame, end: str = "2022-06-01") -> DataFrame:
    """Sessions per (source, campaign, referrer) before ``end``, largest first.

    NULL is a group of its own and text is compared exactly ("GSearch" is not "gsearch").
    """
    return (sessions.filter(within("created_at", end=end))
            .groupBy("utm_source", "utm_campaign", "http_referer")
            .agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc("sessions"), "utm_source", "utm_campaign", "http_referer"))


def paid_conversion_rate(sessions: DataFrame, orders: DataFrame, end: str = "2022-06-01",
                         source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Paid sessions before ``end``, their orders (whenever placed) and the rate."""
    paid = sessions.filter(is_paid_search(source, campaign) & within("created_at", end=end))
    fact = conversion_fact(paid.select(SID), orders.select(SID, "order_id", "price_usd",
                                                           "cogs_usd", "items_purchased"))
    return (fact.agg(F.count(F.lit(1)).alias("sessions"),
                     F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
            .withColumn("session_to_order_cvr", ratio("orders", "sessions")))


def weekly_paid_sessions(sessions: DataFrame, end: str = "2022-06-01",
                         source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Paid sessions per (year, Sunday-start week), labelled with the first date seen."""
    return (sessions.filter(is_paid_search(source, campaign) & within("created_at", end=end))
            .groupBy(*year_week())
            .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
                 F.count(F.lit(1)).alias("sessions"))
            .orderBy("year", "week"))


def conversion_by_device(sessions: DataFrame, orders: DataFrame, end: str = "2022-06-01",
                         source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Paid sessions, orders and conversion rate per device type, best rate first."""
    paid = sessions.filter(is_paid_search(source, campaign) & within("created_at", end=end))
    fact = conversion_fact(paid.select(SID, "device_type"), orders)
    return (fact.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"))
            .withColumn("session_to_order_cvr", ratio("orders", "sessions"))
            .orderBy(F.desc("session_to_order_cvr"), "device_type"))


def weekly_sessions_by_device(sessions: DataFrame, after: str = "2022-04-15",
                              end: str = "2022-06-09", source: str = "gsearch",
                              campaign: str = "nonbrand") -> DataFrame:
    """Weekly paid sessions in desktop and mobile columns; both bounds exclusive."""
    return (sessions.filter(is_paid_search(source, campaign)
                            & within("created_at", after=after, end=end))
            .groupBy(*year_week())
            .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
                 F.count_if(F.col("device_type") == "desktop").alias("desktop_sessions"),
                 F.count_if(F.col("device_type") == "mobile").alias("mobile_sessions"))
            .orderBy("year", "week"))


def run_top_traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = load(spark, root, SESSIONS)
    return top_traffic_sources(sessions)


def run_paid_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    sessions, orders = load(spark, root, SESSIONS, ORDERS)
    return paid_conversion_rate(sessions, orders)


def run_weekly_paid_sessions(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = load(spark, root, SESSIONS)
    return weekly_paid_sessions(sessions)


def run_conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    sessions, orders = load(spark, root, SESSIONS, ORDERS)
    return conversion_by_device(sessions, orders)


def run_weekly_sessions_by_device(spark: SparkSession, root: str) -> DataFrame:
    (sessions,) = load(spark, root, SESSIONS)
    return weekly_sessions_by_device(sessions)
