"""Seasonality: conversion by month and week of the year, and sessions by hour and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import sunday_week
from shoplens.functions.numbers import floor_div, pct
from shoplens.plans.web.facts import (
    ORDERS, SESSIONS, SID, conversion_fact, load, pct_sql, within,
)

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def monthly_seasonality(sessions: DataFrame, orders: DataFrame, end: str = "2023-01-01") -> DataFrame:
    """Sessions, orders and conversion percent per calendar month number, years pooled."""
    fact = conversion_fact(sessions.filter(within("created_at", end=end)).select(SID, "created_at"),
                           orders)
    return (fact.groupBy(F.month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"))
            .withColumn("cvr_pct", pct("orders", "sessions"))
            .orderBy("month"))


MONTHLY_SEASONALITY_SQL = f"""
SELECT month(s.created_at)::INT AS month, COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS cvr_pct
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY 1
"""


def weekly_seasonality(sessions: DataFrame, orders: DataFrame, end: str = "2023-01-01") -> DataFrame:
    """Sessions, orders and conversion percent per Sunday-start week number, years pooled."""
    fact = conversion_fact(sessions.filter(within("created_at", end=end)).select(SID, "created_at"),
                           orders)
    return (fact.groupBy(sunday_week("created_at").alias("week"))
            .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
                 F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"))
            .withColumn("cvr_pct", pct("orders", "sessions"))
            .orderBy("week"))


WEEKLY_SEASONALITY_SQL = f"""
SELECT strftime(s.created_at, '%U')::INT AS week, MIN(s.created_at::DATE) AS week_start_date,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS cvr_pct
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY 1
"""


def hour_weekday_pattern(sessions: DataFrame, start: str = "2022-09-15",
                         last: str = "2022-11-15") -> DataFrame:
    """Mean sessions per hour of day for each weekday (Monday first), over the dates of
    that weekday with at least one session in the hour, rounded half up to whole numbers."""
    per_hour = (sessions.filter(within("created_at", start=start, last=last))
                .groupBy(F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("wd", F.weekday("day")))
    aggs = []
    for i, name in enumerate(WEEKDAYS):
        hit = F.col("wd") == i
        aggs += [F.sum(F.when(hit, F.col("n"))).alias(f"{name}_n"),
                 F.count_if(hit).alias(f"{name}_days")]
    out = per_hour.groupBy("hour").agg(*aggs)
    means = [F.when(F.col(f"{d}_days") > 0,
                    floor_div(F.col(f"{d}_n") * 2 + F.col(f"{d}_days"), F.col(f"{d}_days") * 2)
                    .cast("double")).alias(d) for d in WEEKDAYS]
    return out.select(F.col("hour").cast("int").alias("hour"), *means).orderBy("hour")


def _mean_sql(isodow: int, name: str) -> str:
    s = f"SUM(n) FILTER (WHERE wd = {isodow})"
    c = f"COUNT(*) FILTER (WHERE wd = {isodow})"
    return f"CASE WHEN {c} = 0 THEN NULL ELSE ((2 * {s} + {c}) // (2 * {c}))::DOUBLE END AS {name}"


HOUR_WEEKDAY_PATTERN_SQL = f"""
WITH d AS (
  SELECT created_at::DATE AS day, hour(created_at) AS hour, isodow(created_at) AS wd,
         COUNT(DISTINCT website_session_id) AS n
  FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMPTZ '2022-09-15 00:00:00+00' AND TIMESTAMPTZ '2022-11-15 00:00:00+00'
  GROUP BY 1, 2, 3
)
SELECT hour::INT AS hour, {', '.join(_mean_sql(i + 1, d) for i, d in enumerate(WEEKDAYS))}
FROM d GROUP BY 1
"""


def run_monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return monthly_seasonality(s, o)


def run_weekly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return weekly_seasonality(s, o)


def run_hour_weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return hour_weekday_pattern(s)
