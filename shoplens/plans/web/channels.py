"""Channel portfolio reports: search engines, devices, and free versus paid channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import pct
from shoplens.plans.web.facts import (
    ORDERS, SESSIONS, SID, conversion_fact, is_nonbrand_search, load, within, year_month,
    year_week,
)

# Referrers of the two search engines whose unpaid traffic counts as organic search.
SEARCH_REFERRERS: tuple[str, ...] = ("https://www.gsearch.example", "https://www.bsearch.example")


def weekly_nonbrand_channels(sessions: DataFrame, start: str = "2022-08-22",
                             last: str = "2022-11-29") -> DataFrame:
    """Weekly nonbrand paid sessions in total and per search engine."""
    src = F.col("utm_source")
    return (sessions.filter(is_nonbrand_search() & within("created_at", start=start, last=last))
            .groupBy(*year_week())
            .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
                 F.count(F.lit(1)).alias("total_sessions"),
                 F.count_if(src == "gsearch").alias("gsearch_sessions"),
                 F.count_if(src == "bsearch").alias("bsearch_sessions"))
            .orderBy("year", "week"))


def channel_device_share(sessions: DataFrame, start: str = "2022-08-22", last: str = "2022-11-30",
                         device: str = "mobile") -> DataFrame:
    """Sessions, sessions on ``device`` and their percent per nonbrand search source."""
    return (sessions.filter(is_nonbrand_search() & within("created_at", start=start, last=last))
            .groupBy("utm_source")
            .agg(F.count(F.lit(1)).alias("total_sessions"),
                 F.count_if(F.col("device_type") == device).alias(f"{device}_sessions"))
            .withColumn(f"{device}_pct", pct(f"{device}_sessions", "total_sessions")))


def conversion_by_device_source(sessions: DataFrame, orders: DataFrame, start: str = "2022-08-22",
                                last: str = "2022-09-18") -> DataFrame:
    """Nonbrand sessions, orders and conversion percent per (device, search source)."""
    fact = conversion_fact(
        sessions.filter(is_nonbrand_search() & within("created_at", start=start, last=last))
        .select(SID, "device_type", "utm_source"), orders)
    return (fact.groupBy("device_type", "utm_source")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"))
            .withColumn("cvr_pct", pct("orders", "sessions")))


def channel_portfolio_trend(sessions: DataFrame, start: str = "2022-11-04",
                            last: str = "2022-12-22") -> DataFrame:
    """Weekly nonbrand sessions per search source and device, with the second source as a
    percent of the first on each device."""
    src, dev = F.col("utm_source"), F.col("device_type")
    return (sessions.filter(is_nonbrand_search() & within("created_at", start=start, last=last))
            .groupBy(*year_week())
            .agg(F.min(F.to_date("created_at")).alias("week_start_date"),
                 F.count(F.lit(1)).alias("total_sessions"),
                 F.count_if((src == "gsearch") & (dev == "desktop")).alias("gd_sessions"),
                 F.count_if((src == "bsearch") & (dev == "desktop")).alias("bd_sessions"),
                 F.count_if((src == "gsearch") & (dev == "mobile")).alias("gm_sessions"),
                 F.count_if((src == "bsearch") & (dev == "mobile")).alias("bm_sessions"))
            .select("year", "week", "week_start_date", "total_sessions", "gd_sessions",
                    "bd_sessions", pct("bd_sessions", "gd_sessions").alias("bd_pct_of_gd"),
                    "gm_sessions", "bm_sessions",
                    pct("bm_sessions", "gm_sessions").alias("bm_pct_of_gm"))
            .orderBy("year", "week"))


def channel_group(search_referrers: Sequence[str] = SEARCH_REFERRERS) -> Column:
    """Channel of a session, first matching rule: organic search (no source, a listed
    search referrer), paid brand, paid nonbrand, direct type-in (no source, no referrer);
    otherwise NULL. Matching is exact."""
    src, camp, ref = F.col("utm_source"), F.col("utm_campaign"), F.col("http_referer")
    return (F.when(src.isNull() & ref.isin(list(search_referrers)), "organic_search")
            .when(camp == "brand", "paid_brand")
            .when(camp == "nonbrand", "paid_nonbrand")
            .when(src.isNull() & ref.isNull(), "direct_type_in"))


def channel_classification(sessions: DataFrame, end: str = "2022-12-23",
                           search_referrers: Sequence[str] = SEARCH_REFERRERS) -> DataFrame:
    """Distinct (channel group, source, campaign, referrer) combinations before ``end``."""
    return (sessions.filter(within("created_at", end=end))
            .select(channel_group(search_referrers).alias("channel_group"),
                    "utm_source", "utm_campaign", "http_referer")
            .distinct())


def order_channel_attribution(sessions: DataFrame, orders: DataFrame,
                              search_referrers: Sequence[str] = SEARCH_REFERRERS) -> DataFrame:
    """Orders and revenue credited to the channel of each user's first visit, and to that of
    the visit that ordered.

    One row per channel with credit; sessions that no channel rule covers form the NULL
    channel. Orders without a known session are left out. Orders are summed per user before
    they meet the first visits, so the joins are one-to-one.
    """
    visits = sessions.select(SID, "user_id", "created_at", channel_group(search_referrers).alias("channel_group"))
    credit = orders.groupBy(SID).agg(F.count("*").alias("orders"), F.sum("price_usd").alias("revenue_usd"))
    last = visits.join(credit, SID).select("user_id", "channel_group", "orders", "revenue_usd")
    first = visits.groupBy("user_id").agg(
        F.min_by("channel_group", F.struct("created_at", SID)).alias("channel_group"))
    buyers = last.groupBy("user_id").agg(F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"))

    def touches(df: DataFrame, touch: str) -> DataFrame:
        return df.select("channel_group", F.lit(touch).alias("touch"), "orders", "revenue_usd")

    def total(touch: str, amount: str) -> Column:
        return F.sum(F.when(F.col("touch") == touch, F.col(amount)))

    columns = [column for touch in ("first", "last") for column in (
        F.coalesce(total(touch, "orders"), F.lit(0)).alias(f"{touch}_touch_orders"),
        total(touch, "revenue_usd").cast("decimal(22,2)").alias(f"{touch}_touch_revenue_usd"))]
    return touches(first.join(buyers, "user_id"), "first").union(touches(last, "last")).groupBy("channel_group").agg(*columns)


def free_channel_trend(sessions: DataFrame, end: str = "2022-12-23",
                       search_referrers: Sequence[str] = SEARCH_REFERRERS) -> DataFrame:
    """Monthly sessions per channel group, with brand, organic and direct traffic as
    percents of paid nonbrand traffic."""
    g = F.col("channel_group")
    counted = (sessions.filter(within("created_at", end=end))
               .select(*year_month(), channel_group(search_referrers).alias("channel_group"))
               .groupBy("year", "month")
               .agg(F.count_if(g == "paid_brand").alias("paid_brand"),
                    F.count_if(g == "paid_nonbrand").alias("paid_nonbrand"),
                    F.count_if(g == "organic_search").alias("organic_search"),
                    F.count_if(g == "direct_type_in").alias("direct")))
    return (counted.select(
        "year", "month", "paid_brand", "paid_nonbrand",
        pct("paid_brand", "paid_nonbrand").alias("brand_pct_of_nonbrand"),
        "organic_search", pct("organic_search", "paid_nonbrand").alias("organic_pct_of_nonbrand"),
        "direct", pct("direct", "paid_nonbrand").alias("direct_pct_of_nonbrand"))
        .orderBy("year", "month"))


def run_weekly_nonbrand_channels(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return weekly_nonbrand_channels(s)


def run_channel_device_share(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return channel_device_share(s)


def run_conversion_by_device_source(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return conversion_by_device_source(s, o)


def run_channel_portfolio_trend(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return channel_portfolio_trend(s)


def run_channel_classification(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return channel_classification(s)


def run_free_channel_trend(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return free_channel_trend(s)


def run_order_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    return order_channel_attribution(*load(spark, root, SESSIONS, ORDERS))
