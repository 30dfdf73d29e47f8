"""Traffic, channel and seasonality reports on small made-up sessions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans.web import channels, seasonality, traffic

PAID = ("gsearch", "nonbrand")
GSEARCH, FORUM = "https://www.gsearch.example", "https://forum.example"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def sessions_of(spark, *rows):
    """Sessions numbered from 1: time, source, campaign, then device and referrer if given."""
    filled = [(i, *row, *("mobile", None)[len(row) - 3:]) for i, row in enumerate(rows, 1)]
    return spark.createDataFrame(
        filled, "website_session_id long, created_at string, utm_source string, utm_campaign string, "
                "device_type string, http_referer string").withColumn("created_at", F.col("created_at").cast("timestamp"))


def orders_of(spark, *session_ids):
    """One order of 50.00 for each session id."""
    return spark.createDataFrame(
        [(i, s, 1, 1, Decimal("50.00"), Decimal("20.00")) for i, s in enumerate(session_ids, 1)],
        "order_id long, website_session_id long, primary_product_id int, items_purchased int, "
        "price_usd decimal(12,2), cogs_usd decimal(12,2)")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_traffic_sources_keep_null_and_case_apart(spark):
    s = sessions_of(spark, ("2022-05-31 23:59:59", *PAID), ("2022-05-01", *PAID), ("2022-06-01", *PAID),
                    ("2022-05-02", "GSearch", "nonbrand"), *[("2022-05-03", None, None)] * 3)
    assert rows_of(traffic.top_traffic_sources(s)) == [
        (None, None, None, 3), ("gsearch", "nonbrand", None, 2), ("GSearch", "nonbrand", None, 1)]


def test_paid_conversion_counts_every_order_of_paid_sessions(spark):
    s = sessions_of(spark, ("2022-05-31", *PAID, "desktop"), ("2022-05-01", *PAID), ("2022-05-01", "gsearch", "brand"),
                    ("2022-06-01", *PAID), ("2022-05-01", None, None))
    o = orders_of(spark, 1, 1, 3, 4, 99)
    assert rows_of(traffic.paid_conversion_rate(s, o)) == [(2, 2, 1.0)]
    assert rows_of(traffic.paid_conversion_rate(s, o, end="2020-01-01")) == [(0, 0, None)]
    assert rows_of(traffic.conversion_by_device(s, o)) == [("desktop", 1, 2, 2.0), ("mobile", 1, 0, 0.0)]


def test_weeks_start_on_sunday(spark):
    s = sessions_of(spark, ("2022-01-01 10:00:00", *PAID), ("2022-01-02", *PAID), ("2022-01-08 23:59:59", *PAID),
                    ("2022-01-09", *PAID), ("2022-01-09", "bsearch", "nonbrand"))
    assert rows_of(traffic.weekly_paid_sessions(s)) == [
        (2022, 0, day("2022-01-01"), 1), (2022, 1, day("2022-01-02"), 2), (2022, 2, day("2022-01-09"), 1)]


def test_weekly_devices_leave_out_both_bounds(spark):
    s = sessions_of(spark, ("2022-04-15", *PAID), ("2022-04-15 00:00:01", *PAID), ("2022-04-16", *PAID, None),
                    ("2022-06-08 23:59:59", *PAID, "desktop"), ("2022-06-09", *PAID, "desktop"))
    assert rows_of(traffic.weekly_sessions_by_device(s)) == [
        (2022, 15, day("2022-04-15"), 0, 1), (2022, 23, day("2022-06-08"), 1, 0)]


def test_weekly_nonbrand_channels_include_both_bounds(spark):
    s = sessions_of(spark, ("2022-08-21 23:59:59", *PAID), ("2022-08-22", *PAID), ("2022-08-23", "bsearch", "nonbrand"),
                    ("2022-08-23", "socialbook", "nonbrand"), ("2022-08-23", "gsearch", "nonbrand "),
                    ("2022-11-29", "bsearch", "nonbrand"), ("2022-11-29 00:00:01", *PAID))
    assert rows_of(channels.weekly_nonbrand_channels(s)) == [
        (2022, 34, day("2022-08-22"), 2, 1, 1), (2022, 48, day("2022-11-29"), 1, 0, 1)]


def test_channel_shares_and_conversion(spark):
    s = sessions_of(spark, ("2022-09-01", *PAID), ("2022-09-01", *PAID, "desktop"), ("2022-09-01", *PAID, "desktop"),
                    ("2022-09-01", "bsearch", "nonbrand", None), ("2022-09-01", None, None))
    assert {*rows_of(channels.channel_device_share(s))} == {("gsearch", 3, 1, 33.33), ("bsearch", 1, 0, 0.0)}
    assert {*rows_of(channels.conversion_by_device_source(s, orders_of(spark, 2, 5)))} == {
        ("mobile", "gsearch", 1, 0, 0.0), ("desktop", "gsearch", 2, 1, 50.0), (None, "bsearch", 1, 0, 0.0)}


def test_portfolio_percent_is_null_without_a_base(spark):
    s = sessions_of(spark, ("2022-11-04", *PAID, "desktop"), ("2022-11-04", *PAID, "desktop"),
                    ("2022-11-05", "bsearch", "nonbrand", "desktop"), ("2022-11-05", "bsearch", "nonbrand"))
    assert rows_of(channels.channel_portfolio_trend(s)) == [
        (2022, 44, day("2022-11-04"), 4, 2, 1, 50.0, 0, 1, None)]


def test_first_matching_channel_rule_wins(spark):
    combinations = {
        (None, None, GSEARCH): "organic_search", (None, "brand", GSEARCH): "organic_search",
        ("gsearch", "brand", GSEARCH): "paid_brand", ("gsearch", "nonbrand", None): "paid_nonbrand",
        (None, None, None): "direct_type_in", (None, None, FORUM): None, ("socialbook", "pilot", None): None}
    s = sessions_of(spark, *[("2022-12-22", source, campaign, "mobile", referrer)
                             for source, campaign, referrer in [*combinations] * 2],
                    ("2022-12-23", "late", "late"))
    got = rows_of(channels.channel_classification(s))
    assert len(got) == len(combinations) and {r[1:]: r[0] for r in got} == combinations


def test_free_channels_as_percent_of_paid_ones(spark):
    s = sessions_of(spark, ("2022-01-05", None, None), *[("2022-12-01", *PAID)] * 4, ("2022-12-22", "gsearch", "brand"),
                    ("2022-12-02", None, None, "mobile", GSEARCH), *[("2022-12-03", None, None)] * 3,
                    ("2022-12-23", None, None))
    assert rows_of(channels.free_channel_trend(s)) == [
        (2022, 1, 0, 0, None, 0, None, 1, None), (2022, 12, 1, 4, 25.0, 1, 25.0, 3, 75.0)]


def test_seasons_pool_years(spark):
    s = sessions_of(spark, ("2021-03-05", None, None), ("2022-03-09", None, None), ("2022-03-10", *PAID),
                    ("2022-12-31 23:59:59", *PAID), ("2023-01-01", *PAID))
    assert rows_of(seasonality.monthly_seasonality(s, orders_of(spark, 1, 1, 4, 5))) == [
        (3, 3, 2, 66.67), (12, 1, 1, 100.0)]
    s = sessions_of(spark, ("2022-01-02", *PAID), ("2021-01-03", *PAID))
    assert rows_of(seasonality.weekly_seasonality(s, orders_of(spark, 2))) == [(1, day("2021-01-03"), 2, 1, 50.0)]


def test_hourly_mean_skips_days_without_sessions(spark):
    s = sessions_of(spark, *[(f"{d} 09:30:00", None, None) for d in
                             ("2022-09-19", "2022-09-19", "2022-09-26", "2022-09-18")],  # three Mondays and a Sunday
                    ("2022-10-03 10:00:00", None, None), ("2022-09-14 23:59:59", None, None))
    assert rows_of(seasonality.hour_weekday_pattern(s)) == [
        (9, 2.0, None, None, None, None, None, 1.0), (10, 1.0, None, None, None, None, None, None)]
