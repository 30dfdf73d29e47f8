"""User-level reports on small made-up visits and orders, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.plans.web import channels, products, users
from shoplens.plans.web.facts import ITEMS, ORDERS, REFUNDS, SESSIONS, load


def visits(spark, *rows):
    """Sessions numbered from 1: user, time, then source, campaign and referrer if given."""
    filled = [(i, *row, *(None,) * (5 - len(row))) for i, row in enumerate(rows, 1)]
    schema = "website_session_id long, user_id long, created_at string, utm_source string, utm_campaign string, http_referer string"
    return spark.createDataFrame(filled, schema).withColumn("created_at", F.col("created_at").cast("timestamp"))


def purchases(spark, *rows):
    """Orders numbered from 1: session, user, price, cost and, if not 1, the primary product."""
    filled = [(i, s, u, Decimal(p), Decimal(c), *(product or (1,)), 1) for i, (s, u, p, c, *product) in enumerate(rows, 1)]
    return spark.createDataFrame(filled, "order_id long, website_session_id long, user_id long, price_usd decimal(12,2), "
                                         "cogs_usd decimal(12,2), primary_product_id int, items_purchased int")


def by_key(df, n=1):
    return {tuple(r)[:n] if n > 1 else r[0]: tuple(r)[n:] for r in df.collect()}


def test_lifetime_value(spark):
    s = visits(spark, (1, "2024-01-03 00:00:00"), (1, "2024-01-01 12:00:00"), (1, "2024-02-01"),
               (2, "2024-01-01"), (3, "2024-01-01"), (3, "2024-01-01"))
    o = purchases(spark, (1, 1, "50", "20"), (3, 1, "30", "10"), (99, 4, "10", "4"))
    r = spark.createDataFrame([(1, 11, Decimal("5")), (1, 11, Decimal("20")), (1, 12, Decimal("1")), (7, 13, Decimal("9"))],
                              "order_id long, order_item_id long, refund_amount_usd decimal(12,2)")
    assert by_key(users.user_lifetime_value(s, o, r)) == {
        1: (dt.datetime(2024, 1, 1, 12), 3, 1, 2, Decimal(80), Decimal(21), Decimal(29)),
        2: (dt.datetime(2024, 1, 1), 1, None, 0, None, None, None),
        3: (dt.datetime(2024, 1, 1), 2, 0, 0, None, None, None),
        4: (None, 0, None, 1, Decimal(10), Decimal(0), Decimal(6))}


def test_cohorts(spark):
    s = visits(spark, (1, "2023-12-31 23:59:59"), (1, "2024-02-01"), (1, "2024-02-29"), (2, "2023-12-01"),
               (3, "2024-02-10"))
    o = purchases(spark, (2, 1, "50", "20"), (2, 1, "30", "20"), (5, 3, "9", "4"), (77, 1, "1", "1"))
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    assert by_key(users.user_cohort_retention(s, o), 2) == {
        (december, 0): (2, 2, 1.0, 2, 0, None), (december, 2): (2, 1, 0.5, 2, 2, Decimal(80)),
        (february, 0): (1, 1, 1.0, 1, 1, Decimal(9))}


def test_first_and_last_channels_share_the_same_orders(spark):
    s = visits(spark, (1, "2024-01-02", "gsearch", "brand"), (1, "2024-01-01", "gsearch", "nonbrand"),
               (1, "2024-01-01"), (2, "2024-01-01", "socialbook", "pilot"), (3, "2024-01-01", "gsearch", "brand"))
    o = purchases(spark, (1, 1, "50", "20"), (1, 1, "30", "20"), (3, 1, "7", "1"), (4, 2, "5", "1"), (99, 3, "1", "1"))
    assert by_key(channels.order_channel_attribution(s, o)) == {
        "paid_nonbrand": (3, Decimal(87), 0, None), "paid_brand": (0, None, 2, Decimal(80)),
        "direct_type_in": (0, None, 1, Decimal(7)), None: (1, Decimal(5), 1, Decimal(5))}


def test_cross_sold_products(spark):
    o = purchases(spark, (1, 1, "50", "20"), (2, 1, "50", "20"), (3, 1, "50", "20"), (4, 1, "50", "20", 2))
    items = spark.createDataFrame(
        [(1, 1, 1, Decimal(50)), (1, 2, 0, Decimal(30)), (1, 2, 0, Decimal(30)), (1, 3, 0, Decimal(9)),
         (2, 1, 0, Decimal(50)), (4, 2, 1, Decimal(50)), (99, 3, 0, Decimal(9))],
        "order_id long, product_id int, is_primary_item int, price_usd decimal(12,2)")
    assert by_key(products.cross_sell_pairs(o, items), 2) == {
        (1, 2): (3, 1, 1 / 3, Decimal(60)), (1, 3): (3, 1, 1 / 3, Decimal(9)), (1, 1): (3, 1, 1 / 3, Decimal(50))}


def test_totals_add_up_over_whole_tables(spark, sf001):
    s, o, r, i = load(spark, sf001, SESSIONS, ORDERS, REFUNDS, ITEMS)
    revenue = o.agg(F.sum("price_usd")).first()[0]

    def total(df, *names):
        return tuple(df.agg(*[F.sum(n) for n in names]).first())

    assert total(users.user_lifetime_value(s, o, r), "sessions", "orders", "revenue_usd") == (s.count(), o.count(), revenue)
    assert total(users.user_cohort_retention(s, o), "sessions", "orders", "revenue_usd") == (s.count(), o.count(), revenue)
    assert total(channels.order_channel_attribution(s, o), "first_touch_orders", "last_touch_orders",
                 "first_touch_revenue_usd", "last_touch_revenue_usd") == (o.count(), o.count(), revenue, revenue)
    further = i.where("is_primary_item = 0").agg(F.sum("price_usd")).first()[0]
    assert total(products.cross_sell_pairs(o, i), "cross_sell_revenue_usd") == (further,)
