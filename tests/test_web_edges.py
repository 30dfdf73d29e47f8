"""Web report semantics on small made-up sessions: bounces, funnels, repeat views,
refunds and segments without orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.plans.web.pages import conversion_funnel, home_bounce_rate, session_funnel_flags
from shoplens.plans.web.products import cross_sell_impact, product_funnel, product_launch_trend, product_refund_rates

T0 = dt.datetime(2023, 1, 10, 9, 0)
SESSION_SCHEMA = ("website_session_id long, created_at timestamp, utm_source string, utm_campaign string, "
                  "device_type string, http_referer string")
PV_SCHEMA = "website_pageview_id long, created_at timestamp, website_session_id long, pageview_url string"
ORDER_SCHEMA = ("order_id long, created_at timestamp, website_session_id long, primary_product_id int, "
                "items_purchased int, price_usd decimal(12,2), cogs_usd decimal(12,2)")


def _pv(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), s, u) for i, s, u in rows], PV_SCHEMA)


def test_bounce_counts_sessions_that_viewed_home_anywhere(spark):
    sessions = spark.createDataFrame([(1, T0, None, None, "desktop", None), (2, T0, None, None, "mobile", None)],
                                     SESSION_SCHEMA)
    pv = _pv(spark, [(1, 1, "/home"), (2, 2, "/products"), (3, 2, "/home")])
    row = home_bounce_rate(sessions, pv, end="2023-02-01").first()
    assert (row.sessions, row.bounced_sessions, row.bounce_rate) == (2, 1, 0.5)


def test_cart_before_product_counts_in_site_funnel_not_product_funnel(spark):
    sessions = spark.createDataFrame([(1, T0, "gsearch", "nonbrand", "desktop", None)], SESSION_SCHEMA)
    pv = _pv(spark, [(1, 1, "/products"), (2, 1, "/cart"), (3, 1, "/the-original-mr-fuzzy")])
    flags = session_funnel_flags(sessions, pv, start="2023-01-01", last="2023-02-01")
    funnel = conversion_funnel(flags).first()
    assert funnel.to_cart == 1 and funnel.to_mrfuzzy == 1
    pf = product_funnel(pv, start="2023-01-01", last="2023-02-01").first()
    assert pf.sessions == 1 and pf.to_cart == 0


def test_repeat_cart_views_do_not_multiply_orders(spark):
    pv = _pv(spark, [(1, 1, "/cart"), (2, 1, "/cart"), (3, 1, "/shipping")])
    orders = spark.createDataFrame([(9, T0, 1, 1, 1, Decimal("50.00"), Decimal("20.00"))], ORDER_SCHEMA)
    row = cross_sell_impact(pv, orders, start="2023-01-01", last="2023-02-01", cutover="2023-01-05").first()
    assert (row.time_period, row.cart_sessions, row.click_throughs, row.orders_placed) == ("Post_Cross_Sell", 1, 1, 1)
    assert row.revenue_usd == Decimal("50.00") and row.aov == 50.0


def test_segment_without_orders_has_zero_orders_and_null_revenue(spark):
    sessions = spark.createDataFrame([(1, T0, None, None, "desktop", None)], SESSION_SCHEMA)
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    row = product_launch_trend(sessions, orders, start="2023-01-01", last="2023-02-01").first()
    assert (row.sessions, row.orders, row.cvr_pct, row.revenue_per_session) == (1, 0, 0.0, None)
    assert row.product_one_orders == 0


def test_item_with_two_refund_rows_counts_once(spark):
    items = spark.createDataFrame([(1, T0, 1), (2, T0, 1)], "order_item_id long, created_at timestamp, product_id int")
    refunds = spark.createDataFrame([(1,), (1,)], "order_item_id long")
    row = product_refund_rates(items, refunds, end="2024-01-01").first()
    assert (row.p1_items, row.p1_refund_rate, row.p2_items, row.p2_refund_rate) == (2, 0.5, 0, None)


def test_entry_page_follows_pageview_ids_not_times(spark):
    from shoplens.plans.web.pages import top_entry_pages
    # made-up views: the second view was recorded 30 s earlier than the first
    pv = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=30), 1, "/products"), (2, T0, 1, "/home"),
                                (3, T0, 2, "/home")], PV_SCHEMA)
    got = {r.landing_page: r.sessions for r in top_entry_pages(pv, end="2023-02-01").collect()}
    assert got == {"/products": 1, "/home": 1}


def test_session_seeing_both_landing_pages_counts_under_both(spark):
    from shoplens.plans.web.pages import landing_bounce_test
    sessions = spark.createDataFrame([(1, T0, "gsearch", "nonbrand", "desktop", None),
                                      (2, T0, "gsearch", "nonbrand", "mobile", None),
                                      (3, T0, "gsearch", "brand", "mobile", None)], SESSION_SCHEMA)
    pv = _pv(spark, [(1, 1, "/home"), (2, 1, "/lander-1"), (3, 2, "/lander-1"), (4, 3, "/home")])
    got = {r.landing_page: (r.sessions, r.bounced_sessions)
           for r in landing_bounce_test(sessions, pv, start="2023-01-01", last="2023-02-01").collect()}
    assert got == {"/home": (1, 0), "/lander-1": (2, 1)}
