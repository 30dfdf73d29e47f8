"""Visits that filled a cart and left, for offers that win the users back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.skew import salted_join
from shoplens.plans.web.facts import ORDERS, PAGEVIEWS, PVID, SESSIONS, SID, load

CART = "/cart"
PRODUCT_PAGES = ("/the-original-mr-fuzzy", "/the-forever-love-bear", "/the-cozy-sloth", "/the-pocket-otter")
DAY = 86_400_000_000


def next_orders(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cart (a session with ``user_id`` and ``carted_at``), the user's next order after it.

    A user's carts and orders are compared within a day; later days are represented by their
    first order. So a user with very many visits is spread over tasks by day.
    """
    order = F.struct("created_at", "order_id")
    events = carts.select(SID, "user_id", F.col("carted_at").alias("at"), F.lit(None).cast(
        "struct<created_at: timestamp, order_id: bigint>").alias("order")).union(
        orders.select(F.lit(None).cast("long"), "user_id", "created_at", order))
    events = events.withColumn("micros", F.unix_micros("at")).withColumn("day", F.floor(F.col("micros") / DAY))
    later_today = Window.partitionBy("user_id", "day").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("user_id", "day").agg(F.min("order").alias("first"))
            .select("user_id", "day", F.min("first").over(later_days).alias("after_today")))
    today = events.withColumn("today", F.min("order").over(later_today)).where(F.col(SID).isNotNull())
    return today.join(days, ["user_id", "day"]).select(
        SID, F.coalesce("today", "after_today")["order_id"].alias("next_order_id"))


def abandoned_carts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session that viewed the cart and has no order.

    ``carted_at`` is the time of its last cart view, ``product_page`` the last product page
    before that view, ``last_page`` where the session ended, and ``next_order_id`` the user's
    first order since, if any. Views are ordered by id.
    """
    in_cart = F.when(F.col("pageview_url") == CART, F.col(PVID))
    ends = pageviews.groupBy(SID).agg(
        F.max(in_cart).alias("cart_id"), F.max_by("created_at", in_cart).alias("carted_at"),
        F.max_by("pageview_url", PVID).alias("last_page")).where("cart_id IS NOT NULL")
    carts = sessions.select(SID, "user_id").join(ends, SID).join(orders, SID, "left_anti")
    shown = salted_join(pageviews.where(F.col("pageview_url").isin(*PRODUCT_PAGES)).select(SID, PVID, "pageview_url"),
                        carts.select(SID, "cart_id"), [SID], [PVID], F.col(f"b.{PVID}") < F.col("s.cart_id"))
    products = shown.groupBy(SID).agg(F.max_by("pageview_url", PVID).alias("product_page"))
    return (carts.join(products, SID, "left").join(next_orders(carts, orders), SID)
            .select(SID, "user_id", "carted_at", "product_page", "last_page", "next_order_id"))


ABANDONED_CARTS_SQL = """
WITH cart AS (
  SELECT website_session_id, MAX(website_pageview_id) AS cart_id FROM website_pageviews
  WHERE pageview_url = '/cart' AND website_session_id NOT IN (SELECT website_session_id FROM web_orders)
  GROUP BY 1
)
SELECT s.website_session_id, s.user_id, c.created_at AS carted_at,
  (SELECT MAX_BY(p.pageview_url, p.website_pageview_id) FROM website_pageviews p
   WHERE p.website_session_id = s.website_session_id AND p.website_pageview_id < cart_id
     AND p.pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear', '/the-cozy-sloth', '/the-pocket-otter')
  ) AS product_page,
  (SELECT MAX_BY(p.pageview_url, p.website_pageview_id) FROM website_pageviews p
   WHERE p.website_session_id = s.website_session_id) AS last_page,
  (SELECT MIN_BY(o.order_id, (o.created_at, o.order_id)) FROM web_orders o
   WHERE o.user_id = s.user_id AND o.created_at > c.created_at) AS next_order_id
FROM cart JOIN website_sessions s USING (website_session_id)
JOIN website_pageviews c ON c.website_pageview_id = cart_id
"""


def run_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return abandoned_carts(*load(spark, root, SESSIONS, PAGEVIEWS, ORDERS))
