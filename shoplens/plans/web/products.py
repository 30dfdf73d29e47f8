"""Product reports: sales, launches, product pathing and funnels, cross-sell, portfolio
expansion and refund rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import label_period
from shoplens.functions.numbers import pct, ratio, round_half_up_2
from shoplens.operators.clickstream import next_pageview, views_since
from shoplens.plans.web.facts import (
    ITEMS, ORDERS, PAGEVIEWS, PVID, REFUNDS, SESSIONS, SID, conversion_fact, load,
    order_facts, pct_sql, within, year_month,
)

PRODUCT_PAGES: tuple[str, ...] = ("/the-original-mr-fuzzy", "/the-forever-love-bear")


def monthly_sales(orders: DataFrame, last: str = "2023-01-04") -> DataFrame:
    """Orders, revenue and margin per (year, month) of order time up to ``last``."""
    return (orders.filter(within("created_at", last=last))
            .groupBy(*year_month())
            .agg(F.count(F.lit(1)).alias("number_of_sales"),
                 F.sum("price_usd").alias("total_revenue"),
                 F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("total_margin"))
            .orderBy("year", "month"))


MONTHLY_SALES_SQL = """
SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
       COUNT(DISTINCT order_id) AS number_of_sales, SUM(price_usd) AS total_revenue,
       SUM(price_usd - cogs_usd) AS total_margin
FROM web_orders WHERE created_at <= TIMESTAMPTZ '2023-01-04 00:00:00+00'
GROUP BY 1, 2
"""

# Primary products tracked by the launch report and the column each one gets.
LAUNCH_PRODUCTS: tuple[tuple[int, str], ...] = ((1, "product_one_orders"), (2, "product_two_orders"))


def product_launch_trend(sessions: DataFrame, orders: DataFrame, start: str = "2022-04-01",
                         last: str = "2023-04-01",
                         products: Sequence[tuple[int, str]] = LAUNCH_PRODUCTS) -> DataFrame:
    """Monthly sessions, orders, conversion percent, revenue per session and orders per
    primary product, by session month."""
    fact = conversion_fact(sessions.filter(within("created_at", start=start, last=last))
                           .select(SID, "created_at"), orders, [p for p, _ in products])
    out = (fact.groupBy(*year_month())
           .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"),
                F.sum("revenue_usd").alias("revenue"),
                *[F.sum(f"product_{p}_orders").cast("long").alias(name) for p, name in products]))
    return (out.select("year", "month", "sessions", "orders",
                       pct("orders", "sessions").alias("cvr_pct"),
                       round_half_up_2("revenue", "sessions").alias("revenue_per_session"),
                       *[name for _, name in products])
            .orderBy("year", "month"))


PRODUCT_LAUNCH_TREND_SQL = f"""
SELECT year(s.created_at)::INT AS year, month(s.created_at)::INT AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS cvr_pct,
       CASE WHEN SUM(o.price_usd) IS NULL THEN NULL
            ELSE ((2 * (SUM(o.price_usd) * 100)::BIGINT + COUNT(DISTINCT s.website_session_id))
                  // (2 * COUNT(DISTINCT s.website_session_id)))::DOUBLE / 100 END
         AS revenue_per_session,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS product_one_orders,
       COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS product_two_orders
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at BETWEEN TIMESTAMPTZ '2022-04-01 00:00:00+00' AND TIMESTAMPTZ '2023-04-01 00:00:00+00'
GROUP BY 1, 2
"""

# Product pages followed by the pathing report and the column stem each one gets.
PATHING_TARGETS: tuple[tuple[str, str], ...] = (
    ("/the-original-mr-fuzzy", "mrfuzzy"), ("/the-forever-love-bear", "lovebear"))


def product_pathing(pageviews: DataFrame, start: str = "2022-10-06", last: str = "2023-04-06",
                    cutover: str = "2023-01-06", anchor: str = "/products",
                    labels: tuple[str, str] = ("Pre_Product_2", "Post_Product_2"),
                    targets: Sequence[tuple[str, str]] = PATHING_TARGETS) -> DataFrame:
    """Before and after a launch: sessions on the product list, how many went on, and to
    which product page (the page right after the session's first list view)."""
    anchors = (pageviews.filter((F.col("pageview_url") == anchor)
                                & within("created_at", start=start, last=last))
               .groupBy(label_period("created_at", cutover, *labels).alias("time_period"), SID)
               .agg(F.min(PVID).alias("anchor_id")))
    nxt = next_pageview(pageviews, anchors, keys=["time_period"])
    aggs = [F.count(F.lit(1)).alias("sessions"),
            F.count("next_pageview_id").alias("w_next_page")]
    aggs += [F.count_if(F.col("next_pageview_url") == url).alias(f"to_{stem}") for url, stem in targets]
    out = nxt.groupBy("time_period").agg(*aggs)
    cols = ["time_period", "sessions", "w_next_page",
            ratio("w_next_page", "sessions").alias("pct_w_next_page")]
    for _, stem in targets:
        cols += [f"to_{stem}", pct(f"to_{stem}", "sessions").alias(f"pct_to_{stem}")]
    return out.select(*cols)


PRODUCT_PATHING_SQL = f"""
WITH a AS (
  SELECT CASE WHEN created_at < TIMESTAMPTZ '2023-01-06 00:00:00+00' THEN 'Pre_Product_2'
              ELSE 'Post_Product_2' END AS time_period,
         website_session_id, MIN(website_pageview_id) AS aid
  FROM website_pageviews
  WHERE pageview_url = '/products'
    AND created_at BETWEEN TIMESTAMPTZ '2022-10-06 00:00:00+00' AND TIMESTAMPTZ '2023-04-06 00:00:00+00'
  GROUP BY 1, 2
), n AS (
  SELECT a.time_period, a.website_session_id, MIN(p.website_pageview_id) AS nid
  FROM a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.aid
  GROUP BY 1, 2
), u AS (
  SELECT n.*, p.pageview_url FROM n LEFT JOIN website_pageviews p ON p.website_pageview_id = n.nid
)
SELECT time_period, COUNT(*) AS sessions, COUNT(nid) AS w_next_page,
       COUNT(nid)::DOUBLE / COUNT(*) AS pct_w_next_page,
       COUNT(*) FILTER (WHERE pageview_url = '/the-original-mr-fuzzy') AS to_mrfuzzy,
       {pct_sql("COUNT(*) FILTER (WHERE pageview_url = '/the-original-mr-fuzzy')", 'COUNT(*)')}
         AS pct_to_mrfuzzy,
       COUNT(*) FILTER (WHERE pageview_url = '/the-forever-love-bear') AS to_lovebear,
       {pct_sql("COUNT(*) FILTER (WHERE pageview_url = '/the-forever-love-bear')", 'COUNT(*)')}
         AS pct_to_lovebear
FROM u GROUP BY 1
"""


def pages_after_product(pageviews: DataFrame, anchors: Sequence[str] = PRODUCT_PAGES,
                        start: str = "2023-01-06", last: str = "2023-04-10") -> DataFrame:
    """Distinct URLs viewed later in a session than a product-page view in [start, last],
    plus one NULL row if some product view was its session's last pageview.

    A URL follows some anchor view exactly when the session's highest id of that URL is
    above its lowest anchor id, so both sides reduce to session-grain aggregates.
    """
    anchor_views = (pageviews.filter(F.col("pageview_url").isin(list(anchors))
                                     & within("created_at", start=start, last=last))
                    .groupBy(SID).agg(F.min(PVID).alias("first_anchor"),
                                      F.max(PVID).alias("last_anchor")))
    per_url = views_since(pageviews, anchor_views, "first_anchor").groupBy(SID, "pageview_url").agg(F.max(PVID).alias("last_view"))
    later = (per_url.join(anchor_views, SID)
             .filter(F.col("last_view") > F.col("first_anchor"))
             .select("pageview_url"))
    last_view = per_url.groupBy(SID).agg(F.max("last_view").alias("last_pageview_id"))
    exits = (anchor_views.join(last_view, SID)
             .filter(F.col("last_anchor") >= F.col("last_pageview_id"))
             .select(F.lit(None).cast("string").alias("pageview_url")))
    return later.unionByName(exits).distinct()


PAGES_AFTER_PRODUCT_SQL = """
WITH a AS (
  SELECT website_session_id, website_pageview_id FROM website_pageviews
  WHERE pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
    AND created_at BETWEEN TIMESTAMPTZ '2023-01-06 00:00:00+00' AND TIMESTAMPTZ '2023-04-10 00:00:00+00'
), j AS (
  SELECT a.website_pageview_id AS aid, p.pageview_url, p.website_pageview_id AS pid
  FROM a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.website_pageview_id
)
SELECT pageview_url FROM j WHERE pid IS NOT NULL
UNION
SELECT NULL FROM j WHERE pid IS NULL
"""

# Steps of the product funnel and the count column each one gets.
PRODUCT_FUNNEL_STEPS: tuple[tuple[str, str], ...] = (
    ("/cart", "to_cart"), ("/shipping", "to_shipping"), ("/billing-2", "to_billing"),
    ("/thank-you-for-your-order", "to_thankyou"))
PRODUCT_FUNNEL_RATES: tuple[str, ...] = (
    "cart_click_rate", "shipping_click_rate", "billing_click_rate", "thankyou_click_rate")


def product_funnel(pageviews: DataFrame, anchors: Sequence[str] = PRODUCT_PAGES,
                   start: str = "2023-01-06", last: str = "2023-04-10",
                   steps: Sequence[tuple[str, str]] = PRODUCT_FUNNEL_STEPS) -> DataFrame:
    """Per product page viewed in [start, last]: sessions that later reached each step,
    and step-to-step click percents. Steps count when viewed after some view of the
    product, in any order among themselves."""
    seen = (pageviews.filter(F.col("pageview_url").isin(list(anchors))
                             & within("created_at", start=start, last=last))
            .groupBy(SID, F.col("pageview_url").alias("product_seen"))
            .agg(F.min(PVID).alias("anchor_id")))
    step_last = (views_since(pageviews, seen, "anchor_id").filter(F.col("pageview_url").isin([u for u, _ in steps]))
                 .groupBy(SID)
                 .agg(*[F.max(F.when(F.col("pageview_url") == u, F.col(PVID))).alias(f"{c}_id")
                        for u, c in steps]))
    rows = seen.join(step_last, SID, "left")
    counts = rows.groupBy("product_seen").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(f"{c}_id") > F.col("anchor_id")).alias(c) for _, c in steps])
    return product_funnel_rates(counts, [c for _, c in steps])


def product_funnel_rates(funnel: DataFrame, steps: Sequence[str] = tuple(c for _, c in PRODUCT_FUNNEL_STEPS),
                         names: Sequence[str] = PRODUCT_FUNNEL_RATES) -> DataFrame:
    """Step-to-step percents of a product funnel (``sessions`` then one count per step),
    each named after its destination step; NULL when the previous count is 0."""
    chain = ["sessions", *steps]
    return funnel.select("product_seen", *chain,
                         *[ratio(F.col(chain[i + 1]) * 100, chain[i]).alias(names[i])
                           for i in range(len(steps))])


PRODUCT_FUNNEL_SQL = """
WITH a AS (
  SELECT website_session_id, pageview_url AS product_seen, website_pageview_id AS aid
  FROM website_pageviews
  WHERE pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
    AND created_at BETWEEN TIMESTAMPTZ '2023-01-06 00:00:00+00' AND TIMESTAMPTZ '2023-04-10 00:00:00+00'
), f AS (
  SELECT a.website_session_id, a.product_seen,
    MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart,
    MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping,
    MAX(CASE WHEN p.pageview_url = '/billing-2' THEN 1 ELSE 0 END) AS billing,
    MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou
  FROM a LEFT JOIN website_pageviews p
    ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.aid
  GROUP BY 1, 2
), c AS (
  SELECT product_seen, COUNT(*) AS sessions, SUM(cart)::BIGINT AS to_cart,
         SUM(shipping)::BIGINT AS to_shipping, SUM(billing)::BIGINT AS to_billing,
         SUM(thankyou)::BIGINT AS to_thankyou
  FROM f GROUP BY 1
)
SELECT *, (100 * to_cart)::DOUBLE / NULLIF(sessions, 0) AS cart_click_rate,
       (100 * to_shipping)::DOUBLE / NULLIF(to_cart, 0) AS shipping_click_rate,
       (100 * to_billing)::DOUBLE / NULLIF(to_shipping, 0) AS billing_click_rate,
       (100 * to_thankyou)::DOUBLE / NULLIF(to_billing, 0) AS thankyou_click_rate
FROM c
"""


def cross_sell_impact(pageviews: DataFrame, orders: DataFrame, start: str = "2023-08-25",
                      last: str = "2023-10-25", cutover: str = "2023-09-25", cart: str = "/cart",
                      labels: tuple[str, str] = ("Pre_Cross_Sell", "Post_Cross_Sell")) -> DataFrame:
    """Before and after a cross-sell launch: cart sessions, click-throughs, orders, items,
    revenue and the derived per-order and per-session values. Each (period, session)
    counts once however many cart views it has."""
    # One pass over pageviews: each session's last pageview id and its first cart view of
    # each period within the window.
    is_cart = (F.col("pageview_url") == cart) & within("created_at", start=start, last=last)
    period = label_period("created_at", cutover, *labels)
    per_session = views_since(pageviews, pageviews.filter(is_cart), PVID).groupBy(SID).agg(
        F.max(PVID).alias("last_pageview_id"),
        *[F.min(F.when(is_cart & (period == lab), F.col(PVID))).alias(f"__cart{i}")
          for i, lab in enumerate(labels)])
    carts = (per_session.select(SID, "last_pageview_id", F.explode(F.array(*[
        F.struct(F.lit(lab).alias("time_period"), F.col(f"__cart{i}").alias("cart_id"))
        for i, lab in enumerate(labels)])).alias("c"))
        .select(SID, "last_pageview_id", "c.time_period", "c.cart_id")
        .filter(F.col("cart_id").isNotNull()))
    rows = carts.join(order_facts(orders), SID, "left")
    out = rows.groupBy("time_period").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("last_pageview_id") > F.col("cart_id")).alias("click_throughs"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders_placed"),
        F.sum("items").cast("long").alias("products_purchased"),
        F.sum("revenue_usd").cast("decimal(22,2)").alias("revenue_usd"))
    return out.select(
        "time_period", "cart_sessions", "click_throughs", "orders_placed", "products_purchased",
        ratio("products_purchased", "orders_placed").alias("products_per_order"),
        "revenue_usd", ratio("revenue_usd", "orders_placed").alias("aov"),
        ratio("revenue_usd", "cart_sessions").alias("rev_per_cart_session"))


CROSS_SELL_IMPACT_SQL = """
WITH c AS (
  SELECT CASE WHEN created_at < TIMESTAMPTZ '2023-09-25 00:00:00+00' THEN 'Pre_Cross_Sell'
              ELSE 'Post_Cross_Sell' END AS time_period,
         website_session_id, MIN(website_pageview_id) AS cid
  FROM website_pageviews
  WHERE pageview_url = '/cart'
    AND created_at BETWEEN TIMESTAMPTZ '2023-08-25 00:00:00+00' AND TIMESTAMPTZ '2023-10-25 00:00:00+00'
  GROUP BY 1, 2
), k AS (
  SELECT c.*, EXISTS (SELECT 1 FROM website_pageviews p
                      WHERE p.website_session_id = c.website_session_id
                        AND p.website_pageview_id > c.cid) AS clicked
  FROM c
), r AS (
  SELECT time_period, COUNT(DISTINCT k.website_session_id) AS cart_sessions,
         COUNT(DISTINCT CASE WHEN clicked THEN k.website_session_id END) AS click_throughs,
         COUNT(DISTINCT o.order_id) AS orders_placed,
         SUM(o.items_purchased)::BIGINT AS products_purchased, SUM(o.price_usd) AS revenue_usd
  FROM k LEFT JOIN web_orders o ON o.website_session_id = k.website_session_id
  GROUP BY 1
)
SELECT time_period, cart_sessions, click_throughs, orders_placed, products_purchased,
       products_purchased::DOUBLE / NULLIF(orders_placed, 0) AS products_per_order, revenue_usd,
       revenue_usd::DOUBLE / NULLIF(orders_placed, 0) AS aov,
       revenue_usd::DOUBLE / NULLIF(cart_sessions, 0) AS rev_per_cart_session
FROM r
"""


def portfolio_expansion(sessions: DataFrame, orders: DataFrame, start: str = "2023-11-12",
                        last: str = "2024-01-12", cutover: str = "2023-12-12",
                        labels: tuple[str, str] = ("Pre_Product_3", "Post_Product_3")) -> DataFrame:
    """Before and after a launch, by session time: conversion percent, average order value,
    items per order and revenue per session (unrounded)."""
    fact = conversion_fact(sessions.filter(within("created_at", start=start, last=last))
                           .select(SID, "created_at"), orders)
    out = (fact.groupBy(label_period("created_at", cutover, *labels).alias("time_period"))
           .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"),
                F.sum("revenue_usd").alias("revenue"), F.sum("items").alias("items")))
    return out.select(
        "time_period", "sessions", "orders",
        ratio(F.col("orders") * 100, "sessions").alias("conv_rate"),
        ratio("revenue", "orders").alias("avg_order"),
        ratio("items", "orders").alias("products_per_order"),
        ratio("revenue", "sessions").alias("rev_per_session"))


PORTFOLIO_EXPANSION_SQL = """
WITH r AS (
  SELECT CASE WHEN s.created_at < TIMESTAMPTZ '2023-12-12 00:00:00+00' THEN 'Pre_Product_3'
              ELSE 'Post_Product_3' END AS time_period,
         COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
         SUM(o.price_usd) AS revenue, SUM(o.items_purchased) AS items
  FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at BETWEEN TIMESTAMPTZ '2023-11-12 00:00:00+00' AND TIMESTAMPTZ '2024-01-12 00:00:00+00'
  GROUP BY 1
)
SELECT time_period, sessions, orders, (100 * orders)::DOUBLE / NULLIF(sessions, 0) AS conv_rate,
       revenue::DOUBLE / NULLIF(orders, 0) AS avg_order,
       items::DOUBLE / NULLIF(orders, 0) AS products_per_order,
       revenue::DOUBLE / NULLIF(sessions, 0) AS rev_per_session
FROM r
"""


def product_refund_rates(items: DataFrame, refunds: DataFrame, end: str = "2024-10-15",
                         products: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Items sold and the refunded fraction per (year, month) of sale, for each product.
    An item with several refund rows counts once; refund dates do not matter."""
    refunded = refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(True))
    sold = (items.filter(within("created_at", end=end))
            .select("order_item_id", "created_at", "product_id")
            .join(refunded, "order_item_id", "left"))
    aggs = []
    for p in products:
        hit = F.col("product_id") == p
        aggs += [F.count_if(hit).alias(f"p{p}_items"),
                 F.count_if(hit & F.col("refunded")).alias(f"p{p}_refunded")]
    out = sold.groupBy(*year_month()).agg(*aggs)
    cols = ["year", "month"]
    for p in products:
        cols += [f"p{p}_items", ratio(f"p{p}_refunded", f"p{p}_items").alias(f"p{p}_refund_rate")]
    return out.select(*cols).orderBy("year", "month")


def _refund_cols(p: int) -> str:
    items = f"COUNT(DISTINCT CASE WHEN i.product_id = {p} THEN i.order_item_id END)"
    refd = f"COUNT(DISTINCT CASE WHEN i.product_id = {p} THEN r.order_item_id END)"
    return f"{items} AS p{p}_items, {refd}::DOUBLE / NULLIF({items}, 0) AS p{p}_refund_rate"


PRODUCT_REFUND_RATES_SQL = f"""
SELECT year(i.created_at)::INT AS year, month(i.created_at)::INT AS month,
       {', '.join(_refund_cols(p) for p in (1, 2, 3, 4))}
FROM order_items i LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
WHERE i.created_at < TIMESTAMPTZ '2024-10-15 00:00:00+00'
GROUP BY 1, 2
"""


def cross_sell_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per primary product and further product bought with it: the orders of the primary
    product, those with the further product and their share, and the further items' revenue.

    An order counts once per further product, however many of its items it has.
    """
    further = (items.filter(F.col("is_primary_item") == 0)
               .groupBy("order_id", F.col("product_id").alias("cross_sell_product_id"))
               .agg(F.sum("price_usd").alias("revenue")))
    pairs = (orders.select("order_id", "primary_product_id").join(further, "order_id")
             .groupBy("primary_product_id", "cross_sell_product_id")
             .agg(F.count("*").alias("cross_sell_orders"), F.sum("revenue").alias("revenue")))
    primary = orders.groupBy("primary_product_id").agg(F.count("*").alias("primary_orders"))
    return pairs.join(primary, "primary_product_id").select(
        "primary_product_id", "cross_sell_product_id", "primary_orders", "cross_sell_orders",
        ratio("cross_sell_orders", "primary_orders").alias("cross_sell_rate"),
        F.col("revenue").cast("decimal(22,2)").alias("cross_sell_revenue_usd"))


def run_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    (o,) = load(spark, root, ORDERS)
    return monthly_sales(o)


def run_product_launch_trend(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return product_launch_trend(s, o)


def run_product_pathing(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return product_pathing(pv)


def run_pages_after_product(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return pages_after_product(pv)


def run_product_funnel(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return product_funnel(pv)


def run_cross_sell_impact(spark: SparkSession, root: str) -> DataFrame:
    pv, o = load(spark, root, PAGEVIEWS, ORDERS)
    return cross_sell_impact(pv, o)


def run_portfolio_expansion(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return portfolio_expansion(s, o)


def run_product_refund_rates(spark: SparkSession, root: str) -> DataFrame:
    i, r = load(spark, root, ITEMS, REFUNDS)
    return product_refund_rates(i, r)


def run_cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cross_sell_pairs(*load(spark, root, ORDERS, ITEMS))
