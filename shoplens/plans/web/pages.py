"""Website performance: top and entry pages, bounce rates, landing and billing page tests,
and the checkout funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import ratio
from shoplens.operators.clickstream import first_pageview
from shoplens.plans.web.facts import (
    ORDERS, PAGEVIEWS, PVID, SESSIONS, SID, first_id_of, is_paid_search, load,
    order_facts, pageview_counts, within, year_week,
)

# Checkout funnel steps of the site and the flag column each one gets.
FUNNEL_STEPS: tuple[tuple[str, str], ...] = (
    ("/lander-1", "lander1_page"),
    ("/products", "products_page"),
    ("/the-original-mr-fuzzy", "mrfuzzy_page"),
    ("/cart", "cart_page"),
    ("/shipping", "shipping_page"),
    ("/billing", "billing_page"),
    ("/thank-you-for-your-order", "thankyou_page"),
)


def top_pages(pageviews: DataFrame, end: str = "2022-06-09") -> DataFrame:
    """Distinct sessions per URL before ``end``, largest first."""
    return (pageviews.filter(within("created_at", end=end))
            .select("pageview_url", SID).distinct()
            .groupBy("pageview_url").agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc("sessions"), "pageview_url"))


TOP_PAGES_SQL = """
SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions
FROM website_pageviews
WHERE created_at < TIMESTAMPTZ '2022-06-09 00:00:00+00'
GROUP BY 1
ORDER BY sessions DESC
"""


def top_entry_pages(pageviews: DataFrame, end: str = "2022-06-12") -> DataFrame:
    """Sessions per entry page (lowest pageview id of the session among views before
    ``end``)."""
    entry = first_pageview(pageviews.filter(within("created_at", end=end)))
    return (entry.groupBy(F.col("pageview_url").alias("landing_page"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy("landing_page"))


TOP_ENTRY_PAGES_SQL = """
WITH p AS (
  SELECT * FROM website_pageviews WHERE created_at < TIMESTAMPTZ '2022-06-12 00:00:00+00'
), f AS (
  SELECT website_session_id, MIN(website_pageview_id) AS first_id FROM p GROUP BY 1
)
SELECT p.pageview_url AS landing_page, COUNT(DISTINCT f.website_session_id) AS sessions
FROM f JOIN p ON p.website_pageview_id = f.first_id
GROUP BY 1
"""


def home_bounce_rate(sessions: DataFrame, pageviews: DataFrame, page: str = "/home",
                     end: str = "2022-06-14") -> DataFrame:
    """Among sessions before ``end`` that viewed ``page`` anywhere, the share with exactly
    one pageview in total."""
    per_session = (pageviews.groupBy(SID)
                   .agg(F.count(F.lit(1)).alias("views"),
                        F.max((F.col("pageview_url") == page).cast("int")).alias("saw")))
    cohort = (sessions.filter(within("created_at", end=end)).select(SID)
              .join(per_session.filter(F.col("saw") == 1), SID))
    return (cohort.agg(F.count(F.lit(1)).alias("sessions"),
                       F.count_if(F.col("views") == 1).alias("bounced_sessions"))
            .select(F.lit(page).alias("landing_page"), "sessions", "bounced_sessions",
                    ratio("bounced_sessions", "sessions").alias("bounce_rate")))


HOME_BOUNCE_RATE_SQL = """
WITH cohort AS (
  SELECT DISTINCT s.website_session_id
  FROM website_sessions s
  JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMPTZ '2022-06-14 00:00:00+00' AND p.pageview_url = '/home'
), views AS (
  SELECT c.website_session_id, COUNT(p.website_pageview_id) AS n
  FROM cohort c JOIN website_pageviews p ON p.website_session_id = c.website_session_id
  GROUP BY 1
)
SELECT '/home' AS landing_page, COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE n = 1) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE n = 1))::DOUBLE / NULLIF(COUNT(*), 0) AS bounce_rate
FROM views
"""


def page_first_seen(pageviews: DataFrame,
                    urls: Sequence[str] = ("/lander-1", "/billing-2", "/the-forever-love-bear"),
                    ) -> DataFrame:
    """Earliest view time and lowest pageview id of each listed page (they need not be the
    same row, since view times can lag the id order)."""
    return (pageviews.filter(F.col("pageview_url").isin(list(urls)))
            .groupBy("pageview_url")
            .agg(F.min("created_at").alias("first_created_at"),
                 F.min(PVID).alias("first_pageview_id")))


PAGE_FIRST_SEEN_SQL = """
SELECT pageview_url, MIN(created_at) AS first_created_at,
       MIN(website_pageview_id) AS first_pageview_id
FROM website_pageviews
WHERE pageview_url IN ('/lander-1', '/billing-2', '/the-forever-love-bear')
GROUP BY 1
"""


def landing_bounce_test(sessions: DataFrame, pageviews: DataFrame,
                        pages: Sequence[str] = ("/home", "/lander-1"),
                        start: str = "2022-06-19", last: str = "2022-07-28",
                        source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Paid sessions in [start, last], bounces and bounce rate per landing page viewed.

    A session that viewed both pages counts under both; bounces count all its pageviews.
    """
    cohort = (sessions.filter(is_paid_search(source, campaign)
                              & within("created_at", start=start, last=last)).select(SID))
    # One pass over pageviews: each session's total views and which listed pages it saw.
    per_session = pageviews.groupBy(SID).agg(
        F.count(F.lit(1)).alias("views"),
        F.array_compact(F.array(*[F.max(F.when(F.col("pageview_url") == p, F.lit(p))) for p in pages]))
        .alias("seen"))
    rows = (cohort.join(per_session, SID)
            .select(SID, "views", F.explode("seen").alias("pageview_url")))
    return (rows.groupBy(F.col("pageview_url").alias("landing_page"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("views") == 1).alias("bounced_sessions"))
            .withColumn("bounce_rate", ratio("bounced_sessions", "sessions")))


LANDING_BOUNCE_TEST_SQL = """
WITH cohort AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at BETWEEN TIMESTAMPTZ '2022-06-19 00:00:00+00'
                       AND TIMESTAMPTZ '2022-07-28 00:00:00+00'
), views AS (
  SELECT website_session_id, COUNT(*) AS n FROM website_pageviews GROUP BY 1
), seen AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url
  FROM website_pageviews p JOIN cohort c ON c.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/home', '/lander-1')
)
SELECT seen.pageview_url AS landing_page,
       COUNT(DISTINCT seen.website_session_id) AS sessions,
       COUNT(DISTINCT CASE WHEN v.n = 1 THEN seen.website_session_id END) AS bounced_sessions,
       COUNT(DISTINCT CASE WHEN v.n = 1 THEN seen.website_session_id END)::DOUBLE
         / COUNT(DISTINCT seen.website_session_id) AS bounce_rate
FROM seen JOIN views v ON v.website_session_id = seen.website_session_id
GROUP BY 1
"""


def session_funnel_flags(sessions: DataFrame, pageviews: DataFrame,
                         start: str = "2022-08-05", last: str = "2022-09-05",
                         steps: Sequence[tuple[str, str]] = FUNNEL_STEPS,
                         source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """One row per paid session with a funnel pageview in [start, last] (pageview time),
    with a 0/1 flag per step. Step order and repeat views do not matter."""
    urls = [u for u, _ in steps]
    flags = (pageviews.filter(within("created_at", start=start, last=last)
                              & F.col("pageview_url").isin(urls))
             .groupBy(SID)
             .agg(*[F.max((F.col("pageview_url") == u).cast("int")).alias(name)
                    for u, name in steps]))
    paid = sessions.filter(is_paid_search(source, campaign)).select(SID)
    return flags.join(paid, SID, "left_semi")


SESSION_FUNNEL_FLAGS_SQL = """
SELECT p.website_session_id,
       MAX(CASE WHEN pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS lander1_page,
       MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS products_page,
       MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy_page,
       MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_page,
       MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_page,
       MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing_page,
       MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_page
FROM website_pageviews p
JOIN website_sessions s ON s.website_session_id = p.website_session_id
WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
  AND p.created_at BETWEEN TIMESTAMPTZ '2022-08-05 00:00:00+00'
                       AND TIMESTAMPTZ '2022-09-05 00:00:00+00'
  AND p.pageview_url IN ('/lander-1', '/products', '/the-original-mr-fuzzy', '/cart',
                         '/shipping', '/billing', '/thank-you-for-your-order')
GROUP BY 1
"""

# (count column, flag column) pairs of the funnel summary, in step order.
FUNNEL_COUNTS: tuple[tuple[str, str], ...] = (
    ("to_products", "products_page"),
    ("to_mrfuzzy", "mrfuzzy_page"),
    ("to_cart", "cart_page"),
    ("to_shipping", "shipping_page"),
    ("to_billing", "billing_page"),
    ("to_thankyou", "thankyou_page"),
)
FUNNEL_RATES: tuple[str, ...] = (
    "lander_click_rate", "products_click_rate", "mrfuzzy_click_rate",
    "cart_click_rate", "shipping_click_rate", "billing_click_rate",
)


def conversion_funnel(flags: DataFrame) -> DataFrame:
    """Sessions reaching each step and the rate from each step to the next (fractions)."""
    counts = flags.agg(F.count(F.lit(1)).alias("sessions"),
                       *[F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(name)
                         for name, flag in FUNNEL_COUNTS])
    chain = ["sessions"] + [name for name, _ in FUNNEL_COUNTS]
    rates = [ratio(chain[i + 1], chain[i]).alias(FUNNEL_RATES[i]) for i in range(len(FUNNEL_RATES))]
    return counts.select(*chain, *rates)


CONVERSION_FUNNEL_SQL = """
WITH f AS (""" + SESSION_FUNNEL_FLAGS_SQL + """), c AS (
  SELECT COUNT(*) AS sessions, COALESCE(SUM(products_page), 0)::BIGINT AS to_products,
         COALESCE(SUM(mrfuzzy_page), 0)::BIGINT AS to_mrfuzzy,
         COALESCE(SUM(cart_page), 0)::BIGINT AS to_cart,
         COALESCE(SUM(shipping_page), 0)::BIGINT AS to_shipping,
         COALESCE(SUM(billing_page), 0)::BIGINT AS to_billing,
         COALESCE(SUM(thankyou_page), 0)::BIGINT AS to_thankyou
  FROM f
)
SELECT *, to_products::DOUBLE / NULLIF(sessions, 0) AS lander_click_rate,
       to_mrfuzzy::DOUBLE / NULLIF(to_products, 0) AS products_click_rate,
       to_cart::DOUBLE / NULLIF(to_mrfuzzy, 0) AS mrfuzzy_click_rate,
       to_shipping::DOUBLE / NULLIF(to_cart, 0) AS cart_click_rate,
       to_billing::DOUBLE / NULLIF(to_shipping, 0) AS shipping_click_rate,
       to_thankyou::DOUBLE / NULLIF(to_billing, 0) AS billing_click_rate
FROM c
"""


def billing_conversion_test(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                            variants: Sequence[str] = ("/billing", "/billing-2"),
                            end: str = "2022-11-10", new_page: str = "/billing-2") -> DataFrame:
    """Sessions, orders and order rate per billing page version, counted from the first
    view of the new page (derived from the data) for sessions started before ``end``."""
    start_id = first_id_of(pageviews, new_page)
    seen = (pageviews.filter(F.col("pageview_url").isin(list(variants))
                             & (F.col(PVID) >= start_id))
            .select(SID, "pageview_url").distinct())
    cohort = sessions.filter(within("created_at", end=end)).select(SID)
    rows = (seen.join(cohort, SID, "left_semi")
            .join(order_facts(orders).select(SID, "orders"), SID, "left"))
    return (rows.groupBy(F.col("pageview_url").alias("billing_version"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
            .withColumn("session_to_order_rate", ratio("orders", "sessions")))


BILLING_CONVERSION_TEST_SQL = """
WITH start AS (
  SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/billing-2'
), seen AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/billing', '/billing-2')
    AND p.website_pageview_id >= (SELECT id FROM start)
    AND s.created_at < TIMESTAMPTZ '2022-11-10 00:00:00+00'
)
SELECT seen.pageview_url AS billing_version,
       COUNT(DISTINCT seen.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT seen.website_session_id)
         AS session_to_order_rate
FROM seen LEFT JOIN web_orders o ON o.website_session_id = seen.website_session_id
GROUP BY 1
"""


def landing_page_trend(sessions: DataFrame, pageviews: DataFrame,
                       pages: tuple[str, str] = ("/home", "/lander-1"),
                       start: str = "2022-06-01", last: str = "2022-08-31",
                       source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Per (year, Sunday week) of the landing pageview: bounce rate over paid sessions and
    the sessions that viewed each of the two pages."""
    home, lander = pages
    cohort = (sessions.filter(is_paid_search(source, campaign)
                              & within("created_at", start=start, last=last)).select(SID))
    # One pass over pageviews: each session's total views and the (week, date, page) of its
    # views of the two pages; a session spans few weeks, so the set stays small.
    url = F.col("pageview_url")
    per_session = pageviews.groupBy(SID).agg(
        F.count(F.lit(1)).alias("views"),
        F.collect_set(F.when(url.isin([home, lander]), F.struct(
            *year_week(), F.to_date("created_at").alias("day"),
            (url == home).cast("int").alias("home"), (url == lander).cast("int").alias("lander"))))
        .alias("seen"))
    per_week = (cohort.join(per_session, SID)
                .select(SID, "views", F.explode("seen").alias("v"))
                .groupBy(SID, "views", F.col("v.year").alias("year"), F.col("v.week").alias("week"))
                .agg(F.min("v.day").alias("first_date"), F.max("v.home").alias("home"),
                     F.max("v.lander").alias("lander")))
    return (per_week.groupBy("year", "week")
            .agg(F.min("first_date").alias("week_start_date"),
                 ratio(F.count_if(F.col("views") == 1), F.count(F.lit(1))).alias("bounce_rate"),
                 F.sum("home").cast("long").alias("home_sessions"),
                 F.sum("lander").cast("long").alias("lander_sessions"))
            .orderBy("year", "week"))


LANDING_PAGE_TREND_SQL = """
WITH cohort AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at BETWEEN TIMESTAMPTZ '2022-06-01 00:00:00+00'
                       AND TIMESTAMPTZ '2022-08-31 00:00:00+00'
), views AS (
  SELECT website_session_id, COUNT(*) AS n FROM website_pageviews GROUP BY 1
), p AS (
  SELECT p.*, v.n
  FROM website_pageviews p
  JOIN cohort c ON c.website_session_id = p.website_session_id
  JOIN views v ON v.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/home', '/lander-1')
)
SELECT year(created_at)::INT AS year, strftime(created_at, '%U')::INT AS week,
       MIN(created_at::DATE) AS week_start_date,
       COUNT(DISTINCT CASE WHEN n = 1 THEN website_session_id END)::DOUBLE
         / COUNT(DISTINCT website_session_id) AS bounce_rate,
       COUNT(DISTINCT CASE WHEN pageview_url = '/home' THEN website_session_id END) AS home_sessions,
       COUNT(DISTINCT CASE WHEN pageview_url = '/lander-1' THEN website_session_id END)
         AS lander_sessions
FROM p
GROUP BY 1, 2
"""


def run_top_pages(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return top_pages(pv)


def run_top_entry_pages(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return top_entry_pages(pv)


def run_home_bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return home_bounce_rate(s, pv)


def run_page_first_seen(spark: SparkSession, root: str) -> DataFrame:
    (pv,) = load(spark, root, PAGEVIEWS)
    return page_first_seen(pv)


def run_landing_bounce_test(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return landing_bounce_test(s, pv)


def run_session_funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return session_funnel_flags(s, pv)


def run_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return conversion_funnel(session_funnel_flags(s, pv))


def run_billing_conversion_test(spark: SparkSession, root: str) -> DataFrame:
    s, pv, o = load(spark, root, SESSIONS, PAGEVIEWS, ORDERS)
    return billing_conversion_test(s, pv, o)


def run_landing_page_trend(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return landing_page_trend(s, pv)
