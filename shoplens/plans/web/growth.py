"""Growth reports: monthly trends by source, campaign, device and channel, the landing
page test and its estimated impact, the checkout funnel per landing page, and the value
of the new billing page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import pct, ratio
from shoplens.plans.web.facts import (
    ORDERS, PAGEVIEWS, PVID, SESSIONS, SID, conversion_fact, first_id_of, is_paid_search,
    load, order_facts, pct_sql, within, year_month,
)


def monthly_conversion(sessions: DataFrame, orders: DataFrame, end: str = "2022-11-27") -> DataFrame:
    """Sessions, orders and conversion percent per (year, month) over all traffic."""
    fact = conversion_fact(sessions.filter(within("created_at", end=end))
                           .select(SID, "created_at"), orders)
    return _monthly_cvr(fact)


def _monthly_cvr(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(*year_month())
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").cast("long").alias("orders"))
            .withColumn("cvr_pct", pct("orders", "sessions"))
            .orderBy("year", "month"))


MONTHLY_CONVERSION_SQL = f"""
SELECT year(s.created_at)::INT AS year, month(s.created_at)::INT AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS cvr_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'
GROUP BY 1, 2
"""


def monthly_source_trend(sessions: DataFrame, orders: DataFrame, source: str = "gsearch",
                         end: str = "2022-11-27") -> DataFrame:
    """Monthly sessions, orders and conversion percent for one source, any campaign."""
    fact = conversion_fact(sessions.filter((F.col("utm_source") == source)
                                           & within("created_at", end=end))
                           .select(SID, "created_at"), orders)
    return _monthly_cvr(fact)


MONTHLY_SOURCE_TREND_SQL = f"""
SELECT year(s.created_at)::INT AS year, month(s.created_at)::INT AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT s.website_session_id)')} AS cvr_pct
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'
GROUP BY 1, 2
"""


def _split(fact: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    aggs = []
    for v in values:
        hit = F.col(column) == v
        aggs += [F.count_if(hit).alias(f"{v}_sessions"),
                 F.coalesce(F.sum(F.when(hit, F.col("orders"))), F.lit(0)).cast("long")
                 .alias(f"{v}_orders")]
    out = fact.groupBy(*year_month()).agg(*aggs)
    cols = ["year", "month"]
    for v in values:
        cols += [f"{v}_sessions", f"{v}_orders",
                 pct(f"{v}_orders", f"{v}_sessions").alias(f"{v}_cvr_pct")]
    return out.select(*cols).orderBy("year", "month")


def monthly_campaign_split(sessions: DataFrame, orders: DataFrame, source: str = "gsearch",
                           campaigns: Sequence[str] = ("nonbrand", "brand"),
                           end: str = "2022-11-27") -> DataFrame:
    """Monthly sessions, orders and conversion percent of one source, side by side per
    campaign (exact match)."""
    fact = conversion_fact(sessions.filter((F.col("utm_source") == source)
                                           & within("created_at", end=end))
                           .select(SID, "created_at", "utm_campaign"), orders)
    return _split(fact, "utm_campaign", campaigns)


def _split_sql(column: str, values: Sequence[str], where: str) -> str:
    cols = []
    for v in values:
        s = f"COUNT(DISTINCT CASE WHEN s.{column} = '{v}' THEN s.website_session_id END)"
        o = f"COUNT(DISTINCT CASE WHEN s.{column} = '{v}' THEN o.order_id END)"
        cols += [f"{s} AS {v}_sessions", f"{o} AS {v}_orders", f"{pct_sql(o, s)} AS {v}_cvr_pct"]
    return f"""
SELECT year(s.created_at)::INT AS year, month(s.created_at)::INT AS month,
       {', '.join(cols)}
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE {where}
GROUP BY 1, 2
"""


MONTHLY_CAMPAIGN_SPLIT_SQL = _split_sql(
    "utm_campaign", ("nonbrand", "brand"),
    "s.utm_source = 'gsearch' AND s.created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'")


def monthly_device_split(sessions: DataFrame, orders: DataFrame,
                         devices: Sequence[str] = ("desktop", "mobile"), end: str = "2022-11-27",
                         source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Monthly paid sessions, orders and conversion percent side by side per device."""
    fact = conversion_fact(sessions.filter(is_paid_search(source, campaign)
                                           & within("created_at", end=end))
                           .select(SID, "created_at", "device_type"), orders)
    return _split(fact, "device_type", devices)


MONTHLY_DEVICE_SPLIT_SQL = _split_sql(
    "device_type", ("desktop", "mobile"),
    "s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' "
    "AND s.created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'")


def monthly_channel_sessions(sessions: DataFrame, end: str = "2022-11-27") -> DataFrame:
    """Monthly sessions of gsearch, bsearch, organic (no source, any referrer) and direct
    (no source, no referrer) traffic."""
    src, ref = F.col("utm_source"), F.col("http_referer")
    return (sessions.filter(within("created_at", end=end))
            .groupBy(*year_month())
            .agg(F.count_if(src == "gsearch").alias("gsearch_sessions"),
                 F.count_if(src == "bsearch").alias("bsearch_sessions"),
                 F.count_if(src.isNull() & ref.isNotNull()).alias("organic_sessions"),
                 F.count_if(src.isNull() & ref.isNull()).alias("direct_sessions"))
            .orderBy("year", "month"))


MONTHLY_CHANNEL_SESSIONS_SQL = """
SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
  COUNT(DISTINCT CASE WHEN utm_source = 'gsearch' THEN website_session_id END) AS gsearch_sessions,
  COUNT(DISTINCT CASE WHEN utm_source = 'bsearch' THEN website_session_id END) AS bsearch_sessions,
  COUNT(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL
                      THEN website_session_id END) AS organic_sessions,
  COUNT(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NULL
                      THEN website_session_id END) AS direct_sessions
FROM website_sessions
WHERE created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'
GROUP BY 1, 2
"""


def landing_conversion_test(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                            pages: Sequence[str] = ("/home", "/lander-1"),
                            end: str = "2022-07-28", new_page: str = "/lander-1",
                            source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Paid sessions, orders and conversion percent per landing page viewed, counted from
    the new page's first pageview id (derived from the data)."""
    start_id = first_id_of(pageviews, new_page)
    seen = (pageviews.filter(F.col("pageview_url").isin(list(pages)) & (F.col(PVID) >= start_id))
            .select(SID, "pageview_url").distinct())
    paid = sessions.filter(is_paid_search(source, campaign) & within("created_at", end=end))
    rows = (seen.join(paid.select(SID), SID, "left_semi")
            .join(order_facts(orders).select(SID, "orders"), SID, "left"))
    return (rows.groupBy(F.col("pageview_url").alias("landing_page"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"))
            .withColumn("cvr_pct", pct("orders", "sessions")))


LANDING_CONVERSION_TEST_SQL = f"""
WITH start AS (
  SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'
), seen AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/home', '/lander-1')
    AND p.website_pageview_id >= (SELECT id FROM start)
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at < TIMESTAMPTZ '2022-07-28 00:00:00+00'
)
SELECT seen.pageview_url AS landing_page, COUNT(DISTINCT seen.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders,
       {pct_sql('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT seen.website_session_id)')} AS cvr_pct
FROM seen LEFT JOIN web_orders o ON o.website_session_id = seen.website_session_id
GROUP BY 1
"""


def sessions_since_control(sessions: DataFrame, pageviews: DataFrame, control: str = "/home",
                           end: str = "2022-11-27", source: str = "gsearch",
                           campaign: str = "nonbrand") -> DataFrame:
    """The last paid session that saw the control page, and the paid sessions after it."""
    paid = sessions.filter(is_paid_search(source, campaign) & within("created_at", end=end)).select(SID)
    control_sessions = pageviews.filter(F.col("pageview_url") == control).select(SID).distinct()
    last = paid.join(control_sessions, SID, "left_semi").agg(F.max(SID)).scalar()
    return paid.agg(
        F.max(last).alias("last_control_session_id"),
        F.count_if(last.isNull() | (F.col(SID) > last)).alias("sessions_since"))


SESSIONS_SINCE_CONTROL_SQL = """
WITH paid AS (
  SELECT website_session_id FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'
), last_control AS (
  SELECT MAX(p.website_session_id) AS id FROM paid p
  WHERE EXISTS (SELECT 1 FROM website_pageviews v
                WHERE v.website_session_id = p.website_session_id AND v.pageview_url = '/home')
)
SELECT (SELECT id FROM last_control) AS last_control_session_id,
       COUNT(*) FILTER (WHERE (SELECT id FROM last_control) IS NULL
                        OR website_session_id > (SELECT id FROM last_control)) AS sessions_since
FROM paid
"""


def landing_test_impact(test: DataFrame, since: DataFrame, months: int = 4,
                        control: str = "/home", new_page: str = "/lander-1") -> DataFrame:
    """Conversion lift of the new landing page times the paid sessions since the control
    page was retired, in total and per month. ``test`` is ``landing_conversion_test``,
    ``since`` is ``sessions_since_control``; all values come from one plan."""
    def rate(page: str):
        hit = F.col("landing_page") == page
        return ratio(F.sum(F.when(hit, F.col("orders"))), F.sum(F.when(hit, F.col("sessions"))))

    sessions_since = since.select("sessions_since").scalar()
    return (test.agg(rate(control).alias("home_cvr"), rate(new_page).alias("lander_cvr"))
            .withColumn("cvr_lift", F.col("lander_cvr") - F.col("home_cvr"))
            .withColumn("sessions_since", sessions_since)
            .withColumn("incremental_orders", F.col("cvr_lift") * F.col("sessions_since"))
            .withColumn("incremental_orders_per_month",
                        F.try_divide(F.col("incremental_orders"), F.lit(float(months)))))


LANDING_TEST_IMPACT_SQL = f"""
WITH t AS ({LANDING_CONVERSION_TEST_SQL}), s AS ({SESSIONS_SINCE_CONTROL_SQL}), r AS (
  SELECT MAX(CASE WHEN landing_page = '/home' THEN orders END)::DOUBLE
           / NULLIF(MAX(CASE WHEN landing_page = '/home' THEN sessions END), 0) AS home_cvr,
         MAX(CASE WHEN landing_page = '/lander-1' THEN orders END)::DOUBLE
           / NULLIF(MAX(CASE WHEN landing_page = '/lander-1' THEN sessions END), 0) AS lander_cvr
  FROM t
)
SELECT home_cvr, lander_cvr, lander_cvr - home_cvr AS cvr_lift, s.sessions_since,
       (lander_cvr - home_cvr) * s.sessions_since AS incremental_orders,
       (lander_cvr - home_cvr) * s.sessions_since / 4 AS incremental_orders_per_month
FROM r, s
"""

# Landing-page funnel steps and their flag columns, in order.
LANDING_FUNNEL_STEPS: tuple[tuple[str, str], ...] = (
    ("/home", "home"),
    ("/lander-1", "lander"),
    ("/products", "products"),
    ("/the-original-mr-fuzzy", "mrfuzzy"),
    ("/cart", "cart"),
    ("/shipping", "shipping"),
    ("/billing", "billing"),
    ("/thank-you-for-your-order", "thankyou"),
)


def funnel_by_landing_page(sessions: DataFrame, pageviews: DataFrame,
                           start: str = "2022-06-19", last: str = "2022-07-28",
                           new_page: str = "/lander-1",
                           steps: Sequence[tuple[str, str]] = LANDING_FUNNEL_STEPS,
                           source: str = "gsearch", campaign: str = "nonbrand") -> DataFrame:
    """Checkout funnel counts and click percents per landing segment: sessions that saw
    the home page, else the new lander, else neither."""
    start_id = first_id_of(pageviews, new_page)
    urls = [u for u, _ in steps]
    flags = (pageviews.filter(F.col("pageview_url").isin(urls) & (F.col(PVID) >= start_id))
             .groupBy(SID)
             .agg(*[F.max((F.col("pageview_url") == u).cast("int")).alias(n) for u, n in steps]))
    paid = sessions.filter(is_paid_search(source, campaign)
                           & within("created_at", start=start, last=last)).select(SID)
    flags = flags.join(paid, SID, "left_semi")
    segment = (F.when(F.col("home") == 1, "saw_home_page")
               .when(F.col("lander") == 1, "saw_lander_page").otherwise("not_identify"))
    counts = ["to_products", "to_mrfuzzy", "to_cart", "to_shipping", "to_billing", "to_thankyou"]
    out = (flags.groupBy(segment.alias("segment"))
           .agg(F.count(F.lit(1)).alias("sessions"),
                *[F.sum(n).cast("long").alias(c)
                  for c, n in zip(counts, ["products", "mrfuzzy", "cart", "shipping",
                                           "billing", "thankyou"])]))
    chain = ["sessions", *counts]
    names = ["segment_click_pct", "products_click_pct", "mrfuzzy_click_pct", "cart_click_pct",
             "shipping_click_pct", "billing_click_pct"]
    return out.select("segment", *chain,
                      *[pct(chain[i + 1], chain[i]).alias(names[i]) for i in range(len(names))])


FUNNEL_BY_LANDING_PAGE_SQL = f"""
WITH start AS (
  SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'
), f AS (
  SELECT p.website_session_id,
    MAX(CASE WHEN pageview_url = '/home' THEN 1 ELSE 0 END) AS home,
    MAX(CASE WHEN pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS lander,
    MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS products,
    MAX(CASE WHEN pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy,
    MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart,
    MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping,
    MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing,
    MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.website_pageview_id >= (SELECT id FROM start)
    AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at BETWEEN TIMESTAMPTZ '2022-06-19 00:00:00+00'
                         AND TIMESTAMPTZ '2022-07-28 00:00:00+00'
    AND p.pageview_url IN ('/home', '/lander-1', '/products', '/the-original-mr-fuzzy',
                           '/cart', '/shipping', '/billing', '/thank-you-for-your-order')
  GROUP BY 1
), c AS (
  SELECT CASE WHEN home = 1 THEN 'saw_home_page' WHEN lander = 1 THEN 'saw_lander_page'
              ELSE 'not_identify' END AS segment,
         COUNT(*) AS sessions, SUM(products)::BIGINT AS to_products,
         SUM(mrfuzzy)::BIGINT AS to_mrfuzzy, SUM(cart)::BIGINT AS to_cart,
         SUM(shipping)::BIGINT AS to_shipping, SUM(billing)::BIGINT AS to_billing,
         SUM(thankyou)::BIGINT AS to_thankyou
  FROM f GROUP BY 1
)
SELECT *, {pct_sql('to_products', 'sessions')} AS segment_click_pct,
       {pct_sql('to_mrfuzzy', 'to_products')} AS products_click_pct,
       {pct_sql('to_cart', 'to_mrfuzzy')} AS mrfuzzy_click_pct,
       {pct_sql('to_shipping', 'to_cart')} AS cart_click_pct,
       {pct_sql('to_billing', 'to_shipping')} AS shipping_click_pct,
       {pct_sql('to_thankyou', 'to_billing')} AS billing_click_pct
FROM c
"""


def billing_revenue_per_session(pageviews: DataFrame, orders: DataFrame,
                                variants: Sequence[str] = ("/billing", "/billing-2"),
                                start: str = "2022-09-10", last: str = "2022-11-10") -> DataFrame:
    """Sessions and revenue per session for each billing page seen in [start, last].

    Views are reduced to distinct (session, page) first, so repeat views of a billing page
    do not multiply a session's revenue.
    """
    seen = (pageviews.filter(F.col("pageview_url").isin(list(variants))
                             & within("created_at", start=start, last=last))
            .select(SID, "pageview_url").distinct())
    rows = seen.join(order_facts(orders).select(SID, "revenue_usd"), SID, "left")
    return (rows.groupBy(F.col("pageview_url").alias("billing_page"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue_usd").cast("decimal(22,2)").alias("revenue_usd"))
            .withColumn("revenue_per_session", ratio("revenue_usd", "sessions")))


BILLING_REVENUE_PER_SESSION_SQL = """
WITH seen AS (
  SELECT DISTINCT website_session_id, pageview_url FROM website_pageviews
  WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at BETWEEN TIMESTAMPTZ '2022-09-10 00:00:00+00'
                       AND TIMESTAMPTZ '2022-11-10 00:00:00+00'
)
SELECT seen.pageview_url AS billing_page, COUNT(DISTINCT seen.website_session_id) AS sessions,
       SUM(o.price_usd) AS revenue_usd,
       SUM(o.price_usd)::DOUBLE / COUNT(DISTINCT seen.website_session_id) AS revenue_per_session
FROM seen LEFT JOIN web_orders o ON o.website_session_id = seen.website_session_id
GROUP BY 1
"""


def billing_lift_value(pageviews: DataFrame, orders: DataFrame,
                       variants: tuple[str, str] = ("/billing", "/billing-2"),
                       start: str = "2022-09-10", last: str = "2022-11-10",
                       recent_start: str = "2022-10-27", recent_last: str = "2022-11-27") -> DataFrame:
    """Revenue lift per billing session of the new page times the billing pageviews of the
    recent window (pageview rows, as the analysts count them)."""
    old, new = variants
    rps = billing_revenue_per_session(pageviews, orders, variants, start, last)
    lift = rps.agg(
        (F.max(F.when(F.col("billing_page") == new, F.col("revenue_per_session")))
         - F.max(F.when(F.col("billing_page") == old, F.col("revenue_per_session")))).alias("lift"))
    recent = (pageviews.filter(F.col("pageview_url").isin(list(variants))
                               & within("created_at", start=recent_start, last=recent_last))
              .agg(F.count(F.lit(1)).alias("recent_billing_pageviews")))
    lift_value = lift.select("lift").scalar()
    return recent.select(lift_value.alias("lift_per_session"), "recent_billing_pageviews",
                         (lift_value * F.col("recent_billing_pageviews")).alias("value_usd"))


BILLING_LIFT_VALUE_SQL = f"""
WITH r AS ({BILLING_REVENUE_PER_SESSION_SQL}), l AS (
  SELECT MAX(CASE WHEN billing_page = '/billing-2' THEN revenue_per_session END)
       - MAX(CASE WHEN billing_page = '/billing' THEN revenue_per_session END) AS lift
  FROM r
), n AS (
  SELECT COUNT(*) AS recent_billing_pageviews FROM website_pageviews
  WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at BETWEEN TIMESTAMPTZ '2022-10-27 00:00:00+00'
                       AND TIMESTAMPTZ '2022-11-27 00:00:00+00'
)
SELECT l.lift AS lift_per_session, n.recent_billing_pageviews,
       l.lift * n.recent_billing_pageviews AS value_usd
FROM l, n
"""


def segment_distinct_urls(sessions: DataFrame, pageviews: DataFrame, end: str = "2022-11-27",
                          new_page: str = "/lander-1", source: str = "gsearch",
                          campaign: str = "nonbrand") -> DataFrame:
    """Distinct pages that paid sessions viewed from the test start until ``end``."""
    start_id = first_id_of(pageviews, new_page)
    seen = (pageviews.filter((F.col(PVID) >= start_id) & within("created_at", end=end))
            .select(SID, "pageview_url").distinct())
    paid = sessions.filter(is_paid_search(source, campaign)).select(SID)
    return seen.join(paid, SID, "left_semi").select("pageview_url").distinct()


SEGMENT_DISTINCT_URLS_SQL = """
SELECT DISTINCT p.pageview_url
FROM website_pageviews p
JOIN website_sessions s ON s.website_session_id = p.website_session_id
WHERE p.website_pageview_id >= (SELECT MIN(website_pageview_id) FROM website_pageviews
                                WHERE pageview_url = '/lander-1')
  AND p.created_at < TIMESTAMPTZ '2022-11-27 00:00:00+00'
  AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
"""


def run_monthly_conversion(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return monthly_conversion(s, o)


def run_monthly_source_trend(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return monthly_source_trend(s, o)


def run_monthly_campaign_split(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return monthly_campaign_split(s, o)


def run_monthly_device_split(spark: SparkSession, root: str) -> DataFrame:
    s, o = load(spark, root, SESSIONS, ORDERS)
    return monthly_device_split(s, o)


def run_monthly_channel_sessions(spark: SparkSession, root: str) -> DataFrame:
    (s,) = load(spark, root, SESSIONS)
    return monthly_channel_sessions(s)


def run_landing_conversion_test(spark: SparkSession, root: str) -> DataFrame:
    s, pv, o = load(spark, root, SESSIONS, PAGEVIEWS, ORDERS)
    return landing_conversion_test(s, pv, o)


def run_sessions_since_control(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return sessions_since_control(s, pv)


def run_landing_test_impact(spark: SparkSession, root: str) -> DataFrame:
    s, pv, o = load(spark, root, SESSIONS, PAGEVIEWS, ORDERS)
    return landing_test_impact(landing_conversion_test(s, pv, o), sessions_since_control(s, pv))


def run_funnel_by_landing_page(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return funnel_by_landing_page(s, pv)


def run_billing_revenue_per_session(spark: SparkSession, root: str) -> DataFrame:
    pv, o = load(spark, root, PAGEVIEWS, ORDERS)
    return billing_revenue_per_session(pv, o)


def run_billing_lift_value(spark: SparkSession, root: str) -> DataFrame:
    pv, o = load(spark, root, PAGEVIEWS, ORDERS)
    return billing_lift_value(pv, o)


def run_segment_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    s, pv = load(spark, root, SESSIONS, PAGEVIEWS)
    return segment_distinct_urls(s, pv)
