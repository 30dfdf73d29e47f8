"""Shared session-grain facts and filters for the web reports.

Input assumption: ``website_session_id`` is unique in sessions, ``website_pageview_id`` in
pageviews and ``order_id`` in orders (``validation`` checks it). Under that assumption a distinct count of sessions or
orders equals a plain count at session grain, which avoids Spark's ``Expand`` for
multiple distinct aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import sunday_week
from shoplens.session import work_dir
from shoplens.sources.files import extract_files
from shoplens.sources.tables import read_table

SID = "website_session_id"
PVID = "website_pageview_id"

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "web_orders"
ITEMS = "order_items"
REFUNDS = "order_item_refunds"


def within(c: str | Column, start: str | None = None, last: str | None = None,
           end: str | None = None, after: str | None = None) -> Column:
    """Time range test on the raw column: ``start`` and ``last`` are inclusive bounds,
    ``after`` and ``end`` exclusive ones. Bounds are compared as timestamps, so a bare
    date means midnight starting that day."""
    x = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (x >= F.lit(start).cast("timestamp"))
    if after is not None:
        cond = cond & (x > F.lit(after).cast("timestamp"))
    if last is not None:
        cond = cond & (x <= F.lit(last).cast("timestamp"))
    if end is not None:
        cond = cond & (x < F.lit(end).cast("timestamp"))
    return cond


def is_paid_search(source: str = "gsearch", campaign: str = "nonbrand") -> Column:
    """The usual paid cohort: one source with one campaign, matched exactly."""
    return (F.col("utm_source") == source) & (F.col("utm_campaign") == campaign)


def is_nonbrand_search(sources: Sequence[str] = ("gsearch", "bsearch"),
                       campaign: str = "nonbrand") -> Column:
    return F.col("utm_source").isin(list(sources)) & (F.col("utm_campaign") == campaign)


def year_month(c: str = "created_at") -> list[Column]:
    return [F.year(c).alias("year"), F.month(c).alias("month")]


def year_week(c: str = "created_at") -> list[Column]:
    return [F.year(c).alias("year"), sunday_week(c).alias("week")]


def order_facts(orders: DataFrame, products: Sequence[int] = ()) -> DataFrame:
    """Orders reduced to one row per session: count, revenue, margin, items, and the
    number of orders per listed primary product."""
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
        F.sum("items_purchased").cast("long").alias("items"),
    ]
    aggs += [F.count_if(F.col("primary_product_id") == p).alias(f"product_{p}_orders")
             for p in products]
    return orders.groupBy(SID).agg(*aggs)


def conversion_fact(sessions: DataFrame, orders: DataFrame,
                    products: Sequence[int] = ()) -> DataFrame:
    """One row per session with its orders (0 if none), revenue and margin (NULL if none),
    items (0 if none) and per-product order counts. Orders of unknown sessions drop out.

    Orders are aggregated to session grain before the join, so the join is one-to-one on
    the session key and never skews; filters on ``sessions`` reach its Parquet scan.
    """
    per_session = order_facts(orders, products)
    fact = sessions.join(per_session, SID, "left")
    fill = {"orders": 0, "items": 0}
    fill.update({f"product_{p}_orders": 0 for p in products})
    return fact.fillna(fill)


def pageview_counts(pageviews: DataFrame) -> DataFrame:
    """Total pageviews per session, over all of its pageviews."""
    return pageviews.groupBy(SID).agg(F.count(F.lit(1)).alias("views"))


def first_id_of(pageviews: DataFrame, url: str) -> Column:
    """Lowest pageview id of ``url`` over the whole table, as a scalar subquery: the start
    of a test, derived from the data at run time."""
    return (pageviews.filter(F.col("pageview_url") == url)
            .agg(F.min(PVID)).scalar())


def pct_sql(a: str, b: str) -> str:
    """The SQL text of ``pct(a, b)``: 100 x a / b rounded half up to 2 decimals, for the
    SQL statements of the reports run by other engines."""
    return (f"CASE WHEN ({b}) = 0 THEN NULL ELSE "
            f"((20000 * ({a}) + ({b})) // (2 * ({b})))::DOUBLE / 100 END")


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def session_page_facts(pageviews: DataFrame) -> DataFrame:
    """One row per session seen in pageviews: its number of pageviews, its first and last
    pageview ids (by id, not time) and the entry and exit pages. One partially aggregated
    pass, so a session with a large share of all pageviews is merged before the shuffle."""
    return pageviews.groupBy(SID).agg(
        F.count(F.lit(1)).alias("views"),
        F.min(PVID).alias("first_pageview_id"),
        F.min_by("pageview_url", PVID).alias("entry_page"),
        F.max(PVID).alias("last_pageview_id"),
        F.max_by("pageview_url", PVID).alias("exit_page"))


SESSION_PAGE_FACTS_SQL = """
WITH s AS (
  SELECT website_session_id, COUNT(*) AS views, MIN(website_pageview_id) AS first_pageview_id,
         MAX(website_pageview_id) AS last_pageview_id
  FROM website_pageviews GROUP BY 1
)
SELECT s.website_session_id, s.views, s.first_pageview_id, f.pageview_url AS entry_page,
       s.last_pageview_id, l.pageview_url AS exit_page
FROM s
JOIN website_pageviews f ON f.website_pageview_id = s.first_pageview_id
JOIN website_pageviews l ON l.website_pageview_id = s.last_pageview_id
"""


def run_session_page_facts(spark: SparkSession, root: str) -> DataFrame:
    (pageviews,) = load(spark, root, PAGEVIEWS)
    return session_page_facts(pageviews)


SESSION_CONVERSION_FACTS_SQL = """
SELECT s.website_session_id, s.created_at, s.utm_source, s.utm_campaign, s.device_type,
       s.http_referer,
       COUNT(o.order_id) AS orders,
       SUM(o.price_usd) AS revenue_usd,
       SUM(o.price_usd - o.cogs_usd) AS margin_usd,
       COALESCE(SUM(o.items_purchased), 0)::BIGINT AS items
FROM website_sessions s
LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
GROUP BY ALL
"""


def session_conversion_facts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The conversion fact with the columns the reports share."""
    return conversion_fact(sessions, orders).select(
        SID, "created_at", "utm_source", "utm_campaign", "device_type", "http_referer",
        F.col("orders").cast("long").alias("orders"), "revenue_usd", "margin_usd",
        F.col("items").cast("long").alias("items"))


def run_session_conversion_facts(spark: SparkSession, root: str) -> DataFrame:
    sessions, orders = load(spark, root, SESSIONS, ORDERS)
    return session_conversion_facts(sessions, orders)


def run_shop_table_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy the pageviews into a table of the cluster, in slices of their ids."""
    return extract_files(spark, f"{root}/{PAGEVIEWS}.parquet", PVID, f"{PAGEVIEWS}_extract",
                         f"{work_dir(spark, 'extract')}/{PAGEVIEWS}")
