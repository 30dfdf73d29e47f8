"""Checks of the key and reference assumptions the web reports rely on.

Each check counts violating rows; all checks are listed, zeros included. Large tables are
reduced to key grain before any join, so a key holding many rows (one session's
pageviews, say) is pre-aggregated instead of shuffled row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.web.facts import ITEMS, ORDERS, PAGEVIEWS, PVID, REFUNDS, SESSIONS, SID, load


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")))


def _orphans(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(parent.select(key).distinct(), key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))


def web_input_validation(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                         items: DataFrame, refunds: DataFrame) -> DataFrame:
    item_totals = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"),
                                                F.sum("price_usd").alias("items_price"))
    per_order = orders.select("order_id", "items_purchased", "price_usd").join(item_totals, "order_id", "left")
    mismatches = per_order.agg(
        F.count_if(F.coalesce(F.col("n_items"), F.lit(0)) != F.col("items_purchased")).alias("count_mismatch"),
        F.count_if(F.coalesce(F.col("items_price"), F.lit(0)) != F.col("price_usd")).alias("price_mismatch"))
    checks = [
        ("duplicate_session_id", _duplicates(sessions, SID)),
        ("duplicate_pageview_id", _duplicates(pageviews, PVID)),
        ("duplicate_order_id", _duplicates(orders, "order_id")),
        ("duplicate_order_item_id", _duplicates(items, "order_item_id")),
        ("pageview_without_session", _orphans(pageviews, SID, sessions)),
        ("order_without_session", _orphans(orders, SID, sessions)),
        ("item_without_order", _orphans(items, "order_id", orders)),
        ("refund_without_item", _orphans(refunds, "order_item_id", items)),
        ("order_item_count_mismatch", mismatches.select(F.col("count_mismatch").alias("violations"))),
        ("order_price_mismatch", mismatches.select(F.col("price_mismatch").alias("violations"))),
    ]
    return reduce(lambda a, b: a.unionByName(b),
                  [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long"))
                   for name, df in checks])


WEB_INPUT_VALIDATION_SQL = """
WITH it AS (
  SELECT order_id, COUNT(*) AS n_items, SUM(price_usd) AS items_price FROM order_items GROUP BY 1
)
SELECT 'duplicate_session_id' AS check_name,
       (SELECT COUNT(*) - COUNT(DISTINCT website_session_id) FROM website_sessions) AS violations
UNION ALL SELECT 'duplicate_pageview_id',
       (SELECT COUNT(*) - COUNT(DISTINCT website_pageview_id) FROM website_pageviews)
UNION ALL SELECT 'duplicate_order_id', (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM web_orders)
UNION ALL SELECT 'duplicate_order_item_id',
       (SELECT COUNT(*) - COUNT(DISTINCT order_item_id) FROM order_items)
UNION ALL SELECT 'pageview_without_session',
       (SELECT COUNT(*) FROM website_pageviews p WHERE NOT EXISTS (
          SELECT 1 FROM website_sessions s WHERE s.website_session_id = p.website_session_id))
UNION ALL SELECT 'order_without_session',
       (SELECT COUNT(*) FROM web_orders o WHERE NOT EXISTS (
          SELECT 1 FROM website_sessions s WHERE s.website_session_id = o.website_session_id))
UNION ALL SELECT 'item_without_order',
       (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (
          SELECT 1 FROM web_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'refund_without_item',
       (SELECT COUNT(*) FROM order_item_refunds r WHERE NOT EXISTS (
          SELECT 1 FROM order_items i WHERE i.order_item_id = r.order_item_id))
UNION ALL SELECT 'order_item_count_mismatch',
       (SELECT COUNT(*) FROM web_orders o LEFT JOIN it ON it.order_id = o.order_id
        WHERE COALESCE(it.n_items, 0) <> o.items_purchased)
UNION ALL SELECT 'order_price_mismatch',
       (SELECT COUNT(*) FROM web_orders o LEFT JOIN it ON it.order_id = o.order_id
        WHERE COALESCE(it.items_price, 0) <> o.price_usd)
"""


def run_web_input_validation(spark: SparkSession, root: str) -> DataFrame:
    s, pv, o, i, r = load(spark, root, SESSIONS, PAGEVIEWS, ORDERS, ITEMS, REFUNDS)
    return web_input_validation(s, pv, o, i, r)
