"""Web shop analytics over sessions, pageviews, orders, order items and refunds.

Every report is a lazy ``DataFrame -> DataFrame`` function whose dates, pages and labels
are parameters, plus a ``run_*`` function taking ``(spark, root)`` that reads the tables
from a folder and applies the defaults used by the shop's analysts.

Most reports group one of three per-session facts (see ``facts``): orders per session,
pageview aggregates per session, and funnel flags per session. Pageviews are always
reduced to session grain *before* they meet the sessions table, so a session holding a
large share of all pageviews (a site monitor, say) is absorbed by map-side partial
aggregation instead of landing in one join task.
"""
