"""Navigation within a session's ordered pageviews.

Pageviews are ordered by id within a session, never by time (times can be recorded a
few seconds early). These operators avoid a window over each session, which would put a
whole session -- possibly a large share of all pageviews -- into one task; they use
partially aggregated group-bys and the skew-safe join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.skew import salted_join

SID = "website_session_id"
PVID = "website_pageview_id"
URL = "pageview_url"


def first_pageview(pageviews: DataFrame) -> DataFrame:
    """One row per session: its lowest pageview id and that view's URL."""
    return (pageviews.groupBy(SID)
            .agg(F.min(PVID).alias("first_pageview_id"),
                 F.min_by(URL, PVID).alias(URL)))


def views_since(pageviews: DataFrame, anchors: DataFrame, anchor_id: str) -> DataFrame:
    """The pageviews from the lowest ``anchor_id`` on; earlier ones can't follow any anchor."""
    return pageviews.filter(F.col(PVID) >= anchors.agg(F.min(anchor_id)).scalar())


def next_pageview(pageviews: DataFrame, anchors: DataFrame, anchor_id: str = "anchor_id",
                  keys: Sequence[str] = ()) -> DataFrame:
    """For each anchor row (a session id, an anchor pageview id and optional extra
    ``keys``), the id and URL of the session's lowest pageview above the anchor id, at
    any date; NULL when the anchor was the session's last view.

    Every anchor row is kept. The join to pageviews is salted on hot sessions.
    """
    group = [SID, *keys, anchor_id]
    later = salted_join(
        views_since(pageviews, anchors, anchor_id).select(SID, PVID, URL), anchors.select(*group), [SID], salt_by=[PVID],
        condition=F.col(f"b.{PVID}") > F.col(f"s.{anchor_id}"))
    nxt = (later.groupBy(*group)
           .agg(F.min(PVID).alias("next_pageview_id"),
                F.min_by(URL, PVID).alias("next_pageview_url")))
    return anchors.join(nxt, group, "left")
