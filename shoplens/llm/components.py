"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import pinned


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it is connected with.

    Returns ``(node, component)``. Self-loops and rows with a NULL end are ignored, so a
    node without other edges is absent; repeated edges are harmless. Alternates two
    contractions, each a minimum per node joined back to the edges: first every node points
    its larger neighbours at its smallest one, then its smaller neighbours. The edges shrink
    to stars around each component's smallest node in a number of passes that grows with
    the logarithm of the longest path, and no task ever holds a component.
    """
    links = pinned(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("v_min")).select(
            "u", F.least("u", "v_min").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = pinned(large.distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", "m")).distinct())
        links = pinned(small)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _state(links: DataFrame) -> tuple:
    """Size and order-free checksum of an edge list, equal when a pass changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
