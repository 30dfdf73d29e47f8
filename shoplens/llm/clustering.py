"""Clusters of integer vectors around centroids, found through a vantage-point tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

#: Centroids compared one by one at the end of a branch.
LEAF = 4
#: Lower bounds kept at a time while searching: vectors times tree nodes.
BOUNDS = 1 << 22
#: More than the rounding of distances below 2**31, so that no tie is ever pruned.
SLACK = 1e-6


class Node(NamedTuple):
    """Centroids to measure, and the branches behind them: node, nearest and farthest distance.

    Distances of a branch are those of its centroids to the node's own one.
    """

    centroids: list[int]
    branches: list[tuple[int, float, float]]


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree over the rows of an integer matrix; the root comes first.

    Each inner node holds one centroid and splits the others into a nearer and a farther half.
    """
    nodes: list[Node] = []

    def build(members: np.ndarray) -> int:
        place = len(nodes)
        if len(members) <= LEAF:
            nodes.append(Node(members.tolist(), []))
            return place
        nodes.append(Node(members[:1].tolist(), []))
        distance = np.sqrt(squared(centroids[members[1:]], centroids[members[0]]))
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            nodes[place].branches.append((build(members[1:][half]), distance[half[0]], distance[half[-1]]))
        return place

    build(np.arange(len(centroids)))
    return nodes


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer rows to one centroid."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; ties go to the smaller number.

    Best-first branch and bound: every vector visits its own most promising node next and
    ends once no node can hold a centroid as near as the best so far. Vectors that are at the
    same node are measured together.
    """
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids), np.int32)
    bounds = np.full((len(vectors), len(tree)), np.inf)
    bounds[:, 0] = 0
    rows = np.arange(len(vectors))
    while rows.size:
        node = bounds[rows].argmin(1)
        low = bounds[rows, node]
        promising = low <= np.sqrt(best[rows]) + SLACK  # as near is near enough: the number may be smaller
        rows, node, low = rows[promising], node[promising], low[promising]
        bounds[rows, node] = np.inf
        for i in np.unique(node):
            here, least = rows[node == i], low[node == i]
            for c in tree[i].centroids:
                distance = squared(vectors[here], centroids[c])
                better = (distance < best[here]) | ((distance == best[here]) & (c < number[here]))
                best[here[better]], number[here[better]] = distance[better], c
            for branch, near, far in tree[i].branches:
                radius = np.sqrt(distance)
                bounds[here, branch] = np.maximum(least, np.maximum(near - radius, radius - far))
    return number, best


def integers(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Rows of floor(scale * x), with x as a double. Raises if exact distances would pass 64 bits."""
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dims) * scale)
    if len(values) and np.abs(values).max() >= min(2.0 ** 30 / np.sqrt(dims), 2.0 ** 27):
        raise ValueError("vector components are too large for exact 64-bit distances")
    return values.astype(np.int64)


def usable_vectors(df: DataFrame, dims: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with exactly ``dims`` components, all of them finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == dims) & finite)


def cluster_vectors(df: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64,
                    scale: int = 64) -> tuple[DataFrame, DataFrame]:
    """Assign the vectors of ``df (vec_id, embedding)`` to ``k`` centroids moved ``rounds`` times.

    Components become the integers ``floor(scale * x)``, so that all sums and distances are
    exact and a rerun gives the same clusters on any number of executors. The first centroids
    are the vectors whose ids have the smallest SHA-256. In each round a vantage-point tree
    over the centroids goes to every task, and each centroid moves to the rounded-down mean of
    its vectors; one without vectors stays. What tasks return is summed by centroid and
    component, so the driver gets ``k * dims`` numbers, whatever the number of vectors.

    Returns the assignments ``vec_id, cluster, distance`` (squared) and the centroids
    ``cluster, centroid``. Vectors of another length or with NULL or non-finite components are
    left out. Repeated rows count each; vectors with a NULL id take part but start no centroid
    while others are left. With fewer than ``k`` vectors there are as many centroids, and an
    empty table gives two empty results. Other columns are ignored.
    """
    spark, vectors = df.sparkSession, usable_vectors(df, dims)
    first = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id")), 256).asc_nulls_last(),
                            "embedding").limit(k).select("embedding").toArrow()
    centroids = integers(first.column(0).combine_chunks(), dims, scale)

    def with_nearest(run: Callable, schema: str, finish: Callable[[DataFrame], object]):
        """What ``finish`` makes of ``run(batches of ids, vectors, clusters, distances)``."""
        shared = spark.sparkContext.broadcast((centroids, vantage_tree(centroids)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points, tree = shared.value
            step = max(1, BOUNDS // len(tree))
            parts = (batch.slice(i, step) for batch in batches for i in range(0, len(batch), step))
            found = ((part.column(0), integers(part.column(1), dims, scale)) for part in parts)
            return run((ids, rows, *nearest(rows, points, tree)) for ids, rows in found)

        result = finish(vectors.mapInArrow(search, schema))
        shared.unpersist()
        return result

    def add_up(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, rows, number, _ in found:
            order = np.argsort(number, kind="stable")
            members, starts = np.unique(number[order], return_index=True)
            totals[members] += np.add.reduceat(rows[order], starts)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, dims), "component": np.tile(np.arange(dims), len(used)),
            "total": totals[used].ravel(), "vectors": np.repeat(counts[used], dims)})

    def assign(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in found:
            yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    def moved(sums: DataFrame) -> np.ndarray:
        after = centroids.copy()
        for row in sums.groupBy("cluster", "component").agg(F.sum("total"), F.sum("vectors")).collect():
            after[row[0], row[1]] = row[2] // row[3]
        return after

    for _ in range(rounds if len(centroids) else 0):
        centroids = with_nearest(add_up, "cluster long, component long, total long, vectors long", moved)
    assigned = with_nearest(assign, "vec_id long, cluster int, distance long", lambda df: saved(df, "clusters"))
    return assigned, spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")


def run_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the embeddings table, with each cluster's inertia and a digest of its centroid.

    ``inertia`` is the sum of squared distances over all vectors. The per-cluster table that
    joins the assignments has one row per centroid.
    """
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    numbers = F.array_join(F.transform("centroid", lambda c: c.cast("string")), ",")
    clusters = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
                .join(centroids.select("cluster", F.sha2(numbers, 256).alias("centroid_sha256")), "cluster"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
