"""Near-duplicate documents by SimHash, with a pigeonring filter on fingerprint segments."""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import connected_components
from shoplens.llm.storage import pinned

BITS = 64
#: Shingles hashed at a time, which bounds the memory a very long text needs.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased and words are separated by ASCII white space. Every
    occurrence of a shingle votes with the XXH64 of its words joined by one space; a bit is
    set when more than half the votes set it. A text with fewer words than a shingle is one
    shingle, and a text without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(islice(words, i, None) for i in range(shingle_words))) if n > 1 else iter([words])
    votes, digest, join = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest, b" ".join
    while chunk := [digest(join(s), seed) for s in islice(shingles, CHUNK)]:
        octets = np.array(chunk, ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Column form of :func:`text_fingerprint`, as a signed long with the same bits."""
    @F.pandas_udf(T.LongType())
    def of_texts(texts: pd.Series) -> pd.Series:
        values = [text_fingerprint(t, shingle_words, seed) for t in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))
    return of_texts(text)


def hex_fingerprint(value: Column | str) -> Column:
    """A fingerprint long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_fingerprints(nodes: DataFrame, max_distance: int = 2, hot_key: int = 1000) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` bits apart.

    ``nodes`` has one row per distinct fingerprint: ``(fp, node)``. The result ``(a, b)``
    holds node pairs whose connected components equal those of all pairs within the
    distance.

    The 64 bits form a ring of ``2 * max_distance + 1`` segments. If two fingerprints differ
    in at most ``max_distance`` bits, some segment starts a chain along the ring in which,
    for every length l, the first l segments differ in at most ``l * max_distance / segments``
    bits. That budget is below one bit for the first two segments, so both must be equal:
    they are the join key. The longer chains are then checked one by one before the full
    Hamming distance.

    A key shared by more than ``hot_key`` fingerprints would yield a quadratic number of
    pairs. Its fingerprints meet in midpoints instead: each lists the values reached by
    flipping up to half the distance outside the key. Two fingerprints are within the
    distance exactly if they share such a midpoint, and those at one midpoint are linked to
    one of them.
    """
    if max_distance < 1:  # distinct fingerprints always differ
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    n = 2 * max_distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    masks = [_signed(((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1)) for i in range(n)]
    chain = lambda start, length: [masks[(start + j) % n] for j in range(length)]
    union = lambda parts: _signed(sum(m % (1 << BITS) for m in parts))

    keyed = nodes.select("fp", "node", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(union(chain(i, 2)))) for i in range(n)])).alias("start", "key"))
    hot = keyed.groupBy("start", "key").count().where(F.col("count") > hot_key).select("start", "key")
    hot = pinned(hot)

    cold = keyed.join(hot, ["start", "key"], "left_anti")
    left = cold.select("start", "key", F.col("fp").alias("fp_a"), F.col("node").alias("a"))
    right = cold.select("start", "key", F.col("fp").alias("fp_b"), F.col("node").alias("b"))
    differ = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    within = F.lit(False)
    for i in range(n):
        budgets = [F.bit_count(differ.bitwiseAND(F.lit(union(chain(i, length))))) <= length * max_distance // n
                   for length in range(3, n)]
        ok = F.col("start") == i
        for budget in budgets:
            ok = ok & budget
        within = within | ok
    pairs = (left.join(right, ["start", "key"]).where(F.col("a") < F.col("b")).where(within)
             .where(F.bit_count(differ) <= max_distance).select("a", "b"))

    near, far = max_distance // 2, (max_distance + 1) // 2
    outside = {i: [b for b in range(BITS) if not union(chain(i, 2)) >> b & 1] for i in range(n)}
    flips = F.array(*[F.array(*[F.struct(F.lit(_signed(sum(1 << b for b in bits))).alias("flip"),
                                         F.lit(k <= near).alias("is_near"))
                                for k in range(far + 1) for bits in combinations(outside[i], k)])
                      for i in range(n)]) if hot.take(1) else None
    if flips is None:
        return pairs
    midpoints = (keyed.join(hot, ["start", "key"], "left_semi")
                 .select("node", "start", "key", "fp", F.explode(flips[F.col("start")]).alias("m"))
                 .select("node", "start", "m.is_near", F.col("fp").bitwiseXOR(F.col("m.flip")).alias("middle")))
    centre = midpoints.groupBy("start", "middle").agg(
        F.min(F.when(F.col("is_near"), F.col("node"))).alias("b"), F.count("*").alias("n"))
    starred = (midpoints.join(centre.where("n > 1 AND b IS NOT NULL"), ["start", "middle"])
               .where("node <> b").select(F.col("node").alias("a"), "b").distinct())
    return pairs.union(starred)


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Takes ``(doc_id, text)`` and returns ``(doc_id, fp, component_id)``, where
    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits. Equal fingerprints are one node, so copies are never
    paired with each other. Texts that are NULL or have no words share fingerprint 0 and
    link like any other. Repeated rows give repeated results; rows with a NULL ``doc_id``
    keep their group but never name it (a group of only such rows has a NULL
    ``component_id``). An empty table gives an empty result.
    """
    prints = pinned(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")))
    nodes = pinned(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = near_fingerprints(nodes.select("fp", F.col("fp").alias("node")), max_distance)
    reached = connected_components(links)
    grouped = nodes.join(reached, nodes.fp == reached.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents whose ``doc_id`` names their near-duplicate group, each once.

    All columns are kept. Rows with a NULL ``doc_id`` cannot name a group and are kept as
    they are; of rows that repeat a ``doc_id``, one stays.
    """
    groups = simhash_groups(docs.where("doc_id IS NOT NULL"), shingle_words, max_distance)
    leaders = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(leaders, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def run_simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: ``doc_id``, ``fingerprint``, ``component_id``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return simhash_groups(docs).select(
        "doc_id", hex_fingerprint("fp").alias("fingerprint"), "component_id")


def _signed(bits: int) -> int:
    """The signed 64-bit integer with the given bits."""
    return bits - (1 << BITS) if bits >> (BITS - 1) & 1 else bits
