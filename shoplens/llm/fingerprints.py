"""SimHash fingerprints of documents, and search for all within a Hamming radius."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import word_hashes
from shoplens.llm.storage import pinned, saved

BITS = 128
#: Terms that vote at a time, which bounds the memory a very long text needs.
CHUNK = 1 << 16
START = np.uint64(0x2545F4914F6CDD1D)
_PLACE = np.arange(BITS // 8) * 256
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64) * 2 - 1


def text_fingerprint(text: str | None) -> bytes:
    """The SimHash of a text's word pairs, :data:`BITS` bits.

    Terms are pairs of neighbouring words, the first word pairing with the text's start;
    letter case and ASCII punctuation don't count. Each term's hash votes on every bit, for
    it where set and against it where not, with the number of times the term occurs as its
    weight. Texts without words have all bits 0.
    """
    words = np.concatenate([[START], word_hashes(text)])
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(words) - 1, CHUNK):
        part = words[at:at + CHUNK + 1]
        pair = (part[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ part[1:]
        halves = np.empty((len(pair), 2), np.uint64)
        for i, factor in enumerate((0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)):
            mixed = (pair ^ (pair >> np.uint64(32))) * np.uint64(factor)
            halves[:, i] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) ^ mixed
        octets = halves.view(np.uint8).reshape(-1, BITS // 8) + _PLACE
        counts = np.bincount(octets.ravel(), minlength=BITS * 32).reshape(-1, 256)
        votes += (counts @ _SIGNS).ravel()
    return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal bits."""
    return 1 - (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / BITS


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two fingerprints in hexadecimal."""
    half = lambda c, at: F.conv(F.substring(c, at, 16), 16, -10).cast("long")
    return sum((F.bit_count(half(a, at).bitwiseXOR(half(b, at))) for at in range(1, BITS // 4, 16)), F.lit(0))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All ``prints (fingerprint)`` at most ``radius`` bits from each of ``queries (query)``.

    Both have distinct rows; returns ``(query, fingerprint)``. The bits are cut into
    ``blocks``, more than the radius. Each table holds the fingerprints permuted so that one
    choice of ``blocks - radius`` of them stands first; as differing bits touch at most
    ``radius`` blocks, a near fingerprint agrees with the query on the front of some table.
    """
    digits = BITS // 4
    cuts = [digits * i // blocks for i in range(blocks + 1)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        fronts = [F.concat(*[F.substring(name, cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in chosen])
                  for chosen in combinations(range(blocks), blocks - radius)]
        return rows.select(name, F.posexplode(F.array(*fronts)).alias("table", "front"))

    return (tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "front"])
            .where(distance(F.col("query"), F.col("fingerprint")) <= radius)
            .select("query", "fingerprint").distinct())


def with_next(docs: DataFrame, describe, schema: str) -> DataFrame:
    """Apply ``describe(doc_id, text, next_text)`` to each document and the one after it.

    Documents follow each other by descending ``doc_id`` (equal ids by text, NULL last), and
    the first comes after the last. They are cut into ranges of about equal counts, and the
    first of each range is also sent to the range before, so texts move once and no task
    needs more than two at a time.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(-F.col("doc_id"), F.lit((1 << 63) - 1))
    keyed = docs.select("doc_id", "text", order.alias("place"), order.cast("double").alias("at"))
    splits = sorted(set(keyed.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *splits, float("inf")], inputCol="at", outputCol="range")
    keyed = ranges.transform(keyed).withColumn("range", F.col("range").cast("int")).drop("at")
    firsts = keyed.groupBy("range").agg(F.min("place").alias("place")).orderBy("range").collect()
    before = spark.createDataFrame(
        [(r.place, firsts[i - 1]["range"]) for i, r in enumerate(firsts)], "place long, before int")
    # One row per range, at most as many as shuffle partitions; joined without moving texts.
    dealt = (keyed.join(F.broadcast(before), "place", "left")
             .select("doc_id", "text", "place", F.explode(F.expr(
                 "filter(array(struct(range, false AS ahead), struct(before AS range, true AS ahead)),"
                 " r -> r.range IS NOT NULL)")).alias("r"))
             .select("r.range", "r.ahead", "place", "doc_id", "text")
             .repartitionByRange(max(1, len(firsts)), "range")
             .sortWithinPartitions("range", "ahead", "place", "text"))

    def pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for row in zip(batch.range, batch.ahead, batch.doc_id.astype(object).where(batch.doc_id.notna(), None),
                           batch.text):
                if held and held[0] == row[0] and not held[1]:
                    rows.append(describe(held[2], held[3], row[3]))
                held = row
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return dealt.drop("place").mapInPandas(pair_up, schema)


def spliced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compared(doc_id: int | None, text: str | None, following: str | None) -> tuple:
    """A document's fingerprint beside those of its edited text and of the next document."""
    text, following = text or "", following or ""
    edited = spliced(text, following)
    own, changed, other = map(text_fingerprint, (text, edited, following))
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own.hex(),
            changed.hex(), likeness(own, changed), likeness(own, other))


def fingerprint_report(docs: DataFrame, query_step: int = 100, radius: int = 3) -> DataFrame:
    """Fingerprints of ``docs (doc_id, text)``, how they react to edits, and near documents.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next`` and ``near_documents``: for every document whose id is a multiple of
    ``query_step``, how many documents, itself included, have a fingerprint within
    ``radius`` bits; NULL for others. A NULL text counts as empty.
    """
    prints = saved(with_next(docs, compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"), "fingerprints")
    known = prints.groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.max(F.coalesce(F.col("doc_id") % query_step == 0, F.lit(False))).alias("asked"))
    known = pinned(known)
    near = within_radius(known.where("asked").select(F.col("fingerprint").alias("query")),
                         known.select("fingerprint"), radius)
    found = near.join(known, "fingerprint").groupBy("query").agg(F.sum("n").alias("found"))
    asked = F.col("doc_id") % query_step == 0
    return (prints.join(found, F.col("fingerprint") == F.col("query"), "left")
            .withColumn("near_documents", F.when(asked, F.col("found"))).drop("query", "found"))


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint report of the documents table."""
    return fingerprint_report(spark.read.parquet(f"{root}/documents.parquet"))
