"""Lines that repeat across documents, found by sorted hashes and returned as keep bitmaps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.sizing import into_ranges
from shoplens.llm.storage import saved

BLANKS, UPPER = " \t\n\x0b\x0c\r", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH, DOCUMENT = ["h1", "h2"], ["doc_id", "version"]
#: Stands for a NULL ``doc_id`` while hashes are sorted; it comes last.
NO_ID = np.iinfo(np.int64).max
MARKS = "h1 long, h2 long, doc_id long, version int, line int, docs int, part int, settled boolean, first boolean"


def with_version(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` without NULLs, and ``version`` to tell apart texts of one id."""
    doc_id, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.coalesce("text", F.lit(""))
    return docs.select(doc_id.alias("doc_id"), text.alias("text"), F.hash(text).alias("version"))


def original_id() -> Column:
    return F.nullif(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id")


def line_hashes(texts: DataFrame) -> DataFrame:
    """A 128-bit hash for each line of ``texts`` that isn't blank: ``h1, h2, doc_id, version, line``.

    Lines are equal without ASCII white space at their ends and with ASCII letters in lower case.
    """
    lines = texts.select(*DOCUMENT, F.posexplode(F.split("text", "\n", -1)).alias("line", "key"))
    key = F.translate(F.btrim("key", F.lit(BLANKS)), UPPER, UPPER.lower())
    return (lines.withColumn("key", key).where("key <> ''")
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *DOCUMENT, "line"))


def mark_repeats(batches: Iterator[pd.DataFrame], min_docs: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Mark lines to drop in one sorted range of :func:`line_hashes`, reading it once.

    Rows are let go as soon as their fate is known: of the hash at hand, only the lines of
    fewer than ``min_docs`` documents are held. The first and last hash of a range may go on in
    its neighbours. Their open lines are returned as not ``settled``, with the number of
    ``docs`` that begin there; a hash that reaches ``min_docs`` has one open line for all.
    """
    part, at_start, held = TaskContext.get().partitionId(), True, None

    def marks(rows: pd.DataFrame, settled: bool) -> pd.DataFrame:
        return rows.assign(part=part, settled=settled)

    for batch in (b for b in batches if len(b)):
        rows = pd.concat([held, batch.assign(docs=-1)])
        rows = rows.drop_duplicates([*HASH, *DOCUMENT, "line"], ignore_index=True)  # of repeated documents
        new_hash = (rows[HASH] != rows[HASH].shift()).any(axis=1)
        new_doc = new_hash | (rows[DOCUMENT] != rows[DOCUMENT].shift()).any(axis=1)
        rows["docs"] = rows.docs.where(rows.docs >= 0, new_doc.astype("int32"))
        rows["first"] = new_hash
        run = new_hash.cumsum()
        full = rows.docs.groupby(run).transform("sum") >= min_docs
        rows.loc[full & new_hash, "docs"] = min_docs
        unsure = ~full | new_hash  # while its end or beginning is out of sight
        last, edge = run == run.iloc[-1], (run == 1) & at_start
        drop = full & ~new_hash | full & (not keep_first) & ~last & ~edge
        yield marks(rows[drop], True)
        yield marks(rows[edge & ~last & unsure], False)
        held, at_start = rows[last & unsure].drop(columns="first"), at_start and bool(last.all())
    if held is not None:
        yield marks(held.assign(first=(held[HASH] != held[HASH].shift()).any(axis=1)), False)


def repeated_lines(texts: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """``doc_id, version, line`` of the lines to drop, numbered from 0."""
    ordered = into_ranges(line_hashes(texts), [*HASH, *DOCUMENT], texts, "text")
    ordered = ordered.sortWithinPartitions(*HASH, *DOCUMENT, "line")
    marks = saved(ordered.mapInPandas(lambda b: mark_repeats(b, min_docs, keep_first), MARKS), "line-marks")
    unsure = marks.where("NOT settled")
    whole = unsure.groupBy(*HASH).agg(F.sum("docs").alias("all_docs"), F.min("part").alias("first_part"))
    kept = F.col("first") & (F.col("part") == F.col("first_part")) & F.lit(keep_first)
    found = unsure.join(whole, HASH).where((F.col("all_docs") >= min_docs) & ~kept)
    return marks.where("settled").select(*DOCUMENT, "line").union(found.select(*DOCUMENT, "line"))


def keep_bitmaps(docs: DataFrame, min_docs: int = 1, keep_first: bool = True) -> DataFrame:
    """Which lines of ``docs (doc_id, text)`` stay when repeated ones go, without their texts.

    Lines that occur in at least ``min_docs`` documents are dropped everywhere, or everywhere
    but at their first place by ``doc_id`` and position if ``keep_first``. By default each line
    thus stays once. Blank lines always stay.

    Line hashes are range-partitioned and sorted together with document and position, so one
    frequent line spreads over many tasks and each streams through its range. The result has a
    row per document that loses lines: ``doc_id``, ``version`` (a hash of its text),
    ``n_dropped`` and ``keep``, compressed bits that are 1 for lines that stay; lines after the
    last bit stay too. Apply it with :func:`without_repeats`.

    NULL texts are empty. Rows with equal id and text are one document and share a bitmap; rows
    that share only the id, or have none, are different documents. An empty table gives no rows.
    """
    @F.pandas_udf("binary")
    def packed(lines: pd.Series) -> pd.Series:
        return lines.map(pack)

    dropped = repeated_lines(with_version(docs), min_docs, keep_first)
    return (dropped.groupBy(*DOCUMENT).agg(F.collect_set("line").alias("lines"))
            .select(original_id(), "version", F.size("lines").alias("n_dropped"), packed("lines").alias("keep")))


def pack(dropped: np.ndarray) -> bytes:
    """Compressed keep bits, in whole bytes up to the last dropped line."""
    bits = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: str, keep: bytes) -> str:
    """The lines of a text that stay."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    lines = text.split("\n")
    return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits):])


def without_repeats(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines of :func:`keep_bitmaps` taken out.

    Columns: ``doc_id``, ``text``, ``n_lines`` before and ``n_dropped``.
    """
    @F.pandas_udf("string")
    def shortened(text: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else kept_lines(t, k) for t, k in zip(text, keep)], dtype="object")

    ids = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    # Bitmaps grow with the documents, so both are shuffled by document at every size.
    found = bitmaps.select(ids, "version", "n_dropped", "keep").hint("merge")
    joined = with_version(docs).join(found, DOCUMENT, "left")
    losing = F.when(F.col("keep").isNotNull(), F.col("text"))  # other texts needn't go to Python
    newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return joined.select(original_id(), F.coalesce(shortened(losing, "keep"), "text").alias("text"),
                         (newlines + 1).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The documents table without lines that at least ten documents share.

    Columns: ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept_sha256``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = without_repeats(docs, saved(keep_bitmaps(docs, min_docs=10, keep_first=False), "keep-bitmaps"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
