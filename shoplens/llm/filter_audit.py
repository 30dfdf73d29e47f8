"""How quality filters overlap: what each one removes in every order, counted by a stream."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.llm.storage import fresh_path

#: The filters, each with the bit that a document failing it has in its mask.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]
#: Further bits, so that one number holds all that is counted of a document.
GOOD, TOXIC = 32, 64
UPPER, SYMBOL = bytes(range(65, 91)), re.compile(rb"[#$%&*|]")
#: Different texts whose smallest ids are kept together as one entry of the state.
TEXTS_PER_ENTRY = 50_000
#: Stands for a NULL ``doc_id``; it comes after all others.
NO_ID = np.iinfo(np.int64).max
#: Every partition of the state is a database of its own. They hold little each, so none sets
#: disk space aside in advance, which would take several MB per partition and micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
TEXT, COUNTER = ["h1", "h2"], ["part", "mask"]


def text_mask(text: str | None) -> int:
    """The filters A to D that a whole text fails.

    A: under 100 words. B: under 80% of the words are different. C: over 10% of the characters
    are capital letters from A to Z. D: it holds one of ``#$%&*|``. Words end at ASCII white
    space; NULL is an empty text.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, UPPER))
    return (FILTERS["A"] * (len(words) < 100) | FILTERS["B"] * (100 * len(set(words)) < 80 * len(words))
            | FILTERS["C"] * (100 * capitals > 10 * len(text or "")) | FILTERS["D"] * bool(SYMBOL.search(data)))


def masked(docs: DataFrame, labels: DataFrame, entries: int) -> DataFrame:
    """One row per document without its text: the entry of the state, text hash, id, part and mask."""
    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(text_mask, na_action=None).astype("int32")

    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, GOOD)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, TOXIC)).alias("bad"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed("text").alias("failed"),
                       F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    mask = F.col("failed") + F.coalesce("good", F.lit(0)) + F.coalesce("bad", F.lit(0))
    return rows.join(known, "doc_id", "left").select(
        F.pmod("h1", F.lit(entries)).alias("entry"), *TEXT,
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "part",
        mask.cast("int").alias("mask"), F.lit(1).cast("long").alias("n"))


def is_first(rows: pd.DataFrame) -> pd.Series:
    """Whether a row has the smallest id of its text."""
    return rows.doc_id == rows.groupby(TEXT).doc_id.transform("min")


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up what needs no state, so that a text with very many copies is few rows.

    Copies of a smaller id in the same batch fail the copy filter for good and keep no text hash.
    """
    for rows in batches:
        copies = ~is_first(rows)
        rows.loc[copies, "mask"] |= COPY
        rows.loc[copies, [*TEXT, "doc_id"]] = 0
        yield rows.groupby([c for c in rows if c != "n"], as_index=False).n.sum()


def revise(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Update the smallest ids of some texts and return the changes to the counters.

    The state holds, per text, the rows with its smallest id so far. When a smaller one
    arrives, their masks are taken back and counted anew as copies.
    """
    new = pd.concat(batches)
    done, new = new[new["mask"] & COPY > 0], new[new["mask"] & COPY == 0]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
    rows = pd.concat([old, new], ignore_index=True)
    first, known = is_first(rows), rows.index < len(old)
    late, retracted = rows[~first], rows[~first & known]
    changes = pd.concat([done, rows[first & ~known], late.assign(mask=late["mask"] | COPY),
                         retracted.assign(n=-retracted.n)])
    kept = rows[first].groupby([c for c in rows if c != "n"], as_index=False).n.sum()
    table = pa.Table.from_pandas(kept, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(COUNTER, as_index=False).n.sum()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that a streaming query takes over when it starts."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def count_masks(spark: SparkSession, path: str, labels: DataFrame, checkpoint: str, micro_batches: int = 4) -> DataFrame:
    """Documents by ``part`` (language, empty if NULL) and ``mask``, with their number ``n``.

    Reads the Parquet files below ``path (doc_id, text, lang)`` once, as a stream that handles
    all files there in about ``micro_batches`` steps and stops. ``labels (doc_id, quality,
    toxic)`` adds the bits ``GOOD`` and ``TOXIC``. A document fails filter E if a smaller
    ``doc_id`` has the same text; a NULL id counts as the largest. Called again with the same
    ``checkpoint``, also after a failure, it adds only files that are new since.

    Counter changes are saved by micro-batch, so a repeated one replaces itself.
    """
    docs = spark.read.parquet(path)
    entries = max(64, docs.count() // TEXTS_PER_ENTRY)
    files = max(1, -(-len(docs.inputFiles()) // micro_batches))
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take a single file only by a pattern
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files).parquet(pattern)
    rows = masked(stream, labels, entries)
    changes = (rows.mapInPandas(combined, rows.schema).groupBy("entry")
               .applyInPandasWithState(revise, "part string, mask int, n long", "texts binary", "update",
                                       GroupStateTimeout.NoTimeout))

    def save(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*COUNTER).agg(F.sum("n").alias("n")).coalesce(1).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{checkpoint}/counters"))

    with settings(spark, STATE_STORE):
        query = (changes.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/stream")
                 .trigger(availableNow=True).foreachBatch(save).start())
    query.awaitTermination()
    saved = spark.read.schema("part string, mask int, n long, batch int").parquet(f"{checkpoint}/counters")
    return saved.groupBy(*COUNTER).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders of the filters, from :func:`count_masks`.

    One row per ``part``, ``filter_order`` and ``step`` (from 1), with the documents ``kept``
    after it, ``removed`` by it, ``redundant`` (failing it but removed before),
    ``unique_fails`` (failing only it), ``good_lost`` and ``toxic_lost`` (removed and labelled
    so), and ``shapley``, what its filter removes summed over all orders.
    """
    def bits(letters: Column) -> Column:
        return sum((F.when(letters.contains(f), bit).otherwise(0) for f, bit in FILTERS.items()), F.lit(0))

    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)]))
    steps = counters.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    order, mask = F.col("filter_order"), F.col("mask")
    this = order.substr(F.col("step"), F.lit(1))
    fails, gone = mask.bitwiseAND(bits(this)) > 0, mask.bitwiseAND(bits(order.substr(F.lit(1), F.col("step") - 1))) > 0
    alone = mask.bitwiseAND(sum(FILTERS.values())) == bits(this)

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    found = steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(alone).alias("unique_fails"),
        total(fails & ~gone & (mask.bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(fails & ~gone & (mask.bitwiseAND(TOXIC) > 0)).alias("toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", this)))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over the documents table, in all orders and per language."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_orders(count_masks(spark, f"{root}/documents.parquet", labels, fresh_path(spark, "filter-audit")))
