"""Mixing sources to target weights, by words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

#: Ranges of the random key over which each source's words are summed before the cut is
#: looked for inside one range.
KEY_RANGES = 2048
WORD = "[^ \t-\r]+"


def word_count(text: Column | str) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(seed: int) -> Column:
    """A repeatable random place of each document, from 0 to 2 ** 63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def with_cycled_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the weights in turn, over one row per source in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)])


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes (source, source_size, weight)``.

    All words are shared out by weight, but no source gets more than ``max_epochs`` times
    its own size; what is cut off goes to the others by weight until none is above. The
    sources that end at their limit are those with the least size per weight, so one pass
    in that order finds them. One row per source is sorted in a single task.
    """
    limit = F.col("source_size") * max_epochs
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The words per weight that remain if exactly the sources before this one are at their limit.
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
            / F.sum("weight").over(onwards))
    placed = sizes.withColumn("rate", rate).withColumn("place", F.row_number().over(order))
    below_limit = F.when(F.col("rate") * F.col("weight") < limit, F.col("place"))
    shared_rate = F.min_by("rate", below_limit).over(everything)
    return (placed.withColumn("target", F.least(
        limit.cast("double"), F.coalesce(shared_rate * F.col("weight"), limit.cast("double"))))
        .drop("rate", "place"))


def mixing_cuts(sized: DataFrame, weights: Sequence[float], max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Where each source's mix ends, for documents ``(doc_id, source, size)``.

    Returns per source its ``source_size``, ``target``, the number of whole ``epochs`` and
    the place of the cut in the last one: documents whose ``random_key`` and ``doc_id`` come
    before ``(cut_key, cut_id)`` are taken once more, and of the document at the cut
    ``cut_words`` of ``cut_size`` words are.

    Words are summed over equal ranges of the random key, a prefix sum over those few sums
    finds the range that holds the cut, and only the documents of that range are sorted.
    """
    span = F.shiftright("key", 63 - (KEY_RANGES - 1).bit_length())
    keyed = sized.withColumn("key", random_key(seed)).withColumn("span", span)
    sums = keyed.groupBy("source", "span").agg(F.sum("size").alias("words"))
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(with_cycled_weights(sizes, weights), max_epochs)
    targets = saved(targets.withColumn("budget", F.round("target").cast("long"))
                    .withColumn("epochs", F.expr("if(source_size = 0, 0L, budget div source_size)"))
                    .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")), "mix-targets")

    def holding_cut(rows: DataFrame, order: list[str], words: str) -> DataFrame:
        """The row of each source in which the running sum passes what is still wanted."""
        running = F.sum(words).over(Window.partitionBy("source").orderBy(*order)
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return (rows.withColumn("before", running - F.col(words))
                .where(f"before <= wanted AND wanted < before + {words}"))

    wanted = targets.select(F.col("source").alias("s"), F.col("rest").alias("wanted"))
    spans = holding_cut(sums.join(wanted, F.col("source").eqNullSafe(F.col("s"))).drop("s"), ["span"], "words")
    spans = saved(spans.select(F.col("source").alias("s"), F.col("span").alias("cut_span"),
                               (F.col("wanted") - F.col("before")).alias("wanted")), "mix-spans")
    near = (keyed.join(spans, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("cut_span")))
            .groupBy("source", "key", "doc_id").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted")))
    cut = holding_cut(near, ["key", "doc_id"], "size").select(
        F.col("source").alias("s"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"),
        F.col("size").alias("cut_size"), (F.col("wanted") - F.col("before")).alias("cut_words"))
    return saved(targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "epochs",
        "cut_key", "cut_id", "cut_size", "cut_words"), "mix-cuts")


def with_taken_words(sized: DataFrame, cuts: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words the mix takes from each document.

    ``sized`` needs ``doc_id``, ``source`` and ``size``; its other columns stay. Each
    document is compared with its source's cut, so documents are not moved or sorted. Rows
    that repeat a ``doc_id`` at the cut share its words in proportion to their sizes.
    """
    key = random_key(seed)
    last = (F.when(F.col("cut_key").isNull(), F.lit(0))
            .when((key < F.col("cut_key")) | ((key == F.col("cut_key")) & (F.col("doc_id") < F.col("cut_id"))),
                  F.col("size"))
            .when((key == F.col("cut_key")) & F.col("doc_id").eqNullSafe(F.col("cut_id")),
                  F.expr("size * cut_words div cut_size"))
            .otherwise(F.lit(0)))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
            .withColumn("taken", (F.col("epochs") * F.col("size") + last).cast("long"))
            .drop("cut_source", "epochs", "cut_key", "cut_id", "cut_size", "cut_words"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3,
                  seed: int = 7) -> DataFrame:
    """The documents of the mix: repeated by epoch, left out, or cut where a source's budget ends.

    Needs ``doc_id``, ``text`` and ``source`` and returns the columns of ``docs``, whatever
    their names. At most one document per source is shortened, to the words that complete the
    budget; an ``n_chars`` column then follows the text. Texts without words take no part.
    Repeated rows count each. Rows that share an id, or have none, are taken together, and at
    the cut each is shortened in proportion to its words.
    """
    sized = docs.select("doc_id", "source", "text", word_count("text").alias("size"), F.struct("*").alias("row"))
    cuts = mixing_cuts(saved(sized.select("doc_id", "source", "size"), "mix-sizes"), weights, max_epochs, seed)
    taken = with_taken_words(sized, cuts, seed).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.expr("sequence(1, cast(ceil(taken / size) as int))")))
    words = F.least(F.col("size"), F.col("taken") - F.col("size") * (F.col("copy") - 1))
    pieces = F.split("text", r"(?<=[ \t-\r])(?=[^ \t-\r])")  # each word with the white space after it
    starts_blank = F.col("text").rlike(r"\A[ \t-\r]").cast("int")
    cut = F.concat_ws("", F.slice(pieces, F.lit(1), (words + starts_blank).cast("int")))
    text = F.when(words == F.col("size"), F.col("text")).otherwise(cut)
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return copies.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes from each document, with sources weighted 5, 2, 1 in turn.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    return with_taken_words(sized, mixing_cuts(sized, (5, 2, 1))).select(
        "doc_id", "size", "source_size", "target", "taken")
