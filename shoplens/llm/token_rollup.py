"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder

KEYS = ("source", "lang", "tokenizer")


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; 0 for NULL."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer_file)
        return pd.Series([encode.count(t) for t in texts], dtype="int64")
    return count(text)


def counted(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of ``docs (doc_id, text, source, lang)``."""
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"),
                       token_count("text", tokenizer_file).alias("n_tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """Counted documents as changes that add them."""
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Counted documents as changes that take them back."""
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the old counts of documents by new ones, under old and new keys."""
    return deletes(before).union(inserts(after))


def commit_batch(changes: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch of changes ``(source, lang, tokenizer, sign, n_tokens)`` to the rollup at ``path``.

    The changes are summed per key, by partial sums before the shuffle, so one large source
    is no burden. The sums replace whatever the same ``batch_id`` wrote before: a batch that
    is sent again, or again after a failure half way, counts once, and one that is sent again
    empty counts nothing. Batches commute, so they may arrive in any order. NULL keys are keys
    like any other and NULL counts are 0.
    """
    # A row of zeros makes sure that an earlier version of the batch is replaced.
    nothing = changes.sparkSession.createDataFrame([(None, None, None, 0, 0)],
                                                   "source string, lang string, tokenizer string, sign int, n_tokens long")
    changes = changes.select(*KEYS, "sign", "n_tokens").union(nothing)
    delta = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("n_docs"),
                                       F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
    (delta.coalesce(1).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def totals(spark: SparkSession, path: str) -> DataFrame:
    """The current ``n_docs`` and ``n_tokens`` per source, language and tokenizer version.

    Keys whose documents have all been deleted are left out.
    """
    schema = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch_id long"
    return (spark.read.schema(schema).parquet(path).groupBy(*KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where("n_docs <> 0 OR n_tokens <> 0"))
