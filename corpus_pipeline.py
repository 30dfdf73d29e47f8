"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; :func:`run` writes it as
Parquet in the shared folder and the next stage reads it from there. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontamination, language_id, mixing, simhash_dedup, token_files
from shoplens.llm.storage import saved

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified; those without any text to read go."""
    return language_id.keep_identified(docs, language_id.train(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash_dedup.keep_one_per_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by source in the wanted proportions, repeated where a source is short."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, MAX_EPOCHS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, with each document's place in them."""
    return token_files.digest_token_files(docs, token_files.default_tokenizer())


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
