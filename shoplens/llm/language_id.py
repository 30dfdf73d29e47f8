"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Characters scored at a time, which bounds the memory very long texts need.
CHUNK = 1 << 18
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of n-gram buckets per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray  # buckets x languages
    max_n: int


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> tuple[np.ndarray, bool]:
    """Code points in lower case with all but letters as spaces, and whether any is a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    return np.where(letter, codes, np.uint32(SPACE)), bool(letter.any())


def _buckets(codes: np.ndarray, max_n: int, buckets: int) -> Iterator[np.ndarray]:
    """The bucket of the n-gram at each position where the longest fits, for each length up to ``max_n``."""
    size = len(codes) - max_n + 1
    value = np.zeros(size, np.uint64)
    for n in range(max_n):
        value = value * np.uint64(0x100000001B3) + codes[n:n + size].astype(np.uint64) + np.uint64(n)
        mixed = value * np.uint64(0x9E3779B97F4A7C15)
        yield (mixed >> np.uint64(40)).astype(np.int64) % buckets


def _padded(parts: Sequence[np.ndarray], max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts joined with spaces between them, so no n-gram has letters of two, and their starts."""
    pad = np.full(max_n - 1, SPACE, np.uint32)
    starts = np.cumsum([0, *(len(p) + len(pad) for p in parts)])
    return np.concatenate([x for p in parts for x in (pad, p)] + [pad]), starts


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of bounded length."""
    return (text[i:i + CHUNK] for i in range(0, len(text), CHUNK))


def _chunks(texts: Iterable[str]) -> Iterator[list[np.ndarray]]:
    """The code points of texts, in lists of about :data:`CHUNK` characters."""
    parts, held = [], 0
    for piece in (p for text in texts for p in _pieces(text)):
        parts.append(_codes(piece)[0])
        held += len(parts[-1])
        if held >= CHUNK:
            yield parts
            parts, held = [], 0
    if parts:
        yield parts


def train(docs: DataFrame, buckets: int = 1 << 16, max_n: int = 3, smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from all rows of ``docs (text, lang)`` whose ``lang`` and ``text`` are not NULL.

    N-grams are counted per task and summed by Spark; only the sums, at most ``buckets``
    rows per language, reach the driver. Without usable rows the model knows no language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                total = counts.setdefault(lang, np.zeros(buckets + 1, np.int64))
                total[buckets] += len(texts)
                for parts in _chunks(texts):
                    for ids in _buckets(_padded(parts, max_n)[0], max_n, buckets):
                        total[:buckets] += np.bincount(ids, minlength=buckets)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    usable = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sums = (usable.mapInPandas(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sums.lang.unique()))
    table = np.zeros((buckets + 1, len(languages)))
    table[sums.bucket, sums.lang.map({k: i for i, k in enumerate(languages)})] = sums.n
    grams = table[:buckets] + smoothing
    return LanguageModel(languages, np.log(table[buckets] / max(1, table[buckets].sum())),
                         np.log(grams / grams.sum(0)).astype(np.float32), max_n)


def score_texts(texts: Sequence[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability."""
    n, k = len(texts), len(model.languages)
    logs, known = np.tile(model.log_prior, (n, 1)), np.zeros(n, bool)

    def flush(rows: list[int], parts: list[np.ndarray]) -> None:
        codes, starts = _padded(parts, model.max_n)
        totals = np.zeros((len(parts), k))
        for ids in _buckets(codes, model.max_n, len(model.log_prob)):
            totals += np.add.reduceat(model.log_prob[ids], starts[:-1], axis=0, dtype=np.float64)
        np.add.at(logs, rows, totals)

    rows, parts, held = [], [], 0
    for i, text in enumerate(texts if k else []):
        for piece in _pieces(text or ""):
            codes, has_letter = _codes(piece)
            known[i] |= has_letter
            rows.append(i)
            parts.append(codes)
            held += len(codes)
            if held >= CHUNK:
                flush(rows, parts)
                rows, parts, held = [], [], 0
    if parts:
        flush(rows, parts)
    if not k:
        return [UNKNOWN] * n, np.zeros(n)
    best = logs.argmax(1)
    probability = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
    return ([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)],
            np.where(known, probability, 0.0))


def language(text: Column | str, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of each whole text.

    ``lang`` is ``und`` with score 0 where the text is NULL or has no letter, or where the
    model knows no language. Of equally probable languages the alphabetically first wins.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        lang, score = score_texts(list(texts), shared.value)
        return pd.DataFrame({"lang": lang, "score": score})
    # Said to vary, so that a filter on the result reuses it rather than scoring texts twice.
    return identify.asNondeterministic()(text)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with an identified language, which replaces their ``lang``.

    Texts that are NULL or have no letter go. Other columns stay as they are.
    """
    found = docs.withColumn("lang", language("text", model)["lang"])
    return found.where(F.col("lang") != UNKNOWN).select(docs.columns)


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a quarter of the ids held out of training.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. A document is held out
    when the CRC-32 of its id, written as text, leaves 2 when divided by 4; the model never
    sees its label.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
