"""Finding benchmark passages in documents by spaced seeds, tolerating replaced words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Word positions a seed reads (1) and ignores (0). Any 13 words with up to two of them
#: replaced still match one of these masks somewhere.
MASKS = ("1111011", "111001011")
#: Items with fewer words than this have masks of their own.
SHORT = 13
#: Words of benchmark text that are sent to every task at a time.
BLOCK_WORDS = 1_000_000
#: Document words whose seeds are hashed at a time.
CHUNK = 1 << 18
FILTER_BITS = 22
BLANKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
OVERLAPS = "array<struct<item_id: long, start: long, words: int, matched: int>>"


class _Hashes(dict):
    """The hash of each word, kept while the number of different words stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 17:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


@cache
def _hashes() -> _Hashes:
    return _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word; letter case and ASCII punctuation don't count."""
    words = (text or "").lower().encode("utf-8", "replace").translate(BLANKS).split()
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks whose seeds find an item of so many words with up to a fifth of them replaced.

    Short items are found as a whole: masks of their length share out its words, one mask more
    than words can be replaced, so one of them reads only equal words.
    """
    if n_words >= SHORT:
        return MASKS
    shares = n_words // 5 + 1
    return tuple("".join("01"[i % shares == share] for i in range(n_words)) for share in range(shares if n_words else 0))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that a mask reads at each position where it fits."""
    n = max(0, len(words) - len(mask) + 1)
    value = np.full(n, int(f"1{mask}", 2), np.uint64)
    for i in (i for i, c in enumerate(mask) if c == "1"):
        value = (value ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


@dataclass(frozen=True)
class SeedIndex:
    """Seeds of a bounded block of benchmark items, sorted by hash."""

    item_ids: list[int | None]
    items: list[np.ndarray]
    masks: tuple[str, ...]
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    seen: np.ndarray  # by the first bits of a hash, whether any seed has them

    @classmethod
    def of(cls, ids: list[int | None], items: list[np.ndarray]) -> SeedIndex:
        found = [(_seeds(words, m), i) for i, words in enumerate(items) for m in masks_for(len(words))]
        masks = tuple(sorted({m for words in items for m in masks_for(len(words))}))
        hashes = np.concatenate([s for s, _ in found] or [np.zeros(0, np.uint64)])
        item = np.repeat([i for _, i in found], [len(s) for s, _ in found]).astype(np.int64)
        position = np.concatenate([np.arange(len(s)) for s, _ in found] or [np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(ids, items, masks, hashes[order], item[order], position[order], seen)

    def overlaps(self, text: str | None, min_words: int, min_match: float) -> list[tuple]:
        """``(item_id, start, words, matched)`` of the longest overlap with each item in the text."""
        words, best = word_hashes(text), {}
        for item, shift in self._diagonals(words):
            own = self.items[item]
            a, b = max(0, -shift), min(len(own), len(words) - shift)
            start, length, matched = longest_match(own[a:b] == words[a + shift:b + shift], min_match)
            if length >= min(min_words, len(own)) and (length, matched) > best.get(item, (0, 0))[:2]:
                best[item] = (length, matched, start + a + shift)
        return [(self.item_ids[i], start, length, matched) for i, (length, matched, start) in sorted(best.items())]

    def _diagonals(self, words: np.ndarray) -> set[tuple[int, int]]:
        """Items with a shared seed, and how far they are shifted against the text."""
        found = set()
        for at in range(0, len(words), CHUNK):
            for mask in self.masks:
                seeds = _seeds(words[at:at + CHUNK + len(mask) - 1], mask)
                hits = np.flatnonzero(self.seen[seeds >> np.uint64(64 - FILTER_BITS)])
                low = np.searchsorted(self.hashes, seeds[hits], "left")
                high = np.searchsorted(self.hashes, seeds[hits], "right")
                for place, a, b in zip(hits, low, high):
                    found.update((int(self.item[k]), int(at + place - self.position[k])) for k in range(a, b))
        return found


def longest_match(same: np.ndarray, min_match: float) -> tuple[int, int, int]:
    """Start, length and matches of the longest stretch with at least ``min_match`` of it true."""
    if not same.any():
        return 0, 0, 0
    height = np.concatenate([[0], np.cumsum(np.where(same, 1 - min_match, -min_match))])
    best_after = np.maximum.accumulate(height[::-1])[::-1]  # falls from left to right
    end = len(height) - np.searchsorted(best_after[::-1], height - 1e-9, "left") - 1
    lengths = end - np.arange(len(height))
    start = int(lengths.argmax())
    return start, int(lengths[start]), int(same[start:end[start]].sum())


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[SeedIndex]:
    """Indexes over ``benchmark (item_id, text)`` of at most ``block_words`` words, or one item, each."""
    ids, items, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = word_hashes(row.text)
        if items and held + len(words) > block_words:
            yield SeedIndex.of(ids, items)
            ids, items, held = [], [], 0
        ids.append(row.item_id)
        items.append(words)
        held += len(words)
    if items:
        yield SeedIndex.of(ids, items)


def overlaps(text: Column | str, index: SeedIndex, min_words: int = 13, min_match: float = 0.8) -> Column:
    """The overlaps of each whole text with a block of benchmark items, as an array of structs."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(index)

    @F.pandas_udf(OVERLAPS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "start", "words", "matched"), found))
                           for found in shared.value.overlaps(t, min_words, min_match)] for t in texts])
    return find(text)


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
                       min_match: float = 0.8) -> DataFrame:
    """Where documents repeat benchmark items: ``doc_id, item_id, start, words, matched``.

    Seeds of the text and of the items are joined on their hashes; around each hit, text and
    item are compared word by word at that alignment. An overlap counts when it is at least
    ``min_words`` words long, or the whole of a shorter item, and at least ``min_match`` of
    its words are the same. The longest overlap per document and item is returned, with its
    first word's position in the text. The benchmark reaches the tasks in blocks of bounded size, with one pass
    over the documents each. NULL and empty texts on either side match nothing; repeated
    rows repeat their results.
    """
    found = None
    for index in benchmark_blocks(benchmark):
        part = docs.select("doc_id", F.explode(overlaps("text", index, min_words, min_match)).alias("o"))
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("doc_id", F.explode(F.lit(None).cast(OVERLAPS)).alias("o"))
    return found.select("doc_id", "o.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
                      min_match: float = 0.8) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    for index in benchmark_blocks(benchmark):
        docs = docs.where(F.size(overlaps("text", index, min_words, min_match)) == 0)
    return docs


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return contaminated_spans(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
