"""Repeated lines against a count of each line's documents."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shoplens.llm import line_dedup
from tests.llm.conftest import SCHEMA

BLANK = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))


def without_common_lines(rows, min_docs, keep_first):
    """``(doc_id, kept text, lines, dropped)`` of ``(doc_id, text)`` rows."""
    rows = [(i, t or "") for i, t in rows]
    places = defaultdict(list)
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        for n, line in enumerate(text.split("\n")):
            places[key(line)].append(((i, text), n))
    drop = {place for k, found in places.items() if k and len({d for d, _ in found}) >= min_docs
            for place in found[keep_first:]}
    result = []
    for row in rows:
        lines = row[1].split("\n")
        kept = [line for n, line in enumerate(lines) if (row, n) not in drop]
        result.append((row[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("min_docs,keep_first", [(1, True), (3, False), (3, True), (10, False)])
@pytest.mark.parametrize("ranges,batch", [(1, 10_000), (13, 7)])
def test_lines_equal_a_count_of_documents(spark, min_docs, keep_first, ranges, batch):
    rng = random.Random(min_docs)
    lines = [f"line {i}" for i in range(60)] + ["  Line 3\t", "", " ", "É", "é", "line 1"]
    rows = [(i, "\n".join(["all"] * (i % 3) + rng.choices(lines, k=rng.randint(0, 12)))) for i in range(150)]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        bitmaps = line_dedup.keep_bitmaps(docs, min_docs, keep_first)
        got = line_dedup.without_repeats(docs, bitmaps).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert order(map(tuple, got)) == order(without_common_lines(rows, min_docs, keep_first))


def test_odd_rows(spark, odd_rows, no_docs):
    rows = [(None, "same\nown"), (None, "same\nother"), (5, "same"), (2**60 + 1, "same\n" * 9000 + "x"), *odd_rows]
    rows = [(*r, None, None, None, None, None)[:7] for r in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = line_dedup.without_repeats(docs, line_dedup.keep_bitmaps(docs)).collect()
    assert order(map(tuple, got)) == order(without_common_lines([r[:2] for r in rows], 1, True))
    assert line_dedup.keep_bitmaps(no_docs).count() == 0
    assert line_dedup.without_repeats(no_docs, line_dedup.keep_bitmaps(no_docs)).count() == 0
