"""The filter audit against filters applied one after the other to every text."""

from __future__ import annotations

import random
import re
import tempfile
import time
from itertools import permutations
from pathlib import Path

from shoplens.llm import filter_audit
from tests.llm.conftest import SCHEMA, words


def failures(rows):
    """The letters of the filters that each ``(doc_id, text, lang)`` row fails."""
    result = []
    for i, text, *_ in rows:
        text = text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        copy = any((t or "") == text and j is not None and (i is None or j < i) for j, t, *_ in rows)
        result.append({name for name, fails in {
            "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text), "E": copy}.items() if fails})
    return result


def audited(rows, labels):
    """All output rows for the given documents, filter by filter."""
    labels, failed, result = {r[0]: r[1:] for r in labels}, failures(rows), []
    for part in {r[2] or "" for r in rows}:
        inside = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        of_part, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(removed)
                of_part.append((part, order, step, len(left), len(removed),
                                sum(name in f for _, f in inside) - len(removed),
                                sum(f == {name} for _, f in inside),
                                sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                                sum(labels.get(i, (0, 0))[1] == 1 for i in removed)))
        result += [(*row, shapley[row[1][row[2] - 1]]) for row in of_part]
    return sorted(result)


def run(spark, frames, labels, **options):
    """The audit of documents stored in one file per frame, in the order given."""
    path, state = tempfile.mkdtemp(prefix="docs-"), tempfile.mkdtemp(prefix="audit-")
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(path)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counted = filter_audit.count_masks(spark, path, labels, state, **options)
    return path, state, labels, sorted(map(tuple, filter_audit.filter_orders(counted).collect()))


def test_smaller_ids_that_arrive_later_take_masks_back(spark):
    rng = random.Random(2)
    texts = [words(rng, n) for n in (3, 120, 150)]
    texts += [texts[1] + " 5%", texts[1].upper(), texts[0] * 40, (texts[0] + " ") * 40, None, ""]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(90)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.randint(0, 1)) for i in range(0, 90, 2)]
    schema = "doc_id long, text string, lang string"
    files = [spark.createDataFrame(rows[i:i + 30], schema) for i in (0, 30, 60)]
    path, state, known, got = run(spark, files, labels, micro_batches=3)
    assert got == audited(rows, labels)
    # only a new file is read when the job is started again
    more = [(-1, texts[1], "en"), (-2, texts[2], "de")]
    spark.createDataFrame(more, schema).coalesce(1).write.mode("append").parquet(path)
    again = filter_audit.filter_orders(filter_audit.count_masks(spark, path, known, state))
    assert sorted(map(tuple, again.collect())) == audited(rows + more, labels)


def test_odd_rows(spark, odd_rows, no_docs):
    rows = [*odd_rows, (None, "word", "en", None, None, None, None)]
    labels = [(4, 1, 1), (10, 1, None), (None, 1, 1)]
    got = run(spark, [spark.createDataFrame(rows, SCHEMA)], labels)[-1]
    assert got == audited([r[:3] for r in rows], labels[:2])
    assert run(spark, [no_docs], labels)[-1] == []


def test_small_state_takes_little_disk(spark, odd_rows):
    began = time.time()
    run(spark, [spark.createDataFrame(odd_rows, SCHEMA)], [(1, 1, 1)])
    local = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    logs = [f.stat() for f in local.glob("spark-*/**/MANIFEST-*")]
    taken = [s.st_blocks * 512 for s in logs if s.st_mtime >= began - 1]
    assert taken and max(taken) < 100_000
