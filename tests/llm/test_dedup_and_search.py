"""Near duplicates, fingerprints, benchmark passages and repeated passages against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash

from shoplens.llm import decontamination, fingerprints, passages, simhash_dedup
from shoplens.llm.components import connected_components
from tests.llm.conftest import words


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_loops_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (90, 80), (80, 90), (80, 90)]
    links += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: expected[n] for n in linked}


def test_fingerprint_counts_every_shingle():
    text = "The cat\tsat. The  cat sat. É x"
    w = "the cat sat. the cat sat. É x".split(" ")
    votes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(len(w) - 2)]
    expected = sum(1 << b for b in range(64) if sum(v >> b & 1 for v in votes) * 2 > len(votes))
    assert simhash_dedup.text_fingerprint(text) == expected
    assert simhash_dedup.text_fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash_dedup.text_fingerprint(None) == simhash_dedup.text_fingerprint(" \n") == 0


@pytest.mark.parametrize("distance,hot_key", [(2, 1000), (2, 1), (3, 1), (0, 1000)])
def test_near_fingerprints_connect_what_all_pairs_connect(spark, distance, hot_key):
    rng = random.Random(distance)
    values = {0}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % (1 << 64)).bit_count() <= distance]
    nodes = spark.createDataFrame([(v, v) for v in values], "fp long, node long")
    got = {r.node: r.component for r in connected_components(
        simhash_dedup.near_fingerprints(nodes, distance, hot_key)).collect()}
    expected = smallest_reachable(values, links)
    assert {v: got.get(v, v) for v in values} == expected


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r.component_id for r in simhash_dedup.simhash_groups(odd_docs).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[5] == rows[6] == 5 and rows[10] == 10
    kept = simhash_dedup.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9, 10]
    assert simhash_dedup.simhash_groups(no_docs).count() == 0


def test_masks_match_thirteen_words_with_two_replaced():
    masks = [[i for i, c in enumerate(m) if c == "1"] for m in decontamination.MASKS]
    for replaced in combinations(range(13), 2):
        assert any(not {p + i for i in m} & set(replaced) for m in masks for p in range(13 - m[-1]))


@pytest.mark.parametrize("n", range(1, 30))
def test_items_of_any_length_match_with_a_fifth_replaced(n):
    rng = random.Random(n)
    item = [f"w{i}" for i in range(n)]
    index = decontamination.SeedIndex.of([7], [decontamination.word_hashes(" ".join(item))])
    inner = range(1, n - 1)  # replaced words at an end only shorten the passage
    for replaced in [(), *(rng.sample(inner, min(n // 5, 2)) for _ in range(40 if n > 4 else 0))]:
        text = " ".join(["x"] * 3 + ["other" if i in replaced else w for i, w in enumerate(item)] + ["y"])
        assert index.overlaps(text, 13, 0.8) == [(7, 3, n, n - len(replaced))], replaced
    if n > 1:
        assert index.overlaps(" ".join(item[:n // 2]), 13, 0.8) == [] or n // 2 >= 13


def test_benchmark_passages(spark, odd_docs, no_docs):
    rng = random.Random(3)
    items = [words(rng, 20), words(rng, 9), "too short", None, ""]
    changed = items[0].split()
    changed[4] = changed[11] = "other"
    docs = [words(rng, 300) + " " + items[0].upper() + ", " + words(rng, 9), words(rng, 5) + "\n" + " ".join(changed),
            items[1], " ".join(items[0].split()[:8]) + " " + words(rng, 50), words(rng, 400), None, "", "So Too short!"]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in decontamination.contaminated_spans(docs, benchmark).collect()}
    assert found == {(0, 0, 300, 20, 20), (1, 0, 5, 20, 18), (2, 1, 0, 9, 9), (7, 2, 1, 2, 2)}
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert [len(b.items) for b in decontamination.benchmark_blocks(benchmark, 10)] == [1, 1, 3]
    assert decontamination.contaminated_spans(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.contaminated_spans(no_docs, benchmark).count() == 0


def longest_overlap(item, text, min_words, min_match):
    """Length and matches of the longest overlap at any alignment, by trying every stretch."""
    best = (0, 0)
    for shift in range(-len(item) + 1, len(text)):
        pairs = [item[i] == text[i + shift] for i in range(len(item)) if 0 <= i + shift < len(text)]
        if sum(pairs) < min_match * min(min_words, len(item)):
            continue
        for a in range(len(pairs)):
            for b in range(a + 1, len(pairs) + 1):
                if sum(pairs[a:b]) >= min_match * (b - a) - 1e-9:
                    best = max(best, (b - a, sum(pairs[a:b])))
    return best if best[0] >= min(min_words, len(item)) else None


def test_benchmark_overlaps_equal_brute_force():
    rng = random.Random(12)
    items = [words(rng, n).split() for n in (4, 9, 13, 20, 35, 60)]
    index = decontamination.SeedIndex.of(range(len(items)), [decontamination.word_hashes(" ".join(i)) for i in items])
    found = 0
    for _ in range(60):
        text = words(rng, 30).split()
        for item in rng.sample(items, 2):
            start = rng.randrange(max(1, len(item) - 12))
            part = [w if rng.random() > 0.08 else "other" for w in item[start:start + rng.randint(8, 60)]]
            text += part + words(rng, 5).split()
        expected = {i: longest_overlap(item, text, 13, 0.8) for i, item in enumerate(items)}
        expected = {i: e for i, e in expected.items() if e}
        assert {i: (n, same) for i, _, n, same in index.overlaps(" ".join(text), 13, 0.8)} == expected
        found += len(expected)
    assert found > 40


def test_repeated_passages_with_edits(spark, odd_docs, no_docs):
    rng = random.Random(4)
    passage = words(rng, 80).split()
    edited = passage[:30] + ["new", "words"] + passage[30:55] + passage[56:]
    docs = [words(rng, 100) + " " + " ".join(passage) + " " + words(rng, 50), words(rng, 9) + " " + " ".join(edited),
            words(rng, 500), " ".join(passage[:40])]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(0, 1), (1, 0)}
    row = next(r for r in found if r.doc_id == 1)
    assert (row.start, row.words, row.other_start) == (9, 81, 100) and row.matched >= 77
    got = {(r.doc_id, r.other_id) for r in passages.repeated_passages(odd_docs).collect()}
    assert got == {(5, 6), (5, 7), (6, 5), (7, 5)}  # every copy with the first one, both ways
    assert passages.repeated_passages(no_docs).count() == 0


def test_passages_with_a_fifth_replaced_or_parts_in_other_documents(spark):
    rng = random.Random(9)
    docs, expected = [], set()
    for n in [*range(50, 100, 2)] * 2:
        passage = words(rng, n).split()
        edited = list(passage)
        for i in rng.sample(range(1, n - 1), n // 5):
            edited[i] = f"replaced{i}"
        expected |= {(len(docs), len(docs) + 1), (len(docs) + 1, len(docs))}
        docs += [" ".join([words(rng, 30), *p, words(rng, 30)]) for p in (passage, edited)]
    passage, n = words(rng, 60).split(), len(docs)
    for part in (passage[:30], passage[30:], passage, passage, passage[30:], passage[:30]):
        docs.append(" ".join([words(rng, 40), *part, words(rng, 40)]))
    expected |= {(n + 2, n + 3), (n + 3, n + 2)}
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {(r.doc_id, r.other_id) for r in found.collect()} == expected


def test_passages_whose_words_are_all_common_are_found(spark):
    """Two documents hold 60 words of which every seed is in many others, which hold 36 of them."""
    rng = random.Random(12)
    passage = words(rng, 60).split()
    docs = [" ".join([words(rng, 50), *part, words(rng, 50)])
            for part in [passage[:36], passage[24:]] * 12 + [passage] * 2 + [passage[:36], passage[24:]] * 12]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert {(r.doc_id, r.other_id) for r in found.collect()} == {(24, 25), (25, 24)}


def test_every_copy_of_a_common_passage_is_found_with_its_edits(spark):
    rng = random.Random(13)
    passage, docs = words(rng, 70).split(), []
    for i in range(40):
        at = rng.randrange(20, 50)
        edited = passage[:at] + [f"new{i}"] * (i % 3) + passage[at + i % 2:]
        docs.append(" ".join([words(rng, 30), *edited, words(rng, 30)]))
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(40))
    assert len({(r.doc_id, r.other_id) for r in found}) < 40 * 39 / 2  # not all pairs


def test_partners_among_many_places_of_a_common_line():
    """1,000 texts share a line of 13 words; two of them share the words around it too, a fifth of those replaced."""
    rng = np.random.default_rng(15)
    around = rng.integers(1, 256, (1000, 90), np.uint8)
    around[:, 40:53] = np.arange(13) + 1
    around[700, 35:90] = around[300, 35:90]
    around[700, rng.choice(np.arange(54, 89), 10, replace=False)] = 0
    rows = pd.DataFrame([(5, 0, 1, i, 7, row.tobytes()) for i, row in enumerate(around)],
                        columns=["seed", "slice", "slices", "text_id", "at", "around"])
    chosen = passages.partners(rows, 50, 0.8)
    assert dict(enumerate(chosen[chosen >= 0])) == {0: 700, 1: 300} and chosen[300] == 700


def test_places_without_a_partner_in_their_slice_are_compared_with_all_others(spark):
    rng = np.random.default_rng(14)
    around = rng.integers(1, 256, (9, 90), np.uint8)
    around[8, :60] = around[0, :60]
    rows = [(5, i // 3, 3, i, 100 + i, around[i].tobytes()) for i in range(9)]
    found = passages.common_matches(spark.createDataFrame(rows, passages.PLACE), 50, 0.8, 2)
    assert {tuple(r) for r in found.collect()} == {(0, 100, 8, 108), (8, 108, 0, 100)}


def test_separate_passages_of_one_pair_are_all_found(spark):
    rng = random.Random(8)
    first, second = words(rng, 60), words(rng, 60)
    docs = [" ".join([first, words(rng, 60), second]) for _ in range(2)]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    near = {(r.doc_id, round(r.start / 60), r.other_id, round(r.other_start / 60)) for r in found.collect()}
    assert near == {(0, 0, 1, 0), (0, 2, 1, 2), (1, 0, 0, 0), (1, 2, 0, 2)}


def test_chains_are_the_best_collinear_ones():
    rng = np.random.default_rng(2)
    for _ in range(30):
        own, other = rng.integers(0, 60, 9), rng.integers(0, 60, 9)
        best = [passages.SEED_WORDS] * 9
        for i in np.lexsort((-other, own)):
            for j in range(9):
                if own[j] < own[i] and other[j] < other[i]:
                    gap = passages.GAP_COST * (own[i] - own[j] + other[i] - other[j])
                    best[i] = max(best[i], passages.SEED_WORDS + best[j] - gap)
        chain = passages.chains(own, other)[0]
        score = len(chain) * passages.SEED_WORDS - passages.GAP_COST * sum(
            own[b] - own[a] + other[b] - other[a] for a, b in zip(chain, chain[1:]))
        assert score == pytest.approx(max(best))


def test_fingerprints_of_edited_texts_and_search(spark, odd_docs, no_docs):
    rng = random.Random(6)
    docs = [(i * 50, words(rng, 40)) for i in range(30)]
    docs += [(7, docs[2][1]), (8, None), (9, "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.fingerprint_report(frame).collect()}
    order = sorted(docs, reverse=True)
    prints = {i: int.from_bytes(fingerprints.text_fingerprint(t)) for i, t in docs}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        assert tuple(got[i])[:7] == fingerprints.compared(i, text, following)
        near = sum((prints[i] ^ p).bit_count() <= 3 for p in prints.values())
        assert got[i].near_documents == (near if i % 100 == 0 else None)
    assert got[100].near_documents >= 2
    assert fingerprints.spliced("abcde", "XYZ") == "abcXY" and fingerprints.spliced("abcd", "X") == "abX"
    assert fingerprints.fingerprint_report(odd_docs).count() == odd_docs.count()
    assert fingerprints.fingerprint_report(no_docs).count() == 0
