"""Fuzzy passages that repeat across documents, by chained k-mer seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import longest_match, word_hashes
from shoplens.llm.storage import saved

#: Words a seed reads (1) and ignores (0). Any 50 or more words of which up to a fifth are
#: replaced, wherever they are, still match this mask somewhere.
MASK = "1001101011"
SEED_WORDS = len(MASK)
#: Places of a seed up to which all of them are paired. More are first compared by the words around them.
RARE = 8
#: Places of one seed that are compared in one task; those without a partner there go on to all others.
SLICE = 1 << 17
#: In groups over ``MANY`` places, those still without a partner after ``ROUNDS`` comparisons look
#: for one by the runs of words beside the seed, unless over ``MANY`` places share those too.
MANY, ROUNDS = 128, 8
#: Words of an alignment of which the first and the last match are kept.
STEP = 32
#: Blocks whose seeds are packed at a time, and characters of text per task that compares seeds.
CHUNK, PART_CHARS = 1 << 11, 1 << 25
#: Surroundings that are compared at a time.
PAIRS = 1 << 14
#: Words put in or left out that the comparison of surroundings follows, once on either side.
SHIFTS = (1, -1, 2, -2, 3, -3, 4, -4)
#: Neighbouring words that are looked up together to find similar surroundings.
RUN = 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Chain score lost per word skipped in either document; an unbroken seed earns its words.
GAP_COST = 0.05
#: Words per stored block of a text, and words looked at beyond a chain's ends.
BLOCK, MARGIN = 512, 64
RESULT = ["doc_id", "start", "words", "matched", "other_id", "other_start"]
MATCH = "text_id long, at int, other_id long, other_at int"
PLACE = "seed long, slice int, slices int, text_id long, at int, around binary"


def seeds_of(words: np.ndarray) -> np.ndarray:
    """The seed at every position where it fits, for each row of words."""
    n = max(0, words.shape[1] - SEED_WORDS + 1)
    value = np.zeros((len(words), n), np.uint64)
    for i in (i for i, c in enumerate(MASK) if c == "1"):
        value = (value ^ words[:, i:i + n]) * FACTOR
        value ^= value >> np.uint64(31)
    return value


def inner_repeats(seeds: np.ndarray) -> np.ndarray:
    """Places with the same seed close before and after them, as where a few words repeat over and over."""
    before, after = np.zeros(seeds.shape, bool), np.zeros(seeds.shape, bool)
    for step in range(1, SEED_WORDS + 1):
        same = seeds[:, step:] == seeds[:, :-step]
        before[:, step:] |= same
        after[:, :-step] |= same
    return before & after


def shared_seeds(blocks: DataFrame, side: int, parts: int) -> DataFrame:
    """Places in texts, given as :func:`text_blocks`, whose seed is in another text too.

    A seed with up to :data:`RARE` places gives all pairs of them, as ``text_id, at, other_id,
    other_at`` with ``seed`` -1. A more common one gives a row per place, with the seed and the
    ``slice`` of its ``slices`` that the place is in. Seeds travel packed, by ranges of their
    hashes, so the many that stand in one text only never become rows.
    """
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.frombuffer(b"".join(rows.codes), np.uint8).reshape(len(rows), -1)[:, side:side + BLOCK + SEED_WORDS - 1]
        seeds = seeds_of(words)
        last = (rows.n_words - rows.block * BLOCK - SEED_WORDS).to_numpy()
        row, at = np.nonzero((np.arange(BLOCK) <= last[:, None]) & ~inner_repeats(seeds))
        seed = seeds[row, at]
        part = ((seed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.int64)
        order = np.argsort(part, kind="stable")
        seed, row, at, part = seed[order].astype(np.uint32), row[order], at[order].astype(np.uint16), part[order].astype(np.int64)
        # A run is what one block has in a part.
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(part) != 0) | (np.diff(row) != 0)])[:len(part)])
        counts = np.diff([*runs, len(part)]).astype(np.uint16)
        first = np.flatnonzero(np.concatenate([[True], np.diff(part[runs]) != 0])[:len(runs)])
        ids, block = rows.text_id.to_numpy()[row[runs]], rows.block.to_numpy(np.int32)[row[runs]]
        places = [*runs, len(part)]
        return pd.DataFrame([(
            int(part[places[a]]), seed[places[a]:places[b]].tobytes(), at[places[a]:places[b]].tobytes(),
            ids[a:b].tobytes(), block[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(first, [*first[1:], len(runs)])],
            columns=["part", "seeds", "at", "ids", "blocks", "counts"])

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (pack(batch[i:i + CHUNK]) for i in range(0, len(batch), CHUNK))

    def shared(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        seed, place, ids, block, counts = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (
            ("seeds", np.uint32), ("at", np.uint16), ("ids", np.int64), ("blocks", np.int32), ("counts", np.uint16)))
        order = seed.astype(np.uint64) << np.uint64(32) | np.arange(len(seed), dtype=np.uint64)
        order.sort()
        again = np.flatnonzero(np.diff(order >> np.uint64(32)) == 0)
        order = (order[np.union1d(again, again + 1)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        run = np.repeat(np.arange(len(ids), dtype=np.int32), counts)[order]
        seed, text, at = seed[order].astype(np.int64), ids[run], place[order] + block[run].astype(np.int64) * BLOCK
        order = np.lexsort((at, text, seed))
        seed, text, at = seed[order], text[order], at[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(seed) != 0])[:len(seed)])
        sizes = np.diff([*starts, len(seed)])
        rank, size = np.arange(len(seed)) - np.repeat(starts, sizes), np.repeat(sizes, sizes)
        several = np.repeat(text[starts] != text[starts + sizes - 1], sizes)
        rare, common = several & (size <= RARE), np.flatnonzero(several & (size > RARE))
        pairs = [np.flatnonzero(rare[step:] & (rank[step:] >= step) & (text[step:] != text[:-step])) + step
                 for step in range(1, RARE)]
        own, other = np.concatenate(pairs), np.concatenate([p - step for step, p in enumerate(pairs, 1)])
        order = np.lexsort((at[own], text[other], text[own]))
        own, other = own[order], other[order]
        none = np.zeros(len(common), np.int64)
        return pd.DataFrame({
            "text_id": text[np.concatenate([own, common])], "at": at[np.concatenate([own, common])],
            "other_id": np.concatenate([text[other], none]), "other_at": np.concatenate([at[other], none]),
            "seed": np.concatenate([np.full(len(own), -1), key[0] << 32 | seed[common]]),
            "slice": np.concatenate([np.zeros(len(own), np.int64), rank[common] // SLICE]),
            "slices": np.concatenate([np.zeros(len(own), np.int64), -(-size[common] // SLICE)])})

    return (blocks.mapInPandas(packed, "part long, seeds binary, at binary, ids binary, blocks binary, counts binary")
            .groupBy("part").applyInPandas(shared, f"{MATCH}, seed long, slice int, slices int"))


def text_blocks(texts: DataFrame, side: int) -> DataFrame:
    """Different texts as a byte per word, never 0, in blocks with ``side`` more words at either end.

    Returns ``text_id, block, n_words, codes`` with the length of the whole text; zeros stand
    for what is beyond its ends.
    """
    def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text_id, text in dict(zip(batch.text_id, batch.text)).items():
                codes = (word_hashes(text) % np.uint64(255) + np.uint64(1)).astype(np.uint8).tobytes()
                padded = bytes(side) + codes + bytes(side + BLOCK + SEED_WORDS)
                rows += [(text_id, i // BLOCK, len(codes), padded[i:i + BLOCK + 2 * side + SEED_WORDS]) for i in range(0, len(codes), BLOCK)]
            yield pd.DataFrame(rows, columns=["text_id", "block", "n_words", "codes"])

    return (texts.mapInPandas(blocks_of, "text_id long, block int, n_words int, codes binary")
            .dropDuplicates(["text_id", "block"]))


def surroundings(places: DataFrame, blocks: DataFrame, side: int) -> DataFrame:
    """Places of common seeds with the words ``around`` them, ``side`` before and after the seed."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(p["seed"], p["slice"], p["slices"], text_id, p["at"],
                     codes[p["at"] % BLOCK:p["at"] % BLOCK + 2 * side + SEED_WORDS])
                    for text_id, codes, found in zip(batch.text_id, batch.codes, batch.places) for p in found]
            yield pd.DataFrame(rows, columns=["seed", "slice", "slices", "text_id", "at", "around"])

    packed = places.groupBy("text_id", F.floor(F.col("at") / BLOCK).cast("int").alias("block")).agg(
        F.collect_list(F.struct("seed", "slice", "slices", "at")).alias("places"))
    return packed.join(blocks, ["text_id", "block"]).select("text_id", "codes", "places").mapInPandas(cut, PLACE)


def holds_passage(same: np.ndarray, min_words: int, min_match: float) -> np.ndarray:
    """Rows of ``same`` with a stretch of ``min_words`` or more, ``min_match`` of them and both ends true."""
    found = np.zeros(len(same), bool)
    enough = np.flatnonzero(np.count_nonzero(same, axis=1) >= min_match * min_words - 1e-3)
    if same.shape[1] < min_words or not len(enough):
        return found
    same = same[enough]
    ahead = np.zeros((len(same), same.shape[1] + 1), np.float32)
    np.cumsum(same, axis=1, dtype=np.float32, out=ahead[:, 1:])
    ahead -= np.arange(same.shape[1] + 1, dtype=np.float32) * np.float32(min_match)
    ends = np.where(same, ahead[:, 1:], -np.inf)[:, min_words - 1:]
    best = np.maximum.accumulate(ends[:, ::-1], axis=1)[:, ::-1]
    starts = slice(0, same.shape[1] - min_words + 1)
    found[enough] = (same[:, starts] & (best >= ahead[:, starts] - 1e-3)).any(axis=1)
    return found


def shifted(own: np.ndarray, others: np.ndarray, same: np.ndarray) -> np.ndarray:
    """``same`` with the words equal from the point on where words were put in or left out."""
    found, most = same.copy(), np.zeros(len(same), np.int16)
    for by in SHIFTS:
        moved = np.zeros_like(same)
        a, b = (slice(None, -by), slice(by, None)) if by > 0 else (slice(-by, None), slice(None, by))
        moved[:, a] = (others[:, b] == own[:, a]) & (own[:, a] > 0)
        gain = np.cumsum((moved.view(np.int8) - same.view(np.int8))[:, ::-1], axis=1, dtype=np.int16)[:, ::-1]
        start = gain.argmax(axis=1)
        gain = gain[np.arange(len(same)), start]
        better = gain > most
        beyond = np.arange(same.shape[1]) >= start[better, None]
        found[better], most[better] = np.where(beyond, moved[better], same[better]), gain[better]
    return found


class Surroundings:
    """The words around places of seeds, to tell which places are in the same passage."""

    def __init__(self, rows: pd.DataFrame, min_words: int, min_match: float):
        self.min_words, self.min_match = min_words, min_match
        self.words = np.frombuffer(b"".join(rows.around), np.uint8).reshape(len(rows), -1)
        self.text = rows.text_id.to_numpy()
        self.side = (self.words.shape[1] - SEED_WORDS) // 2
        # In a passage so few words differ that several runs beside the seed must be equal.
        runs = self.side // RUN
        self.needed = max(0, (min_words - SEED_WORDS) // RUN - 1 - int((1 - min_match) * min_words + 1e-6))
        after = self.words[:, self.side + SEED_WORDS:][:, :runs * RUN]
        before = self.words[:, :self.side][:, self.side - runs * RUN:]
        wide = np.hstack([before, after]).reshape(len(rows), -1, RUN).astype(np.uint32)
        self.runs = wide[:, :, 0] | wide[:, :, 1] << 8 | wide[:, :, 2] << 16
        self.runs[(wide == 0).any(axis=2)] = 0

    def promising(self, group: np.ndarray) -> np.ndarray:
        """Places that have enough runs in common with others of their group."""
        count = np.zeros(len(group), np.int64)
        for runs in self.runs.T:
            key = group.astype(np.int64) << 24 | runs
            order = np.argsort(key)
            again = (np.diff(key[order]) == 0) & (runs[order[1:]] > 0)
            count[order] += np.concatenate([[False], again]) | np.concatenate([again, [False]])
        return count >= self.needed

    def alike(self, own: np.ndarray, other: np.ndarray, shifts: bool = True) -> np.ndarray:
        """For pairs of places with one seed, whether both texts hold a passage with it.

        ``shifts`` tells whether to follow words put in or left out, which takes longer.
        """
        return np.concatenate([self._alike(own[i:i + PAIRS], other[i:i + PAIRS], shifts)
                               for i in range(0, len(own), PAIRS)] or [np.zeros(0, bool)])

    def _alike(self, own: np.ndarray, other: np.ndarray, shifts: bool) -> np.ndarray:
        runs, found = self.runs[own], np.zeros(len(own), bool)
        equal = np.count_nonzero((self.runs[other] == runs) & (runs > 0), axis=1)
        tried = np.flatnonzero((equal >= self.needed) & (self.text[own] != self.text[other]))
        own, other = self.words[own[tried]], self.words[other[tried]]
        same = (own == other) & (own > 0)
        found[tried] = holds_passage(same, self.min_words, self.min_match)
        # Words put in or left out leave half of a passage in step with its seeds.
        half = np.count_nonzero(same, axis=1) >= self.min_match * self.min_words / 2
        rest = np.flatnonzero(~found[tried] & half)
        if shifts and len(rest) and self.side:
            own, other, same = own[rest], other[rest], same[rest]
            for part in (slice(self.side - 1, None, -1), slice(self.side + SEED_WORDS, None)):
                same[:, part] = shifted(own[:, part], other[:, part], same[:, part])
            found[tried[rest]] = holds_passage(same, self.min_words, self.min_match)
        return found


def partners(rows: pd.DataFrame, min_words: int, min_match: float) -> np.ndarray:
    """For each place with the same seed and slice as others the row of one with the same passage, or -1.

    The first place without a partner is compared with all others and becomes the partner of
    those that hold its passage. So every place is compared until it has one, or with all.
    """
    around, chosen = Surroundings(rows, min_words, min_match), np.full(len(rows), -1)
    group = rows.groupby(["seed", "slice"]).ngroup().to_numpy()
    order = np.lexsort((rows["at"], rows.text_id, group))
    order = order[around.promising(group)[order]]
    starts, sizes = np.unique(group[order], return_index=True, return_counts=True)[1:]
    number = np.repeat(np.arange(len(starts)), sizes)
    for shifts in (False, True):
        open_, rounds = chosen[order] < 0, 0
        while open_.any():
            if rounds == ROUNDS:
                _choose_by_runs(around, chosen, order, open_, number, sizes, shifts)
            else:
                _choose(around, chosen, order, open_, number, starts, sizes, shifts)
            rounds += 1
    return chosen


def _choose(around: Surroundings, chosen: np.ndarray, order: np.ndarray, open_: np.ndarray, number: np.ndarray,
            starts: np.ndarray, sizes: np.ndarray, shifts: bool) -> None:
    """Compare the first open place of each group with all places of the group."""
    left = np.flatnonzero(open_)
    groups, first = np.unique(number[left], return_index=True)
    own, n = left[first], sizes[groups]
    other = np.arange(n.sum()) + np.repeat(starts[groups] - np.cumsum(n) + n, n)
    own_of = np.repeat(own, n)
    alike = around.alike(order[own_of], order[other], shifts)
    own_of, other = own_of[alike], other[alike]
    had, at = np.unique(own_of, return_index=True)
    chosen[order[had]] = order[other[at]]
    new = open_[other]
    chosen[order[other[new]]] = order[own_of[new]]
    open_[own] = open_[other] = False


def _choose_by_runs(around: Surroundings, chosen: np.ndarray, order: np.ndarray, open_: np.ndarray,
                    number: np.ndarray, sizes: np.ndarray, shifts: bool) -> None:
    """Compare open places of large groups with those that share a run that few places have.

    Places in one passage share at least ``needed`` runs. A place with fewer common ones than
    that has thus been compared with all that can be in its passage, and is done.
    """
    member = np.flatnonzero(sizes[number] > MANY)
    common, pairs = np.zeros(len(order), np.int64), [np.zeros(0, np.int64)]
    for runs in around.runs[order[member]].T:
        known = member[runs > 0]
        key = number[known] << 24 | runs[runs > 0]
        by_key = np.argsort(key)
        known, key = known[by_key], key[by_key]
        values, starts, n = np.unique(key, return_index=True, return_counts=True)
        which = np.searchsorted(values, key)
        common[known] += n[which] > MANY
        own = np.flatnonzero(open_[known] & (n[which] <= MANY) & (n[which] > 1))
        count = n[which[own]]
        other = np.arange(count.sum()) + np.repeat(starts[which[own]] - np.cumsum(count) + count, count)
        pairs.append(known[np.repeat(own, count)] * len(order) + known[other])
    done = open_ & (sizes[number] > MANY) & (common < around.needed)
    # Some of the runs that a pair must share can be common ones, the others are counted here.
    pair, count = np.unique(np.concatenate(pairs), return_counts=True)
    own, other = np.divmod(pair, len(order))
    near = done[own] & (count >= around.needed - common[own])
    own, other = own[near], other[near]
    alike = around.alike(order[own], order[other], shifts)
    chosen[order[own[alike]]] = order[other[alike]]
    open_[done] = False


def common_matches(places: DataFrame, min_words: int, min_match: float, tasks: int) -> DataFrame:
    """A partner for every place of a common seed whose passage is in another text, as ``MATCH``.

    Places without one in their slice are compared with all other slices of the seed.
    """
    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            chosen = partners(rows, min_words, min_match)
            alone = (chosen < 0) & (rows.slices > 1)
            rows["other_id"], rows["other_at"] = rows.text_id.to_numpy()[chosen], rows["at"].to_numpy()[chosen]
            rows.loc[alone, "other_at"] = -1
            yield rows[(chosen >= 0) | alone]

    def across(alone: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        rows = pd.concat([alone, places], ignore_index=True)
        chosen = partners(rows.assign(seed=0, slice=0), min_words, min_match)
        own = np.flatnonzero(chosen[:len(alone)] >= 0)
        other = chosen[own]
        return pd.DataFrame({"text_id": rows.text_id.to_numpy()[own], "at": rows["at"].to_numpy()[own],
                             "other_id": rows.text_id.to_numpy()[other], "other_at": rows["at"].to_numpy()[other]})

    found = places.repartition(tasks, "seed", "slice").mapInPandas(matched, f"{PLACE}, other_id long, other_at int")
    found = saved(found.withColumn("around", F.when(F.col("other_at") < 0, F.col("around"))), "partners")
    columns = ["text_id", "at", "other_id", "other_at"]
    alone = found.where("other_at < 0").select(
        "seed", F.col("slice").alias("home"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        "text_id", "at", "around").where("slice <> home").drop("home")
    rest = (alone.groupBy("seed", "slice").cogroup(places.where("slices > 1").drop("slices").groupBy("seed", "slice"))
            .applyInPandas(across, MATCH))
    return found.where("other_at >= 0").select(*columns).union(rest)


def thinned(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last match of each alignment within every :data:`STEP` words."""
    order = np.lexsort((own, own - other))
    own, other = own[order], other[order]
    ends = (np.diff(own - other) != 0) | (np.diff(own // STEP) != 0)
    kept = np.concatenate([[True], ends]) | np.concatenate([ends, [True]])
    return own[kept], other[kept]


def chains(own: np.ndarray, other: np.ndarray) -> list[list[int]]:
    """Collinear chains of seed matches, best first, as lists of indexes.

    Match i is at word ``own[i]`` of one document and ``other[i]`` of the other. Both rise
    along a chain, and skipped words on either side cost :data:`GAP_COST` each. Matches are
    visited by ``own``; a Fenwick tree over the ranks of ``other`` holds the best chain that
    ends before a given place, with the part of the gap cost that depends on its end.
    """
    rank = np.unique(other, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    tree, tree_end = [0.0] * (size + 1), [-1] * (size + 1)
    score, back = [0.0] * len(own), [-1] * len(own)
    place = ((own + other) * GAP_COST).tolist()
    ranks = rank.tolist()
    for i in np.lexsort((-other, own)).tolist():
        best, end, r = 0.0, -1, ranks[i] - 1
        while r > 0:
            if tree_end[r] >= 0 and (end < 0 or tree[r] > best):
                best, end = tree[r], tree_end[r]
            r &= r - 1
        gain = best - place[i] if end >= 0 else 0.0
        score[i] = SEED_WORDS + max(0.0, gain)
        back[i] = end if gain > 0 else -1
        value, r = score[i] + place[i], ranks[i]
        while r <= size:
            if tree_end[r] < 0 or value > tree[r]:
                tree[r], tree_end[r] = value, i
            r += r & -r
    used, found = [False] * len(own), []
    for i in sorted(range(len(own)), key=lambda j: -score[j]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            found.append(chain[::-1])
    return found


def aligned(own: np.ndarray, other: np.ndarray, anchors: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each word of ``own`` whether its partner in ``other`` is equal, and the partner's place.

    Words between two anchors follow the first one's alignment up to the point, chosen for
    the most equal words, from which they follow the second one's.
    """
    partner = np.empty(len(own), np.int64)
    places = np.arange(len(own))
    partner[:] = places + anchors[0][1] - anchors[0][0]

    def equal(at: np.ndarray, to: np.ndarray) -> np.ndarray:
        inside = (to >= 0) & (to < len(other))
        return inside & (own[at] == other[np.where(inside, to, 0)])

    for (a, b), (c, d) in zip(anchors, anchors[1:]):
        if b - a != d - c:
            gap = places[a:c]
            before, after = equal(gap, gap + b - a), equal(gap, gap + d - c)
            split = int((np.concatenate([[0], np.cumsum(before)])
                         + np.concatenate([np.cumsum(after[::-1])[::-1], [0]])).argmax())
            partner[a + split:] = places[a + split:] + d - c
    return equal(places, partner), partner


def stretches(same: np.ndarray, min_words: int, min_match: float) -> list[tuple[int, int, int]]:
    """Start, length and matches of all separate passages, the longest first, then those beside it."""
    found, todo = [], [(0, len(same))]
    while todo:
        low, high = todo.pop()
        start, length, matched = longest_match(same[low:high], min_match)
        if matched and length >= min_words:
            equal = low + start + np.flatnonzero(same[low + start:low + start + length])
            first, end = int(equal[0]), int(equal[-1]) + 1  # a passage starts and ends with an equal word
            if end - first >= min_words:
                found.append((first, end - first, matched))
            todo += [(low, first), (end, high)]
    return found


def repeated_passages(docs: DataFrame, min_words: int = 50, min_match: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand, up to edits, in another document.

    Returns ``doc_id, start, words, matched, other_id, other_start`` with positions in words;
    letter case and ASCII punctuation don't count. ``matched`` of the passage's words equal
    their partners in the other document, at least ``min_match`` of them. Both documents of a
    pair have a row.

    A passage that few documents hold is reported for all pairs of them. One that many hold is
    reported between each of them and at least one other, so that results grow with the copies
    and not with their pairs; there, one insertion or omission of up to 4 words is followed on
    either side of a seed, so copies with more of them can be missed. Equal texts are merged first and linked to the smallest of their
    ids. The seed matches of two texts are chained, the words around each chain are aligned,
    and all separate passages in them are returned. No 50 words of which a fifth are replaced
    are without a common seed; passages under 50 words or with a lower ``min_match`` can be.
    NULL, empty and short texts have no passages, nor do repeats inside one document; rows
    with a NULL ``doc_id`` are left out, and rows with the same one count as one document.
    """
    docs = (docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
            .withColumn("text_id", F.xxhash64("text")))
    texts, side = docs.select("text_id", "text"), max(0, min_words - SEED_WORDS)
    digests = saved(docs.select("doc_id", "text_id", F.unhex(F.md5("text")).alias("digest"),
                                F.length("text").alias("n_chars")), "digests")
    tasks = 1 + (digests.agg(F.sum("n_chars")).first()[0] or 0) // PART_CHARS
    blocks = saved(text_blocks(texts, side), "blocks")
    shared = saved(shared_seeds(blocks, side, tasks), "shared-seeds")
    places = surroundings(shared.where("seed >= 0"), blocks, side)
    matches = shared.where("seed < 0").select("text_id", "at", "other_id", "other_at").union(
        common_matches(places, min_words, min_match, tasks))

    @F.pandas_udf("array<array<struct<own: int, other: int>>>")
    def chain(rows: pd.Series) -> pd.Series:
        found = []
        for row in rows:
            own, other = thinned(*(np.array([m[k] for m in row], np.int64) for k in ("at", "other_at")))
            found.append([_turns([(int(own[i]), int(other[i])) for i in c]) for c in chains(own, other)
                          if own[c[-1]] - own[c[0]] + SEED_WORDS + 2 * MARGIN >= min_words])
        return pd.Series(found)

    turned = F.col("text_id") < F.col("other_id")
    ordered = matches.select(*(F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (
        ("text_id", "other_id"), ("at", "other_at"), ("other_id", "text_id"), ("other_at", "at"))))
    pairs = ordered.groupBy("text_id", "other_id").agg(F.collect_list(F.struct("at", "other_at")).alias("m"))
    spans = saved(pairs.select("text_id", "other_id", F.explode(chain("m")).alias("anchors")), "chains")

    same = ["text_id", "digest"]
    firsts = digests.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    lengths = blocks.where("block = 0").select("text_id", "n_words").where(F.col("n_words") >= min_words)
    copies = digests.join(firsts, same).where("doc_id <> first_id").join(lengths, "text_id").select(
        "doc_id", F.lit(0).alias("start"), F.col("n_words").alias("words"), F.col("n_words").alias("matched"),
        F.col("first_id").alias("other_id"), F.lit(0).alias("other_start"), F.col("n_words").alias("other_words"))
    holders = firsts.select("text_id", F.col("first_id").alias("doc_id"))
    others = holders.select(F.col("text_id").alias("other_text"), F.col("doc_id").alias("other_id"))
    found = (_align(spans, blocks, side, min_words, min_match).join(holders, "text_id").join(others, "other_text")
             .where("doc_id <> other_id").select(*copies.columns).union(copies))
    ways = [F.struct(*(F.col(c).alias(name) for c, name in zip(way, RESULT))) for way in (
        RESULT, ["other_id", "other_start", "other_words", "matched", "doc_id", "start"])]
    return found.select(F.inline(F.array(*ways))).distinct()


def _turns(anchors: list[tuple[int, int]]) -> list[dict]:
    """The anchors at which a chain starts, ends or changes its alignment."""
    kept = [a for i, a in enumerate(anchors) if i in (0, len(anchors) - 1)
            or a[1] - a[0] != anchors[i - 1][1] - anchors[i - 1][0]
            or a[1] - a[0] != anchors[i + 1][1] - anchors[i + 1][0]]
    return [{"own": a, "other": b} for a, b in kept]


def _align(spans: DataFrame, blocks: DataFrame, side: int, min_words: int, min_match: float) -> DataFrame:
    """Compare the words around each chain, fetched in blocks from both texts."""
    ends = [F.array_min, F.array_max]
    keyed = spans.withColumn("id", F.xxhash64("text_id", "other_id", F.to_json("anchors")))
    wanted = None
    for which, text in (("own", "text_id"), ("other", "other_id")):
        low, high = (end(F.col(f"anchors.{which}")) for end in ends)
        part = keyed.select("id", "text_id", "other_id", "anchors", F.lit(which).alias("side"),
                            F.col(text).alias("text"), F.explode(F.sequence(
                                F.floor(F.greatest(low - MARGIN, F.lit(0)) / BLOCK).cast("int"),
                                F.floor((high + SEED_WORDS + MARGIN) / BLOCK).cast("int"))).alias("block"))
        wanted = part if wanted is None else wanted.union(part)
    codes = blocks.select(F.col("text_id").alias("text"), "block", F.substring("codes", side + 1, BLOCK).alias("codes"))
    fetched = (wanted.join(codes, ["text", "block"]).groupBy("id", "text_id", "other_id").agg(
        F.first("anchors").alias("anchors"), F.collect_set(F.struct("side", "block", "codes")).alias("blocks")))

    @F.pandas_udf("array<struct<start: int, words: int, matched: int, other_start: int, other_words: int>>")
    def compare(anchors: pd.Series, blocks: pd.Series) -> pd.Series:
        found = []
        for turns, parts in zip(anchors, blocks):
            text, first = {}, {}
            for side in ("own", "other"):
                held = dict(sorted((p["block"], p["codes"]) for p in parts if p["side"] == side))
                first[side] = min(held) * BLOCK
                text[side] = np.frombuffer(b"".join(held.values()).rstrip(b"\0"), np.uint8)
            same, partner = aligned(text["own"], text["other"], [
                (t["own"] - first["own"], t["other"] - first["other"]) for t in turns])
            found.append([{"start": start + first["own"], "words": length, "matched": matched,
                           "other_start": int(partner[start]) + first["other"],
                           "other_words": int(partner[start + length - 1] - partner[start]) + 1}
                          for start, length, matched in stretches(same, min_words, min_match)])
        return pd.Series(found)

    return (fetched.select("text_id", F.col("other_id").alias("other_text"), F.explode(compare("anchors", "blocks")).alias("p"))
            .select("text_id", "other_text", "p.*"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the documents table that repeat in other documents."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
