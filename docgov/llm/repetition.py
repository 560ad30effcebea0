"""Stretches of text that repeat themselves over and over, found exactly for every period.

A run is a stretch of consecutive words with smallest period q (words q apart are identical)
that holds its period at least ``repeats`` times, has at least ``least_words`` words and that no
neighbouring word extends. Such loops come from broken templates, counters and text generators.

The suffixes of a batch of texts are sorted by doubling, dropping those that occur once. Their
LCP intervals (all places of one repeated phrase) are built bottom-up. Two places of a phrase
form a maximal pair if both their left words and their right words differ, and a maximal pair
close enough together is exactly a run: neither side has to be extended. Each interval keeps its
places in order, with the left word as their class. In a run, the phrase's next place after the
first one is a period away, so only direct neighbours of different classes need a look, and a line
repeated a thousand times costs no more than its places.

Defined results: null, empty and blank texts have no runs; words are separated by ASCII white
space alone. Rows are independent, and only the named columns are read.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together; a longer text is sorted alone.
BATCH_WORDS = 400_000

Run = tuple[int, int, int]


def repeated_phrases(words: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of phrases that occur again in their text, sorted by what follows, and their LCPs.

    ``words`` has a 0 before, between and after texts. The second result is the number of words
    that a place shares with the next one in the order. Phrases of ``least`` (two at least) words
    or more are all there; most shorter ones are left out.
    """
    size = len(words)
    after = np.append(words[1:], 0)
    bits = int(words.max()).bit_length()
    if int(text[-1]).bit_length() + 2 * bits <= 63:
        key = (text.astype("i8") << 2 * bits) | (words.astype("i8") << bits) | after
    else:  # a batch with very many words: number the single words of each text first
        key = np.unique((text.astype("i8") << 32) | words, return_inverse=True)[1] << 32 | after
    levels = [(1, words)]
    left, group = np.arange(size), np.zeros(size, "i8")
    rank, width = np.zeros(size, "i4"), 2
    kept = left[:0]
    while len(left):
        order = np.argsort(key, kind="stable")
        left, group, key = left[order], group[order], key[order]
        new_group = np.r_[True, group[1:] != group[:-1]]
        head = np.r_[True, key[1:] != key[:-1]]
        at, starts = np.arange(len(left)), np.flatnonzero(new_group)
        offset = at - np.repeat(starts, np.diff(np.r_[starts, len(left)]))
        heads = np.flatnonzero(head)
        sizes = np.diff(np.r_[heads, len(left)])
        # a rank is the place of its first suffix in the whole order, so it stays right later on
        rank[left] = np.repeat((group + offset)[heads], sizes)
        levels.append((width, rank.copy()))
        again = np.repeat(sizes > 1, sizes) & (words[left] > 0)
        left = left[again]
        if width <= least:
            kept = left
        group = rank[left].astype("i8")
        key = (group << 32) | rank[np.minimum(left + width, size - 1)]
        width *= 2
    kept = kept[np.argsort(rank[kept])]
    a, b = kept[:-1], kept[1:]
    common = np.zeros(len(a), "i8")
    same_text = text[a] == text[b]
    for width, ranks in reversed(levels):
        common += width * (same_text & (ranks[np.minimum(a + common, size - 1)] == ranks[np.minimum(b + common, size - 1)]))
    return kept, np.append(common, 0)[:len(kept)]


def close_pairs(places: list[int], common: list[int], before: dict[int, int], least: int, repeats: int) -> list[Run]:
    """Maximal pairs close enough to be runs, as ``start, end, distance``, from the interval tree."""
    stack: list[tuple[int, list[int]]] = []
    found: list[Run] = []

    def join(held: list[int], more: list[int], depth: int) -> list[int]:
        """All places of two children of an interval; the smaller list goes into the larger one."""
        if len(held) < len(more):
            held, more = more, held
        reach = depth // (repeats - 1)
        for x in more:
            k = bisect(held, x)
            if k and x - held[k - 1] <= reach and before[x] != before[held[k - 1]]:
                found.append((held[k - 1], x + depth, x - held[k - 1]))
            if k < len(held) and held[k] - x <= reach and before[x] != before[held[k]]:
                found.append((x, held[k] + depth, held[k] - x))
        if len(more) > 8:
            return sorted(held + more)
        for x in more:
            insort(held, x)
        return held

    for place, depth in zip(places, common, strict=True):
        current = [place]
        while stack and stack[-1][0] > depth:
            deeper, held = stack.pop()
            current = join(held, current, deeper)
        if depth >= least:
            if stack and stack[-1][0] == depth:
                current = join(stack.pop()[1], current, depth)
            stack.append((depth, current))
    return found


def batch_runs(texts: list[list[bytes]], least_words: int, repeats: int) -> list[list[Run]]:
    """``start, length, period`` of each text's runs, by start, then period."""
    runs: list[list[Run]] = [[] for _ in texts]
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    sizes = np.fromiter(map(len, texts), "i8", len(texts))
    ends = np.cumsum(sizes + 1)
    words = np.zeros(1 + int(ends[-1]), "i4")
    for end, text in zip(ends.tolist(), texts, strict=True):
        words[end - len(text):end] = np.fromiter(map(numbers.__getitem__, text), "i4", len(text))
    owner = np.repeat(np.arange(len(texts) + 1, dtype="i4"), np.r_[1, sizes + 1])
    # the fewest words that a run's first two places share
    least = min(max(least_words - q, (repeats - 1) * q) for q in range(1, least_words + 1))
    places, common = repeated_phrases(words, owner, least)
    near = np.r_[False, common[:-1] >= least] | (common >= least)
    if not near.any():
        return runs
    shortest: dict[tuple[int, int], int] = {}
    before = np.append(0, words[:-1])
    lefts = dict(zip(places[near].tolist(), before[places[near]].tolist()))
    for start, end, period in close_pairs(places[near].tolist(), common[near].tolist(), lefts, least, repeats):
        if end - start >= least_words:
            shortest[start, end] = min(period, shortest.get((start, end), period))
    starts = (ends - sizes).tolist()
    for (start, end), period in sorted(shortest.items(), key=lambda run: (run[0][0], run[1])):
        text = int(owner[start]) - 1
        runs[text].append((start - starts[text], end - start, period))
    return runs


def text_runs(texts: Iterable[str | None], least_words: int, repeats: int) -> Iterator[list[Run]]:
    """Runs of each text; texts are sorted in batches of bounded size."""
    batch: list[list[bytes]] = []
    size = 0
    for text in texts:
        words = text.encode().split() if text else []  # bytes split at ASCII white space alone
        if batch and size + len(words) > BATCH_WORDS:
            yield from batch_runs(batch, least_words, repeats)
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield from batch_runs(batch, least_words, repeats)


def periodic_runs(text: Column, least_words: int = 6, repeats: int = 4) -> Column:
    """``array<struct<start, length, period>>`` of a text's runs, in words, by start, then period."""
    if repeats < 3 or least_words < 1:
        raise ValueError("a run holds its period at least three times")

    @F.arrow_udf("array<struct<start: bigint, length: bigint, period: bigint>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found = list(text_runs((t.as_py() for t in texts), least_words, repeats))
        offsets = np.zeros(len(found) + 1, "i4")
        np.cumsum([len(runs) for runs in found], out=offsets[1:])
        flat = np.array([run for runs in found for run in runs], "i8").reshape(-1, 3)
        fields = [pa.array(np.ascontiguousarray(flat[:, k])) for k in range(3)]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    # Spark repeats deterministic functions inside each Python function that takes their result
    return runs_of.asNondeterministic()(text)


def collapse_runs(text: Column, runs: Column) -> Column:
    """The text's words joined by one space, each run cut down to its first period.

    A word is dropped if any run holds it after that run's first period.
    """

    @F.arrow_udf("string")
    def collapsed(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, found, strict=True):
            words = (text.as_py() or "").encode().split()
            if runs.is_valid and len(runs.values):
                start, length, period = (runs.values.field(k).to_numpy() for k in range(3))
                depth = np.zeros(len(words) + 1, "i4")
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                words = [w for w, inside in zip(words, np.cumsum(depth).tolist()) if not inside]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return collapsed(text, runs)
