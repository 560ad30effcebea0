"""Token counts without building tokens: rank-synchronous merging of ragged arrays.

The distinct pre-tokens of a batch lie end to end in one numpy array of symbols. In every
step each pre-token merges its lowest-ranked adjacent pair, all pre-tokens at once, until no
pair is left; the surviving symbols are the tokens. All occurrences of that pair merge in
the same step where no pair that arises from them could have come first; otherwise only the
leftmost one does.

Defined results: null and empty texts count 0 tokens; no begin or end ids are counted; a text
is never cut. Only the named column is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docgov.llm.pieces import SPACE, Vocabulary, vocabulary

#: Pre-tokens remembered per Python worker; beyond it the memory starts anew.
WORD_MEMORY = 500_000
#: Symbols held in one ragged array; more pre-tokens than fit are merged in several arrays.
ARRAY_SYMBOLS = 4_000_000

NEVER = np.int32(2**31 - 1)


class PairRanks:
    """Which two adjacent symbols merge, how early, and into what."""

    def __init__(self, vocab: Vocabulary):
        self.base = len(vocab.pieces) + 1  # the last symbol stands for characters without a piece
        self.symbol = np.full(0x110000, self.base - 1, "i4")
        entries = []
        for piece, i in vocab.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = vocab.ids.get(piece[:cut]), vocab.ids.get(piece[cut:])
                if left is not None and right is not None:
                    entries.append((left * self.base + right, vocab.rank[piece], i))
        keys, ranks, joined = (np.array(x) for x in zip(*sorted(entries), strict=True))
        self.keys, self.ranks, self.joined = keys.astype("i8"), ranks.astype("i4"), joined.astype("i4")

    def of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NEVER`` where the two don't merge."""
        key = left.astype("i8") * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NEVER), self.joined[at]


def merged_counts(words: list[str], pairs: PairRanks, byte_fallback: bool = True) -> np.ndarray:
    """Number of tokens of each word (none empty)."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    symbol = pairs.symbol[codes]
    owner = np.repeat(np.arange(len(words), dtype="i4"), np.fromiter(map(len, words), "i8", len(words)))
    counts = np.zeros(len(words), "i8")
    if byte_fallback:  # a character without a piece is as many tokens as it has bytes in UTF-8
        odd = symbol == pairs.base - 1
        more = 1 * (codes[odd] >= 0x80) + (codes[odd] >= 0x800) + (codes[odd] >= 0x10000)
        np.add.at(counts, owner[odd], more)

    def ranked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = at + 1 < len(symbol)
        after = np.where(inside, at + 1, at)
        rank, into = pairs.of(symbol[at], symbol[after])
        return np.where(inside & (owner[at] == owner[after]), rank, NEVER), into

    rank, into = ranked(np.arange(len(symbol)))
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(symbol)])
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == NEVER
        if done.any():
            counts[owner[starts[done]]] += sizes[done]
            keep = np.repeat(~done, sizes)
            symbol, owner, rank, into = symbol[keep], owner[keep], rank[keep], into[keep]
            continue
        at = np.flatnonzero(rank == np.repeat(lowest, sizes))
        first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
        if not first.all():
            at = at[together(at, first, symbol, owner, into, rank, pairs)]
        symbol[at] = into[at]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        symbol, owner, rank, into = symbol[keep], owner[keep], rank[keep], into[keep]
        changed = place[at]
        changed = np.union1d(changed, changed[changed > 0] - 1)
        rank[changed], into[changed] = ranked(changed)
    return counts


def together(at: np.ndarray, first: np.ndarray, symbol: np.ndarray, owner: np.ndarray, into: np.ndarray,
             rank: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Which of the candidate positions merge in this step; ``first`` marks each word's leftmost."""
    # of overlapping occurrences (a a a) every second one merges, from the left
    begins = np.r_[True, (at[1:] != at[:-1] + 1)] | first
    run = np.cumsum(begins) - 1
    apart = (np.arange(len(at)) - np.flatnonzero(begins)[run]) % 2 == 0
    same = into[at] == into[at[first]][np.cumsum(first) - 1]
    new, own = into[at], rank[at]
    before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbol) - 1)
    early = (pairs.of(symbol[before], new)[0] <= own) & (owner[before] == owner[at]) & (before < at)
    early |= (pairs.of(new, symbol[after])[0] <= own) & (owner[after] == owner[at]) & (after > at + 1)
    early |= pairs.of(new, new)[0] <= own
    word = np.cumsum(first) - 1
    unsafe = np.zeros(word[-1] + 1, bool)
    unsafe[word[early | ~same]] = True
    return first | (apart & ~unsafe[word])


class Counter:
    """Counts tokens of texts, remembering the pre-tokens it has seen."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.pairs = vocab, PairRanks(vocab)
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> dict[str, int]:
        """Counts of pre-tokens; spaces before a word's own leading space form a run of their own."""
        bodies = [w if not w.startswith(SPACE * 2) else w.lstrip(SPACE) and SPACE + w.lstrip(SPACE) for w in words]
        found: dict[str, int] = {}
        block: list[str] = []
        size = 0
        for body in {b for b in bodies if b}:
            block.append(body)
            size += len(body)
            if size >= ARRAY_SYMBOLS:
                found.update(zip(block, merged_counts(block, self.pairs, bool(self.vocab.byte_ids)).tolist()))
                block, size = [], 0
        if block:
            found.update(zip(block, merged_counts(block, self.pairs, bool(self.vocab.byte_ids)).tolist()))
        out = {}
        for word, body in zip(words, bodies):
            spaces = len(word) - len(body)
            if spaces and body and not self.takes_space(body):  # the word's own space joins the run
                out[word] = found[body] - 1 + len(self.vocab.space_run(spaces + 1))
            else:
                out[word] = found.get(body, 0) + (len(self.vocab.space_run(spaces)) if spaces else 0)
        return out

    def takes_space(self, body: str) -> bool:
        """Whether the leading space of a word merges with what follows it."""
        return self.vocab.merge(body)[0] != SPACE

    def counts(self, texts: list[str | None]) -> list[int]:
        split = [self.vocab.split(t or "") for t in texts]
        if len(self.known) >= WORD_MEMORY:
            self.known.clear()
        new = {w for words in split for w in words}.difference(self.known)
        self.known.update(self.learn(list(new)))
        of = self.known.__getitem__
        return [sum(map(of, words)) for words in split]


_COUNTERS: dict[str, Counter] = {}


def counter(model_path: str) -> Counter:
    """The counter of a model file, one per Python process."""
    if model_path not in _COUNTERS:
        _COUNTERS[model_path] = Counter(vocabulary(model_path))
    return _COUNTERS[model_path]


def token_count(text: Column, model_path: str) -> Column:
    """``bigint`` number of tokens of the text. The model file must be on every worker."""

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(counter(model_path).counts(texts.to_pylist()), pa.int64())

    return counted(text)
