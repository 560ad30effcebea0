"""Benchmark passages in documents, allowing a few edits.

Each test item gets an error budget from its length and is cut into one piece more than that.
With at most that many edits, one piece at least stays whole, so one Aho-Corasick pass over a
document finds a piece of every leaked item; around each hit the whole item is then verified
with Myers' bit-parallel edit distance. Texts are compared as lower-cased words (letters and
digits) joined by one space. The spaces around an item belong to it, so a word is not found
inside a longer one, and a long item that runs into another word has one edit more.

Defined results: null texts and texts without words match nothing, as documents and as
items; items with one text are all reported; an item without an id is reported as null; an item
found several times gives a match for each place. Positions are code points of the document's own text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
MATCHES = "array<struct<item:bigint,edits:int,start:bigint,end:bigint>>"
#: Characters of test items searched for in one pass; larger sets take several.
BLOCK_CHARS = 5_000_000


def normal(text: str | None) -> str:
    """Lower-cased words joined by one space."""
    return " ".join(WORDS.findall(text)).lower() if text else ""


def nearest_end(bits: dict[str, int], size: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edit distance of a pattern to a stretch of ``text``, and where that stretch ends.

    Myers' algorithm: two bit vectors hold a column of the distance matrix, one text character
    at a time. ``bits`` has, by character, its places in the pattern. An anchored stretch
    begins with the text. Of equal distances the first end counts.
    """
    high, full = 1 << (size - 1), (1 << size) - 1
    rises, falls, distance = full, 0, size
    best, best_end = size, 0
    for end, c in enumerate(text, 1):
        equal = bits.get(c, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        grows, shrinks = falls | (full & ~(level | rises)), rises & level
        if grows & high:
            distance += 1
        elif shrinks & high:
            distance -= 1
        grows, shrinks = (grows << 1 | anchored) & full, shrinks << 1 & full
        equal |= falls
        rises, falls = shrinks | (full & ~(equal | grows)), grows & equal
        if distance < best:
            best, best_end = distance, end
    return best, best_end


def places(text: str) -> dict[str, int]:
    """By character, a bit for each place where it stands."""
    found: dict[str, int] = defaultdict(int)
    for i, c in enumerate(text):
        found[c] |= 1 << i
    return dict(found)


class Match(NamedTuple):
    item: int | None
    edits: int
    start: int
    end: int


class Matcher:
    """Finds items (by number, normalised text) in normalised texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self.items = [(i, f" {t} ", int(len(t) * error_rate)) for i, t in items if t]
        self.bits: dict[int, tuple[dict[str, int], dict[str, int]]] = {}
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[Match]:
        """Matches in a normalised text, each item's in order and not overlapping."""
        if not self.items or not text:
            return
        text = f" {text} "
        begins: dict[int, set[int]] = defaultdict(set)
        for end, (length, where) in self.pieces.iter(text):
            for n, offset in where:
                begins[n].add(end + 1 - length - offset)
        for n in sorted(begins):
            item, pattern, budget = self.items[n]
            done = 0
            for begin in sorted(begins[n]):
                if begin + len(pattern) - budget <= done:
                    continue  # inside the stretch found last
                if text.startswith(pattern, begin) and begin >= done:
                    found = (0, begin, begin + len(pattern))
                else:
                    found = self.verify(n, text, max(done, begin - budget), begin + len(pattern) + budget)
                if found:
                    edits, start, end = found
                    done = end - (text[end - 1] == " ")  # the next item may begin with the same space
                    yield Match(item, edits, start - 1 + (text[start] == " "), done - 1)

    def verify(self, n: int, text: str, start: int, stop: int) -> tuple[int, int, int] | None:
        """Edits, start and end of the item within a window, or None if over its budget."""
        _, pattern, budget = self.items[n]
        if n not in self.bits:
            self.bits[n] = places(pattern), places(pattern[::-1])
        ahead, back = self.bits[n]
        window = text[start:stop]
        edits, end = nearest_end(ahead, len(pattern), window)
        if edits > budget:
            return None
        _, length = nearest_end(back, len(pattern), window[:end][::-1], anchored=True)
        return edits, start + end - length, start + end


def located(text: str, matches: list[Match]) -> list[Match]:
    """Positions in normalised text turned into those of the words in the text itself."""
    begins, spans, at = [], [], 0
    for word in WORDS.finditer(text):
        begins.append(at)
        spans.append(word.span())
        at += len(word.group().lower()) + 1
    from_word = [(bisect_right(begins, m.start) - 1, bisect_right(begins, m.end - 1) - 1) for m in matches]
    return [Match(m.item, m.edits, spans[a][0], spans[b][1]) for m, (a, b) in zip(matches, from_word)]


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> list[list[tuple[int | None, str]]]:
    """The test items, normalised, in blocks of bounded size."""
    blocks, size = [[]], 0
    rows = items.select(F.col(id_col).cast("long"), F.col(text_col)).where(
        F.col(text_col).isNotNull()).distinct().orderBy(id_col, text_col)
    for item, text in rows.toLocalIterator():
        if size > block_chars:
            blocks.append([])
            size = 0
        blocks[-1].append((item, normal(text)))
        size += len(text)
    return blocks


def benchmark_matches(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      error_rate: float = 0.08, block_chars: int = BLOCK_CHARS) -> Column:
    """``array<struct<item, edits, start, end>>``: the test items that the text holds.

    ``error_rate`` is the share of an item's characters that may differ. The test set is a
    stated query set; each task searches for it in blocks of about ``block_chars`` characters.
    """
    def search(block: list[tuple[int | None, str]]) -> Column:
        matchers: list[Matcher] = []

        @F.arrow_udf(MATCHES)
        def found(texts: pa.Array) -> pa.Array:
            if not matchers:
                matchers.append(Matcher(block, error_rate))
            out = []
            for t in texts.to_pylist():
                matches = list(matchers[0].find(normal(t)))
                out.append([m._asdict() for m in located(t, matches)] if matches else [])
            return pa.array(out, pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()),
                                                     ("start", pa.int64()), ("end", pa.int64())])))

        return found(text)

    return F.concat(*[search(block) for block in item_blocks(items, id_col, text_col, block_chars)])
