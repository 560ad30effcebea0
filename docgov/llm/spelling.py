"""Spelling variants: words one edit apart, and the common form that each rare variant stands for.

Two words are near if one inserted, deleted or replaced character turns one into the other, so
one half of a word always stays as it is. Each word is searched for twice in an FM-index of the
vocabulary: its last half exactly and the first half with one error, then the other way round on
the reversed words. A search keeps intervals of suffix ranks and extends them by one character
at a time.

Near words share their first or their last letters. These decide which shelf of the vocabulary
a word is indexed and searched on, so no task holds more than a bounded part of it; where very
many words share the same letters, they are split into blocks and each block is searched for all
of them.

Defined results: null texts and words have no part; an empty vocabulary gives an empty table;
repeated words keep their largest count. Only the named columns are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words indexed together.
SHELF_WORDS = 100_000
#: Words searched for together.
SEARCH_WORDS = 20_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_words(text: Column, docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A-Z lower-cased, with their occurrences.

    Runs are counted before lower-casing and before any shuffle, so frequent words cost one row per task.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    counts = runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    word = F.translate("run", CAPITALS, CAPITALS.lower())
    return counts.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SuffixRanks:
    """FM-index of distinct words in code-point order, with a delimiter before and after each."""

    def __init__(self, words: list[str]):
        codes, sizes = code_points(words)
        self.alphabet = np.unique(codes)
        delimiters = np.r_[0, np.cumsum(sizes)]
        text = np.insert(self.symbols(codes), delimiters, 0)
        order = self.suffix_order(text, int(sizes.max()) + 1)
        #: the symbol before each suffix, in the order of suffixes
        self.before = text[order - 1]
        self.size = len(text) + 1
        self.keys = np.sort(self.before * self.size + np.arange(len(text)))
        self.words = len(words)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """1 and up in code-point order; one more than the alphabet has for unknown characters."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, len(self.alphabet) + 1).astype("i8")

    @staticmethod
    def suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
        """Starts of all suffixes in order; equal rests of words stand in the order of the words."""
        bits = int(text.max()).bit_length()
        width = 62 // bits
        padded = np.r_[text, np.zeros(width, "i8")]
        rank = np.zeros(len(text), "i8")
        for k in range(width):
            rank = rank << bits | padded[k:k + len(text)]
        while width < longest:
            rank = np.unique(rank, return_inverse=True)[1]
            rank = rank << 32 | np.r_[rank[width:], np.zeros(min(width, len(rank)), "i8")]
            width *= 2
        # what follows a delimiter must not decide before the word's place does, and it never does:
        # the next words stand in the same order as their places
        return np.argsort(rank, kind="stable")

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks of the same strings with one more symbol before them."""
        base = symbol * self.size
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def children(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before each interval: interval numbers and symbols."""
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        found = np.unique(owner * self.size + self.before[rows])
        found = found[found % self.size > 0]
        return found // self.size, found % self.size

    def one_error(self, words: list[str], exact: np.ndarray, indexed: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the given word, number of the indexed word) that are one edit apart.

        The last ``exact`` letters are matched as they are; the error lies before them.
        ``indexed`` tells that the given words are all in the index themselves.
        """
        codes, sizes = code_points([w[::-1] for w in words])
        letters = np.insert(self.symbols(codes), np.cumsum(sizes), 0)
        first = np.r_[0, np.cumsum(sizes + 1)[:-1]]
        found: list[tuple[np.ndarray, np.ndarray]] = []
        who = np.arange(len(words))
        low, high = np.zeros(len(words), "i8"), np.full(len(words), self.words + 1)
        none = np.zeros(0, "i8")
        late, late_low, late_high = none, none, none  # searches that have had their error
        step = 0
        while len(who) or len(late):
            following = letters[first[who] + step]
            open_ = (step >= exact[who]) & (high > low)
            asked, nodes = who[open_], np.unique(low[open_], return_index=True, return_inverse=True)
            nexts = following[open_]
            owner, symbol = self.children(nodes[0], high[open_][nodes[1]])
            child_low, child_high = self.extend(nodes[0][owner], high[open_][nodes[1]][owner], symbol)
            begins = np.searchsorted(owner, np.arange(len(nodes[0]) + 1))
            many = np.diff(begins)[nodes[2]]
            by = np.repeat(np.arange(len(asked)), many)
            child = np.arange(len(by)) - np.repeat(np.cumsum(many) - many, many) + begins[nodes[2]][by]
            # an inserted letter counts at its last possible place, a deleted one too
            other = symbol[child] != nexts[by]
            by, child = by[other], child[other]
            replaced = nexts[by] > 0
            after = letters[np.minimum(first[asked] + step + 1, len(letters) - 1)]
            deleted = (nexts > 0) & (nexts != after)
            late = np.r_[late, asked[by]]
            late_low, late_high = np.r_[late_low, child_low[child]], np.r_[late_high, child_high[child]]
            late_low, late_high = self.extend(late_low, late_high, letters[first[late] + step])
            ended = (step == sizes[late]) & (late_high > late_low)
            found.append((late[ended], late_low[ended] - 1))
            going = (step < sizes[late]) & (late_high > late_low)
            late = np.r_[late[going], asked[by[replaced]], asked[deleted]]
            late_low = np.r_[late_low[going], child_low[child[replaced]], low[open_][deleted]]
            late_high = np.r_[late_high[going], child_high[child[replaced]], high[open_][deleted]]
            low, high = self.extend(low, high, following)
            # where only the word itself is left, no other word can branch off
            going = (step < sizes[who]) & (high - low > indexed)
            who, low, high = who[going], low[going], high[going]
            step += 1
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and the words' lengths."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return codes, np.fromiter(map(len, words), "i8", len(words))


def near_pairs(asked: list[str], indexed: list[str], last_half: bool) -> Iterator[tuple[list[str], list[str]]]:
    """Near words that share their last (or first) half, as two lists of equal length, in pieces."""
    turned = (lambda words: words) if last_half else (lambda words: [w[::-1] for w in words])
    index_words = sorted(turned(indexed))
    index = SuffixRanks(index_words)
    same = asked == indexed
    asked = sorted(turned(asked), key=lambda w: w[::-1])  # neighbours share their search intervals
    for start in range(0, len(asked), SEARCH_WORDS):
        part = asked[start:start + SEARCH_WORDS]
        sizes = np.fromiter(map(len, part), "i8", len(part))
        a, b = index.one_error(part, sizes - sizes // 2 if last_half else sizes // 2, same)
        yield turned([part[k] for k in a.tolist()]), turned([index_words[k] for k in b.tolist()])


def near_words(words: DataFrame, total: int, least_letters: int) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of near words; ``total`` is the number of words."""
    ends = least_letters // 2
    keys = F.array(*[F.struct(F.lit(last).alias("last"), letters.alias("letters")) for last, letters in (
        (False, F.substring("word", 1, ends)), (True, F.substring("word", -ends, ends)))])
    routes = words.select("word", "n", F.inline(keys))
    full = (routes.groupBy("last", "letters").agg(F.ceil(F.count(F.lit(1)) / SHELF_WORDS).alias("blocks"))
            .where("blocks > 1"))  # no more rows than shelves
    shelves = math.ceil(2 * total / SHELF_WORDS)
    cells = F.expr("""
        CASE WHEN blocks IS NULL
             THEN array(struct(CAST(pmod(xxhash64(letters), shelves) AS STRING) AS shelf, 0L AS row, 0L AS col,
                               true AS asked, true AS indexed))
             ELSE flatten(transform(sequence(0L, blocks - 1), k -> CASE WHEN k = block
                 THEN array(struct(concat('=', letters) AS shelf, k AS row, k AS col, true AS asked, true AS indexed))
                 ELSE array(struct(concat('=', letters) AS shelf, block AS row, k AS col, true AS asked, false AS indexed),
                            struct(concat('=', letters) AS shelf, k AS row, block AS col, false AS asked, true AS indexed)) END)) END""")
    placed = (routes.join(F.broadcast(full), ["last", "letters"], "left")
              .withColumns({"shelves": F.lit(shelves), "block": F.pmod(F.xxhash64("word"), F.col("blocks"))})
              .select("word", "n", "last", F.inline(cells)))

    def search(shelf: pa.Table) -> pa.Table:
        asked = shelf.filter(shelf["asked"])["word"].to_pylist()
        held = shelf.filter(shelf["indexed"])
        counts = dict(zip(held["word"].to_pylist(), held["n"].to_pylist(), strict=True))
        pairs = near_pairs(asked, list(counts), shelf["last"][0].as_py()) if asked and counts else ()
        last = shelf["last"][0].as_py()
        tables = []
        for word, near in pairs:
            # pairs that share both halves are left to the search by first halves
            kept = [(w, x) for w, x in zip(word, near, strict=True) if not (last and x.startswith(w[:len(w) // 2]))]
            tables.append(pa.table({"word": pa.array([w for w, _ in kept], pa.string()),
                                    "near": pa.array([x for _, x in kept], pa.string()),
                                    "near_n": pa.array([counts[x] for _, x in kept], pa.int64())}))
        return pa.concat_tables(tables) if tables else pa.schema(
            [("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]).empty_table()

    return placed.groupBy("last", "shelf", "row", "col").applyInArrow(search, "word string, near string, near_n bigint")


def spelling_forms(words: DataFrame, least_letters: int = 7, ratio: int = 10) -> DataFrame:
    """The common form of every word of a vocabulary ``word, n``.

    ``form`` is the word's most frequent near word if that occurs at least ``ratio`` times as
    often (ties: the first in code-point order), else null; ``root`` follows forms to the last.
    ``n_near`` counts near words. Words shorter than ``least_letters`` are left out.
    """
    if least_letters < 4 or ratio < 2:
        raise ValueError("words need four letters or more, and a form must be more frequent than its variant")
    words = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.max("n").alias("n"))
             .checkpoint())  # read several times below
    total, most = words.agg(F.count(F.lit(1)), F.max("n")).first()
    best = near_words(words, total, least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("top"))
    common = F.col("top.near_n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("top.near")).alias("form"),
        F.when(common, F.col("top.near_n")).alias("form_n")).checkpoint()
    links = found.where("form IS NOT NULL").select(F.col("word").alias("variant"), F.col("form").alias("next"))
    rooted = found.withColumn("root", F.coalesce("form", "word"))
    # counts grow by the ratio with every form, which bounds the chain
    for _ in range(int(math.log(max(most or 1, 1), ratio))):
        rooted = rooted.join(links, rooted["root"] == links["variant"], "left").withColumn(
            "root", F.coalesce("next", "root")).drop("variant", "next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
