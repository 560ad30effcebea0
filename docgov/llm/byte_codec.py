"""Byte-level BPE encoding by batched merge rounds, and decoding.

All new words of a batch lie end to end in one flat numpy array of symbols, at first one per
byte. Each round finds every adjacent pair's rank by binary search over the sorted pair keys
and merges the lowest-ranked pair of each word, all words at once, until no pair is left.
Words met before come from a bounded memory.

Splitting follows the tokenizer file: its special tokens are cut out first, then letters,
numbers, other marks and white space form words. Which character belongs to which class is
asked of the tokenizer itself, so its Unicode version decides.

Defined results: null and empty texts give no ids; a null id list decodes to an empty text;
ids that form no valid UTF-8 decode to replacement marks. Rows are independent, and only the
named column is read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

#: Characters of the words remembered per Python worker, in a newer and an older half; a full newer half
#: replaces the older one, so words in use stay.
MEMORY_CHARS = 5_000_000
#: Characters split into words at once; longer texts are read in several slices.
SLICE_CHARS = 2_000_000
#: Words encoded together, in the same merge rounds.
SLICE_WORDS = 400_000

NEVER = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class MergeTable:
    """Vocabulary and merges of a tokenizer file, as arrays for binary search."""

    def __init__(self, spec: dict):
        vocab, letters = spec["model"]["vocab"], byte_letters()
        tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.base = max(tokens) + 1
        of_byte = {token[0]: i for i, token in tokens.items() if len(token) == 1}
        self.byte_id = np.array([of_byte[b] for b in range(256)], "i4")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], "i8")
        right = np.array([vocab[b] for _, b in pairs], "i8")
        into = np.array([vocab[a + b] for a, b in pairs], "i4")
        rank = np.arange(len(pairs), dtype="i4")
        made = np.full(self.base, -1, "i4")
        np.maximum.at(made, into, rank)
        if (made[left] >= rank).any() or (made[right] >= rank).any():
            # occurrences of a pair can merge together only if what they form merges later
            raise ValueError("merges that use tokens made by later merges are not supported")
        keys = left * self.base + right
        order = np.argsort(keys)
        self.keys, self.rank, self.into = keys[order], rank[order], into[order]
        self.longest = max(map(len, tokens.values()))
        #: whether two bytes stand side by side in any token; no merge reaches across others
        self.touching = np.zeros((256, 256), bool)
        for token in tokens.values():
            codes = np.frombuffer(token, "u1")
            self.touching[codes[:-1], codes[1:]] = True

    def ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; ``NEVER`` where no merge exists."""
        key = left.astype("i8") * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NEVER), self.into[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none empty) end to end, and how many each word has."""
        codes = np.frombuffer(b"".join(words), "u1")
        sizes = np.fromiter(map(len, words), "i8", len(words))
        word_starts = np.cumsum(sizes) - sizes
        opens = np.ones(len(codes), bool)  # a part is a stretch that merges can join
        opens[1:] = ~self.touching[codes[:-1], codes[1:]]
        opens[word_starts] = True
        part = np.cumsum(opens, dtype="i4")
        place, symbol = np.arange(len(codes)), self.byte_id[codes]
        ids, used = np.zeros(len(codes), "i4"), np.zeros(len(codes), bool)
        rank, into = np.full(len(codes), NEVER), np.zeros(len(codes), "i4")
        inner = np.flatnonzero(~opens) - 1
        rank[inner], into[inner] = self.ranked(symbol[inner], symbol[inner + 1])
        while len(symbol):
            lowest, part_lowest, lengths = self.lowest_ranks(part, rank)
            if (part_lowest == NEVER).any():
                done = np.repeat(part_lowest == NEVER, lengths)
                ids[place[done]], used[place[done]] = symbol[done], True
                place, symbol, part, rank, into, lowest = (x[~done] for x in (place, symbol, part, rank, into, lowest))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == lowest)
            # of overlapping occurrences (a a a) every second one merges, counted from the leftmost
            first = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1])
            lengths = np.diff(np.r_[first, len(at)])
            whole = (at[first] == 0) | (rank[at[first] - 1] != rank[at[first]])
            at = at[((np.arange(len(at)) - np.repeat(first, lengths)) % 2 == 0) & np.repeat(whole, lengths)]
            symbol[at] = into[at]
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            place, symbol, part, rank, into = (x[kept] for x in (place, symbol, part, rank, into))
            near = np.r_[at, at[at > 0] - 1]
            rank[near] = NEVER
            near = near[near + 1 < len(symbol)]
            near = near[part[near] == part[near + 1]]
            rank[near], into[near] = self.ranked(symbol[near], symbol[near + 1])
        return ids[used], np.add.reduceat(used, word_starts, dtype="i8")

    def lowest_ranks(self, part: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lowest rank around each symbol, the lowest of each part, and the parts' lengths.

        Around means the symbol's block and the two beside it. A block is as long as the longest
        token, so no merge beyond them can reach the symbol; long parts thus merge in many places
        at once.
        """
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        lengths = np.diff(np.r_[starts, len(part)])
        if lengths.max() <= self.longest:
            lowest = np.minimum.reduceat(rank, starts)
            return np.repeat(lowest, lengths), lowest, lengths
        blocks = np.flatnonzero((np.arange(len(part)) - np.repeat(starts, lengths)) % self.longest == 0)
        lowest, owner = np.minimum.reduceat(rank, blocks), part[blocks]
        around, same = lowest.copy(), owner[1:] == owner[:-1]
        around[1:] = np.where(same, np.minimum(around[1:], lowest[:-1]), around[1:])
        around[:-1] = np.where(same, np.minimum(around[:-1], lowest[1:]), around[:-1])
        part_lowest = np.minimum.reduceat(lowest, np.flatnonzero(np.r_[True, ~same]))
        around[around == NEVER] = -1  # nothing merges here
        return np.repeat(around, np.diff(np.r_[blocks, len(part)])), part_lowest, lengths


class Splitter:
    """Cuts texts into words as the library does; classes of characters are learned from it."""

    def __init__(self):
        self.rule = ByteLevel(add_prefix_space=False)
        self.seen: set[str] = set()
        self.classes = {"letter": "", "number": "", "space": ""}

    def learn(self, characters: set[str]) -> None:
        """Ask the tokenizer whether each character joins letters, numbers, white space or none."""
        self.seen |= characters
        for c in sorted(characters):
            pieces = {probe: len(self.rule.pre_tokenize_str(probe)) for probe in ("a" + c, "1" + c, "." + c)}
            kind = "letter" if pieces["a" + c] == 1 else "number" if pieces["1" + c] == 1 else \
                "space" if pieces["." + c] == 2 else None
            if kind:
                self.classes[kind] += re.escape(c)
        letter, number, space = self.classes.values()
        words = [f" ?[{x}]+" for x in (letter, number) if x]
        self.words = re.compile("|".join([*words, "'(?:[stmd]|re|ve|ll)", f" ?[^ {space}{letter}{number}]+",
                                          f"[ {space}]+(?![^ {space}])", f"[ {space}]+"]))
        self.gap = re.compile(f"(?<=[^ {space}])[ {space}]")

    def slices(self, text: str) -> list[str]:
        """Bounded slices of a text, cut where a word ends in any case."""
        found, start = [], 0
        while len(text) - start > SLICE_CHARS and (cut := self.gap.search(text, start + SLICE_CHARS)):
            found.append(text[start:cut.start()])
            start = cut.start()
        return [*found, text[start:]]

    def split(self, text: str) -> list[str]:
        return self.words.findall(text)


def specification(path: str) -> dict:
    """The tokenizer file's content, if it is one that this module encodes exactly."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, rule = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not any(model.get(k) for k in (
        "dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    if not plain or spec["normalizer"] or rule.get("type") != "ByteLevel" or rule["add_prefix_space"] \
            or not rule.get("use_regex", True) or (spec["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that take in their surroundings are not supported")
    return spec


class Decoder:
    """Turns ids back into text."""

    def __init__(self, path: str):
        spec, letters = specification(path), byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: list[int] | None) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids or [])).decode(errors="replace")


class Encoder:
    """Encodes texts with one tokenizer file, remembering words it has seen."""

    def __init__(self, path: str):
        spec = specification(path)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {text: np.array([i], "<i4").tobytes() for text, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first)})") if added else None
        self.merges, self.splitter = MergeTable(spec), Splitter()
        self.known, self.older, self.known_chars = dict(self.added), {}, 0

    def learn(self, words: set[str]) -> None:
        """Encode words not met before, all in the same merge rounds."""
        if self.known_chars > MEMORY_CHARS // 2:
            self.known, self.older, self.known_chars = dict(self.added), self.known, 0
        missing = words.difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self.known_chars += sum(map(len, again))
        new = list(missing - again)
        if new:
            ids, counts = self.merges.encode_words([w.encode() for w in new])
            packed, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known.update(zip(new, map(packed.__getitem__, map(slice, [0, *ends], ends))))
            self.known_chars += sum(map(len, new))

    def words(self, text: str) -> Iterator[list[str]]:
        """Words and added tokens of a text, in lists of bounded size."""
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            if k % 2:
                yield [part]
            elif part:
                yield from map(self.splitter.split, self.splitter.slices(part))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as packed 32-bit integers."""
        found: list[bytearray] = []
        waiting: list[tuple[bytearray, list[str]]] = []
        size = 0

        def settle() -> None:
            self.learn(set().union(*(words for _, words in waiting)))
            for out, words in waiting:
                out += b"".join(map(self.known.__getitem__, words))
            waiting.clear()

        for text in texts:
            found.append(bytearray())
            if new := set(text or "") - self.splitter.seen:
                self.splitter.learn(new)
            for words in self.words(text or ""):
                waiting.append((found[-1], words))
                size += len(words)
                if size > SLICE_WORDS:
                    settle()
                    size = 0
        settle()
        return list(map(bytes, found))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a tokenizer file, loaded once per Python process."""
    return Decoder(path)


def encode(text: Column, path: str) -> Column:
    """``array<int>`` of the text's ids. The tokenizer file must be on every worker."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        packed = encoder(path).encode_all(t.as_py() for t in texts)
        offsets = np.zeros(len(packed) + 1, "i4")
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    # Spark repeats deterministic functions inside each Python function that takes their result
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """Text of an ``array<int>`` of ids, added tokens included."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        return pa.array([decoder(path).decode(r.values.to_pylist() if r.is_valid else None) for r in rows], pa.string())

    return text_of(ids)


def packed(ids: Column) -> Column:
    """Ids as the binary form that training loaders map: unsigned 32-bit integers, little-endian."""

    @F.arrow_udf("binary")
    def bytes_of(rows: pa.Array) -> pa.Array:
        return pa.array([r.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if r.is_valid else b""
                         for r in rows], pa.binary())

    return bytes_of(ids)
