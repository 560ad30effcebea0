"""SentencePiece encoding by backtracking, and decoding.

An encoding under merge rules is the only sequence of pieces in which every adjacent pair,
merged again from its characters, gives back the same two pieces. So a word is encoded from
left to right: take the longest piece that starts here (all matches come from one
Aho-Corasick pass), check it against the piece before, and otherwise try the next shorter
one. A bitfield marks positions from which no valid continuation exists, so each position is
given up once at most.

Defined results: null and empty texts give the end id alone; a null id list decodes to an
empty text; rows are independent, so order, ties and repeats do not matter. Only the named
column is read, whatever the others are called.
"""

from __future__ import annotations

import codecs

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docgov.llm.pieces import SPACE, Vocabulary, vocabulary

#: Words remembered per Python worker, in a newer and an older half; a full newer half replaces the older one.
#: Workers are used again by later stages, which have less memory by what is remembered here.
WORD_MEMORY = 400_000

# byte ids that form no UTF-8 character become one replacement mark per byte
codecs.register_error("mark-each-byte", lambda e: ("\ufffd", e.start + 1))


class Encoder:
    """Encodes texts with one vocabulary, remembering words and pairs it has seen."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.matches = ahocorasick.Automaton()
        # a piece that its own characters don't merge into never occurs in an encoding
        usable = {p: i for p, i in vocab.ids.items()
                  if (p.strip(SPACE) or p == SPACE) and (len(p) == 1 or vocab.merge(p) == [p])}
        self.sizes = [len(p) for p in vocab.pieces]
        self.shorter = [-1] * len(vocab.pieces)  # the longest usable piece that begins this one
        for piece, i in usable.items():
            self.matches.add_word(piece, (len(piece) - 1, i))
            self.shorter[i] = next((usable[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in usable), -1)
        self.matches.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two pieces, merged again from their characters, stay these two."""
        a, b = self.vocab.pieces[left], self.vocab.pieces[right]
        if len(self.pairs) >= WORD_MEMORY:
            self.pairs.clear()
        self.pairs[left, right] = found = self.vocab.merge(a + b) == [a, b]
        return found

    def known_part(self, text: str) -> list[int]:
        """Ids of a text whose characters are all in the vocabulary."""
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        longest = [-1] * len(text)
        for end, (back, i) in self.matches.iter(text):
            longest[end - back] = i  # ends grow, so the longest match from a start is kept
        taken: list[int] = []
        failed, at, last, piece = 0, 0, -1, longest[0]
        while at < len(text):
            while piece >= 0:
                if not (failed and failed >> (at + sizes[piece]) & 1):
                    fits = last < 0 or pairs.get((last, piece))
                    if fits is None:
                        fits = self.compatible(last, piece)
                    if fits:
                        break
                piece = shorter[piece]
            if piece >= 0:
                taken.append(piece)
                at += sizes[piece]
                last = piece
                piece = longest[at] if at < len(text) else -1
            else:
                failed |= 1 << at
                undone = taken.pop()
                at -= sizes[undone]
                last = taken[-1] if taken else -1
                piece = shorter[undone]
        return taken

    def word(self, word: str) -> list[int]:
        """Ids of one pre-token: spaces beyond the last are encoded as a run of their own."""
        known = self.vocab.ids
        if word.count(SPACE) == word.startswith(SPACE) < len(word) and all(map(known.__contains__, word)):
            return self.known_part(word)
        body = word.lstrip(SPACE)
        spaces = len(word) - len(body)
        if not body:
            return self.vocab.space_run(spaces)
        ids: list[int] = []
        part = SPACE if spaces else ""
        for c in body:
            if c in known:
                part += c
            else:
                ids += self.known_part(part) if part else []
                ids += self.vocab.piece_ids(c)
                part = ""
        ids += self.known_part(part) if part else []
        if spaces > 1:
            alone = ids[0] == self.vocab.ids[SPACE]
            ids = self.vocab.space_run(spaces - (not alone)) + ids[alone:]
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as packed 32-bit integers, the end id last."""
        if len(self.words) >= WORD_MEMORY // 2:
            self.words, self.older = {}, self.words
        known, out = self.words, []
        for w in self.vocab.split(text or ""):
            ids = known.get(w)
            if ids is None:
                ids = self.older.get(w) or np.array(self.word(w), "<i4").tobytes()
                if len(w) <= 64:
                    known[w] = ids
            out.append(ids)
        out.append(np.array([self.vocab.end_id], "<i4").tobytes())
        return b"".join(out)


class Decoder:
    """Turns ids back into text; runs of byte ids are read as UTF-8."""

    def __init__(self, vocab: Vocabulary):
        as_byte = {i: b for b, i in vocab.byte_ids.items()}
        self.silent = vocab.silent
        self.spaced = {i for p, i in vocab.ids.items() if p.startswith(SPACE)}
        self.table = [bytes([as_byte[i]]) if i in as_byte else
                      b"" if i in vocab.silent else
                      " ⁇ ".encode() if i == vocab.unknown_id else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(vocab.pieces)]

    def decode(self, ids: list[int] | None) -> str:
        ids = ids if ids is not None else []
        text = b"".join(map(self.table.__getitem__, ids)).decode(errors="mark-each-byte")
        first = next((i for i in ids if i not in self.silent), None)
        return text[1:] if first in self.spaced else text  # the space that encoding added


_CODECS: dict[str, tuple[Encoder, Decoder]] = {}


def codec(model_path: str) -> tuple[Encoder, Decoder]:
    """Encoder and decoder of a model file, one pair per Python process."""
    if model_path not in _CODECS:
        _CODECS[model_path] = Encoder(vocabulary(model_path)), Decoder(vocabulary(model_path))
    return _CODECS[model_path]


def encode(text: Column, model_path: str) -> Column:
    """``array<int>`` of the text's ids with the end id last. The file must be on every worker."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = codec(model_path)[0]
        packed = [encoder.encode(t.as_py()) for t in texts]
        offsets = np.zeros(len(packed) + 1, "i4")
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return ids_of(text)


def decode(ids: Column, model_path: str) -> Column:
    """Text of an ``array<int>`` of ids."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        decoder = codec(model_path)[1]
        return pa.array([decoder.decode(r.values.to_numpy(zero_copy_only=False).tolist() if r.is_valid else None)
                         for r in rows], pa.string())

    return text_of(ids)
