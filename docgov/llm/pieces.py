"""Vocabulary of a merge-type SentencePiece model, shared by encoding and token counting.

Text becomes symbols by one rule: a leading space is added, spaces turn into ``▁`` and the
adjacent pair whose joined text is the best-scored piece merges first, the leftmost on ties.
Characters outside the vocabulary become one id per UTF-8 byte.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import sentencepiece

SPACE = "▁"


class Vocabulary:
    """Pieces, ranks (lower merges earlier, equal scores share a rank) and text splitting."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(n)]
        self.end_id = model.eos_id()
        self.unknown_id = model.unk_id()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(n)]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i] and not model.is_byte(i)}
        self.silent = {i for i in range(n) if model.is_control(i)}
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {p: order[model.get_score(i)] for p, i in self.ids.items()}
        if any(SPACE in p.strip(SPACE) or p.endswith(SPACE) and p.strip(SPACE) for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        if any(p.startswith(SPACE * 2) and p.strip(SPACE) for p in self.ids):
            raise ValueError("pieces with several leading spaces and text are not supported")
        # a line break outside every longer piece never merges, so texts can be cut around it
        cut = "" if any("\n" in p for p in self.ids if len(p) > 1) else "\n"
        # neither does a letter with a mark that follows no letter in any piece, so words end before it
        joined = {p[i] for p in self.ids for i in range(1, len(p)) if p[i - 1].isalpha()}
        marks = re.escape("".join(c for c in "!#$%&*+,.:;=?@|~" if c not in joined))
        before_mark = rf"{SPACE}?[^\W\d_]++(?=[{marks}])|" if marks else ""
        self.words = re.compile(before_mark + f"{SPACE}+[^{SPACE}{cut}]*|[^{SPACE}{cut}]+" + (f"|{cut}" if cut else ""))
        self.run_cache: dict[int, list[int]] = {}

    def split(self, text: str) -> list[str]:
        """Pre-tokens across which no merge can happen; joined, they are the escaped text."""
        return self.words.findall((SPACE + text).replace(" ", SPACE)) if text else []

    def merge(self, text: str) -> list[str]:
        """The merge rule applied literally with a heap; the other encoders must agree with it."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            joined = parts[left] + parts[right]
            rank = self.rank.get(joined)
            if rank is not None:
                heapq.heappush(heap, (rank, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or after[left] != right \
                    or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        return [p for p in parts if p is not None]

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece, or the byte ids of a character without one."""
        found = self.ids.get(piece)
        if found is not None:
            return [found]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown_id]

    def space_run(self, length: int) -> list[int]:
        """Ids of ``length`` spaces that no word has taken.

        Pieces made of spaces share one score below all others, so their merges come last
        and depend on the length of the run alone.
        """
        if length not in self.run_cache:
            ids = [i for p in self.merge(SPACE * length) for i in self.piece_ids(p)]
            if length > 4096:
                return ids
            self.run_cache[length] = ids
        return self.run_cache[length]


@lru_cache(maxsize=2)
def vocabulary(model_path: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once per Python process."""
    return Vocabulary(model_path)
