"""Main text of web pages by a linear-chain conditional random field over text blocks.

Every block is main text or not. Features come from the elements around it (tags and the
words of their class, id and role) and from the text itself (length, links, punctuation);
neighbouring labels influence each other. Weights are learned from labelled pages by maximum
likelihood, with all pages' forward and backward sums computed side by side, and the best
label sequence is found by Viterbi's algorithm.

Defined results: null and empty pages, and pages without main text, give an empty text;
pages are independent, so order, ties and repeats do not matter. Only the named column is
read.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docgov.llm.labelled_pages import labelled_pages
from docgov.llm.page_blocks import Block, Element, blocks

SECTIONS = frozenset("article main nav header footer aside form fieldset".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: How lines of credits and labels around an article begin.
CREDIT = re.compile(r"(?:last )?(?:by|posted|published|updated|written by|tagged|tags|filed under|categories|share)\b", re.I)
#: Pages that a name must occur on to say anything about others.
LEAST_PAGES = 5
STOPS = tuple(".!?…:;\"”»。！？")


def path_features(path: tuple[Element, ...]) -> list[str]:
    """Features of the elements around a block."""
    found = {f"in {e.tag}" for e in path} | {f"named {n}" for e in path for n in e.names}
    inner = next((e for e in reversed(path) if e.names or e.tag in SECTIONS), None)
    if inner:  # what a block belongs to most closely
        found |= {f"closest {inner.tag}"} | {f"closest named {n}" for n in inner.names}
    last = path[-1].tag if path else "page"
    return [*found, f"directly in {last}", f"{last} in {inner.tag if inner else 'page'}", "any block"]


def text_features(block: Block) -> tuple[str, ...]:
    """Features of the text: rough length, share of links, ending and marks."""
    words = block.text.count(" ") + 1
    size = next((n for n in (1, 3, 7, 15, 40) if words <= n), 99)
    share = next((n for n in (0.0, 0.3, 0.7) if block.linked <= n), 1.0)
    found = (f"up to {size} words", f"links {share}")
    if block.text.endswith(STOPS):
        found += ("ends a sentence",)
    if "©" in block.text or "(c)" in block.text:
        found += ("copyright",)
    if words <= 15 and CREDIT.match(block.text) and not (block.path and block.path[-1].tag in HEADINGS):
        found += ("credit that ends a sentence" if block.text.endswith(STOPS) else "credit",)
    return found


def is_main(path: tuple[Element, ...]) -> bool:
    """The label of the innermost marked element."""
    return next((e.main for e in reversed(path) if e.main is not None), False)


@dataclass
class PageModel:
    """Log weights for "main text" against "other" by feature, and of each change of label."""

    weights: dict[str, float]
    change: tuple[tuple[float, float], tuple[float, float]]
    paths: dict[tuple[Element, ...], float] = field(default_factory=dict, repr=False, compare=False)

    def worth(self, block: Block) -> float:
        """Score of the block being main text, apart from its neighbours."""
        known = self.paths.get(block.path)
        if known is None:
            if len(self.paths) > 50_000:
                self.paths.clear()
            known = self.paths[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return known + sum(self.weights.get(f, 0.0) for f in text_features(block))

    def labels(self, page: list[Block]) -> list[bool]:
        """The likeliest label sequence."""
        (stay_other, enter), (leave, stay_main) = self.change
        other, main = 0.0, 0.0
        steps: list[tuple[bool, bool]] = []  # the label before, for each label here
        for i, block in enumerate(page):
            worth = self.worth(block)
            if i == 0:
                main = worth
                continue
            steps.append((main + leave > other + stay_other, main + stay_main >= other + enter))
            other, main = max(other + stay_other, main + leave), max(other + enter, main + stay_main) + worth
        out = [main > other] if page else []
        for step in reversed(steps):
            out.append(step[out[-1]])
        return out[::-1]

    def extract(self, html: str | None) -> str:
        page = blocks(html) if html else []
        return " ".join(b.text for b, keep in zip(page, self.labels(page)) if keep)


def train(pages: list[str], steps: int = 200, rate: float = 0.2, penalty: float = 1e-4) -> PageModel:
    """Learn from pages whose elements carry ``data-main`` marks."""
    parsed = [p for p in map(blocks, pages) if p]
    names: dict[str, int] = {}
    common = Counter(f for page in parsed for f in {f for b in page for f in path_features(b.path)})
    rows, cells = [], []
    longest = max(map(len, parsed), default=1)
    truth, there = np.zeros((len(parsed), longest), int), np.zeros((len(parsed), longest), bool)
    for n, page in enumerate(parsed):
        for t, block in enumerate(page):
            truth[n, t], there[n, t] = is_main(block.path), True
            known = (f for f in path_features(block.path) if common[f] >= LEAST_PAGES)
            for f in {*known, *text_features(block)}:
                rows.append(names.setdefault(f, len(names)))
                cells.append(n * longest + t)
    rows, cells = np.array(rows, int), np.array(cells, int)
    total = max(1, there.sum())
    weights = np.zeros(len(names) + 4)
    pairs = there[:, 1:]
    seen = np.array([(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for a in (0, 1) for b in (0, 1)])
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        worth = np.bincount(cells, weights[rows], truth.size).reshape(truth.shape)
        local = np.stack([np.zeros_like(worth), worth], -1)
        change = weights[-4:].reshape(2, 2)
        ahead, back = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + change, 1) + local[:, t]
            ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(change + (local[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(there[:, t + 1, None], new, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], 1)[:, None]
        chance = np.where(there, np.exp(ahead[..., 1] + back[..., 1] - norm), 0)
        joint = np.exp(ahead[:, :-1, :, None] + change + (local + back)[:, 1:, None, :] - norm[..., None, None])
        slope = np.concatenate([np.bincount(rows, (chance - truth).ravel()[cells], len(names)),
                                (joint * pairs[..., None, None]).sum((0, 1)).ravel() - seen]) / total + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    change = weights[-4:].tolist()
    return PageModel(dict(zip(names, weights.tolist())), ((change[0], change[1]), (change[2], change[3])))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """A model of the usual page layouts."""
    return train(labelled_pages())


def main_text(html: Column, model: PageModel) -> Column:
    """``string`` main text of a page."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(p) for p in pages.to_pylist()], pa.string())

    return extracted(html)
