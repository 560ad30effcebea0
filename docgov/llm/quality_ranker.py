"""Document quality by Bradley-Terry ranking of preference pairs.

A document has a worth, linear in a few text statistics. Of two documents the one labelled
good is preferred, with a probability that is the logistic of the difference in worth; the
weights minimise that loss over pairs. The cut between good and bad is the quantile of worth
at the share of bad labels, both over all labelled documents, and scores are placed so that
the cut gets ``threshold``.

Defined results: null and empty texts are scored as texts without words; without a pair to
learn from every document scores 0.5; null labels and null ids teach nothing; of a repeated
id, statistics are averaged. Only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgov.llm.sampling import bounded_sample
from docgov.session import shared_root

MARKS = b"#*$%&<>{}[]\\^~=_@+/"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
FEATURES = ("marks", "bars", "exclamations", "upper_case", "digits", "repeats", "variety", "word_length", "lines")


def text_features(text: bytes | None) -> list[float]:
    """The statistics named in ``FEATURES``, each about independent of the text's length."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, count = len(text), len(words)

    def number(chars: bytes) -> int:
        return size - len(text.translate(None, chars))

    return [min(1.0, number(MARKS) / count), min(1.0, text.count(b"|") / count), min(1.0, text.count(b"!") / count),
            number(UPPER) / size, number(DIGITS) / size, sum(map(eq, words, words[1:])) / count,
            float(np.log(count / len(set(words)))) / (1 + float(np.log(count))), min(20.0, size / count) / 20,
            min(1.0, text.count(b"\n") / count)]


def text_worth(text: Column, weights: tuple[float, ...]) -> Column:
    """``double``: the weighted sum of the text's statistics."""
    factors = np.array(weights)

    @F.arrow_udf("double")
    def worth(texts: pa.Array) -> pa.Array:
        found = np.array([text_features(t) for t in texts.cast(pa.binary()).to_pylist()]).reshape(-1, len(factors))
        return pa.array(found @ factors)

    return worth(text)


@dataclass(frozen=True)
class Ranker:
    """Learned weights; ``cut`` is the worth that gets the score ``threshold``."""

    weights: tuple[float, ...]
    cut: float
    threshold: float

    def score(self, text: Column) -> Column:
        """``double`` between 0 and 1, higher where the text is likelier good."""
        shift = float(np.log(self.threshold / (1 - self.threshold))) - self.cut
        return 1 / (1 + F.exp(-(text_worth(text, self.weights) + shift)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = 60_000, penalty: float = 1e-3,
              seed: int = 1) -> tuple[float, ...] | None:
    """Weights from ``pairs`` preference pairs drawn between good and bad rows (Newton's method), None without a pair."""
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return None
    draw = np.random.default_rng(seed)
    scale = features.std(0) + 1e-9
    scaled = features / scale
    gap = scaled[draw.choice(best, pairs)] - scaled[draw.choice(worst, pairs)]
    weights = np.zeros(gap.shape[1])
    for _ in range(25):
        doubt = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = penalty * weights - gap.T @ doubt / pairs
        curve = (gap * (doubt * (1 - doubt))[:, None]).T @ gap / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return tuple((weights / scale).tolist())


def cut_at_bad_share(labelled: DataFrame) -> float:
    """The worth below which as many rows lie as have label 0; ``labelled`` has ``id, label, worth`` and both labels.

    Rows are sorted over all tasks; only the sizes of the sorted parts and the two rows beside
    the cut come back. The id is part of the order so that equal worths spread out too.
    """
    shared_root(labelled.sparkSession)
    # the checkpoint fixes the order of rows; a place is the number of a part and that of a row in it
    ordered = labelled.orderBy("worth", "id", "label").checkpoint().withColumn("place", F.monotonically_increasing_id())
    parts = ordered.groupBy(F.shiftright("place", 33).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 0).alias("bad")).orderBy("part").collect()
    beside, start, bad = [], 0, sum(p.bad for p in parts)
    for p in parts:
        beside += [(p.part << 33) + rank - start for rank in (bad - 1, bad) if start <= rank < start + p.rows]
        start += p.rows
    return ordered.where(F.col("place").isin(beside)).agg(F.avg("worth")).first()[0]


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        threshold: float = 0.3, max_labelled: int = 10_000) -> Ranker:
    """Learn from labels 1 (good) and 0 (bad): weights from at most ``max_labelled`` of each value, the cut from all.

    Only the ids chosen for the weights are sent to all tasks and only their statistics come
    back, so both stay within that bound however large the tables are.
    """
    wanted = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1))

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (texts.join(F.broadcast(bounded_sample(wanted, "label", max_labelled)), "id")
             .select("id", "label", statistics("text").alias("x")))
    rows = found.groupBy("id", "label").agg(*[F.avg(F.col("x")[i]).alias(f"x{i}") for i in range(len(FEATURES))]) \
        .orderBy("id", "label").collect()
    table = np.array([r[2:] for r in rows], float).reshape(-1, len(FEATURES))
    weights = fit_pairs(table, np.array([r[1] == 1 for r in rows], bool))
    if weights is None:
        return Ranker((0.0,) * len(FEATURES), float(np.log(threshold / (1 - threshold))), threshold)
    worths = texts.select("id", text_worth(F.col("text"), weights).alias("worth")).groupBy("id").agg(F.avg("worth").alias("worth"))
    return Ranker(weights, cut_at_bad_share(worths.join(wanted.distinct(), "id")), threshold)
