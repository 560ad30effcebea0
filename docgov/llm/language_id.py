"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three lower-cased characters are hashed into a fixed number of buckets.
Weights are trained with follow-the-regularised-leader (per-weight learning rates, an
elastic-net penalty that leaves most weights at zero) and probabilities are calibrated with
one temperature on rows kept from training. Document frequencies cover every training row;
only the regression itself uses a bounded sample.

Defined results: a null text or one without a letter is ``und`` with score 0, and so is
every text where nothing was learned; ties go to the first language in order. Null
languages and ids teach nothing. Only the named columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgov.llm.sampling import bounded_sample

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Characters hashed at once; longer texts are read in overlapping blocks.
BLOCK = 1 << 20
#: Term frequencies are shares of a text's n-grams; this brings them to the size of a unit vector's parts.
GAIN = 20.0
LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; signs such as ½ or ² are none."""
    return any(m[0].isalpha() for m in LETTER_OR_NUMBER.finditer(text))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of a text, block by block."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    for start in range(0, len(codes), BLOCK):
        one = codes[start:start + BLOCK + 2] * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
        yield np.concatenate([one[:BLOCK], two[:BLOCK], three[:BLOCK]]) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per bucket and language, with the inverse document frequency multiplied in."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text):
            total += self.weights[buckets].sum(0, dtype="f8")
            count += len(buckets)
        return total / max(1, count) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])

    def predicted(self, text: Column) -> Column:
        """``struct<lang, score>`` of the text."""
        model = self

        @F.arrow_udf("lang string, score double")
        def predictions(texts: pa.Array) -> pa.Array:
            found = [model.predict(t) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                               pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

        return predictions(text)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3,
          rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02, seed: int = 1) -> np.ndarray:
    """Follow-the-regularised-leader over sparse rows of (buckets, values); the last weight is the bias."""
    drift, energy = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z, n = drift[at], energy[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            weights = current(at)
            error = softmax(values @ weights)
            error[labels[k]] -= 1
            slope = values[:, None] * error
            grown = energy[at] + slope**2
            drift[at] += slope - (np.sqrt(grown) - np.sqrt(energy[at])) / rate * weights
            energy[at] = grown
    return current(np.arange(BUCKETS + 1))


def calibrated(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back rows."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many each bucket occurs, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, "i8")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen = np.zeros(BUCKETS + 1, bool)
                seen[BUCKETS] = True
                for buckets in gram_buckets(text):
                    seen[buckets] = True
                found += seen
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], ["bucket", "n"])

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    counted = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS + 1, "i8")  # one number per bucket, whatever the size of the table
    for bucket, n in counted.collect():
        total[bucket] = n
    return int(total[BUCKETS]), total[:BUCKETS]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        max_documents: int = 6_000) -> LanguageModel:
    """Learn the languages of ``docs``; the regression uses ``max_documents`` rows at most."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = tuple(r[0] for r in labelled.select("lang").distinct().orderBy("lang").limit(max_documents + 1).collect())
    if len(languages) > max_documents:
        raise ValueError(f"more than {max_documents} languages; raise max_documents to learn them all")
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), "f4"), np.zeros(0))
    total, frequency = document_frequencies(labelled, "text")
    inverse = np.log((1 + total) / (1 + frequency)) + 1

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        packed = []
        for text in texts.to_pylist():
            counts = np.zeros(BUCKETS, "i8")
            for buckets in gram_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
            at = np.flatnonzero(counts)
            packed.append(np.concatenate([at, counts[at]]).astype("<u4").tobytes())
        return pa.array(packed, pa.binary())

    chosen = bounded_sample(labelled.select("id", "lang"), "lang", max(1, max_documents // len(languages)))
    sample = labelled.join(F.broadcast(chosen), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))
    rows, labels = [], []
    for lang, packed in sample.orderBy("id", "lang").select("lang", counted("text")).toLocalIterator():
        at, counts = np.frombuffer(packed, "<u4").reshape(2, -1).astype("i8")
        if len(at):
            values = GAIN * counts / counts.sum() * inverse[at]
            rows.append((np.append(at, BUCKETS), np.append(values, 1.0)))
            labels.append(languages.index(lang))
    labels = np.array(labels, int)
    held = np.arange(len(rows)) % 5 == 4
    weights = train([r for r, h in zip(rows, held) if not h], labels[~held], len(languages))
    scores = np.array([values @ weights[at] for (at, values), h in zip(rows, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, (GAIN * weights[:BUCKETS] * inverse[:, None]).astype("f4"), weights[BUCKETS],
                         calibrated(scores, labels[held]))
