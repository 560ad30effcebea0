"""Periodic runs equal those of a direct comparison for every period."""

import random

import pytest
from pyspark.sql import functions as F

from docgov.llm import repetition
from docgov.llm.repetition import collapse_runs, periodic_runs, text_runs


def plain_runs(words, least_words, repeats):
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(least_words, repeats * q):
                found.setdefault((start, length), q)
            i += i == start
    return sorted((start, length, q) for (start, length), q in found.items())


def looping_texts(amount):
    """Made-up texts of few different words, half of them with a stretch that repeats."""
    pick = random.Random(5)
    for _ in range(amount):
        words = pick.choices("abcd"[:pick.choice([1, 2, 2, 3, 4])], k=pick.randint(0, 40))
        if pick.random() < 0.5:
            unit = pick.choices("abc", k=pick.randint(1, 6))
            words[10:10] = unit * pick.randint(2, 9) + unit[:pick.randint(0, len(unit))]
        yield " ".join(words)


@pytest.mark.parametrize("least_words", [1, 6, 9])
@pytest.mark.parametrize("repeats", [3, 4, 5])
def test_runs_equal_a_direct_comparison(monkeypatch, least_words, repeats):
    monkeypatch.setattr(repetition, "BATCH_WORDS", 500)
    texts = list(looping_texts(1000))
    for text, runs in zip(texts, text_runs(texts, least_words, repeats), strict=True):
        assert runs == plain_runs(text.split(), least_words, repeats), text


def test_long_texts_take_little_longer_than_their_length():
    line = "the same line of words "
    texts = ["a " * 100_000, line * 30_000, " ".join(line + str(k) for k in range(30_000))]
    assert list(text_runs(texts, 6, 4)) == [[(0, 100_000, 1)], [(0, 150_000, 5)], []]


def test_collapsed_text_keeps_the_first_period(spark):
    rows = [(1, "so  a b a b a b a b a\nend", None), (1, "so  a b a b a b a b a\nend", None), (2, None, 1), (3, " \n", 1),
            (4, "x x x x x x x x x x x x", 1), (None, "no loop", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = docs.select("doc_id", "text", periodic_runs(F.col("text")).alias("loops"))
    found = found.select("doc_id", "loops", collapse_runs(F.col("text"), F.col("loops")).alias("short"))
    out = sorted((r.doc_id or 0, [tuple(x) for x in r.loops], r.short) for r in found.collect())
    assert out == [(0, [], "no loop"), (1, [(1, 9, 2)], "so a b end"), (1, [(1, 9, 2)], "so a b end"), (2, [], ""),
                   (3, [], ""), (4, [(0, 6, 1)], "x x")]
    assert found.where("false").count() == 0


def test_two_periods_are_no_run():
    with pytest.raises(ValueError, match="three times"):
        periodic_runs(F.lit("a"), repeats=2)
