"""Near words and forms equal those of comparing every word with every other."""

import random

import pytest
from pyspark.sql import functions as F

from docgov.llm import spelling
from docgov.llm.spelling import letter_words, near_pairs, spelling_forms


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts, ratio=10):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        top = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = top if top and counts[top] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefé×ß"])
def test_near_words_equal_a_direct_comparison(letters):
    pick = random.Random(1)
    for turn in range(60):
        words = sorted({"".join(pick.choices(letters, k=pick.randint(4, 9))) for _ in range(pick.randint(1, 120))})
        index = words if turn % 2 else [*{"".join(pick.choices(letters + "q", k=6)) for _ in range(60)} - set(words), "zzzz"]
        found = [{p for a, b in near_pairs(list(words), list(index), last) for p in zip(a, b)} for last in (True, False)]
        assert found[0] | found[1] == {(w, x) for w in words for x in index if one_edit(w, x)}


@pytest.mark.parametrize("shelf", [100_000, 40])
def test_forms_equal_a_direct_comparison(spark, monkeypatch, shelf):
    """With small shelves, words that share their first letters are split into blocks."""
    monkeypatch.setattr(spelling, "SHELF_WORDS", shelf)
    pick = random.Random(2)
    counts = {pick.choice(["con", "con", "pre"]) + "".join(pick.choices("abc", k=pick.randint(4, 5))): pick.choice([2, 3, 25, 400, 5000])
              for _ in range(250)}
    rows = [*counts.items(), next(iter(counts.items())), (None, 5), ("short", 900)]
    words = spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n bigint, near string")
    found = [tuple(r) for r in spelling_forms(words).collect()]
    assert len(found) == len(counts) and set(found) == plain_forms(counts)


def test_an_empty_vocabulary_gives_an_empty_table(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("Straße-Straßen straßen", 1), ("STRAßEN, ÀÉÎÕÜàé2àéîõüàé ÀÉÎÕÜàé", 1), (None, 2), ("", 2)],
                                 "text string, n int")
    assert sorted(map(tuple, letter_words(F.col("text"), docs).collect())) == [("straßen", 3), ("ÀÉÎÕÜàé", 2)]
