"""Encoding, decoding and counting agree with the sentencepiece library on every text."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from docgov.llm.piece_codec import Encoder, codec, decode, encode
from docgov.llm.pieces import vocabulary
from docgov.llm.token_counts import counter, token_count

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    """Made-up texts of syllables, symbols, spaces, control characters and marker strings."""
    pick = random.Random(7)
    parts = ["the", " ", "  ", "\n", "a", "é", "ﬁ", "😀", "\x00", "=", "==", "▁", "\t", "<s>", "</s>", "<0x41>", "ing",
             "A", "漢", "́", "1", "23", "   "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(4000)]
    texts += ["".join(pick.choices(chars, k=pick.randint(2, 60))) for chars in ("=-", "ab", "nn1", "**#", "ssst ")
              for _ in range(300)]
    return [*texts, "", " ", "a" * 30_000, " " * 20_001, "ab" * 9_000, "aaab" * 5_000]


def test_encoding_and_decoding_match_the_library(library):
    encoder, decoder = codec(MODEL)
    for text in odd_texts():
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == library.encode(text) + [library.eos_id()], repr(text[:80])
        assert decoder.decode(ids) == library.decode(ids), repr(text[:80])


def test_decoding_any_ids_matches_the_library(library):
    pick = random.Random(3)
    _, decoder = codec(MODEL)
    for _ in range(3000):
        ids = [pick.randrange(3, 400) if pick.random() < 0.5 else pick.randrange(3, 32_000)
               for _ in range(pick.randint(0, 9))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_counts_match_the_library(library):
    texts = odd_texts()
    assert counter(MODEL).counts(texts) == [len(library.encode(t)) for t in texts]


def test_columns_take_nulls_empty_tables_and_other_columns(spark, library):
    rows = [(1, "the thing  is", "x"), (1, "the thing  is", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    out = docs.select("doc_id", encode(F.col("text"), MODEL).alias("codes"), token_count(F.col("text"), MODEL).alias("n"))
    found = out.select("doc_id", "codes", "n", decode(F.col("codes"), MODEL).alias("back")).collect()
    whole = library.encode("the thing  is")
    assert sorted([(r.doc_id or 0, list(r.codes), r.n, r.back) for r in found]) == [
        (0, [2], 0, ""), (1, [*whole, 2], len(whole), "the thing  is"),
        (1, [*whole, 2], len(whole), "the thing  is"), (2, [2], 0, "")]
    assert out.where("false").count() == 0
    missing = docs.select(decode(F.lit(None).cast("array<int>"), MODEL).alias("back")).distinct().collect()
    assert [r.back for r in missing] == [""]


def test_remembered_words_stay_bounded():
    encoder = Encoder(vocabulary(MODEL))
    for start in range(0, 600_000, 10_000):
        encoder.encode(" ".join(map(str, range(start, start + 10_000))))
    assert len(encoder.words) + len(encoder.older) <= 450_000
