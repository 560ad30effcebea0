"""Byte-level encoding and decoding agree with the tokenizers library on every text."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docgov.llm import byte_codec
from docgov.llm.byte_codec import decode, decoder, encode, encoder, packed

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids_of(texts):
    return [np.frombuffer(ids, "<i4").tolist() for ids in encoder(PATH).encode_all(texts)]


def odd_texts(amount):
    """Made-up texts of word parts, marks, white space, control characters and marker strings."""
    pick = random.Random(3)
    parts = ["the", " ", "  ", "\n", "a", "é", "ﬁ", "😀", "\x00", "=", "'s", "'S", "'ll", "\t", "<|endoftext|>", "<|endof",
             "ing", "漢字", "́", "1", "٣", "½", "\x85", "　", "\x1c", " \n", "don't", "\r\n"]
    for _ in range(amount):
        any_char = chr(pick.choice([pick.randrange(0xD800), pick.randrange(0xE000, 0x110000)]))
        yield "".join(pick.choices([*parts, any_char], k=pick.randint(0, 14)))


def test_ids_match_the_library(library):
    texts = list(odd_texts(5000))
    assert ids_of(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("letters, size", [("a", 50_000), ("ab", 40_000), ("etaoinshr", 60_000), (" ", 30_000), ("漢字かな", 9000)])
def test_long_words_match_the_library(library, letters, size):
    text = "".join(random.Random(5).choices(letters, k=size))
    assert ids_of([text]) == [library.encode(text, add_special_tokens=False).ids]


def test_slices_and_a_full_memory_do_not_change_ids(library, monkeypatch):
    text = " ".join(odd_texts(800))
    monkeypatch.setattr(byte_codec, "SLICE_CHARS", 50)
    monkeypatch.setattr(byte_codec, "SLICE_WORDS", 20)
    monkeypatch.setattr(byte_codec, "MEMORY_CHARS", 100)
    assert ids_of([text, "", text]) == [library.encode(t, add_special_tokens=False).ids for t in (text, "", text)]


def test_decoding_any_ids_matches_the_library(library):
    pick = random.Random(4)
    for _ in range(3000):
        ids = [pick.randrange(256 if pick.random() < 0.5 else 50_257) for _ in range(pick.randint(0, 8))]
        assert decoder(PATH).decode(ids) == library.decode(ids, skip_special_tokens=False), ids


def test_columns_take_nulls_empty_tables_and_other_columns(spark, library):
    rows = [(1, "the thing  is", "x"), (1, "the thing  is", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    out = docs.select("doc_id", encode(F.col("text"), PATH).alias("codes"))
    out = out.select("*", decode(F.col("codes"), PATH).alias("back"), packed(F.col("codes")).alias("raw"))
    whole = library.encode("the thing  is").ids
    line = (1, whole, "the thing  is", np.array(whole, "<u4").tobytes())
    assert sorted((r.doc_id or 0, list(r.codes), r.back, bytes(r.raw)) for r in out.collect()) == [
        (0, [], "", b""), line, line, (2, [], "", b"")]
    assert out.where("false").count() == 0
    assert docs.select(decode(F.lit(None).cast("array<int>"), PATH)).distinct().collect() == [("",)]


def test_other_kinds_of_tokenizers_are_refused(tmp_path, library):
    spec = json.loads(library.to_str())
    spec["normalizer"] = {"type": "Lowercase"}
    path = tmp_path / "lower.json"
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="no plain byte-level"):
        byte_codec.Encoder(str(path))
