"""The training-data jobs on small tables, each column beside a plain reading of its definition."""

import hashlib
import os
import re
import tempfile
import time
from zlib import crc32

import pytest
import sentencepiece

from docgov.llm import jobs, language_id, personal_data, quality_rules

WORDS = "the fund invests in shares of companies and pays income to holders every quarter without a fixed term".split()
GERMAN = "der fonds legt in aktien von unternehmen an und zahlt den anlegern jedes quartal ertrag ohne feste laufzeit".split()


def prose(seed, count, words=WORDS):
    """Made-up sentences, a different word order for every seed."""
    picked = [words[(seed * 7 + k * k + k * (seed % 11)) % len(words)] for k in range(count)]
    return "\n".join(" ".join(picked[k:k + 12]).capitalize() + "." for k in range(0, count, 12))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents in two languages, good and poor ones, with made-up personal data, nulls and blanks."""
    rows = []
    for i in range(150):
        text = prose(i, 60 + i, GERMAN if i % 3 == 0 else WORDS)
        if i % 5 == 0:
            text = " | ".join(["Home", "NEWS!!!", "$$$", "click here"] * (5 + i % 7))
        rows.append((i, text, "de" if i % 3 == 0 and i % 5 else "en", "web"))
    rows += [(150, None, "en", "web"), (151, "", None, "web"), (152, "½ ² ①", None, None), (153, "word " * 5000, "en", "web"),
             (154, "mail ann@example.org or +44 20 7946 0958, ip 10.0.0.1, card 4111 1111 1111 1111 or 999.1.1.1", "en", "web")]
    root = tempfile.mkdtemp(prefix="jobs-")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(150)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root, {r[0]: r[1] or "" for r in rows}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_quality_rules(spark, tables):
    root, texts = tables
    for r in jobs.line_first_quality(spark, root).collect():
        words = words_of(texts[r.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else \
            set(range(len(words)))
        lines = [line for line in texts[r.doc_id].split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])),
                                 len(lines) - len(set(lines)), len(covered), failed)
        assert not (r.kept and failed)
        assert r.kept or failed or r.doc_id % 5 == 0


def test_document_quality_keeps_a_fold_apart(spark, tables):
    root, texts = tables
    found = {r.doc_id: r for r in jobs.document_quality(spark, root).collect()}
    assert found.keys() == texts.keys()
    for key, r in found.items():
        assert r.held_out == (crc32(str(key).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    held = [r for r in found.values() if r.held_out and r.doc_id < 150]
    assert sum(r.predicted == (r.doc_id % 5 > 0) for r in held) >= 0.9 * len(held)


def test_document_languages_keep_a_fold_apart(spark, tables):
    root, texts = tables
    found = {r.doc_id: r for r in jobs.document_languages(spark, root).collect()}
    assert all(r.held_out == (crc32(str(key).encode()) % 3 == 1) for key, r in found.items())
    assert {key for key, r in found.items() if r.lang_pred == "und"} == {150, 151, 152}
    held = [r for r in found.values() if r.held_out and r.doc_id < 150 and r.doc_id % 5]
    assert all(r.lang_pred == ("de" if r.doc_id % 3 == 0 else "en") for r in held)


def test_token_jobs_equal_the_library(spark, tables):
    root, texts = tables
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    counts = {r.doc_id: tuple(r)[1:] for r in jobs.document_token_counts(spark, root).collect()}
    coded = {r.doc_id: tuple(r)[1:] for r in jobs.encode_and_decode(spark, root).collect()}
    for key, text in texts.items():
        ids = library.encode(text)
        assert counts[key] == (len(text.encode()), len(ids), len(ids) > 4096)
        ids.append(library.eos_id())
        assert coded[key] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                              hashlib.sha256(library.decode(ids).encode()).hexdigest())
    assert counts[153][2]


def test_personal_data_spans(spark, tables):
    root, texts = tables
    found = {r.doc_id: r for r in jobs.personal_data_findings(spark, root).collect()}
    text = texts[154]
    parts = [("email", "ann@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]
    spans = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in parts)
    assert tuple(found[154])[1:6] == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest())
    assert set(spans.split(",")) <= set(found[154].spans.split(","))
    assert tuple(found[150])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_groups_of_near_duplicates(spark, tables):
    root, texts = tables
    found = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, root).collect()}
    assert found.keys() == texts.keys()
    assert all(found[r.component_id].component_id == r.component_id <= key for key, r in found.items())
    assert found[150].fingerprint == found[151].fingerprint == "0" * 16 and found[151].component_id == 150


@pytest.mark.parametrize("text", [  # made-up rows of digits that end in a letter, and marks without an address
    "12 " * 350_000 + "34x", "(1" * 400_000 + "a", "a@" * 400_000, "1." * 400_000 + "x", "ab:" * 300_000 + "g", "x at y " * 140_000])
def test_long_rows_of_marks_take_seconds(text):
    start = time.monotonic()
    list(personal_data.loose_spans(text, personal_data.fixed_spans(text)))
    assert time.monotonic() - start < 20


def test_lines_of_all_scripts_can_end(spark):
    """Made-up sentences with the stops of their scripts; Thai has none."""
    lines = ["นี่คือประโยคที่ไม่มีเครื่องหมายจบ", "یہ ایک سادہ جملہ ہے۔", "ይህ ቀላል ዓረፍተ ነገር ነው።", "Սա պարզ նախադասություն է։", "这是一个句子。"]
    docs = spark.createDataFrame([(k, "\n".join([line] * 3)) for k, line in enumerate(lines)] + [(9, "no stop here")], "doc_id int, text string")
    assert {r.doc_id for r in quality_rules.clean_lines(docs).collect() if r.rejected} == {9}


def test_more_languages_than_the_sample_holds_are_an_error(spark):
    docs = spark.createDataFrame([(k, "text", f"l{k}") for k in range(4)], "doc_id int, text string, lang string")
    with pytest.raises(ValueError, match="more than 3 languages"):
        language_id.fit(docs, max_documents=3)
