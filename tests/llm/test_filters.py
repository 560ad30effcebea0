"""Quality, language, benchmark and personal-data operators on small made-up rows."""

import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from docgov.llm import decontamination, language_id, personal_data, quality_ranker, quality_rules

ODD = [(None, None, None), (7, "", "x"), (7, "", "x"), (8, " \n\t", "x"), (9, "é😀", "x")]
SCHEMA = "doc_id bigint, text string, score string"


def nonsense(pick, letters, count):
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(count))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_line_counts_match_a_plain_reading(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("a b c d e # |x".split(), k=pick.randint(1, 40))).replace("d", "d\n") for _ in range(150)]
    rows = ODD + [(100 + i, t, "x") for i, t in enumerate(texts)]
    found = quality_rules.clean_lines(spark.createDataFrame(rows, SCHEMA)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((i, *plain_counts(t))) for i, t, _ in rows)
    assert quality_rules.clean_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_failing_lines_go_and_poor_documents_are_rejected(spark):
    good = "This is a sentence about nothing in particular. It goes on."
    rows = [(1, f"{good}\nHome | News | Sport | About\n{good} Really.\nAll rights reserved."), (2, "Home | News | Sport | About\nOk.")]
    found = {r.doc_id: r for r in quality_rules.clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[1].cleaned == f"{good}\n{good} Really." and not found[1].rejected
    assert found[2].rejected


def test_quality_ranking_on_held_out_rows(spark):
    pick = random.Random(4)
    rows = [(i, nonsense(pick, "aeinrst", 60) if i % 3 else nonsense(pick, "aeinrst", 60).replace(" ", "*** "), "x")
            for i in range(300)]
    docs = spark.createDataFrame(rows + ODD, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (250, None)], "doc_id long, quality int")
    ranker = quality_ranker.fit(docs, labels)
    found = docs.select("doc_id", ranker.score(F.col("text")).alias("s")).collect()
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.s <= 1 for r in found)
    assert all((r.s >= ranker.threshold) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and r.doc_id >= 200)
    nothing = quality_ranker.fit(docs, labels.where("false"))
    assert {round(r.s, 6) for r in docs.select(nothing.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_quality_cut_counts_all_labels_not_the_sample(spark):
    pick = random.Random(5)
    rows = []
    for i in range(400):  # one in eight is bad, and the marks of good and bad texts overlap
        words = nonsense(pick, "aeinrst", 80).split()
        share = pick.uniform(0.0, 0.5) if i % 8 else pick.uniform(0.2, 0.7)
        rows.append((i, " ".join(w + "*" * (pick.random() < share) for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(400)], "doc_id long, quality int")
    for most in (40, 10_000):
        ranker = quality_ranker.fit(docs, labels, max_labelled=most)
        assert docs.where(ranker.score(F.col("text")) < ranker.threshold).count() == 50


def test_languages_on_held_out_rows(spark):
    pick = random.Random(6)
    letters = {"aa": "aeioprst", "bb": "uyhgkzvw"}
    rows = [(i, nonsense(pick, letters[lang], 40), lang) for i in range(120) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(500, None, None), (501, "12 !?", None), (502, "", "aa")], docs.schema)
    found = docs.where("doc_id >= 80").unionByName(odd).select("lang", model.predicted(F.col("text")).alias("p"), "doc_id").collect()
    assert all(r.p.lang == r.lang and 0 < r.p.score <= 1 for r in found if r.doc_id < 500)
    assert all(r.p.lang == "und" and r.p.score == 0 for r in found if r.doc_id >= 500)
    empty = language_id.fit(docs.where("false"))
    assert {r.p.lang for r in docs.select(empty.predicted(F.col("text")).alias("p")).collect()} == {"und"}


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    pick = random.Random(8)
    for _ in range(600):
        pattern = "".join(pick.choices("ab c", k=pick.randint(1, 80)))
        text = "".join(pick.choices("ab c", k=pick.randint(0, 90)))
        assert decontamination.nearest_end(decontamination.places(pattern), len(pattern), text) == plain_distance(pattern, text)


def test_edited_benchmark_items_are_found(spark):
    pick = random.Random(9)
    items = [(i, nonsense(pick, "aeinrstlmo", 30)) for i in range(20)]
    rows = list(ODD)
    for i, text in items:
        words = text.upper().split()
        words[3], words[20] = "Zz", words[20] + ","
        around = nonsense(pick, "bcdfgu", 50)
        rows += [(1000 + i, f"{around}. {'  '.join(words)}! {around}", "x"), (2000 + i, around, "x")]
    bench = spark.createDataFrame([*items, (50, None), (None, "x y"), (51, "  ")], "item_id bigint, text string")
    for block in (10**6, 500):  # one pass, and several
        docs = spark.createDataFrame(rows, SCHEMA)
        found = docs.select("doc_id", "text", F.explode(decontamination.benchmark_matches(F.col("text"), bench, block_chars=block))
                            .alias("m")).collect()
        assert sorted((r.doc_id, r.m.item) for r in found) == [(1000 + i, i) for i in range(20)]
        for r in found:
            whole = decontamination.normal(r.text[r.m.start:r.m.end])
            assert 0 < r.m.edits <= 0.08 * len(decontamination.normal(items[r.m.item][1]))
            assert whole.split()[0] == items[r.m.item][1].split()[0]


def test_items_without_an_id_are_found(spark):
    bench = spark.createDataFrame([(None, "which river is the longest"), (3, "what is the highest hill")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "Q: Which river is the longest?"), (2, "The river is long.")], "doc_id int, text string")
    found = docs.select("doc_id", F.explode(decontamination.benchmark_matches(F.col("text"), bench)).alias("m")).collect()
    assert [(r.doc_id, r.m.item, r.m.start, r.m.end) for r in found] == [(1, None, 3, 29)]


def test_items_are_whole_words():
    matcher = decontamination.Matcher([(1, "art"), (2, "the longest river of the country")], 0.08)
    assert not list(matcher.find("a party started smart"))
    assert list(matcher.find("art art party art")) == [(1, 0, 0, 3), (1, 0, 4, 7), (1, 0, 14, 17)]
    assert [m[:2] for m in matcher.find("the longest river of the countryside")] == [(2, 1)]


def test_personal_data_by_rule_and_by_context(spark):
    # made-up contacts and numbers
    rows = list(ODD) + [(i, f"Well then. call us: +1 (555) 010-{1000 + i} or so", "x") for i in range(12)]
    rows += [(100, "Please call us: 555 0199 444 or so", "x"), (101, "item code 555 0199 333 here", "x"),
             (102, "a.b@mail.example.com 10.0.0.1, 4111 1111 1111 1111", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    text = dict((i, t) for i, t, _ in rows)
    assert [(s.kind, text[100][s.start:s.end]) for s in found[100].spans] == [(3, "555 0199 444")] and not found[100].fixed
    assert not found[101].spans
    assert [s.kind for s in found[102].fixed] == [0, 1, 2]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    new = {r.doc_id: r.text for r in masked.collect()}
    assert new[100] == "Please call us: <phone> or so" and new[102] == "<email> <ip>, <card>" and new[101] == text[101]
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_discovered_identifiers_give_trust_to_new_patterns(spark):
    # made-up numbers: the last one stands only beside others that are discovered themselves
    texts = [f"Well then. call us: +1 (555) 010-{1000 + i} or so" for i in range(12)]
    texts += [f"Well then. call us: 555 0199 {400 + i} or so" for i in range(6)]
    texts += [f"Then my desk line 555 0199 {400 + i} rings" for i in range(6)] + ["Then my desk line 555 0199 777 rings"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [texts[24][s.start:s.end] for s in found[24].spans] == ["555 0199 777"]


def test_page_scores_are_numbers():
    assert np.isfinite(quality_ranker.text_features("one".encode())).all()
