"""Main text of pages, and archives that give every page back."""

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from docgov.llm.labelled_pages import labelled_pages
from docgov.llm.main_text import default_model, is_main, main_text
from docgov.llm.page_blocks import blocks
from docgov.llm.web_archive import read_archives, read_manifest, shard_bounds, write_archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<div class="layout"><aside class="sidebar"><p>About us and others.</p></aside>
<article><h1>Head &amp; tail</h1><p><b>First
 part<br>goes on.<p>Second&nbsp;part.</p><div class="ad">Buy this now.</div></article></div>
<section class="comments"><p>Nice text, thanks a lot.</p></section><footer>&copy; site"""


def test_labels_on_held_out_layouts():
    model, wrong, total = default_model(), 0, 0
    for page in labelled_pages(200, seed=77):
        found = blocks(page)
        wrong += sum(a != is_main(b.path) for a, b in zip(model.labels(found), found))
        total += len(found)
    assert wrong / total < 0.01


def test_article_without_its_surroundings(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav><a>only</a></nav>"), (5, "<p " * 50), (1, PAGE)]
    pages = spark.createDataFrame(rows, "page_id int, html string")
    found = pages.select("page_id", main_text(F.col("html"), default_model()).alias("t")).collect()
    text = "Head & tail First part goes on. Second part."
    assert sorted((r.page_id, r.t) for r in found) == [(1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, "")]


def test_text_after_custom_and_self_closed_elements():
    for tag in ("<video-js></video-js>", "<title-bar>", '<svg class="a>b" />', "<svg/>"):
        assert [b.text for b in blocks(f"<p>Before.</p>{tag}<p>After.</p>")] == ["Before.", "After."]
    for tag in ("<svg><path/>no</svg>", "<video\nsrc='a/'>no</video>", "<script/>no</script>", "<SVG a='/>'>no</SVG>"):
        assert [b.text for b in blocks(f"<p>Before.</p>{tag}<p>After.</p>")] == ["Before.", "After."]


def pages():
    """Made-up pages: copies, short copies, nulls, repeated rows and line breaks in an address."""
    body = "<p>" + "x" * 200
    rows = [(i, f"http://a/{i}", f"<p>page {i} " + "y" * (i * 37 % 500)) for i in range(20, 120)]
    rows += [(5, "u", body), (3, "http://b/\r\nX: 1", body), (9, None, body), (None, "n", body), (11, "s", "short"), (12, "s", "short"),
             (13, "e", ""), (14, "e", None), (15, "r", "é" * 120), (15, "r", "é" * 120)]
    return rows


def test_round_trip_and_equal_files(spark):
    rows = pages()
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    manifests = []
    for parts in (1, 7):
        folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
        write_archives(frame.repartition(parts), folder, file_bytes=4000, shard_bytes=8000)
        manifests.append(sorted(map(tuple, read_manifest(spark, folder).collect()), key=str))
        found = read_archives(spark, folder).collect()
        want = []
        for key, _, html in rows:
            data = (html or "").encode()
            copy = html is not None and html.startswith("<p>xxx") and key not in (None, 3)
            want.append((key, "revisit" if copy else "response", 3 if copy else None, len(data),
                         hashlib.sha256(data).hexdigest(), None if copy else data))
        got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                None if r.payload is None else bytes(r.payload)) for r in found]
        assert sorted(map(str, got)) == sorted(map(str, want))
        assert not [n for n in os.listdir(folder) if n.startswith("_")]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3


def test_bounds_do_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr("id DIV 2 AS key", "sha2(string(id), 256) AS digest", "100L AS size")
    bounds = [shard_bounds(rows.repartition(n), 20_000) for n in (1, 9)]
    assert bounds[0] == bounds[1] and len(bounds[0]) == 15
    keys = [0, *[key for key, _ in bounds[0]], 1500]
    assert max(b - a for a, b in zip(keys, keys[1:])) < 200  # evenly spaced, 94 keys a shard


def test_each_task_writes_one_shard_and_leaves_no_temporary_file(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
    frame = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(string(id), 100) AS html")
    write_archives(frame, folder, shard_bytes=10_000)
    tasks = read_manifest(spark, folder).groupBy(F.input_file_name()).count().collect()
    assert len(tasks) > 5 and {r["count"] for r in tasks} == {1}
    assert all(n.endswith(".warc.gz") or n == "manifest" for n in os.listdir(folder))


def test_empty_table(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "out")
    frame = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert write_archives(frame, folder).count() == 0
    assert read_archives(spark, folder).count() == 0
