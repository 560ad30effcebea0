import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docgov.operators import documents as docs
from docgov.operators import extraction as ext
from docgov.plans import documents as jobs
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd", "sf0.01"]
FIELDS = ["doc_type", "fund_name", "isin", "risk_rating", "ongoing_charges", "doc_date", "client_name",
          "jurisdiction", "compliance_status"]
LABELS = {"fund_name": "Fund Name", "isin": "ISIN", "ongoing_charges": "Ongoing Charges", "doc_date": "Date",
          "client_name": "Client Name", "jurisdiction": "Jurisdiction", "compliance_status": "Compliance Status",
          "risk_rating": "Risk Rating"}


def _silver(root):
    files = pd.read_parquet(f"{root}/landed_files.parquet", columns=["file_path", "file_size_bytes"])
    ok = set(files[files.file_size_bytes > 0].file_path)
    po = pd.read_parquet(f"{root}/parser_output.parquet")
    out = []
    for r in po.itertuples():
        if r.file_path not in ok:
            continue
        doc = r.parsed["document"] if r.parsed is not None else None
        err = r.parsed["error"]["message"] if r.parsed is not None and r.parsed["error"] is not None else None
        els = doc["elements"] if doc is not None and doc["elements"] is not None else []
        out.append((r.file_path, r.parsed_at, "\n\n".join(e["content"] for e in els if e["content"] is not None), err))
    return out


def _label_fields(text):
    lines = text.split("\n")
    row = {}
    first = lines[0]
    row["doc_type"] = first.split(" - ", 1)[0] if " - " in first else None
    for field, label in LABELS.items():
        value = None
        for line in lines:
            if line.startswith(label + ": "):
                value = line.split(": ", 1)[1].strip(" \t\r\n\x0b\x0c")
                break
        if field == "risk_rating" and value is not None:
            m = re.match(r"[0-9]+", value)
            value = int(m.group(0)) if m else None
        row[field] = value
    return row


def _ts(v):
    return pd.Timestamp(v).tz_localize("UTC") if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v)


@pytest.mark.parametrize("scale", SCALES)
def test_label_lines_match_brute_force(spark, scale):
    root = data_dir(scale)
    want = {(p, _ts(t)): _label_fields(text) for p, t, text, err in _silver(root) if err is None and len(text) > 50}
    got = {(r.file_path, _ts(r.parsed_at)): {f: r[f] for f in FIELDS}
           for r in jobs.label_line_extraction(spark, root).collect()}
    bad = [k for k in want if got.get(k) != want[k]]
    assert set(got) == set(want) and not bad, [(k, got.get(k), want[k]) for k in bad[:2]]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", re.ASCII)
PHONE = re.compile(r"\+[0-9]{1,3}(?:-[0-9]+){2,}", re.ASCII)


@pytest.mark.parametrize("scale", SCALES)
def test_pii_findings_match_brute_force(spark, scale):
    root = data_dir(scale)
    gold = jobs.gold_extract(spark, root).select("file_path", "parsed_at", "full_text").collect()
    want = {}
    for r in gold:
        e, p = len(EMAIL.findall(r.full_text)), len(PHONE.findall(r.full_text))
        if e or p:
            want[(r.file_path, r.parsed_at)] = (e, p)
    got = {(r.file_path, r.parsed_at): (r.emails, r.phones) for r in jobs.full_text_pii_findings(spark, root).collect()}
    assert got == want


def test_pii_patterns_on_made_up_text(spark):
    # made-up contact details for the test
    text = "Mail a.b@x.co.uk, c@d.com-x and bad@x.1y; call +44-20-5893-7076 or +1234-5-6 or +1-2."
    df = spark.createDataFrame([("f", None, text)], "file_path string, parsed_at timestamp, full_text string")
    (row,) = ext.pii_findings(df).collect()
    assert (row.emails, row.phones) == (2, 1)


@pytest.mark.parametrize("scale", SCALES)
def test_failed_queue_matches_brute_force(spark, scale):
    root = data_dir(scale)
    silver = _silver(root)
    gold = jobs.gold_extract(spark, root).select("file_path", "parsed_at", "extraction_error", "extracted_at").collect()
    want = []
    for p, t, text, err in silver:
        if err is not None:
            want.append((p, "parse", err, _ts(t), _ts(t)))
        elif len(text) <= 50:
            want.append((p, "too_short", None, _ts(t), _ts(t)))
    for r in gold:
        if r.extraction_error is not None:
            want.append((r.file_path, "extract", r.extraction_error, _ts(r.parsed_at), _ts(r.extracted_at)))
    got = [(r.file_path, r.stage, r.error, _ts(r.parsed_at), _ts(r.at))
           for r in jobs.failed_documents_queue(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_by_file_laws(spark, scale):
    root = data_dir(scale)
    gold = jobs.gold_extract(spark, root)
    latest = ext.latest_by_file(gold)
    rows = gold.collect()
    want = {}
    for r in rows:
        cur = want.get(r.file_path)
        if cur is None or (r.extracted_at, r.parsed_at) > (cur.extracted_at, cur.parsed_at):
            want[r.file_path] = r
    got = {r.file_path: r for r in latest.collect()}
    assert got == want
    halves = gold.randomSplit([0.5, 0.5], seed=7)
    merged = ext.merge_latest(ext.latest_by_file(halves[1]), halves[0])
    again = ext.merge_latest(merged, halves[0])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, latest.collect()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_trace_provenance(spark, scale):
    root = data_dir(scale)
    attempts = {}
    for p, t, text, err in _silver(root):
        attempts[p] = attempts.get(p, 0) + 1
    files = pd.read_parquet(f"{root}/landed_files.parquet", columns=["file_path", "file_size_bytes"])
    size = dict(zip(files.file_path, files.file_size_bytes))
    out = jobs.trace_provenance(spark, root).collect()
    assert len(out) == jobs.gold_extract(spark, root).count()
    for r in out:
        assert r.parse_attempts == attempts[r.file_path] and r.file_size_bytes == size[r.file_path]


@pytest.mark.parametrize("scale", SCALES)
def test_govern_extractions_brute_force(spark, scale):
    root = data_dir(scale)
    regions = pd.read_parquet(f"{root}/country_regions.parquet")
    lookup = {}
    for r in regions.itertuples():
        lookup.setdefault(r.country.strip().lower(), r.region)
    gold = jobs.gold_extract(spark, root).collect()
    want = sorted((r.file_path, str(r.parsed_at), lookup.get(r.jurisdiction.strip().lower()))
                  for r in gold if r.jurisdiction is not None
                  and lookup.get(r.jurisdiction.strip().lower()) in ("UK", "EU"))
    got_rows = jobs.govern_extractions(spark, root).collect()
    assert all(r.full_text is None for r in got_rows)
    assert sorted((r.file_path, str(r.parsed_at), r.region) for r in got_rows) == want


@pytest.mark.parametrize("scale", SCALES)
def test_text_length_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    lengths = {}
    for p, t, text, err in _silver(root):
        if err is None:
            lengths.setdefault(p.split("/")[3], []).append(len(text))
    got = {r.schema: r for r in jobs.approx_text_length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for schema, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[schema].docs == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            v = got[schema][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_native_parser_on_made_up_files(spark):
    rows = [("a.txt", b"Title - X\n\nFirst para.\n\n\nSecond\fpage"), ("b.pdf", b"%PDF-1.4\xff\xfe\x00binary"),
            ("c.html", b"<html><head><style>p{}</style></head><body><p>Hello &amp; bye</p><p>Two</p></body></html>"),
            ("d.txt", b"")]
    files = spark.createDataFrame(rows, "file_path string, content binary")
    out = {r.file_path: r for r in docs.NativeTextParser().parse(files).collect()}
    a = out["a.txt"].parsed
    assert [e.content for e in a.document.elements] == ["Title - X", "First para.", "Second\fpage"]
    assert a.document.page_count == 2 and a.error is None
    assert out["b.pdf"].parsed.document is None and out["b.pdf"].parsed.error.message
    assert [e.content.strip() for e in out["c.html"].parsed.document.elements] == ["Hello & bye", "Two"]
    assert out["d.txt"].parsed.document.elements == []


def test_pandas_parser_isolates_failures(spark):
    def parse(content, path):
        if path.endswith(".bad"):
            raise ValueError("cannot read")
        return {"elements": [{"content": content.decode(), "type": "text"}], "page_count": 1}

    files = spark.createDataFrame([("x.txt", b"hello"), ("y.bad", b"??")], "file_path string, content binary")
    out = {r.file_path: r.parsed for r in docs.PandasParser(parse, "custom-1").parse(files).collect()}
    assert out["x.txt"].document.elements[0].content == "hello"
    assert out["y.bad"].error.message == "cannot read"


def test_pandas_model_captures_errors(spark):
    prompts = spark.createDataFrame([("d1", "p"), ("d2", "q")], "doc_id string, prompt string")
    ok = ext.PandasModel(lambda ps: [json.dumps({"n": len(p)}) for p in ps], "echo").complete(prompts).collect()
    assert {r.doc_id: r.response for r in ok} == {"d1": '{"n": 1}', "d2": '{"n": 1}'}

    def down(ps):
        raise RuntimeError("endpoint unavailable")

    failed = ext.PandasModel(down, "down").complete(prompts).collect()
    assert {r.error_message for r in failed} == {"endpoint unavailable"}
    assert all(r.response is None for r in failed)


def test_gold_expectations_count_without_dropping(spark, small):
    counts = {r.rule: (r.rows_checked, r.violations) for r in jobs.gold_expectations(spark, small).collect()}
    gold = jobs.gold_extract(spark, small)
    n, failed = gold.count(), gold.where(F.col("extraction_error").isNotNull()).count()
    assert counts == {"valid_extraction": (n, failed), "no_extract_error": (n, failed)}
