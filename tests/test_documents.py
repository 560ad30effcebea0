import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from docgov.operators import documents as docs
from docgov.operators import extraction as ext
from docgov.plans import documents as jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (jobs.silver_parse, jobs.SILVER_PARSE_SQL),
    (jobs.silver_expectations, jobs.SILVER_EXPECTATIONS_SQL),
    (jobs.refresh_parse_worklist, jobs.REFRESH_PARSE_WORKLIST_SQL),
    (jobs.parse_failure_rate, jobs.PARSE_FAILURE_RATE_SQL),
    (jobs.prompt_version_usage, jobs.PROMPT_VERSION_USAGE_SQL),
], ids=["silver", "silver_rules", "worklist", "parse_rate", "usage"])
def test_document_jobs_match_sql(spark, scale, job, sql):
    root = data_dir(scale)
    df = job(spark, root)
    cols = [c for c in df.columns if c != "ingested_at"]
    assert_same(df, root, sql, cols)


def test_assemble_text_edge_cases(spark):
    df = spark.createDataFrame(
        [({"document": {"elements": [{"content": "a", "type": "t"}, {"content": None, "type": "f"},
                                     {"content": "b", "type": "t"}], "page_count": 1}, "error": None},),
         ({"document": {"elements": [], "page_count": 0}, "error": None},),
         ({"document": None, "error": {"message": "boom"}},)],
        "parsed struct<document struct<elements array<struct<content string, type string>>, page_count int>, "
        "error struct<message string>>")
    got = [r[0] for r in df.select(docs.assemble_text(F.col("parsed"))).collect()]
    assert got == ["a\n\nb", "", ""]


# A brute-force reading of the extraction rules, in plain Python, for comparison.
def _fence(text):
    t = text.strip()
    if t.startswith("```"):
        return "\n".join(line for line in t.split("\n") if not line.startswith("```"))
    return text


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _rating(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        n = int(v.strip())
        return n if -2**31 <= n < 2**31 else None
    return None


def expected_gold(root):
    files = pd.read_parquet(f"{root}/landed_files.parquet", columns=["file_path", "file_size_bytes"])
    po = pd.read_parquet(f"{root}/parser_output.parquet")
    mr = pd.read_parquet(f"{root}/model_responses.parquet")
    mr = mr[mr.purpose == "pipeline"].sort_values(["requested_at", "response_id"]).groupby("doc_ref").tail(1)
    resp = {r.doc_ref: r for r in mr.itertuples()}
    ok = set(files[files.file_size_bytes > 0].file_path)
    out = {}
    for r in po.itertuples():
        if r.file_path not in ok:
            continue
        doc = r.parsed["document"] if r.parsed is not None else None
        err = r.parsed["error"]["message"] if r.parsed is not None and r.parsed["error"] is not None else None
        els = doc["elements"] if doc is not None and doc["elements"] is not None else []
        text = "\n\n".join(e["content"] for e in els if e["content"] is not None)
        if err is not None or len(text) <= 50 or r.file_path not in resp:
            continue
        m = resp[r.file_path]
        obj, error = None, m.error_message
        if error is None:
            try:
                obj = json.loads(_fence(m.response).strip()) if m.response is not None else None
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                obj, error = None, "malformed response"
        fields = {k: (None if obj is None else _as_text(obj.get(k))) for k in
                  ["doc_type", "fund_name", "isin", "ongoing_charges", "doc_date", "client_name", "jurisdiction",
                   "compliance_status"]}
        fields["risk_rating"] = None if obj is None else _rating(obj.get("risk_rating"))
        out[(r.file_path, r.parsed_at.isoformat())] = (fields, error, int(m.prompt_version))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_gold_matches_brute_force(spark, scale):
    root = data_dir(scale)
    want = expected_gold(root)
    got = {}
    for r in jobs.gold_extract(spark, root).collect():
        d = r.asDict()
        key = (d["file_path"], pd.Timestamp(d["parsed_at"]).tz_localize("UTC").isoformat())
        fields = {k: d[k] for k in ["doc_type", "fund_name", "isin", "risk_rating", "ongoing_charges", "doc_date",
                                    "client_name", "jurisdiction", "compliance_status"]}
        got[key] = (fields, d["extraction_error"], d["prompt_version"])
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_normalize_responses(spark):
    rows = [(1, '```json\n{"a": 1, "a": 2}\n```'), (2, 'Here is the JSON: {"a": 1}'), (3, '{"a": 1} trailing'),
            (4, ' [1, 2] '), (5, '"text"'), (6, "{'a': 1}"), (7, None)]
    df = spark.createDataFrame(rows, "response_id long, response string")
    got = {r.response_id: (r.is_json, r.normalized) for r in ext.normalize_responses(df).collect()}
    assert got[1] == (True, '{"a":2}')
    assert got[2] == (False, 'Here is the JSON: {"a": 1}')
    assert got[3][0] is False and got[6][0] is False
    assert got[4] == (True, "[1,2]") and got[5] == (True, '"text"')
    assert 7 not in got
