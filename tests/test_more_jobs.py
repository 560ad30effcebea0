import datetime as dt
import json

import pandas as pd
import pytest

from docgov.plans import documents as doc_jobs
from docgov.plans import evaluation as eval_jobs
from docgov.plans import releases as rel_jobs
from tests.conftest import data_dir
from tests.test_extraction import _label_fields

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_extraction_failure_rate(spark, scale):
    root = data_dir(scale)
    gold = doc_jobs.gold_extract(spark, root).collect()
    recent = [r for r in gold if r.extracted_at > dt.datetime(2024, 1, 30)]
    failed = [r.extraction_error for r in recent if r.extraction_error is not None]
    (row,) = doc_jobs.extraction_failure_rate(spark, root).collect()
    assert (row.total_docs, row.failed_docs) == (len(recent), len(failed))
    assert row.error_types == sorted(set(failed))
    if recent:
        assert row.failure_rate == pytest.approx(round(len(failed) / len(recent) + 1e-12, 3))
    else:
        assert row.failure_rate is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_offline_model_answers_from_label_lines(spark, scale):
    root = data_dir(scale)
    prompts = {(r.doc_id, r.prompt_name, r.prompt_version): r.prompt
               for r in eval_jobs.render_extraction_prompts(spark, root).collect()}
    versions = pd.read_parquet(f"{root}/prompt_versions.parquet").drop_duplicates(["name", "version"])
    from tests.reference_eval import required
    wanted = {(r.name, int(r.version)): required(r.template) for r in versions.itertuples()}
    for r in eval_jobs.model_extraction(spark, root).collect():
        prompt = prompts[(r.doc_id, r.prompt_name, r.prompt_version)]
        doc = prompt.split("Document:", 1)[1].lstrip(" \t") if "Document:" in prompt else prompt
        doc = doc[1:] if doc.startswith("\n") else doc
        fields = _label_fields(doc)
        keys = wanted[(r.prompt_name, r.prompt_version)] or list(fields)
        expect = {k: (None if fields.get(k) is None else str(fields[k])) for k in keys}
        assert json.loads(r.response) == expect
        assert r.error_message is None


@pytest.mark.parametrize("scale", SCALES)
def test_promote_and_rollback_moves(spark, scale):
    root = data_dir(scale)
    decisions = rel_jobs.promotion_decisions(spark, root).collect()
    want = set()
    for d in decisions:
        if d.decision != "PROMOTE" or d.staging_version == d.production_version:
            continue
        if d.production_version is not None:
            want.add((d.prompt_name, "production_previous", d.production_version, 1))
            want.add((d.prompt_name, "production", d.staging_version, 2))
        else:
            want.add((d.prompt_name, "production", d.staging_version, 1))
    assert {tuple(r) for r in rel_jobs.promote_aliases(spark, root).collect()} == want
    cur = {(r.name, r.alias): r for r in rel_jobs.current_aliases(spark, root).collect()}
    back = set()
    for (name, alias), r in cur.items():
        if alias == "production_previous" and r.known:
            prod = cur.get((name, "production"))
            frm = prod.version if prod else None
            if frm != r.version:
                back.add((name, frm, r.version))
    assert {tuple(r) for r in rel_jobs.rollback_aliases(spark, root).collect()} == back


@pytest.mark.parametrize("scale", SCALES)
def test_gate_pass_rate_daily_matches_sql(spark, scale):
    from docgov.plans import monitoring
    from tests.oracle import assert_same
    root = data_dir(scale)
    assert_same(monitoring.gate_pass_rate_daily(spark, root), root, monitoring.GATE_PASS_RATE_DAILY_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_document_funnel_matches_brute_force(spark, scale):
    from tests.test_extraction import _silver
    root = data_dir(scale)
    files = pd.read_parquet(f"{root}/landed_files.parquet", columns=["file_path", "file_size_bytes"])
    silver = _silver(root)
    gold = doc_jobs.gold_extract(spark, root).select("file_path", "extraction_error").collect()
    want = {}
    for f in files.itertuples():
        schema = f.file_path.split("/")[3]
        mine = [s for s in silver if s[0] == f.file_path]
        g = [r for r in gold if r.file_path == f.file_path]
        row = want.setdefault(schema, [0] * 7)
        row[0] += 1
        row[1] += f.file_size_bytes == 0
        row[2] += any(s[3] is None for s in mine)
        row[3] += any(s[3] is not None for s in mine)
        row[4] += any(s[3] is None and len(s[2]) > 50 for s in mine)
        row[5] += any(r.extraction_error is None for r in g)
        row[6] += any(r.extraction_error is not None for r in g)
    got = {r.schema: [r.files, r.empty_files, r.parsed, r.parse_failed, r.extractable, r.extracted,
                      r.extract_failed] for r in doc_jobs.document_funnel_by_tenant(spark, root).collect()}
    assert got == want
