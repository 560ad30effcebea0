import pytest

from docgov.plans import evaluation as jobs
from tests import reference_eval as ref
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd", "sf0.01"]


def _key(r):
    return (r["doc_id"], r["prompt_name"], r["prompt_version"])


@pytest.mark.parametrize("scale", SCALES)
def test_fact_correctness_matches_brute_force(spark, scale):
    root = data_dir(scale)
    want = {_key(p): ref.correctness(p) for p in ref.pairs(root)}
    got = {_key(r.asDict()): (r.facts, r.facts_met, r.correctness)
           for r in jobs.fact_correctness_offline(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_guidelines_match_brute_force(spark, scale):
    root = data_dir(scale)
    want = {_key(p): ref.guidelines(p) for p in ref.pairs(root)}
    got = {}
    for r in jobs.guideline_checks_offline(spark, root).collect():
        d = r.asDict()
        got[_key(d)] = {k: d[k] for k in ("valid_json", "from_source", "iso_dates", "nulls_not_omitted",
                                          "bare_rating", "guidelines")}
    assert set(got) == set(want)
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


@pytest.mark.parametrize("scale", SCALES)
def test_field_summary_matches_brute_force(spark, scale):
    root = data_dir(scale)
    fields = ("fund_name", "isin", "risk_rating", "ongoing_charges")
    want = {_key(p): tuple(ref.display(p["obj"], f) for f in fields) for p in ref.pairs(root)}
    got = {_key(r.asDict()): tuple(r[f] for f in fields) for r in jobs.prompt_eval_field_summary(spark, root).collect()}
    bad = [k for k in want if got.get(k) != want[k]]
    assert set(got) == set(want) and not bad, [(k, got.get(k), want[k]) for k in bad[:3]]


@pytest.mark.parametrize("scale", SCALES)
def test_field_diff_matches_brute_force(spark, scale):
    root = data_dir(scale)
    by = {_key(p): p for p in ref.pairs(root)}
    want = set()
    for (doc, name, v), right in by.items():
        left = by.get((doc, name, v - 1))
        if left is None:
            continue
        keys = set(left["obj"] or {}) | set(right["obj"] or {})
        for k in keys:
            want.add((doc, name, v - 1, v, k, ref.display(left["obj"], k), ref.display(right["obj"], k)))
    got = {tuple(r) for r in jobs.prompt_version_field_diff(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_version_means(spark, scale):
    root = data_dir(scale)
    ps = ref.pairs(root)
    want = {}
    for p in ps:
        k = (p["prompt_name"], p["prompt_version"])
        c = ref.correctness(p)[2] == "yes"
        g = ref.guidelines(p)["guidelines"] == "yes"
        n, sc, sg = want.get(k, (0, 0, 0))
        want[k] = (n + 1, sc + c, sg + g)
    got = {(r.prompt_name, r.prompt_version): (r.records, r.avg_correctness, r.avg_guidelines)
           for r in jobs.prompt_evaluation_run(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, sc, sg) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(sc / n) and got[k][2] == pytest.approx(sg / n)


@pytest.mark.parametrize("scale", SCALES)
def test_decoded_corpus(spark, scale):
    import pandas as pd
    root = data_dir(scale)
    corpus = pd.read_parquet(f"{root}/eval_corpus.parquet").drop_duplicates("doc_id")
    want = {r.doc_id: ref.decode_facts(r.expected_facts) for r in corpus.itertuples()}
    got = {r.doc_id: r.expected_facts for r in jobs.decode_eval_corpus(spark, root).collect()}
    assert got == want
    valid = {r.doc_id: r.facts_valid for r in jobs.decode_eval_corpus(spark, root).collect()}
    assert valid == {k: v is not None for k, v in want.items()}


def test_fallback_corpus_used_when_empty(spark, small):
    empty = spark.read.parquet(f"{small}/eval_corpus.parquet").limit(0)
    fallback = spark.createDataFrame(
        # a made-up labelled document for the test
        [("FB-1", "suite", "KIID", "Fund Name: Test Fund", '["fund_name is Test Fund"]', None)],
        "doc_id string, suite string, doc_type string, parsed_text string, expected_facts string, "
        "created_at timestamp")
    from docgov.operators.evaluation import load_corpus
    rows = load_corpus(empty, fallback).collect()
    assert [(r.doc_id, r.expected_facts) for r in rows] == [("FB-1", ["fund_name is Test Fund"])]


def test_missing_corpus_raises(spark, tmp_path):
    with pytest.raises(Exception):
        jobs.decode_eval_corpus(spark, str(tmp_path)).collect()


def _render(template, text):
    if "{{doc_text}}" in template:
        return template.replace("{{doc_text}}", text)
    if "{doc_text}" in template:
        return template.replace("\n", " ").replace("{doc_text}", text)
    return template


@pytest.mark.parametrize("scale", SCALES)
def test_rendered_prompts_match_brute_force(spark, scale):
    import pandas as pd
    root = data_dir(scale)
    corpus = pd.read_parquet(f"{root}/eval_corpus.parquet").drop_duplicates("doc_id")
    versions = pd.read_parquet(f"{root}/prompt_versions.parquet").drop_duplicates(["name", "version"])
    want = {}
    for d in corpus.itertuples():
        for v in versions[versions.name == d.suite].itertuples():
            want[(d.doc_id, v.name, int(v.version))] = _render(v.template, d.parsed_text)
    got = {(r.doc_id, r.prompt_name, r.prompt_version): r.prompt
           for r in jobs.render_extraction_prompts(spark, root).collect()}
    assert got == want


def test_render_is_literal(spark):
    from pyspark.sql import functions as F

    from docgov.functions.text import render_prompt
    rows = [("A\n{{doc_text}}\n{{doc_text}}", "x $1 {{doc_text}} \\n"), ("Line1\nLine2 {doc_text}", "a\nb"),
            ("no token", "t")]
    df = spark.createDataFrame(rows, "t string, d string")
    got = [r[0] for r in df.select(render_prompt(F.col("t"), F.col("d"))).collect()]
    assert got == [_render(t, d) for t, d in rows]


@pytest.mark.parametrize("scale", SCALES)
def test_fact_presence_matches_brute_force(spark, scale):
    import pandas as pd
    root = data_dir(scale)
    corpus = pd.read_parquet(f"{root}/eval_corpus.parquet").drop_duplicates("doc_id")
    want = {}
    for d in corpus.itertuples():
        facts = ref.decode_facts(d.expected_facts)
        for i, f in enumerate(facts or []):
            field, alts = ref.split_fact(f)
            found = None if field is None else any(a.strip().lower() in d.parsed_text.lower() for a in alts)
            want[(d.doc_id, i)] = (f, found)
    got = {(r.doc_id, r.fact_index): (r.fact, r.in_text) for r in jobs.fact_presence_in_source(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_breakdown_and_records(spark, scale):
    root = data_dir(scale)
    ps = ref.pairs(root)
    counts = {}
    for p in ps:
        g = ref.guidelines(p)
        for rule in ("valid_json", "from_source", "iso_dates", "nulls_not_omitted", "bare_rating"):
            k = (p["prompt_name"], p["prompt_version"], rule)
            n, ok = counts.get(k, (0, 0))
            counts[k] = (n + 1, ok + bool(g[rule]))
    got = {(r.prompt_name, r.prompt_version, r.rule): (r.records, r.passed, r.pass_rate)
           for r in jobs.guideline_breakdown(spark, root).collect()}
    assert got == {k: (n, ok, ok / n) for k, (n, ok) in counts.items()}
    recs = {(r.doc_id, r.prompt_name, r.prompt_version): r for r in jobs.evaluation_records(spark, root).collect()}
    for p in ps:
        r = recs[(p["doc_id"], p["prompt_name"], p["prompt_version"])]
        assert r.query == f"Extract structured data from this {p['doc_type']} document (prompt: v{p['prompt_version']})"
        assert r.response == p["cleaned"] and r.expected_facts == p["facts"] and r.source_text == p["text"]


def test_judges_offline_and_adapter(spark, small):
    import pandas as pd

    from docgov.operators import evaluation as ev
    verdicts = {(r.doc_id, r.prompt_name, r.prompt_version): r.correctness
                for r in jobs.fact_correctness_offline(spark, small).collect()}
    judged = {(r.doc_id, r.prompt_name, r.prompt_version): r.verdict
              for r in jobs.judge_correctness(spark, small).collect()}
    assert judged == verdicts

    def judge(records: pd.DataFrame) -> pd.DataFrame:
        ok = records["response"].fillna("").str.contains("fund_name")
        return pd.DataFrame({"verdict": ok.map({True: "yes", False: "no"}), "rationale": "keyword check"})

    out = jobs.judge_correctness(spark, small, judge=ev.PandasJudge(judge, "keyword")).collect()
    assert {r.judge for r in out} == {"keyword"} and {r.verdict for r in out} <= {"yes", "no"}
    guide = {(r.doc_id, r.prompt_name, r.prompt_version): r.guidelines
             for r in jobs.guideline_checks_offline(spark, small).collect()}
    assert {(r.doc_id, r.prompt_name, r.prompt_version): r.verdict
            for r in jobs.judge_guidelines(spark, small).collect()} == guide
