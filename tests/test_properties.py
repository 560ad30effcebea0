"""Property tests: generated inputs, checked against plain-Python readings of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docgov.functions.masks import mask_email, mask_phone, mask_reference
from docgov.operators import extraction as ext
from tests.reference_eval import fence

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=3),
                                                       st.dictionaries(st.text(max_size=5), inner, max_size=3)),
                      max_leaves=6)


@st.composite
def responses(draw):
    """Made-up model responses: JSON text, possibly fenced, padded, repeated keys or trailing text."""
    v = draw(values)
    text = json.dumps(v, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    if isinstance(v, dict) and v and draw(st.booleans()):
        k = next(iter(v))
        text = text[:-1] + ", " + json.dumps(k) + ": 1}"
    if draw(st.booleans()):
        text = "```json\n" + text + "\n```"
    text = draw(st.sampled_from(["", " ", "\n", "\t "])) + text + draw(st.sampled_from(["", " ", "\n"]))
    if draw(st.integers(0, 5)) == 0:
        text = text + draw(st.sampled_from([" trailing", "}", "]", ",0"]))
    if draw(st.integers(0, 5)) == 0:
        text = "Here it is: " + text
    return text


def _loads(text):
    try:
        return True, json.loads(text.strip(" \t\r\n"))
    except ValueError:
        return False, None


@SETTINGS
@given(st.lists(responses(), min_size=1, max_size=20))
def test_normalize_agrees_with_python_json(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "response_id long, response string")
    got = {r.response_id: r for r in ext.normalize_responses(df).collect()}
    for i, text in enumerate(batch):
        cleaned = fence(text)
        ok, value = _loads(cleaned)
        assert got[i].cleaned == cleaned
        assert got[i].is_json == ok, text
        if ok:
            assert json.loads(got[i].normalized) == value
        else:
            assert got[i].normalized == cleaned


def _mask_email(s):
    return None if s is None else s[:1] + "***@***." + s.split(".")[-1]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_masks_agree_with_rules(spark, batch):
    df = spark.createDataFrame([(s,) for s in batch], "s string")
    got = df.select(mask_email("s").alias("e"), mask_phone("s").alias("p"), mask_reference("s").alias("r")).collect()
    for s, row in zip(batch, got):
        assert row.e == _mask_email(s)
        assert row.p == (None if s is None else s[:4] + "-**-****-****")
        assert row.r == (None if s is None else s[:3] + "***-****-***")


TOKENS = ["a", "b", ":", " ", "\r", "\n", "-", " - ", "7", "12", "Fund Name: ", "Risk Rating: ", "ISIN: ",
          "[illegible]"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=14).map("".join), min_size=1, max_size=10))
def test_label_lines_agree_with_rules(spark, texts):
    from tests.test_extraction import _label_fields
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(*ext.label_fields(F.col("t"))).collect()
    keys = ("doc_type", "fund_name", "isin", "risk_rating")
    for t, row in zip(texts, got):
        want = _label_fields(t)
        assert {k: row[k] for k in keys} == {k: want[k] for k in keys}, repr(t)


FIELD_NAMES = ["fund_name", "isin", "risk_rating", "doc_date", "doc_type"]
field_values = st.one_of(st.none(), st.sampled_from(["Alpha Fund", "alpha fund ", "LU0000000001", "2024-02-30",
                                                     "2024-02-29", "7", "x7"]),
                         st.integers(0, 9), st.floats(0, 9, allow_nan=False).map(lambda f: round(f, 1)))


@st.composite
def scored_inputs(draw):
    """A made-up document, its facts and a model response."""
    obj = draw(st.dictionaries(st.sampled_from(FIELD_NAMES), field_values, max_size=5))
    response = json.dumps(obj) if draw(st.integers(0, 4)) else draw(st.sampled_from(["oops", "[1]", None]))
    facts = draw(st.lists(st.builds(lambda f, v, w: f"{f} is {v}" + (f" or {w}" if w else ""),
                                    st.sampled_from(FIELD_NAMES), st.sampled_from(["Alpha Fund", "7", "2024-02-29"]),
                                    st.sampled_from(["", "alpha FUND", "7.0"])), max_size=4))
    facts_text = json.dumps(facts) if draw(st.integers(0, 5)) else "['not json']"
    requested = draw(st.lists(st.sampled_from(FIELD_NAMES), max_size=4, unique=True))
    template = "T\nRequired fields:\n" + "".join(f"- {r}\n" for r in requested) + "Document:\n{{doc_text}}" \
        if requested else "T\nDocument:\n{{doc_text}}"
    text = draw(st.sampled_from(["Fund Name: Alpha Fund\nRisk Rating: 7", "nothing here", "ALPHA FUND LU0000000001"]))
    error = "Rate limit exceeded" if response is None else None
    return response, error, facts_text, template, text


@SETTINGS
@given(st.lists(scored_inputs(), min_size=1, max_size=15))
def test_scorers_agree_with_rules(spark, batch):
    from docgov.functions.text import required_fields
    from docgov.operators import evaluation as ev
    from tests import reference_eval as ref
    rows = [(f"d{i}", "p", 1, r, e, f, t, x) for i, (r, e, f, t, x) in enumerate(batch)]
    df = spark.createDataFrame(rows, "doc_id string, prompt_name string, prompt_version int, response string, "
                                     "error_message string, facts_text string, template string, parsed_text string")
    facts, valid = ev.decode_facts(F.col("facts_text"))
    pairs = ev.decode_pair_response(df.select("*", facts.alias("expected_facts"), valid.alias("facts_valid"),
                                              required_fields(F.col("template")).alias("requested")))
    got = {r.doc_id: r for r in ev.scored_pairs(pairs).collect()}
    requested = {r.doc_id: r.requested for r in pairs.select("doc_id", "requested").collect()}
    for doc_id, response, error, facts_text, template, text in [(r[0], r[3], r[4], r[5], r[6], r[7]) for r in rows]:
        failed = error is not None or response is None
        cleaned = None if failed else ref.fence(response)
        ok, value = ref.loads(cleaned)
        p = dict(facts=ref.decode_facts(facts_text), obj=value if ok and isinstance(value, dict) else None,
                 is_json=ok, template=template, text=text)
        row = got[doc_id]
        assert requested[doc_id] == ref.required(template)
        assert (row.facts, row.facts_met, row.correctness) == ref.correctness(p), (response, facts_text)
        want = ref.guidelines(p)
        assert {k: row[k] for k in want} == want, (response, template, text)
