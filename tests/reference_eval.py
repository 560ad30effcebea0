"""Plain-Python readings of the evaluation rules, used as brute-force expectations in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

EXEMPT = {"doc_type", "jurisdiction", "compliance_status", "doc_date"}


def fence(text):
    t = text.strip()
    if t.startswith("```"):
        return "\n".join(line for line in t.split("\n") if not line.startswith("```"))
    return text


def loads(text):
    """(ok, value) for exactly one JSON value; repeated keys keep the last value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text.strip(" \t\r\n"), parse_constant=_reject)
    except ValueError:
        return False, None


def _reject(name):
    raise ValueError(name)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def display(obj, key):
    if not isinstance(obj, dict) or key not in obj:
        return "N/A"
    v = obj[key]
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v == int(v) and "e" not in repr(v):
        return repr(v)
    return as_text(v)


def required(template):
    lines = template.split("\n")
    out = []
    for i, line in enumerate(lines):
        if line.rstrip(" \t") == "Required fields:":
            for nxt in lines[i + 1:]:
                if nxt.startswith("- "):
                    out.append(nxt[2:].strip())
                else:
                    break
            break
    return out


def decode_facts(text):
    ok, v = loads(text)
    if ok and isinstance(v, list) and all(isinstance(x, str) for x in v):
        return v
    return None


def split_fact(fact):
    m = re.search(r" (is|are) ", fact)
    if not m:
        return None, None
    return fact[: m.start()], fact[m.end():].split(" or ")


def iso(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def whole(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v == int(v)
    return isinstance(v, str) and re.fullmatch(r"[0-9]+", v) is not None


def pairs(root):
    corpus = pd.read_parquet(f"{root}/eval_corpus.parquet").drop_duplicates("doc_id")
    versions = pd.read_parquet(f"{root}/prompt_versions.parquet").drop_duplicates(["name", "version"])
    mr = pd.read_parquet(f"{root}/model_responses.parquet")
    mr = mr[mr.purpose == "evaluation"].sort_values(["requested_at", "response_id"])
    mr = mr.groupby(["doc_ref", "prompt_name", "prompt_version"]).tail(1)
    m = mr.merge(corpus, left_on=["doc_ref", "prompt_name"], right_on=["doc_id", "suite"])
    m = m.merge(versions, left_on=["prompt_name", "prompt_version"], right_on=["name", "version"])
    out = []
    for r in m.itertuples():
        failed = r.error_message is not None or r.response is None
        cleaned = None if failed else fence(r.response)
        ok, val = loads(cleaned)
        obj = val if ok and isinstance(val, dict) else None
        out.append(dict(doc_id=r.doc_id, doc_type=r.doc_type_x if hasattr(r, "doc_type_x") else r.doc_type,
                        prompt_name=r.prompt_name, prompt_version=int(r.prompt_version), text=r.parsed_text,
                        facts=decode_facts(r.expected_facts), template=r.template, cleaned=cleaned,
                        is_json=ok, obj=obj))
    return out


def correctness(p):
    facts = p["facts"]
    if not facts:
        return None, None, None
    met = 0
    for f in facts:
        field, alts = split_fact(f)
        if p["obj"] is None or field is None:
            continue
        v = as_text(p["obj"].get(field))
        if v is not None and any(a.strip().lower() == v.strip().lower() for a in alts):
            met += 1
    return len(facts), met, "yes" if met == len(facts) else "no"


def guidelines(p):
    req, obj = required(p["template"]), p["obj"]
    if obj is None:
        rules = dict(valid_json=p["is_json"], from_source=False, iso_dates=False, nulls_not_omitted=False,
                     bare_rating=False)
    else:
        text = p["text"].lower()
        rules = dict(
            valid_json=p["is_json"],
            from_source=all(not isinstance(obj.get(k), str) or obj[k].lower() in text for k in req if k not in EXEMPT),
            iso_dates=obj.get("doc_date") is None or iso(obj["doc_date"]),
            nulls_not_omitted=all(k in obj for k in req),
            bare_rating=obj.get("risk_rating") is None or whole(obj["risk_rating"]),
        )
    rules["guidelines"] = "yes" if all(rules.values()) else "no"
    return rules
