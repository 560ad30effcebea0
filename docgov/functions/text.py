"""Text expressions: code fences, prompt rendering, label lines, facts and PII patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docgov.functions.json import trim_ws

FENCE = "```"

# Prompt tokens: the evaluation form and the pipeline form of the document placeholder.
DOC_TOKEN = "{{doc_text}}"
PIPELINE_DOC_TOKEN = "{doc_text}"

# Personal data left in text: e-mail addresses and international phone numbers (ASCII only).
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
PHONE_PATTERN = r"\+[0-9]{1,3}(?:-[0-9]+){2,}"

# An ISIN-like word in document text: two upper-case letters and ten upper-case letters or digits.
ISIN_WORD_PATTERN = r"\b[A-Z]{2}[A-Z0-9]{10}\b"


def landing_schema(path: Column) -> Column:
    """The folder directly after ``/mnt/landing/`` in a file's path; null for files elsewhere."""
    return F.nullif(F.regexp_extract(path, "^/mnt/landing/([^/]+)/", 1), F.lit(""))


def strip_code_fence(c: Column) -> Column:
    """Drop Markdown code fences around a response.

    When the trimmed text opens with three backticks, every line that opens with them is
    removed and the rest are joined by one newline; other text is returned unchanged.
    """
    trimmed = trim_ws(c)
    kept = F.filter(F.split(trimmed, "\n"), lambda line: ~line.startswith(FENCE))
    return F.when(trimmed.startswith(FENCE), F.array_join(kept, "\n")).otherwise(c)


def render_prompt(template: Column, text: Column) -> Column:
    """Literal substitution of the document text into a prompt template.

    ``{{doc_text}}`` is replaced as is. A template with only the pipeline token
    ``{doc_text}`` first has its newlines turned into spaces. A template with neither
    token is returned unchanged. No pattern matching or escaping is involved.
    """
    return (F.when(template.contains(DOC_TOKEN), F.replace(template, F.lit(DOC_TOKEN), text))
            .when(template.contains(PIPELINE_DOC_TOKEN),
                  F.replace(F.replace(template, F.lit("\n"), F.lit(" ")), F.lit(PIPELINE_DOC_TOKEN), text))
            .otherwise(template))


def label_value(text: Column, label: str) -> Column:
    """Value of the first line that starts with ``<label>: ``, trimmed; null when no line does."""
    pattern = r"(?dm)^" + _quote(label) + r": (.*)$"
    found = F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(1))
    return trim_ws(found)


def leading_int(c: Column) -> Column:
    """The leading digits of a value as an int, null when it starts with none."""
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def title_doc_type(text: Column) -> Column:
    """The first line's text before its first `` - ``, null when it has none."""
    first_line = F.substring_index(text, "\n", 1)
    return F.when(F.locate(" - ", first_line) > 0, F.substring_index(first_line, " - ", 1))


def required_fields(template: Column) -> Column:
    """Field names listed as ``- <field>`` lines right under a ``Required fields:`` line."""
    block = F.regexp_extract(template, r"(?dm)^Required fields:[ \t]*\n((?:- .*(?:\n|\z))*)", 1)
    return F.transform(F.regexp_extract_all(block, F.lit(r"(?dm)^- (.*)$"), 1), lambda f: trim_ws(f))


def fact_field(fact: Column) -> Column:
    """The field of a fact sentence: text before its first `` is `` or `` are ``."""
    return F.when(fact.rlike(r"(?s) (?:is|are) "), F.regexp_extract(fact, r"(?s)^(.*?) (?:is|are) ", 1))


def fact_alternatives(fact: Column) -> Column:
    """The accepted values of a fact: the text after `` is ``/`` are ``, split on `` or ``."""
    value = F.regexp_extract(fact, r"(?s)^.*? (?:is|are) (.*)$", 1)
    return F.when(fact.rlike(r"(?s) (?:is|are) "), F.split(value, " or "))


def contains_ci(text: Column, part: Column) -> Column:
    """Case-insensitive substring test."""
    return F.lower(text).contains(F.lower(part))


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)
