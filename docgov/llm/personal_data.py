"""Personal data in texts: fixed patterns, and identifiers discovered by their context.

E-mail addresses, IP addresses, payment cards and phone numbers of the usual forms are found
by rule. They then serve as seeds: the words around them become patterns, and Spark scores
patterns by the known identifiers they hold and identifiers by the patterns that hold them,
in turn, over all texts. Identifiers of looser forms (no ``+``, spelled-out ``at`` and
``dot``, IPv6, numbers that fail the card checksum) count where confident patterns hold them.

Defined results: null and empty texts hold nothing; spans are code points, end exclusive;
repeated texts share their findings, and one identifier counts once per pattern however often
it is copied. Only the named columns are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docgov.session import shared_root

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits begins, so the scan skips the rest of each run
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# the whole row of digits is read at once, and then counted and looked at from its end
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])\(?[0-9](?:[ ().-]{0,2}[0-9])*+")
LOOSE_ADDRESS = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
SPELLED_AT = re.compile(r" ?(?:\(at\)|\[at\]| at ) ?([A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]+)+)", re.I)

SPAN = "struct<kind:int,start:bigint,end:bigint>"
SIGHT = "struct<kind:int,start:bigint,end:bigint,value:bigint,patterns:array<string>,seed:boolean>"


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``: the characters before it reach back to the last one."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        size = len(name) - len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def valid_card(number: str) -> bool:
    """16 to 19 digits that pass the Luhn checksum."""
    digits = [int(c) for c in number if c not in " -"] if len(number) < 64 else []
    if not 16 <= len(digits) <= 19:
        return False
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + doubled) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by kind and start."""
    found = [Span(0, a, b) for a, b in emails(text)]
    found += [Span(1, *m.span()) for m in ADDRESS.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    found += [Span(2, *m.span()) for m in NUMBER.finditer(text) if valid_card(m.group())]
    found += [Span(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


def loose_spans(text: str, taken: list[Span]) -> Iterator[Span]:
    """Stretches that may be identifiers of each kind, apart from the spans already taken."""
    order = sorted((s.start, s.end) for s in taken)

    def free(start: int, end: int) -> bool:
        at = bisect_left(order, (end, 0))
        return not any(b > start for _, b in order[max(0, at - 4):at])

    for m in LOOSE_NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m.group()))
        following = text[m.end():m.end() + 1]
        if 7 <= digits <= 19 and not (following.isascii() and following.isalnum()) and free(*m.span()):
            if digits >= 12:
                yield Span(2, *m.span())
            if digits <= 15:
                yield Span(3, *m.span())
    if ":" in text:
        yield from (Span(1, *m.span()) for m in LOOSE_ADDRESS.finditer(text) if free(*m.span()))
    if "dot" in text or "DOT" in text or "(at)" in text or "[at]" in text:
        for m in SPELLED_AT.finditer(text):
            name = text[max(0, m.start() - 64):m.start()]
            size = len(name) - len(name.rstrip(LOCAL))
            if size and free(m.start() - size, m.end()):
                yield Span(0, m.start() - size, m.end())


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a stretch: two words before it, and the words on either side."""
    before = re.sub(r"[0-9]", "0", text[max(0, start - 80):start].lower()).split()[-2:]
    after = re.sub(r"[0-9]", "0", text[end:end + 40].lower()).split()[:1]
    found = [" ".join([*before, "*"])] if len(before) == 2 else []
    return found + ([f"{before[-1]} * {after[0]}"] if before and after else [])


def scanned(text: Column) -> Column:
    """``struct<fixed, sights>``: spans by rule, and every seed and possible identifier in context."""

    @F.arrow_udf(f"struct<fixed:array<{SPAN}>,sights:array<{SIGHT}>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.to_pylist():
            fixed = fixed_spans(t) if t else []
            loose = list(loose_spans(t, fixed)) if t else []
            sights = [s._asdict() | {"value": xxhash.xxh64_intdigest(t[s.start:s.end]) - 2**63, "seed": seed,
                                     "patterns": context_patterns(t, s.start, s.end)}
                      for seed, spans in ((True, fixed), (False, loose)) for s in spans]
            rows.append({"fixed": [s._asdict() for s in fixed], "sights": sights})
        span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
        sight = [*span, ("value", pa.int64()), ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())]
        return pa.array(rows, pa.struct([("fixed", pa.list_(pa.struct(span))), ("sights", pa.list_(pa.struct(sight)))]))

    return scan(text)


def text_key(text: Column) -> Column:
    """Names a text by two hashes and its length; equal texts have equal findings."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.octet_length(text).alias("n"))


def discovered(scans: DataFrame, rounds: int = 3, min_known: int = 3, confidence: float = 0.7) -> DataFrame:
    """``key, extra``: per text, the identifiers that confident patterns hold.

    ``scans`` has ``key`` and ``sights``. A pattern's confidence is the share of belief among
    its distinct identifiers, shrunk for rare ones, and zero below ``min_known`` of belief; an
    identifier is believed as far as one of its patterns at least is right.
    """
    sights = scans.select("key", F.explode("sights").alias("s")).select("key", "s.*")
    edges = (sights.select("kind", "value", "seed", F.explode("patterns").alias("pattern"))
             .groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed")))
    # a pattern that holds seeds only discovers nothing, and one with fewer identifiers than
    # ``min_known`` never gains trust; all others can, also by identifiers discovered on the way
    useful = edges.groupBy("kind", "pattern").agg(
        F.count(F.lit(1)).alias("all"), F.count_if(~F.col("seed")).alias("open")).where(
        (F.col("all") >= min_known) & (F.col("open") > 0)).select("kind", "pattern")
    edges = edges.join(useful, ["kind", "pattern"]).withColumn("belief", F.col("seed").cast("double")).checkpoint()
    for _ in range(rounds):
        trust = edges.groupBy("kind", "pattern").agg(F.sum("belief").alias("known"), F.count(F.lit(1)).alias("all")) \
            .select("kind", "pattern", F.when(F.col("known") >= min_known, F.col("known") / (F.col("all") + 0.5))
                    .otherwise(0.0).alias("trust"))
        belief = edges.join(trust, ["kind", "pattern"]).groupBy("kind", "value").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("belief"))
        edges = edges.drop("belief").join(belief, ["kind", "value"]).checkpoint()
    believed = edges.where(~F.col("seed") & (F.col("belief") >= confidence)).select("kind", "value").distinct()
    return (sights.where(~F.col("seed")).join(believed, ["kind", "value"], "left_semi")
            .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3,
                       min_known: int = 3, confidence: float = 0.7) -> DataFrame:
    """``doc_id, fixed, spans`` per row: spans by rule, and these with the discovered ones.

    Both are arrays of ``kind`` (a place in ``KINDS``), ``start`` and ``end``, in that order.
    """
    shared_root(docs.sparkSession)
    scans = docs.select(F.col(id_col).alias("doc_id"), scanned(F.col(text_col)).alias("found")) \
        .select("doc_id", "found.*").checkpoint()
    # the checkpoint fixes the order of rows, so each has a number of its own and copies of a text spread out
    scans = scans.withColumn("key", F.monotonically_increasing_id())
    extra = discovered(scans, rounds, min_known, confidence)
    return scans.join(extra, "key", "left").select("doc_id", "fixed", F.array_sort(
        F.concat("fixed", F.coalesce("extra", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def masked(text: Column, extra: Column) -> Column:
    """The text with its personal data replaced by the kind in angle brackets."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, more: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(texts.to_pylist(), more.to_pylist()):
            parts, done = [], 0
            for start, end, kind in sorted((s.start, -s.end, s.kind) for s in
                                           [*(fixed_spans(t) if t else []), *(Span(**s) for s in spans or [])]):
                if start >= done:
                    parts += [t[done:start], f"<{KINDS[kind]}>"]
                done = max(done, -end)
            out.append("".join([*parts, t[done:]]) if parts else t)
        return pa.array(out, pa.string())

    return replace(text, extra)


def mask_personal_data(docs: DataFrame, text_col: str = "text", rounds: int = 3, min_known: int = 3,
                       confidence: float = 0.7) -> DataFrame:
    """``docs`` with personal data masked in the text; all other columns and rows stay."""
    shared_root(docs.sparkSession)
    scans = docs.select(text_key(F.col(text_col)).alias("key"), scanned(F.col(text_col)).alias("found")) \
        .select("key", "found.sights").where(F.size("sights") > 0).checkpoint()
    extra = discovered(scans, rounds, min_known, confidence)
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text_key(F.col(text_col)).alias("key"))
    found = packed.join(extra, "key", "left")
    new = masked(F.col("doc")[text_col], F.col("extra"))
    return found.select(*[(new if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
