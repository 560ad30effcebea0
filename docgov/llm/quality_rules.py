"""Line-first cleaning of documents with built-in Spark functions only.

Every line is judged on its own: sentences end with punctuation, navigation is full of
separators, markup residue and shouting are full of marks, and boilerplate uses stock phrases.
Failing lines go, and a document that loses too much of its text that way is rejected. Beside
this verdict stand plain counts of words, marks and repetition.

Defined results: a null text has no words and is treated as empty; blank lines neither fail
nor count; repeated rows stay rows of their own. Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separators of words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Marks that end sentences in any script; lines in Thai and Lao, which use none, pass by their letters.
STOPS = "[.!?…。！？｡؟۔।॥։።፧။។།᠃᠉\\p{IsThai}\\p{IsLao}]"
#: Longest line that stock phrases are looked for in; they stand alone or in short notices.
NOTICE_CHARS = 300
BOILERPLATE = ("(?i)\\b(?:all rights reserved|copyright|licen[sc]ed under|terms of (?:use|service)|privacy policy|"
               "cookies?|javascript|sign (?:in|up)|log ?in|subscribe|newsletter|read more|click here|share this|"
               "powered by|advertisement)\\b")


def line_fails(line: Column) -> Column:
    """Whether a line breaks one of the rules; false for blank lines."""
    size = F.length(line)

    def dense(mark: str, every: int) -> Column:
        return (size - F.length(F.replace(line, F.lit(mark), F.lit("")))) * every > size

    navigation = dense("|", 25)
    shouting = dense("!", 25) | ((size >= 20) & (line == F.upper(line)) & line.rlike("\\p{Lu}"))
    residue = F.regexp_count(line, F.lit(SYMBOLS)) * 20 > size
    notice = (size <= NOTICE_CHARS) & line.rlike(BOILERPLATE)
    return line.rlike("[^\\x20\\x09-\\x0D]") & (~line.rlike(STOPS) | navigation | shouting | residue | notice)


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Windows are compared by 64-bit hashes within one text. Sorted with their places, equal
    windows are neighbours; each repeated one covers the words not covered by the one before.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - 2),
                         lambda i: F.struct(F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"),
                                            i.alias("at")))

    def repeats(order: Column) -> Column:
        same = F.filter(order, lambda w, k: (w["h"] == F.get(order, k - 1)["h"]) | (w["h"] == F.get(order, k + 1)["h"]))
        return F.array_sort(same["at"])

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, k: F.least(F.lit(3), at - F.coalesce(F.get(places, k - 1), F.lit(-2))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def bound(value: Column, use) -> Column:
        """Evaluate ``value`` once although ``use`` needs it several times."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    return F.when(F.size(words) < 4, 0).otherwise(
        bound(hashes, lambda h: F.when(F.size(F.array_distinct(h["h"])) == F.size(h), 0).otherwise(
            bound(F.array_sort(h), lambda order: bound(repeats(order), covered)))))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Per row: ``doc_id``, the text ``cleaned`` of failing lines, counts, and ``rejected``.

    ``rejected`` is true where failing lines held more than ``max_lost`` of the characters.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select("doc_id", "text", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
                         F.split("text", "\n").alias("lines"))
    judged = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("full"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(line.alias("line"), line_fails(line).alias("fails"))).alias("lines"))
    lost = F.aggregate("lines", F.lit(0).cast("long"),
                       lambda total, x: total + F.when(x["fails"], F.length(x["line"])).otherwise(0))
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + F.length(x["line"]))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array_join(F.filter("lines", lambda x: ~x["fails"])["line"], "\n").alias("cleaned"),
        (lost > max_lost * size).alias("rejected"))
