"""JSON handling of model responses.

Responses are parsed once into a VARIANT with ``try_parse_json``. Spark's parser reads
the first JSON value and ignores what follows it, so validity additionally requires
that wrapping the text as ``[text]`` gives an array of one element and ``[text,0]`` an
array of two: together they prove that exactly one value is present. Repeated keys are
accepted with the last value winning (``spark.sql.variant.allowDuplicateKeys``, set by
:func:`docgov.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_single_json(c: Column) -> Column:
    """True when the text, ignoring surrounding white space, is exactly one JSON value."""
    wrapped_one = F.call_function("json_array_length", F.concat(F.lit("["), c, F.lit("]")))
    wrapped_two = F.call_function("json_array_length", F.concat(F.lit("["), c, F.lit(",0]")))
    parsed = F.call_function("try_parse_json", c)
    return F.coalesce(parsed.isNotNull() & (wrapped_one == 1) & (wrapped_two == 2), F.lit(False))


def parse_variant(c: Column) -> Column:
    """The JSON value of the text as a VARIANT, or null when it is not exactly one value."""
    return F.when(is_single_json(c), F.call_function("try_parse_json", c))


def variant_type(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    """True for a VARIANT holding a JSON object."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The VARIANT value under ``key`` of an object (SQL null when absent)."""
    return F.call_function("variant_get", v, F.lit(f"$.{key}"))


def is_json_null(v: Column) -> Column:
    return F.call_function("is_variant_null", v)


def as_text(v: Column) -> Column:
    """A value as text: strings unchanged, JSON null as SQL null, others as compact JSON."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))


def field_text(v: Column, key: str) -> Column:
    """The member ``key`` of an object as text (see :func:`as_text`); null when absent."""
    return F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit("string"))


def as_display(v: Column) -> Column:
    """Summary rendering: ``N/A`` when absent, ``None`` for JSON null, else :func:`as_text`."""
    return F.when(v.isNull(), F.lit("N/A")).when(is_json_null(v), F.lit("None")).otherwise(as_text(v))


def as_int_rating(v: Column) -> Column:
    """An integer JSON number, or a string holding only a base-10 integer after trimming."""
    t = variant_type(v)
    text = trim_ws(F.call_function("variant_get", v, F.lit("$"), F.lit("string")))
    return (F.when(t.isin(*_INT_TYPES), F.call_function("try_variant_get", v, F.lit("$"), F.lit("int")))
            .when((t == "STRING") & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")))


def is_whole_number(v: Column) -> Column:
    """A JSON number with no fractional part, or text of digits only."""
    t = variant_type(v)
    as_dec = F.call_function("try_variant_get", v, F.lit("$"), F.lit("decimal(38,10)"))
    as_dbl = F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))
    text = F.call_function("variant_get", v, F.lit("$"), F.lit("string"))
    return (F.when(t.isin(*_INT_TYPES), F.lit(True))
            .when(t.startswith("DECIMAL"), as_dec == F.floor(as_dec))
            .when(t.isin("DOUBLE", "FLOAT"), (as_dbl == F.floor(as_dbl)) & ~F.isnan(as_dbl))
            .when(t == "STRING", text.rlike(r"^[0-9]+\z"))
            .otherwise(F.lit(False)))


def object_map(v: Column) -> Column:
    """An object's members as ``map<string, variant>`` (null for non-objects)."""
    return F.when(is_object(v), F.call_function("try_variant_get", v, F.lit("$"), F.lit("map<string,variant>")))


def normalized_json(v: Column) -> Column:
    """Compact re-serialisation of a JSON value."""
    return F.to_json(v)
