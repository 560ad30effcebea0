"""Column masks and row-filter predicates of the governance policies.

All are plain Column expressions, so they stay inside whole-stage code generation
and a reader's own filters are pushed below them onto stored values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docgov.config import ANALYST_JURISDICTIONS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_email(c: Column | str) -> Column:
    """First character, ``***@***.``, then the text after the last dot (the whole value without a dot)."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 1), F.lit("***@***."), F.substring_index(c, ".", -1))


def mask_phone(c: Column | str) -> Column:
    """First four characters, then ``-**-****-****``."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 4), F.lit("-**-****-****"))


def mask_reference(c: Column | str) -> Column:
    """First three characters, then ``***-****-***``."""
    c = _col(c)
    return F.concat(F.substring(c, 1, 3), F.lit("***-****-***"))


def strict_mask_email(c: Column | str) -> Column:
    """Like :func:`mask_email`, but hides a value that is not shaped like an address."""
    c = _col(c)
    return F.when(c.rlike(r"^[^@]+@[^@]+\.[^@.]+$"), mask_email(c)).when(c.isNotNull(), F.lit("***"))


def in_jurisdictions(c: Column | str, allowed: Iterable[str] = ANALYST_JURISDICTIONS) -> Column:
    """Case-sensitive membership test on the stored value; a null is hidden."""
    return _col(c).isin(list(allowed))


# Mask chosen for each personal-data tag value.
MASK_BY_TAG = {
    "pii_email": mask_email,
    "pii_phone": mask_phone,
    "pii_reference": mask_reference,
}


# SQL bodies of the policy functions, for SQL users; each equals the Column function above.
SQL_FUNCTIONS = {
    "mask_email": ("e STRING", "STRING", "concat(substring(e, 1, 1), '***@***.', substring_index(e, '.', -1))"),
    "mask_phone": ("p STRING", "STRING", "concat(substring(p, 1, 4), '-**-****-****')"),
    "mask_reference": ("r STRING", "STRING", "concat(substring(r, 1, 3), '***-****-***')"),
    "in_uk_eu": ("j STRING", "BOOLEAN", "j IN ('UK', 'EU')"),
}


def register_sql_functions(spark) -> None:
    """Define the policy functions as temporary SQL functions of the session."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def mask_sql(tag: str, value: str) -> str:
    """SQL of the mask that a tag stands for, applied to the SQL of a value."""
    parameter, _, body = SQL_FUNCTIONS[MASK_BY_TAG[tag].__name__]
    return re.sub(rf"\b{parameter.split()[0]}\b", lambda _: value, body)
