"""Tags of any depth, and the masked views that follow from them."""

import uuid

import pytest

from docgov.operators import tags


def test_masks_reach_into_arrays_maps_and_null_structs(spark):
    rows = spark.sql("""
        SELECT 1 AS id, array(named_struct('mail', 'ann@x.org', 'n', 1), NULL) AS people, map('a', 'bob@y.net') AS by_role,
               named_struct('inner', named_struct('mail', 'cy@z.com')) AS deep
        UNION ALL SELECT 2, NULL, NULL, NULL""")
    schema = tags.with_tags(rows.schema, {"people.mail": "pii_email", "by_role": "pii_email", "deep.inner.mail": "pii_email"})
    shown = rows.selectExpr(*tags.masked_columns(schema)).orderBy("id").collect()
    assert shown[0].people[0].mail == "a***@***.org" and shown[0].people[0].n == 1 and shown[0].people[1] is None
    assert shown[0].by_role == {"a": "b***@***.net"} and shown[0].deep.inner.mail == "c***@***.com"
    assert tuple(shown[1]) == (2, None, None, None)
    found = dict(tags.tagged_fields(schema))
    seen = tags.shown_values(rows.selectExpr(*tags.masked_columns(schema)), "t", found).collect()
    assert {(r.column_name, r.shown, r.row_count) for r in seen} == {
        ("people.mail", "a***@***.org", 1), ("people.mail", None, 1), ("by_role", "b***@***.net", 1),
        ("deep.inner.mail", "c***@***.com", 1), ("deep.inner.mail", None, 1)}
