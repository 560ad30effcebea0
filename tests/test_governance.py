import pytest

from docgov.functions.masks import in_jurisdictions, mask_email, mask_phone, mask_reference


def test_mask_edge_cases(spark):
    df = spark.createDataFrame(
        [("pat@fund.example.uk", "+44-20-0000-0000", "ABC-1"), ("nodot", "+1-212-000-0000", "TC-9"),
         (None, None, None), ("é@x.fr", "55", "")],
        "e string, p string, r string")
    got = df.select(mask_email("e").alias("e"), mask_phone("p").alias("p"), mask_reference("r").alias("r")).collect()
    assert [tuple(r) for r in got] == [
        ("p***@***.uk", "+44--**-****-****", "ABC***-****-***"),
        ("n***@***.nodot", "+1-2-**-****-****", "TC-***-****-***"),
        (None, None, None),
        ("é***@***.fr", "55-**-****-****", "***-****-***"),
    ]


def test_jurisdiction_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("UK",), ("uk",), (None,), (" EU",), ("EU",)], "j string")
    assert sorted(r.j for r in df.where(in_jurisdictions("j")).collect()) == ["EU", "UK"]


def test_strict_email_mask_hides_malformed(spark):
    from docgov.functions.masks import strict_mask_email
    df = spark.createDataFrame([("pat@fund.example.uk",), ("nodot",), ("a.b@host",), (None,)], "e string")
    got = [r[0] for r in df.select(strict_mask_email("e")).collect()]
    assert got == ["p***@***.uk", "***", "***", None]


def test_sql_functions_equal_column_functions(spark, small):
    from docgov.functions.masks import register_sql_functions
    register_sql_functions(spark)
    base = spark.read.parquet(f"{small}/client_documents.parquet")
    base.createOrReplaceTempView("register_for_sql")
    via_sql = spark.sql("SELECT doc_id, mask_email(client_email) AS e, mask_phone(client_phone) AS p, "
                        "mask_reference(reference_number) AS r, in_uk_eu(jurisdiction) AS k FROM register_for_sql")
    via_cols = base.select("doc_id", mask_email("client_email").alias("e"), mask_phone("client_phone").alias("p"),
                           mask_reference("reference_number").alias("r"),
                           in_jurisdictions("jurisdiction").alias("k"))
    assert sorted(map(tuple, via_sql.collect()), key=str) == sorted(map(tuple, via_cols.collect()), key=str)
