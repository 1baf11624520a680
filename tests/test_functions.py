"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlens.functions import (
    bucketize,
    clean_customer_lines,
    fill_missing_text,
    fixed_decimals,
    is_missing,
    mask_pii,
    parse_double,
    parse_int,
    pseudonymize,
    pseudonymize_id,
    tenure_bucket,
    trim_ws,
    utc_day,
    with_separators,
)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_missing_is_null_or_empty_not_whitespace(spark):
    rows = one_col(spark, [None, "", " ", "\t", "x"]).select(is_missing("v").alias("m")).collect()
    assert [r.m for r in rows] == [True, True, False, False, False]


def test_parse_double_rules(spark):
    values = ["12.7", " 12 ", " ", "abc", "$70.50", "n/a", "1e2", "-3.5", "\t4.25\n", "1d", "Infinity", None, "12.", ".5"]
    got = [r.d for r in one_col(spark, values).select(parse_double("v").alias("d")).collect()]
    assert got == [12.7, 12.0, None, None, None, None, 100.0, -3.5, 4.25, None, None, None, None, None]


def test_parse_int_truncates_and_bounds(spark):
    values = ["12.7", "-3.9", "abc", "3000000000", "51.0", "2147483647", "-2147483648", "2147483648", " 7 ", "-0.5"]
    got = [r.i for r in one_col(spark, values).select(parse_int("v").alias("i")).collect()]
    assert got == [12, -3, None, None, 51, 2147483647, -2147483648, None, 7, 0]


def test_tenure_bands_edges(spark):
    values = [-1, 0, 11, 12, 23, 24, 47, 48, 72, None]
    got = [r.b for r in one_col(spark, values, "int").select(tenure_bucket(F.col("v")).alias("b")).collect()]
    assert got == [
        "0-12 months",
        "0-12 months",
        "0-12 months",
        "12-24 months",
        "12-24 months",
        "24-48 months",
        "24-48 months",
        "48+ months",
        "48+ months",
        "48+ months",
    ]


def test_bucketize_rejects_bad_labels(spark):
    import pytest

    with pytest.raises(ValueError):
        bucketize(F.col("v"), [1, 2], ["a", "b"])


def test_digests_match_known_values(spark):
    df = spark.createDataFrame([("1",), (None,), ("",), ("007",), (" 7",)], "CustomerID string")
    got = [r.d for r in df.select(pseudonymize_id("CustomerID").alias("d")).collect()]
    assert got[0] == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert got[1] == got[2] == "b764cdc0eab7137467211272fa539f1260d1bf2e71bcf6ff3bdc960f5c16aa14"
    assert got[3] != got[4]


def test_email_hashed_as_given_and_found_by_any_case(spark):
    df = spark.createDataFrame([("a@example.com",), ("A@example.com",), (None,), ("",)], "email string")
    out = pseudonymize(df, [], optional=["Email"]).collect()
    assert out[0].email == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert out[1].email != out[0].email
    assert out[2].email is None
    assert out[3].email is not None


def test_optional_column_absent_adds_nothing(spark):
    df = spark.createDataFrame([("1",)], "CustomerID string")
    assert pseudonymize(df, ["CustomerID"], optional=["Email"]).columns == ["CustomerID"]


def test_clean_keeps_extra_columns_and_order(spark):
    df = spark.createDataFrame([(None, "", "Südhafen", "note")], "CustomerID string, Age string, Region string, Notes string")
    row = clean_customer_lines(df).collect()[0]
    assert list(row.asDict()) == ["CustomerID", "Age", "Region", "Notes"]
    assert row.Age == "0" and row.Region == "Südhafen" and row.Notes == "note"


def test_fill_keeps_spaces_and_zeros(spark):
    df = one_col(spark, [" ", "007", None, "unknown"])
    got = [r.f for r in df.select(fill_missing_text("v", "0").alias("f")).collect()]
    assert got == [" ", "007", "0", "unknown"]


def test_display_formatting_ties_and_separators(spark):
    df = spark.createDataFrame([(0.125, 1234567.891), (2.675, -1234.5), (None, None)], "a double, r double")
    rows = df.select(fixed_decimals("a").alias("a"), with_separators("r").alias("r")).collect()
    assert [(x.a, x.r) for x in rows] == [("0.12", "1,234,567.89"), ("2.67", "-1,234.50"), (None, None)]


def test_fixed_decimals_drops_separators(spark):
    df = spark.createDataFrame([(12345.678,)], "a double")
    assert df.select(fixed_decimals("a").alias("a")).first().a == "12345.68"


def test_pii_masking(spark):
    # Made-up notes with invented addresses and phone numbers.
    notes = [
        "call back 555-0126 tomorrow",
        "contact mi.go+x@mail.example.org now",
        "ref 1555-01234 is not a phone",
        "two: 555-0101, a@b.co",
        None,
    ]
    rows = one_col(spark, notes).select(mask_pii(F.col("v")).alias("m")).collect()
    assert [r.m for r in rows] == [
        "call back [phone] tomorrow",
        "contact [email] now",
        "ref 1555-01234 is not a phone",
        "two: [phone], [email]",
        None,
    ]


def test_trim_removes_tabs_and_newlines(spark):
    assert one_col(spark, ["\t x \n"]).select(trim_ws("v").alias("t")).first().t == "x"


def test_utc_day_ignores_session_zone(spark):
    import datetime as dt

    ts = dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(df.select(utc_day("t").alias("d")).first().d) == "2026-01-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
