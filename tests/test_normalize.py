"""Normalizers: worked examples and a differential check against plain Python."""

from __future__ import annotations

from datetime import date
import pytest
from pyspark.sql import functions as F

from linkforge.functions import normalize as N
from linkforge.functions.delimited import split_fields
from linkforge.operators.staging import classify_lines, staged_rows


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn("raw")).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("  varun  jain  ", "Varun Jain"), ("RITU SHARMA", "Ritu Sharma"), ("R. Verma", "R. Verma"),
    ("r. das", "r. Das"), ("anne-marie", "Anne-marie"), ("mcDONALD", "Mcdonald"),
    ("", ""), (None, ""), ("a\tb c", "A B C"),
])
def test_name(spark, raw, expected):
    assert _apply(spark, N.norm_name, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    (" ISHA.CHOPRA95@MAILTEST.EXAMPLE.ORG ", "isha.chopra95@mailtest.example.org"),
    ("invalid_email_string", ""), ("a@@b.com", ""), (None, ""), ("x@y.c-o.m", "x@y.c-o.m"),
])
def test_email(spark, raw, expected):
    assert _apply(spark, N.norm_email, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("+91-9000000131", "9000000131"), ("09000000287", "9000000287"),
    ("919000000268", "9000000268"), ("9000000237", "9000000237"), ("123", ""), ("n/a", ""),
    (None, ""), ("(+91) 900-020-4848", "9000204848"),
])
def test_phone(spark, raw, expected):
    assert _apply(spark, N.norm_phone, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("gurugram ", "Gurugram"), ("Gurgaon", "Gurugram"), ("bangalore", "Bengaluru"),
    ("NOIDA", "Noida"), ("new delhi", "Delhi NCR"), ("o'neil town", "O'Neil Town"),
    ("sector 21b", "Sector 21B"), ("  ", ""), (None, ""),
])
def test_city(spark, raw, expected):
    assert _apply(spark, N.norm_city, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("2026-08-08", "2026-08-08"), ("24-07-2026", "2026-07-24"), ("07/13/2026", "2026-07-13"),
    ("7 Jul 2026", "2026-07-07"), ("31-02-2026", "31-02-2026"), ("2026/8/8", "2026-08-08"),
    ("2026-08-008", "2026-08-008"), ("007-07-2026", "007-07-2026"),
    ("7  Jul 2026", "2026-07-07"), ("7 Sept 2026", "7 Sept 2026"), ("27  SEP 2026", "2026-09-27"),
    ("", ""), ("00/00/0000", "00/00/0000"),
])
def test_date(spark, raw, expected):
    assert _apply(spark, N.norm_date, [raw]) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("4.2", 4.2), ("332456", 3.32), ("412500", 4.12), ("100", 100.0), ("4.2 LPA", None),
    ("4.2d", None), ("NaN", None), ("", None), ("1,780,000", None), ("-", None),
])
def test_ctc(spark, raw, expected):
    assert _apply(spark, N.norm_ctc, [raw]) == [expected]


@pytest.mark.parametrize("raw,hourly,monthly,valid", [
    ("1415/hr", 1415.0, None, True), ("15k/month", None, 15000.0, True),
    ("15k/hr", 15.0, None, True), ("1,415/hr", 1415.0, None, True),
    ("500/day", None, None, True), ("0/hr", 0.0, None, True), ("1.2.3/hr", None, None, False),
    ("63K per month", None, 63000.0, True), ("", None, None, False),
])
def test_rate(spark, raw, hourly, monthly, valid):
    r = _apply(spark, N.rate_parts, [raw])[0]
    assert (r["hourly"], r["monthly"], r["valid"]) == (hourly, monthly, valid)


def test_verified_skills_status_numbers(spark):
    assert _apply(spark, N.norm_verified, ["Y", "yes", " 1 ", "No", "", "pending", None]) == [
        True, True, True, False, False, False, False]
    assert _apply(spark, N.norm_skills, ["A, b ,,c", "SQL, sql", "", "x;y"]) == [
        ["a", "b", "c"], ["sql", "sql"], [], ["x;y"]]
    assert _apply(spark, N.norm_status, [" INACTIVE ", "  "]) == ["inactive", ""]
    assert _apply(spark, N.parse_decimal, ["2.0", "", "5 yrs", "+3"]) == [2.0, None, None, 3.0]
    assert _apply(spark, N.parse_integer, ["13", " 7 ", "13.0", "x", ""]) == [
        13, 7, None, None, None]


def test_quoted_fields_of_any_length(spark):
    """A megabyte of text, plain or full of doubled quotes, is one field."""
    plain, quotes = "x, " * 350_000, '""' * 100_000
    lines = [f'a,"{plain}",b', f'a,"{quotes}",b', f'a,{plain.replace(",", "")},b', f'a,"{plain}']
    got = [list(r[0]) for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()]
    assert got == [["a", plain, "b"], ["a", '"' * 100_000, "b"], ["a", plain.replace(",", ""), "b"], ["a", plain]]


def test_typed_dates(spark):
    texts = {"24-07-2026": date(2026, 7, 24), "31-02-2026": None, "yesterday": None, "": None, " 7  Jul 2026": date(2026, 7, 7), "0001/1/2": date(1, 1, 2)}
    found = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", F.to_date(N.iso_date("raw"), "yyyy-MM-dd")).collect()
    assert dict(map(tuple, found)) == texts


def test_lines_are_parsed_once_whatever_filters_follow(spark):
    lines = spark.createDataFrame([("a.csv", 2, 'Asha,"go,sql"')], "file_name string, line_no int, line string").withColumn("landed_at", F.current_timestamp())
    rows = staged_rows(classify_lines(lines, "gig_workers"), "gig_workers")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
