"""Column expressions: dates, countries, missing tokens, guarded ratios."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import MISSING_TOKENS, null_missing, parse_date_text, ratio, standardize_country

D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("2024/1/5", D(2024, 1, 5)), ("20240105", D(2024, 1, 5)), ("2024-01-05T10:30:00", D(2024, 1, 5)),
    ("5-Jan-2024", D(2024, 1, 5)), (" 2023 - 04 - 05", D(2023, 4, 5)), ("04/05/2023", D(2023, 4, 5)),
    ("03/04/2024", D(2024, 3, 4)), ("30/01/2024", D(2024, 1, 30)), ("2024-02-29", D(2024, 2, 29)),
    ("2024-02-30", None), ("2024", None), ("2024-01-05 10:30:00", None), ("2024-13-01", None),
    ("31/31/2023", None), ("not a date", None), ("NaT", None), ("", None), (None, None),
    ("2023\t-04-05", D(2023, 4, 5)),
])
def test_parse_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date_text("t").alias("d")).first()["d"] == expected


def test_single_pattern_reads_only_that_format(spark):
    df = spark.createDataFrame([("2024-01-05",), ("01/05/2024",)], "t string")
    got = [r["d"] for r in df.select(parse_date_text("t", ["yyyy-M-d"]).alias("d")).collect()]
    assert got == [D(2024, 1, 5), None]


@pytest.mark.parametrize("raw,expected", [
    ("U.S.A.", "United States"), (" united states ", "United States"), ("uk ", "United Kingdom"),
    ("Great Britain", "United Kingdom"), ("GERMANY", "Germany"), ("au", "Australia"), ("CA", "Canada"),
    (" Japan", " Japan"), ("france", "france"), ("Deutschland", "Deutschland"), (None, None),
    ("\tus\t", "United States"),
])
def test_standardize_country(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "c string")
    assert df.select(standardize_country("c").alias("x")).first()["x"] == expected


def test_every_missing_token_is_null(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [(" N/A",), ("n/A",)], "t string")
    got = [r["x"] for r in df.select(null_missing(F.col("t")).alias("x")).collect()]
    assert got == [None] * len(MISSING_TOKENS) + [" N/A", "n/A"]
    assert len(MISSING_TOKENS) == 19


def test_ratio_rules(spark):
    rows = [(1.0, 2.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r["r"] for r in df.select(ratio("a", "b").alias("r")).collect()]
    assert got == [0.5, float("inf"), float("-inf"), None, None, None]
