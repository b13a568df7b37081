"""Column functions: packed dates, client age, status codes, rounding."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from bankstar.functions import (client_age, format_date_key, parse_date_key
                                )


def _col(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_parse_date_key_examples(spark):
    got = _col(spark, [930705, 404, 980230, 11130, None, -5, 991301, 1000000, 105, 690101],
               "int", parse_date_key)
    assert got == [dt.date(1993, 7, 5), dt.date(2000, 4, 4), None, dt.date(2001, 11, 30), None,
                   None, None, None, dt.date(2000, 1, 5), dt.date(1969, 1, 1)]


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1969, 1, 1), max_value=dt.date(2068, 12, 31)))
def test_format_inverts_parse(spark, day):
    key = _col(spark, [day], "date", format_date_key)[0]
    assert key == (day.year % 100) * 10000 + day.month * 100 + day.day
    assert _col(spark, [key], "int", parse_date_key)[0] == day


def test_client_age_rules(spark):
    got = _col(spark, [706213, 450204, 200101, 50101, 260101, 7, None, -706213], "long",
               client_age)
    assert got == [55, 80, 5, 75, 99, 0, 0, 0]
