"""Packed ``yymmdd`` date keys.

The bank delivers days as integers ``yymmdd`` without leading zeros
(1997-03-05 is 970305, 2000-01-05 is 105). Two-digit years 69-99 are 19xx and
00-68 are 20xx. A key that names no calendar day (30 February, month 13) decodes
to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years at or above this value belong to the 1900s.
CENTURY_PIVOT = 69
# Largest packed key that can name a day (31 December of year 99).
MAX_DATE_KEY = 991231


def parse_date_key(key: Column | str) -> Column:
    """Packed ``yymmdd`` integer to DATE; null for a key that is no calendar day."""
    k = (F.col(key) if isinstance(key, str) else key).cast("int")
    yy = F.floor(k / 10000).cast("int")
    mm = (F.floor(k / 100) % 100).cast("int")
    dd = (k % 100).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    in_range = (k >= 0) & (k <= MAX_DATE_KEY)
    # The guard keeps make_date away from impossible months, which would fail
    # the query in ANSI mode; the day is checked against the month's length.
    first_of_month = F.when(in_range & mm.between(1, 12), F.make_date(year, mm, F.lit(1)))
    return F.when((dd >= 1) & (dd <= F.dayofmonth(F.last_day(first_of_month))),
                  F.date_add(first_of_month, dd - 1))


def issue_day(stamp: Column | str) -> Column:
    """DATE of a card's issue stamp ``yymmdd 00:00:00``; null where that is no calendar day."""
    key = F.substring(stamp, 1, 6)
    return parse_date_key(F.when(key.rlike("^[0-9]{6}$"), key).cast("int"))


def parse_date_key_sql(key: str) -> str:
    """The same decoding as a DuckDB SQL expression over column ``key``."""
    return (f"CASE WHEN {key} BETWEEN 0 AND {MAX_DATE_KEY} THEN try_cast(printf('%04d-%02d-%02d', "
            f"CASE WHEN {key} // 10000 >= {CENTURY_PIVOT} THEN 1900 ELSE 2000 END + {key} // 10000, "
            f"({key} // 100) % 100, {key} % 100) AS DATE) END")


def format_date_key(day: Column | str) -> Column:
    """DATE to packed ``yymmdd`` integer (no leading zeros)."""
    d = F.col(day) if isinstance(day, str) else day
    return ((F.year(d) % 100) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(day: Column | str) -> list[Column]:
    """year, quarter, month and day of month of a DATE column."""
    d = F.col(day) if isinstance(day, str) else day
    return [F.year(d).alias("year"), F.quarter(d).alias("quarter"),
            F.month(d).alias("month"), F.dayofmonth(d).alias("day")]
