"""Send-date normalisation of raw Date headers: wall clock, UTC instant and filing month."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from mailgraph.functions.dates import rfc_date_parts

CASES = [
    ("Wed, 31 Jan 2001 23:30:00 -0800", datetime.datetime(2001, 1, 31, 23, 30), datetime.datetime(2001, 2, 1, 7, 30), "2001_01"),
    ("3 Jan 01 09:05:00 +0000", datetime.datetime(2001, 1, 3, 9, 5), datetime.datetime(2001, 1, 3, 9, 5), "2001_01"),
    ("Mon, 14 May 2001 16:39 PDT", datetime.datetime(2001, 5, 14, 16, 39), datetime.datetime(2001, 5, 14, 23, 39), "2001_05"),
    ("Fri, 5 Dec 99 10:00:00 GMT (comment)", datetime.datetime(1999, 12, 5, 10, 0), datetime.datetime(1999, 12, 5, 10, 0), "1999_12"),
    ("Tue, 2 Oct 2001 10:00:00 +0530", datetime.datetime(2001, 10, 2, 10, 0), datetime.datetime(2001, 10, 2, 4, 30), "2001_10"),
    ("Thu, 31 Foo 2001 10:00:00 +0000", None, None, None),
    ("unknown", None, None, None),
]


def test_dates_follow_the_header(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "h string")
    d = rfc_date_parts(F.col("h"))
    rows = df.select("h", d["date"].alias("date"), d["date_utc"].alias("utc"), d["month"].alias("month")).collect()
    got = {r["h"]: (r["date"], r["utc"].replace(tzinfo=None) if r["utc"] else None, r["month"]) for r in rows}
    for h, date, utc, month in CASES:
        assert got[h] == (date, utc, month), h
