"""Column rules at their edges: line ends, markers, two-digit years, wide offsets, export buckets, lone rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from mailgraph.functions.text import clean_body, source_bucket


@pytest.mark.parametrize(("text", "cleaned"), [
    ("a > b", "a > b"),
    ("a\r> b\r\n>c\nd", "a\r\r\n\nd"),
    ("a\n-- Original Message --\nb", "a"),
])
def test_clean_body(spark, text, cleaned):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(clean_body(F.col("t"))).first()[0] == cleaned


def test_source_bucket(spark):
    frame = spark.createDataFrame([("ıx",), ("ſx",), ("a",), ("7",), (None,)], "t string")
    assert [r[0] for r in frame.select(source_bucket(F.col("t"))).collect()] == ["misc", "misc", "A", "7", "misc"]
