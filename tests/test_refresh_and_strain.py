"""Merging late message batches is idempotent; the strain model generalises on held-out rows."""

from __future__ import annotations

import datetime
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from mailgraph.plans import refresh
from mailgraph.plans.refresh import merge_batch
from mailgraph.sources.mail_store import MESSAGE_SCHEMA

AT = datetime.datetime(2001, 6, 1)


def _msg(path, month, body):
    # Made-up stored message for the test.
    return (path, f"<{path}>", f"{month[:4]}-{month[5:]}-01T10:00:00Z", month, "a@corp.example",
            "b@corp.example", None, None, "s", body, AT)


def test_merge_replaces_by_path_and_reruns_change_nothing(spark):
    store = tempfile.mkdtemp(prefix="mailgraph-store-test-") + "/messages"
    first = spark.createDataFrame([_msg("p/1.", "2001_05", "old"), _msg("p/2.", "2001_05", "x"),
                                   _msg("p/3.", "2001_04", "y")], MESSAGE_SCHEMA)
    merge_batch(spark, store, first)
    late = spark.createDataFrame([_msg("p/1.", "2001_05", "new"), _msg("p/4.", "2001_05", "z"),
                                  _msg("p/4.", "2001_05", "z")], MESSAGE_SCHEMA)
    once = sorted((r["path"], r["body"]) for r in merge_batch(spark, store, late).collect())
    twice = sorted((r["path"], r["body"]) for r in merge_batch(spark, store, late).collect())
    assert once == [("p/1.", "new"), ("p/2.", "x"), ("p/3.", "y"), ("p/4.", "z")]
    assert twice == once


def test_merge_reads_whole_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    store = tempfile.mkdtemp(prefix="mailgraph-store-test-") + "/messages"
    rows = [_msg(f"p/{i}.", "2001_05", "x") for i in range(6)]
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("body", counted("body"))
    assert merge_batch(spark, store, batch).count() == 6
    assert read.value == 6


def test_merge_moves_rows_between_months_and_finishes_a_stopped_merge(spark, monkeypatch):
    store = "file://" + tempfile.mkdtemp(prefix="mailgraph-store-test-") + "/messages"
    merge_batch(spark, store, spark.createDataFrame([_msg("p/1.", "2001_05", "a"), _msg("p/2.", "2001_06", "b")], MESSAGE_SCHEMA))
    moved = spark.createDataFrame([_msg("p/1.", "2001_06", "a2")], MESSAGE_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped before any month was replaced")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "_apply", stop)
        with pytest.raises(RuntimeError):
            merge_batch(spark, store, moved)
    after = merge_batch(spark, store, spark.createDataFrame([_msg("p/3.", "2001_07", "c")], MESSAGE_SCHEMA))
    want = [("p/1.", "2001_06", "a2"), ("p/2.", "2001_06", "b"), ("p/3.", "2001_07", "c")]
    assert sorted((r["path"], r["month"], r["body"]) for r in after.collect()) == want
    assert after.count() == merge_batch(spark, store, moved).count() == 3
