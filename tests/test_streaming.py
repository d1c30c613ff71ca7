"""Streaming edge upserts: a stop and restart neither loses nor doubles deliveries,
and a copy of a row arriving in a later file changes nothing."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from mailgraph.sources.mail_store import MESSAGE_SCHEMA
from mailgraph.streaming.edges import run_edge_upsert


def _row(path, sender, to, date, arrived):
    return (path, f"<{path}>", date, date[:7].replace("-", "_"), sender, to, None, None, "s", "b", arrived)


T0 = datetime.datetime(2001, 5, 1, 9, 0, 0)
# Made-up messages for the test.
BATCHES = [
    [_row("a/1.", "a@corp.example", "b@corp.example;c@corp.example", "2001-05-01T08:00:00Z", T0),
     _row("a/2.", "a@corp.example", "b@corp.example", "2001-05-01T08:30:00Z", T0 + datetime.timedelta(hours=1))],
    [_row("b/1.", "b@corp.example", "a@corp.example", "2001-05-02T10:00:00Z", T0 + datetime.timedelta(days=1))],
    [_row("a/3.", "a@corp.example", " b@corp.example ; ;", "bad date", T0 + datetime.timedelta(days=3)),
     # The first row again, identical in every column, arriving with a later file.
     _row("a/1.", "a@corp.example", "b@corp.example;c@corp.example", "2001-05-01T08:00:00Z", T0)],
]


def test_restart_neither_loses_nor_doubles(spark):
    root = tempfile.mkdtemp(prefix="mailgraph-stream-test-")
    src, table, ckpt = f"{root}/in", f"{root}/table", f"{root}/ckpt"

    def stream():
        return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)

    def add(i):
        spark.createDataFrame(BATCHES[i], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    add(0)
    add(1)
    first = {(r["source"], r["target"]): r["weight"] for r in run_edge_upsert(stream(), table, ckpt).collect()}
    assert first == {("a@corp.example", "b@corp.example"): 2, ("a@corp.example", "c@corp.example"): 1,
                     ("b@corp.example", "a@corp.example"): 1}
    # Stop, then restart on the same checkpoint after more input arrived.
    add(2)
    final = run_edge_upsert(stream(), table, ckpt)
    got = {(r["source"], r["target"]): (r["weight"], r["first_seen"], r["last_seen"]) for r in final.collect()}
    assert got == {
        ("a@corp.example", "b@corp.example"): (3, datetime.datetime(2001, 5, 1, 8, 0), datetime.datetime(2001, 5, 1, 8, 30)),
        ("a@corp.example", "c@corp.example"): (1, datetime.datetime(2001, 5, 1, 8, 0), datetime.datetime(2001, 5, 1, 8, 0)),
        ("b@corp.example", "a@corp.example"): (1, datetime.datetime(2001, 5, 2, 10, 0), datetime.datetime(2001, 5, 2, 10, 0)),
    }
    assert final.groupBy("source", "target").count().where(F.col("count") > 1).count() == 0
