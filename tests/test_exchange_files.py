"""CSV files cut into ranges, message archives, graph exports in two layouts, and mail trees kept in step."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from mailgraph.operators.network import weighted_degrees
from mailgraph.sources import exchange
from mailgraph.sources.change_log import append_changes, compact, latest_rows
from mailgraph.sources.csv_files import read_csv_files, write_csv_files

# Made-up cells that readers like to change.
AWKWARD = ["", " lead and trail ", '"', '""quoted""', "a,b", "line\nend", "line\r\nend", "only\rreturn", "\\", "\\n", "nan", "NULL", "é漢😀", "﻿", "#", "x" * 3000]


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 1 << 20])
def test_csv_ranges_give_every_record_once(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    cells = AWKWARD if range_bytes > 7 else AWKWARD[:-1]
    rows = [[str(i), rng.choice(cells), rng.choice(cells)] for i in range(12 if range_bytes == 1 else 60)]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator=end).writerows([["n", "x", "y"], *rows])
    found = read_csv_files(spark, str(tmp_path), ["y", "n", "x", "absent"], range_bytes).orderBy("file", "place").collect()
    assert [(r.file, r.n, r.x, r.y, r.absent) for r in found] == [(f, *r, None) for f in ("a.csv", "b.csv") for r in rows]


def test_archive_comes_back_unchanged(spark, tmp_path):
    rows = [(m, *(AWKWARD[(i + j) % len(AWKWARD)] or None for j in range(8))) for i, m in enumerate(["2001_01", "2001_02", None] * 16)]
    rows.append(rows[0])
    columns = ["month", *exchange.ARCHIVE_COLUMNS]
    messages = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    exchange.write_message_archive(messages, str(tmp_path))
    assert sorted(p.name for p in tmp_path.glob("[!.]*")) == [f"processed_emails_{m}.csv" for m in ("2001_01", "2001_02", "unknown")]
    wanted = sorted(tuple(v or "" for v in (r[0] or "unknown", *r[1:])) for r in rows)
    back = exchange.read_message_archive(spark, str(tmp_path))
    assert sorted(map(tuple, back.collect())) == wanted
    # Writing one month again replaces it and leaves the others.
    exchange.write_message_archive(back.where("month = '2001_01'").limit(1).persist(), str(tmp_path))
    assert exchange.read_message_archive(spark, str(tmp_path)).count() == 1 + sum(r[0] != "2001_01" for r in wanted)


def test_monthly_files_keep_outer_blanks(spark, tmp_path):
    rows = spark.createDataFrame([("2001_01", "  lead "), ("2001_01", "\ttab")], "month string, subject string")
    exchange.write_monthly_csv(rows, str(tmp_path / "monthly"))
    assert {r.subject for r in exchange.read_monthly_csv(spark, str(tmp_path / "monthly"), ["subject"]).collect()} == {"  lead ", "\ttab"}


def test_graph_exports_of_both_layouts_load_together(spark, tmp_path):
    (tmp_path / "edges").mkdir()
    (tmp_path / "edges" / "new_1.csv").write_text("source,target,weight,mean_compound,first_seen,last_seen\na,b,2.7,0,,\na,b,x,0,,\n,b,9,0,,\n")
    (tmp_path / "edges" / "new_2.csv").write_text("target,source,weight,first_seen\nb,a,-1.5,\nnan,nan,4,\n")
    (tmp_path / "edges" / "older.csv").write_text("source,target,weight\nc,b,5\nc,b,7\n")
    (tmp_path / "edges" / "oldest.csv").write_text("source,target\nd,b\nd,b\n")
    (tmp_path / "nodes.json").write_text('{"node_id":" a ","name":"new","rec_no":9}\n{"node_id":"","id":"a","name":"old","rec_no":1}\n{"id":"alone","name":"Al"}\n{"name":"none"}\n')
    nodes, edges = exchange.read_graph_export(spark, str(tmp_path / "nodes.json"), str(tmp_path / "edges"))
    assert {tuple(r) for r in edges.collect()} == {("a", "b", 2), ("nan", "nan", 4), ("c", "b", 7), ("d", "b", 1)}
    assert {tuple(r) for r in weighted_degrees(nodes, edges).collect()} == {
        ("a", "new", 0, 1, 0, 2), ("b", None, 3, 0, 10, 0), ("c", None, 0, 1, 0, 7), ("d", None, 0, 1, 0, 1),
        ("nan", None, 1, 1, 4, 4), ("alone", "Al", 0, 0, 0, 0)}
    (tmp_path / "nodes.csv").write_text("id,dept,name\na,ops,first\na,ops,last\n")
    assert [tuple(r) for r in exchange.read_graph_export(spark, str(tmp_path / "nodes.csv"), str(tmp_path / "edges"))[0].collect()] == [("a", "last")]
    for missing in ((tmp_path / "nodes.json", tmp_path / "none"), (tmp_path / "none.json", tmp_path / "edges")):
        with pytest.raises(Exception, match="(?i)no .csv files|not.*exist"):
            exchange.read_graph_export(spark, *map(str, missing))


FILES = "path string, content binary"


def test_small_updates_write_only_their_rows(spark, tmp_path):
    table = str(tmp_path / "log")
    append_changes(spark.range(100).select("id", F.lit(0).alias("v")), table)
    for i in range(1, 4):
        append_changes(spark.createDataFrame([(i, i), (50, i)], "id long, v int"), table, number=i)
    append_changes(spark.createDataFrame([(3, 99)], "id long, v int"), table, number=3)  # a replayed update
    (tmp_path / "log" / "000000000009-change-stopped").mkdir()

    def check():
        rows = {r.id: r.v for r in latest_rows(spark, table, ["id"]).collect()}
        assert rows == {i: {1: 1, 2: 2, 3: 3, 50: 3}.get(i, 0) for i in range(100)}

    check()
    compact(spark, table, ["id"], after=2)
    check()
    assert len(list((tmp_path / "log").glob("*-full-*"))) == 1


def test_files_are_complete_before_they_replace_others(spark, tmp_path):
    rows = spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "file string, v int")
    write_csv_files(rows, str(tmp_path), F.col("file"), ["v"])
    broken = rows.withColumn("v", F.when(F.col("file") == "a.csv", F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        write_csv_files(broken, str(tmp_path), F.col("file"), ["v"])
    assert (tmp_path / "a.csv").read_text() == '"v"\n"1"\n'
