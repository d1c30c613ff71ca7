"""CSV files that come back as they were written, and large ones read by many tasks.

Spark's own reader handles a file whose cells hold line ends in one task and
wants all files of a load to have the same columns. Here a file is cut into
ranges of bytes. Whether a range begins inside a quoted cell follows from the
number of quote marks before it, as marks inside cells are doubled. So one pass
counts marks, and in the next each task finds the first record of its range and
parses from there. Columns are looked up in each file's own header.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgraph.session import materialize, new_scratch
from mailgraph.sources.maildir import opened

RANGE_BYTES = 16 << 20
AHEAD_BYTES = 64 << 10
QUOTE, LINE_END = ord('"'), ord("\n")


def _record_ends(data: bytes, inside: bool) -> np.ndarray:
    """Positions behind every line end outside quotes; ``inside`` tells whether ``data`` begins within quotes."""
    marks = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(marks == LINE_END)
    quotes = np.searchsorted(np.flatnonzero(marks == QUOTE), ends)
    return ends[(quotes + inside) % 2 == 0] + 1


def _to_record_end(file, data: bytes, inside: bool) -> bytes:
    """``data`` and what follows in the file, up to the next line end outside quotes."""
    parts, inside = [data], (inside + data.count(b'"')) % 2 == 1
    while chunk := file.read(AHEAD_BYTES):
        ends = _record_ends(chunk, inside)
        if len(ends):
            return b"".join([*parts, chunk[: ends[0]]])
        parts.append(chunk)
        inside = (inside + chunk.count(b'"')) % 2 == 1
    return b"".join(parts)


def _cells(data: bytes) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return [row for row in csv.reader(io.StringIO(data.decode(), newline="")) if row]


def _records(file, start: int, stop: int, inside: bool) -> bytes:
    """The records that begin in a range of the file; the last one may end beyond it."""
    file.seek(max(start - 1, 0))  # a line end right before the range makes its first byte a record's first
    data = file.read(stop - max(start - 1, 0))
    ends = _record_ends(data, inside != (start > 0 and data[0] == QUOTE))
    if start:
        if not len(ends) or ends[0] == len(data):
            return b""
        data, ends, inside = data[ends[0] :], ends[1:] - ends[0], False
    return data if len(ends) and ends[-1] == len(data) else _to_record_end(file, data, inside)


def _ranges(spark: SparkSession, path: str, ending: str, size: int) -> DataFrame:
    """(file, start, stop) of all ranges of the files in a folder, or of the one file at ``path``."""
    store, base = opened(path)
    top = store.get_file_info(base)
    found = store.get_file_info(fs.FileSelector(base)) if top.type == fs.FileType.Directory else [top]
    files = [f for f in found if f.type == fs.FileType.File and f.base_name.endswith(ending) and f.base_name[0] not in "._"]
    if not files:
        raise FileNotFoundError(f"no {ending} files at {path}")
    cuts = [(f.path, a, min(a + size, f.size)) for f in files for a in range(0, f.size, size)]
    return spark.createDataFrame(cuts, "file string, start long, stop long").repartition(max(1, min(len(cuts), 10_000)))


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the CSV files at ``path`` as file (its name), place and ``columns`` as text, unchanged.

    ``path`` is a folder or one file, on a file system that Arrow knows. Each file
    has a header; a column that it lacks, or that a short record doesn't reach, is
    null, an empty cell is an empty text. ``place`` rises from record to record
    within a file. Cells with line ends, quotes or commas are quoted and quotes in
    them doubled. Without any file the load fails.
    """
    ranges = _ranges(spark, path, ".csv", range_bytes)

    def quotes(batches):
        store = opened(path)[0]
        for batch in batches:
            odd = []
            for file, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(file) as data:
                    data.seek(start)
                    odd.append(data.read(stop - start).count(b'"') % 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odd, pa.int32())], [*batch.schema.names, "odd"])

    schema = "file string, start long, stop long, odd int"
    counted = materialize(ranges.mapInArrow(quotes, schema), new_scratch(spark, "csv-ranges"))
    before = F.sum("odd").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    placed = counted.select("file", "start", "stop", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))

    def parse(batches):
        store = opened(path)[0]
        for batch in batches:
            for file, start, stop, inside in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(file) as data:
                    header = _cells(_to_record_end(data, b"", False).removeprefix(b"\xef\xbb\xbf"))
                    rows = _cells(_records(data, start, stop, inside))[0 if start else 1 :]
                if not rows:
                    continue
                at = [header[0].index(c) if c in header[0] else sys.maxsize for c in columns]
                texts = [pa.array([r[i] if i < len(r) else None for r in rows], pa.string()) for i in at]
                places = pa.array(np.arange(start, start + len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(file.rsplit("/", 1)[-1], len(rows)), places, *texts], ["file", "place", *columns]
                )

    schema = ", ".join(["file string, place long", *(f"`{c}` string" for c in columns)])
    return placed.repartition("file", "start").mapInArrow(parse, schema)


def write_csv_files(rows: DataFrame, folder: str, file: Column, columns: Sequence[str]) -> None:
    """Write ``columns`` of all rows as text into one plain CSV file for each value of ``file``, the file's name.

    Every cell is quoted, so blanks, line ends and quotes survive; null becomes
    an empty cell. A file takes the place of an earlier one of that name only once
    it is complete, and files of other names stay. As each is a single file, one
    task writes it, row by row in bounded memory.
    """
    cells = [F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    lines = rows.select(file.alias("file"), F.concat_ws(",", *cells).cast("binary").alias("line"))
    header = ",".join(f'"{c}"' for c in columns).encode()

    def write(batches):
        store, base = opened(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name, out, done = None, None, []

        def close():
            if out is not None:
                out.close()
                store.move(f"{base}/.{name}.{task.taskAttemptId()}", f"{base}/{name}")
                done.append(name)

        for batch in batches:
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != name:
                    close()
                    name, out = own, store.open_output_stream(f"{base}/.{own}.{task.taskAttemptId()}", buffer_size=1 << 20)
                    out.write(header + b"\n")
                out.write(line.as_buffer())
                out.write(b"\n")
        close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["file"])

    lines.repartition("file").sortWithinPartitions("file").mapInArrow(write, "file string").count()
