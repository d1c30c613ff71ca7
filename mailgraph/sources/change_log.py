"""A table kept as a base and the changes since, so that a small update writes a small file.

Every update is a Parquet folder of its own with the changed rows in full. On
reading, the latest row of each key counts. After a number of updates, or once
asked, the current rows are written as a new base from which later reads start.
An update counts only when its folder is complete, so a stopped one does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.session import child_names, path_exists

CHANGES_PER_BASE = 20


def _updates(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete updates that count, oldest first: the last base and what came after it."""
    names = [n for n in child_names(spark, table) if path_exists(spark, f"{table}/{n}/_SUCCESS")]
    bases = [i for i, n in enumerate(names) if "-full-" in n]
    return names[bases[-1] if bases else 0 :]


def _number(name: str) -> int:
    return int(name.split("-")[0])


def _write(rows: DataFrame, table: str, number: int, kind: str) -> None:
    rows.write.parquet(f"{table}/{number:012d}-{kind}-{uuid.uuid4().hex[:8]}")


def append_changes(rows: DataFrame, table: str, number: int | None = None) -> None:
    """Add ``rows`` (each key once) as the newest update; one with a ``number`` that is already there is skipped."""
    table, done = table.rstrip("/"), _updates(rows.sparkSession, table)
    last = _number(done[-1]) if done else -1
    if number is None or number > last:
        _write(rows, table, last + 1 if number is None else number, "change")


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest row of every key, or None before the first update.

    Only the keys of updates are compared with the base, so its rows are not
    shuffled while the updates since are small.
    """
    table = table.rstrip("/")
    names = _updates(spark, table)
    if not names:
        return None
    rows = reduce(DataFrame.unionByName, (spark.read.parquet(f"{table}/{n}").withColumn("_update", F.lit(i)) for i, n in enumerate(names)))
    if len(names) > 1:
        later = rows.where("_update > 0").select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_update").alias("_later"))
        same = [F.col(k) == F.col(f"_{k}") for k in keys]
        rows = rows.join(later, [*same, F.col("_later") > F.col("_update")], "left_anti")
    return rows.drop("_update")


def compact(spark: SparkSession, table: str, keys: Sequence[str], after: int = CHANGES_PER_BASE) -> None:
    """Write the current rows as a new base if more than ``after`` updates came since the last one."""
    names = _updates(spark, table.rstrip("/"))
    if len(names) > after:
        _write(latest_rows(spark, table, keys), table.rstrip("/"), _number(names[-1]), "full")
