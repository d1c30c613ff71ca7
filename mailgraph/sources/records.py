"""Node and edge records exported by earlier graph runs, and column conforming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions.dates import iso_wall_clock
from mailgraph.functions.text import strip_ws


def resolved_address(node_id: str = "node_id", alias: str = "id") -> F.Column:
    """node_id when it is non-empty after trimming, else the older ``id`` column (trimmed)."""
    primary = strip_ws(F.col(node_id))
    return F.when(F.col(node_id).isNotNull() & (primary != ""), primary).otherwise(strip_ws(F.col(alias)))


def latest_node_records(records: DataFrame) -> DataFrame:
    """One row per address: the record with the largest rec_no wins; empty addresses are skipped.

    ``max_by`` keeps one struct per address in the aggregation buffer, so a
    repeated address costs constant memory however often it appears.
    """
    addr = resolved_address()
    return (
        records.select(addr.alias("node_id"), "rec_no", "name", "dept", "title")
        .where(F.col("node_id").isNotNull() & (F.col("node_id") != ""))
        .groupBy("node_id")
        .agg(F.max_by(F.struct("name", "dept", "title"), F.col("rec_no")).alias("r"))
        .select("node_id", "r.name", "r.dept", "r.title")
    )


def repaired_weight(col: F.Column) -> F.Column:
    """Weight text as a number truncated toward zero; unreadable, empty or non-finite gives 1."""
    x = col.try_cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite, x.cast("long")).otherwise(F.lit(1)).cast("bigint")


def merged_edge_records(rows: DataFrame) -> DataFrame:
    """One weighted edge per (source, target) over all files.

    Rows with an empty source or target are dropped; 'nan' is an ordinary
    address. weight sums the repaired weights; last_weight is the repaired
    weight of the latest row (largest rec_no); first_seen and last_seen are
    the min and max of the readable timestamps.
    """
    w = repaired_weight(F.col("weight"))
    return (
        rows.where((strip_ws(F.col("source")) != "") & (strip_ws(F.col("target")) != ""))
        .select(
            "source", "target", "rec_no", w.alias("w"),
            iso_wall_clock(F.col("first_seen")).alias("fs"), iso_wall_clock(F.col("last_seen")).alias("ls"),
        )
        .groupBy("source", "target")
        .agg(
            F.sum("w").cast("bigint").alias("weight"),
            F.max_by("w", "rec_no").cast("bigint").alias("last_weight"),
            F.min("fs").alias("first_seen"),
            F.max("ls").alias("last_seen"),
        )
    )


def conform_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], required: Sequence[str] = ()
) -> DataFrame:
    """Rename the first present alias of each canonical column; keep only canonical columns.

    A canonical column with no alias present becomes a null string column;
    a required one raises ``ValueError``.
    """
    present = set(df.columns)
    cols = []
    for canonical, names in aliases.items():
        found = next((n for n in names if n in present), None)
        if found is None:
            if canonical in required:
                raise ValueError(f"missing required column {canonical!r} (looked for {list(names)})")
            cols.append(F.lit(None).cast("string").alias(canonical))
        else:
            cols.append(F.col(found).alias(canonical))
    return df.select(*cols)


NODE_EXPORT_ALIASES = {"node_id": ["node_id", "id"], "name": ["name", "display_name"], "dept": ["dept", "department"]}
