"""Text files that other mail tools read and write: monthly CSV, edge CSV and node lines of JSON.

All CSV files have a header line, quote marks doubled inside quoted fields,
and may hold line ends inside a field, as message bodies do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.functions.text import source_bucket
from mailgraph.sources.csv_files import read_csv_files, write_csv_files
from mailgraph.sources.mail_store import MESSAGE_COLUMNS
from mailgraph.sources.records import latest_node_records, merged_edge_records, repaired_weight, resolved_address

CSV = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
TIMES = {name: "yyyy-MM-dd'T'HH:mm:ss'Z'" for name in ("timestampFormat", "timestampNTZFormat")}
MONTH_IN_NAME = r"(\d{4}_\d{2})[^/]*$"
MONTH_IN_FOLDER = r"/month=(\d{4}_\d{2})/[^/]*$"


def _file_order() -> Column:
    """Sorts rows by file name, then by their place in the file."""
    return F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())


def _text_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """The named columns as text; those that the files lack are null."""
    return [(F.col(n) if n in df.columns else F.lit(None)).cast("string").alias(n) for n in names]


def read_monthly_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` as text and ``month``, taken from the folder ``month=YYYY_MM`` or the file name; null if neither has one."""
    rows = spark.read.options(**CSV, multiLine="true").csv(path)
    file = F.col("_metadata.file_path")
    month = F.coalesce(*(F.nullif(F.regexp_extract(file, p, 1), F.lit("")) for p in (MONTH_IN_FOLDER, MONTH_IN_NAME)))
    return rows.select(*_text_columns(rows, [c for c in columns if c != "month"]), month.alias("month"))


def write_monthly_csv(df: DataFrame, path: str) -> None:
    """One folder of CSV files for each ``month``; a rerun replaces only the months in ``df``."""
    df.write.mode("overwrite").options(**CSV, partitionOverwriteMode="dynamic").partitionBy("month").csv(path)


def read_message_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly message files with the columns of the stored message table.

    Such files don't say which mail file a row came from. A digest of the row
    stands in for ``path``, so rows that were appended twice count once.
    """
    texts = [c for c in MESSAGE_COLUMNS if c not in ("path", "received_at")]
    rows = read_monthly_csv(spark, path, texts)
    digest = F.sha2(F.to_json(F.struct(*texts)), 256)
    return rows.withColumns({"path": digest, "received_at": F.lit(None).cast("timestamp")}).select(*MESSAGE_COLUMNS)


ARCHIVE_COLUMNS = ["message_id", "date", "sender", "recipients", "cc", "bcc", "subject", "body"]
ARCHIVE_NAME = r"^processed_emails_(.+)\.csv$"


def write_message_archive(messages: DataFrame, folder: str) -> None:
    """Write each month's messages into its own file ``processed_emails_<month>.csv``.

    A rerun replaces the files of the months it has and leaves others alone.
    Messages without a month go into ``processed_emails_unknown.csv``.
    """
    name = F.concat(F.lit("processed_emails_"), F.coalesce("month", F.lit("unknown")), F.lit(".csv"))
    write_csv_files(messages, folder, name, ARCHIVE_COLUMNS)


def read_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of such an archive: month, from the file's name, and the eight columns as text, never null."""
    rows = read_csv_files(spark, folder, ARCHIVE_COLUMNS)
    return rows.select(F.regexp_extract("file", ARCHIVE_NAME, 1).alias("month"), *ARCHIVE_COLUMNS).fillna("", ARCHIVE_COLUMNS)


def read_graph_export(spark: SparkSession, nodes: str, edges: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (node_id, name) and edges (source, target, weight) of a graph export in the present or the older layout.

    ``nodes`` is a folder or file with lines of JSON, or ``.csv`` in the older
    layout, whose address column is ``id``. The record with the largest
    ``rec_no``, or else the last one, gives an address its name. ``edges`` holds CSV
    files; each file's header tells its layout. Weights of a pair add up over all
    files with contact dates. Files without them are older: there the last row of a
    pair counts, and a missing weight is 1. Missing files fail the load.
    """
    if nodes.endswith(".csv"):
        records = read_csv_files(spark, nodes, ["node_id", "id", "name", "rec_no"]).withColumn("at", F.struct("file", "place"))
    else:
        fields = "node_id string, id string, name string, rec_no string"
        records = spark.read.schema(fields).json(nodes).withColumn("at", _file_order())
    order = F.struct(F.col("rec_no").try_cast("long"), "at")
    people = records.select(resolved_address().alias("node_id"), "name", order.alias("at")).where("node_id <> ''")
    people = people.groupBy("node_id").agg(F.max_by("name", "at").alias("name"))

    rows = read_csv_files(spark, edges, ["source", "target", "weight", "first_seen"]).where("source <> '' and target <> ''")
    older, weight = F.col("first_seen").isNull(), repaired_weight(F.col("weight"))
    pairs = rows.groupBy("source", "target").agg(
        F.sum(F.when(~older, weight)).alias("summed"),
        F.max_by(F.when(older, weight), F.when(older, F.struct("file", "place"))).alias("last"),
    )
    total = F.coalesce("summed", F.lit(0)) + F.coalesce("last", F.lit(0))
    return people, pairs.select("source", "target", total.cast("long").alias("weight"))


def read_edge_csv(spark: SparkSession, path: str) -> DataFrame:
    """One edge for each source and target over all files; see ``merged_edge_records``.

    Files may lack ``weight`` (each row counts 1) and the two dates. The
    latest row of a pair is the last one in order of file name and line.
    """
    rows = spark.read.options(**CSV).csv(path)
    names = ["source", "target", "weight", "first_seen", "last_seen"]
    return merged_edge_records(rows.select(*_text_columns(rows, names), _file_order().alias("rec_no")))


def write_edge_csv(edges: DataFrame, path: str) -> None:
    """Edges in one folder for each first character of the source (0-9, A-Z, misc)."""
    bucketed = edges.withColumn("bucket", source_bucket(F.col("source")))
    bucketed.write.mode("overwrite").options(**CSV, **TIMES).partitionBy("bucket").csv(path)


def read_node_lines(spark: SparkSession, path: str) -> DataFrame:
    """Nodes from lines of JSON; the last line of an address wins. See ``latest_node_records``."""
    names = ["node_id", "id", "name", "dept", "title"]
    rows = spark.read.schema(", ".join(f"{n} string" for n in names)).json(path)
    return latest_node_records(rows.select(*names, _file_order().alias("rec_no")))


def write_node_lines(nodes: DataFrame, path: str) -> None:
    """Nodes as lines of JSON in order of address."""
    nodes.orderBy("node_id").write.mode("overwrite").json(path)
