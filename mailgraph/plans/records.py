"""Queries over exported node and edge records (reads node_records / edge_records.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailgraph.sources import records
from mailgraph.sources.mail_store import read_table


def read_node_records(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record per resolved address of the node export."""
    return records.latest_node_records(read_table(spark, folder, "node_records"))


READ_NODE_RECORDS_SQL = """
SELECT node_id, arg_max(name, rec_no) AS name, arg_max(dept, rec_no) AS dept, arg_max(title, rec_no) AS title
FROM (SELECT CASE WHEN node_id IS NOT NULL AND trim(node_id) <> '' THEN trim(node_id) ELSE trim(id) END AS node_id,
             rec_no, name, dept, title FROM node_records)
WHERE node_id IS NOT NULL AND node_id <> '' GROUP BY node_id
"""


def read_edge_records(spark: SparkSession, folder: str) -> DataFrame:
    """Edge rows of earlier runs, weights repaired and repeated pairs merged."""
    return records.merged_edge_records(read_table(spark, folder, "edge_records"))


READ_EDGE_RECORDS_SQL = r"""
WITH r AS (
  SELECT source, target, rec_no,
         CASE WHEN isfinite(try_cast(weight AS DOUBLE)) THEN trunc(try_cast(weight AS DOUBLE))::BIGINT ELSE 1 END AS w,
         CASE WHEN regexp_matches(first_seen, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(first_seen, '%Y-%m-%dT%H:%M:%SZ') END AS fs,
         CASE WHEN regexp_matches(last_seen, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN try_strptime(last_seen, '%Y-%m-%dT%H:%M:%SZ') END AS ls
  FROM edge_records WHERE trim(source) <> '' AND trim(target) <> '')
SELECT source, target, sum(w) AS weight, arg_max(w, rec_no) AS last_weight, min(fs) AS first_seen, max(ls) AS last_seen
FROM r GROUP BY 1, 2
"""


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The node export with canonical node_id, name and dept columns."""
    rows = read_table(spark, folder, "node_records")
    return records.conform_columns(rows, records.NODE_EXPORT_ALIASES, required=["node_id"])


CONFORM_COLUMNS_SQL = "SELECT node_id, name, dept FROM node_records"
