"""Queries over the stored message table (reads mail_messages.parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailgraph.operators import features, messages as msg_ops
from mailgraph.session import new_scratch
from mailgraph.sources.exchange import ARCHIVE_COLUMNS, read_message_archive, write_message_archive
from mailgraph.sources.mail_store import read_messages

# DuckDB text: distinct stored rows and the parsed wall clock.
MESSAGES_SQL_PREFIX = r"""
WITH msg AS (SELECT DISTINCT * FROM mail_messages),
dated AS (
  SELECT *, CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
                 THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM msg)
"""


def duplicate_message_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids stored under more than one path."""
    return msg_ops.duplicate_message_copies(read_messages(spark, folder, ["message_id"]))


DUPLICATE_MESSAGE_COPIES_SQL = MESSAGES_SQL_PREFIX + """
SELECT message_id, count(DISTINCT path) AS copies, list_sort(list(DISTINCT path)) AS paths
FROM msg WHERE message_id IS NOT NULL AND message_id <> ''
GROUP BY 1 HAVING count(DISTINCT path) >= 2
"""


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: messages, late arrivals (over a day) and the largest delay in days."""
    return msg_ops.late_arrivals_by_month(read_messages(spark, folder, ["date", "received_at"]))


LATE_ARRIVALS_BY_MONTH_SQL = MESSAGES_SQL_PREFIX + """
SELECT strftime(t, '%Y_%m') AS month, count(*) AS messages,
       count(*) FILTER (WHERE lag > 86400) AS late, max(lag) / 86400.0 AS max_lag_days
FROM (SELECT t, epoch(received_at) - epoch(t::TIMESTAMP AT TIME ZONE 'UTC') AS lag FROM dated WHERE t IS NOT NULL)
GROUP BY 1
"""


def bulk_sender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Senders with at least 1% of stored messages."""
    return msg_ops.bulk_sender_share(read_messages(spark, folder, ["sender"]))


BULK_SENDER_SHARE_SQL = MESSAGES_SQL_PREFIX + """
SELECT trim(sender) AS sender, count(*) AS messages_est, count(*)::DOUBLE / (SELECT count(*) FROM msg) AS share
FROM msg WHERE trim(coalesce(sender, '')) <> ''
GROUP BY 1 HAVING count(*)::DOUBLE / (SELECT count(*) FROM msg) >= 0.01
"""


def clean_body_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies without quoted reply lines and forwarded history."""
    return msg_ops.clean_bodies(read_messages(spark, folder, ["body"]))


def normalize_address_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The four address cells of each message as clean sorted arrays."""
    return msg_ops.normalize_address_lists(read_messages(spark, folder, ["sender", "recipients", "cc", "bcc"]))


def month_list(spark: SparkSession, folder: str) -> DataFrame:
    """Months with sender activity, ascending."""
    return features.month_list(read_messages(spark, folder, ["date", "sender"]))


MONTH_LIST_SQL = MESSAGES_SQL_PREFIX + """
SELECT DISTINCT strftime(t, '%Y_%m') AS month FROM dated
WHERE t IS NOT NULL AND trim(coalesce(sender, '')) <> '' ORDER BY 1
"""


def training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, itself and the three previous months with data, with sender counts."""
    return features.training_windows(read_messages(spark, folder, ["date", "sender"]))


TRAINING_WINDOWS_SQL = MESSAGES_SQL_PREFIX + """,
months AS (SELECT month, row_number() OVER (ORDER BY month) AS i
           FROM (SELECT DISTINCT strftime(t, '%Y_%m') AS month FROM dated WHERE t IS NOT NULL)),
senders AS (SELECT strftime(t, '%Y_%m') AS month, count(DISTINCT trim(sender)) AS rows
            FROM dated WHERE t IS NOT NULL AND trim(coalesce(sender, '')) <> '' GROUP BY 1)
SELECT m.month, w.month AS train_month, coalesce(s.rows, 0) AS rows
FROM months m JOIN months w ON w.i BETWEEN m.i - 3 AND m.i
LEFT JOIN senders s ON s.month = w.month
"""


def after_hours_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each sender's share of dated mail sent before 08:00, from 18:00 or at weekends."""
    return features.after_hours_share(read_messages(spark, folder, ["date", "sender"]))


AFTER_HOURS_SHARE_SQL = MESSAGES_SQL_PREFIX + """
SELECT trim(sender) AS sender, count(*) AS messages,
       count(*) FILTER (WHERE hour(t) < 8 OR hour(t) >= 18 OR dayofweek(t) IN (0, 6)) AS after_hours,
       count(*) FILTER (WHERE hour(t) < 8 OR hour(t) >= 18 OR dayofweek(t) IN (0, 6))::DOUBLE / count(*) AS share
FROM dated WHERE t IS NOT NULL AND trim(coalesce(sender, '')) <> '' GROUP BY 1
"""


def exchange_message_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stored messages as monthly CSV files for other tools and load them back from those files alone."""
    out = out or new_scratch(spark, "message-archive")
    write_message_archive(read_messages(spark, folder, ["month", *ARCHIVE_COLUMNS]), out)
    return read_message_archive(spark, out)


EXCHANGE_MESSAGE_ARCHIVE_SQL = """
SELECT month, coalesce(message_id, '') AS message_id, coalesce(date, '') AS date, coalesce(sender, '') AS sender,
       coalesce(recipients, '') AS recipients, coalesce(cc, '') AS cc, coalesce(bcc, '') AS bcc,
       coalesce(subject, '') AS subject, coalesce(body, '') AS body
FROM (SELECT DISTINCT * FROM mail_messages)
"""
