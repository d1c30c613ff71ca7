"""The stored message table: one row per message file, as the mail jobs keep it.

Columns: path, message_id, date (``YYYY-MM-DDTHH:MM:SSZ`` text), month, sender,
recipients, cc, bcc (';'-joined text), subject, body, received_at.

An earlier run may have appended the same rows twice, so every reader drops
identical rows. A message stored under two paths is two rows and stays so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_COLUMNS = [
    "path", "message_id", "date", "month", "sender", "recipients", "cc", "bcc",
    "subject", "body", "received_at",
]

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MESSAGE_COLUMNS[:-1]]
    + [T.StructField("received_at", T.TimestampType())]
)


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Identical rows once. With ``columns``, project first so only they shuffle.

    ``path`` identifies a stored row (rows equal in path are copies), so
    keeping one row per path deduplicates exactly like comparing full rows,
    while the shuffle is keyed, hashed and compared on the path alone rather
    than on every column (message bodies included).
    """
    if columns is not None:
        cols = list(columns)
        if "path" not in cols:
            cols = ["path", *cols]
        df = df.select(*cols)
    return df.dropDuplicates(["path"])


def read_messages(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct stored messages from ``folder``/mail_messages.parquet."""
    return distinct_rows(read_table(spark, folder, "mail_messages"), columns)
