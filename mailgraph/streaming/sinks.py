"""An upsert sink for streaming aggregates.

Each micro-batch brings the full running values of the keys it touched, and
only those rows are written. Structured Streaming replays a micro-batch after
a stop; one whose rows are already complete is skipped, so no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mailgraph.sources.change_log import append_changes, compact


def once_by_path(stream: DataFrame) -> DataFrame:
    """Stored messages once per path, however late a message or a copy arrives.

    The state keeps every path that was seen, because any bound in time would
    drop messages that a mail server delivers after an outage. On a long-lived
    stream keep it on disk with the RocksDB state store.
    """
    return stream.dropDuplicates(["path"])


def upsert_batch(batch: DataFrame, epoch_id: int, table: str, keys: Sequence[str]) -> None:
    """Let the rows of one micro-batch replace those of ``table`` with the same ``keys``."""
    append_changes(batch, table, number=epoch_id)
    compact(batch.sparkSession, table, keys)
