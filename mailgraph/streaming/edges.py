"""The correspondence edge table kept current from stored messages read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.operators.network import deliveries
from mailgraph.sources.change_log import latest_rows
from mailgraph.streaming.sinks import once_by_path, upsert_batch


def edge_updates(stream: DataFrame) -> DataFrame:
    """Streaming per-pair delivery count and first and last contact.

    Messages are deduplicated by path (see ``once_by_path``), so a repeated
    row arriving later changes nothing; each micro-batch emits the full
    running values of the pairs it touched.
    """
    once = once_by_path(stream)
    return deliveries(once).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("weight"), F.min("t").alias("first_seen"), F.max("t").alias("last_seen")
    )


def run_edge_upsert(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of its input, upserting pairs into ``table``; return the final edge table."""
    query = (
        edge_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: upsert_batch(df, epoch, table, ["source", "target"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_rows(stream.sparkSession, table, ["source", "target"])
