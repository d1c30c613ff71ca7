"""Daily message counts and mean tone, maintained from stored messages read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions.dates import iso_wall_clock
from mailgraph.sources.change_log import latest_rows
from mailgraph.streaming.sinks import once_by_path, upsert_batch


def daily_updates(stream: DataFrame, score: str = "compound") -> DataFrame:
    """Streaming per-day count and score sum.

    Messages are deduplicated by path (see ``once_by_path``), so a repeated
    row changes nothing. Days are grouped without a watermark: a message
    sent days before it arrives still counts in its own day, and days are
    few, so that state stays small.
    """
    once = once_by_path(stream)
    rows = once.select(F.to_date(iso_wall_clock(F.col("date"))).alias("day"), F.col(score).alias("c"))
    return (
        rows.where(F.col("day").isNotNull() & F.col("c").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("total_emails"), F.sum("c").alias("sum_c"))
    )


def run_daily_sentiment(stream: DataFrame, table: str, checkpoint: str, score: str = "compound") -> DataFrame:
    """Run the stream to the end of its input, upserting day rows into ``table``; return the final table."""
    query = (
        daily_updates(stream, score).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: upsert_batch(df, epoch, table, ["day"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    final = latest_rows(stream.sparkSession, table, ["day"])
    return final.select("day", "total_emails", (F.col("sum_c") / F.col("total_emails")).alias("avg_compound")).orderBy("day")
