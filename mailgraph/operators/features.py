"""Sender-month features, training windows and month menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.functions.dates import iso_wall_clock, month_key
from mailgraph.functions.text import strip_ws


def dated_senders(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a parseable send time and a non-empty trimmed sender: month, node_id, t."""
    t = iso_wall_clock(F.col("date"))
    return (
        messages.select(
            month_key(t).alias("month"), strip_ws(F.col("sender")).alias("node_id"), t.alias("t"), *keep
        )
        .where(F.col("t").isNotNull() & (F.col("node_id") != ""))
    )


def sender_month_features(messages: DataFrame, score: str = "compound") -> DataFrame:
    """Per (month, sender): volume = scored rows, avg_sentiment = their mean or 0.0."""
    return (
        dated_senders(messages, (score,))
        .groupBy("month", "node_id")
        .agg(
            F.count(score).alias("volume"),
            F.coalesce(F.avg(score), F.lit(0.0)).alias("avg_sentiment"),
        )
    )


def daily_sentiment(messages: DataFrame, score: str = "compound") -> DataFrame:
    """Per calendar day of the wall clock: message count and mean score, ordered by day."""
    t = iso_wall_clock(F.col("date"))
    return (
        messages.select(F.to_date(t).alias("day"), F.col(score).alias("c"))
        .where(F.col("day").isNotNull() & F.col("c").isNotNull())
        .groupBy("day")
        .agg(F.avg("c").alias("avg_compound"), F.count(F.lit(1)).alias("total_emails"))
        .orderBy("day")
    )


def month_list(messages: DataFrame) -> DataFrame:
    """Ascending months with at least one dated row that has a sender."""
    return dated_senders(messages).select("month").distinct().orderBy("month")


def training_windows(messages: DataFrame, prior: int = 3) -> DataFrame:
    """For each month with data, itself and the ``prior`` previous months with data.

    Calendar gaps are skipped: the window is counted in months that have
    rows. The month table has one row per calendar month, so numbering it in
    one ordered window is cheap; ``rows`` counts distinct senders per window month.
    """
    t = iso_wall_clock(F.col("date"))
    dated = messages.select(month_key(t).alias("month"), strip_ws(F.col("sender")).alias("node_id")).where(
        F.col("month").isNotNull()
    )
    months = dated.select("month").distinct()
    numbered = months.withColumn("i", F.row_number().over(Window.orderBy("month")))
    senders = (
        dated.where(F.col("node_id") != "").select("month", "node_id").distinct()
        .groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    )
    windows = numbered.select(
        F.col("month"), F.explode(F.sequence(F.greatest(F.col("i") - prior, F.lit(1)), F.col("i"))).alias("j")
    )
    train = numbered.select(F.col("month").alias("train_month"), F.col("i").alias("j"))
    return (
        windows.join(train, "j")
        .join(senders.withColumnRenamed("month", "train_month"), "train_month", "left")
        .select("month", "train_month", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def attach_metrics(features: DataFrame, metrics: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Monthly sender features with all-time node metrics; 0 where a sender has none.

    People who only receive mail have no feature row and so get no row.
    """
    m = metrics.select("node_id", *columns)
    out = features.join(m, "node_id", "left")
    return out.select(
        *features.columns,
        *[F.coalesce(F.col(c), F.lit(0).cast(metrics.schema[c].dataType)).alias(c) for c in columns],
    )


def after_hours_share(messages: DataFrame, day_start: int = 8, day_end: int = 18) -> DataFrame:
    """Per sender: dated messages, those sent after hours, and their share.

    After hours means before ``day_start`` o'clock, from ``day_end`` o'clock
    on, or on a Saturday or Sunday, on the sender's own wall clock (the
    stored send time). One partially aggregated group-by: a mass sender's
    rows combine map-side before the shuffle.
    """
    t = F.col("t")
    late = (F.hour(t) < day_start) | (F.hour(t) >= day_end) | F.dayofweek(t).isin(1, 7)
    return (
        dated_senders(messages)
        .groupBy(F.col("node_id").alias("sender"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("after_hours"))
        .withColumn("share", F.col("after_hours") / F.col("messages"))
    )
