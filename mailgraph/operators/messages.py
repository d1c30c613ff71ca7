"""Operators on stored messages: copies, arrival delays, mass senders, clean text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions.addresses import normalized_address_array
from mailgraph.functions.dates import iso_utc_instant, iso_wall_clock, month_key
from mailgraph.functions.text import clean_body, strip_ws


def duplicate_message_copies(messages: DataFrame) -> DataFrame:
    """Message ids stored under two or more distinct paths, with those paths sorted."""
    ids = messages.where(F.col("message_id").isNotNull() & (F.col("message_id") != "")).select("message_id", "path").distinct()
    return (
        ids.groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals_by_month(messages: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per month of the send time: messages, late arrivals and the largest delay in days.

    The send time is the stored wall clock read as UTC; the delay is the
    server's ``received_at`` minus it, and may be negative after clock errors.
    """
    t = iso_utc_instant(F.col("date"))
    timed = messages.select(
        month_key(iso_wall_clock(F.col("date"))).alias("month"),
        (F.unix_seconds(F.col("received_at")) - F.unix_seconds(t)).alias("lag"),
    ).where(F.col("lag").isNotNull())
    return timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > late_after_seconds).alias("late"),
        (F.max("lag") / 86400.0).alias("max_lag_days"),
    )


def bulk_sender_share(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Senders with at least ``min_share`` of all stored messages.

    Per-sender counts are exact hash aggregates with map-side combining; the
    total counts every row, including those without a sender.
    """
    sender = strip_ws(F.col("sender"))
    total = messages.agg(F.count(F.lit(1)).alias("_total"))
    per = (
        messages.select(sender.alias("sender")).where(F.col("sender") != "")
        .groupBy("sender").agg(F.count(F.lit(1)).alias("messages_est"))
    )
    return (
        per.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("messages_est") / F.col("_total"))
        .where(F.col("share") >= min_share)
        .select("sender", "messages_est", "share")
    )


def clean_bodies(messages: DataFrame) -> DataFrame:
    """path and cleaned body (quoted lines and forwarded history removed)."""
    return messages.select("path", clean_body(F.col("body")).alias("body"))


def normalize_address_lists(messages: DataFrame) -> DataFrame:
    """path and the four address cells as lower-cased, distinct, sorted arrays."""
    return messages.select(
        "path",
        *[normalized_address_array(F.col(c)).alias(c) for c in ("sender", "recipients", "cc", "bcc")],
    )
