"""Global ranks without funnelling every row through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.session import materialize, new_scratch


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must be unique).

    Rows are range-partitioned by the order and numbered inside each
    partition; that numbered table is written once to the work folder, so the
    partition a row lands in cannot change between the two uses below. Each
    row is then shifted by the row counts of the earlier partitions. Only the
    tiny per-partition count table is combined in one place.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    local = materialize(local, new_scratch(spark, "rank"))
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def grouped_rank(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position within each ``group`` value in the order ``order``.

    Like ``global_rank`` but per group: rows are range-partitioned by
    (group, order), so one large group is spread over several tasks; each
    row is shifted by the counts of its group in earlier partitions. The
    offset table has at most (partitions × groups) rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    local = materialize(local, new_scratch(spark, "grouped-rank"))
    counts = local.groupBy("_pid", group).agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_pid", group,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        local.join(offsets, ["_pid", group])
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )
