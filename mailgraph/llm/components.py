"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.session import materialize, new_scratch


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: id, component (the smallest id reachable).

    ``links`` has two columns of ids. Each round hangs every node's larger and
    then its smaller neighbours under the smallest one, which turns the graph
    into stars in a few rounds even for long chains. Rounds are written to the
    shared folder, so a lost executor costs at most one. Loops and repeated
    links do no harm; rows with a null are ignored.
    """
    a, b = links.columns
    root = new_scratch(links.sparkSession, "components")
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u is not null and v is not null and u <> v")
    pairs = materialize(pairs.distinct(), f"{root}/0")
    before, turn = None, 0
    while True:
        turn += 1
        pairs = materialize(_hang(_hang(pairs, larger=True), larger=False), f"{root}/{turn}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            break
        before = state
    nodes = pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return nodes.unionAll(pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours (or itself and its smaller ones) to its smallest neighbour. u > v throughout."""
    sides = pairs.select("u", "v")
    if larger:
        sides = sides.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u"), F.least("u", "m").alias("m"))
    moved = sides.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()
