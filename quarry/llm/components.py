"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` is a written table with integer columns ``a`` and ``b``.  Each round first points a
    node's larger neighbours to its smallest neighbour, then its smaller ones, which halves the
    distances and leaves stars in the end.  Minima are folded within each task before the
    shuffle and no neighbour list is ever gathered, so a node may have any number of
    links.  Every round is written, so a lost executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # All are stars once every node points to one other at most, and that one to none.
        ends = edges.select("u", F.lit(1).alias("out")).union(edges.select("v", F.lit(0)))
        if ends.groupBy("u").agg(F.sum("out").alias("n"), F.min("out").alias("low")).where("n > 1 or n = 1 and low = 0").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())


def renamed_components(known: DataFrame, merged: DataFrame) -> DataFrame:
    """``known`` components after ``merged``, whose nodes are components of ``known`` or new nodes."""
    change = merged.select(F.col("node").alias("_old"), F.col("component").alias("_new"))
    renamed = known.join(change, F.col("component") == F.col("_old"), "left").select("node", F.coalesce("_new", "component").alias("component"))
    return renamed.union(merged.join(known, "node", "left_anti").select("node", "component"))
