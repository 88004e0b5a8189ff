"""Shards of near-equal size that keep documents with similar metadata together.

The documents are points in a metadata space.  A k-d tree splits them: each node is
cut along the dimension in which its documents spread widest, at the weighted
quantile that leaves each side its share of the bytes, until every leaf is one
shard.  All nodes of a level are cut at once by exact running totals over the
whole table, so no node is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import running_totals, stored
from quarry.sources.tables import table

ROW_BYTES = 8


def metadata_dimensions() -> dict[str, Column]:
    """Source and language as points on a line by their hash, and the order of magnitude of the text."""
    point = lambda name: F.crc32(F.coalesce(F.col(name).cast("string"), F.lit(""))) / F.lit(2.0**32)
    return {"by_source": point("source"), "by_lang": point("lang"), "by_length": F.log2(F.col("size"))}


def kd_shards(rows: DataFrame, dimensions: Mapping[str, Column], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) to rows with a ``size``, cutting along ``dimensions``.

    ``text_crc32`` and ``doc_id`` break ties, so equal texts part only where a cut runs
    through them; a source or text that holds a third of all rows is cut like
    any other.  Sizes differ by at most a few documents.
    """
    names = list(dimensions)
    points = stored(rows.withColumns({**dimensions, "_first": F.lit(0), "_leaves": F.lit(shards)}), "kd-points")
    spans = points.agg(*[(F.max(n) - F.min(n)).alias(n) for n in names]).first()
    nodes = {(0, shards)}
    while any(leaves > 1 for _, leaves in nodes):
        spread = [F.struct(((F.max(n) - F.min(n)) / F.lit(float(spans[n] or 1))).alias("width"), F.lit(-i).alias("dimension")) for i, n in enumerate(names)]
        node = points.groupBy("_first", "_leaves").agg(F.greatest(*spread)["dimension"].alias("_widest"), F.sum("size").alias("_total")).collect()
        earlier, cuts = 0, []
        for first, leaves, widest, total in sorted(node):
            # The left side takes the rows whose middle byte lies below the cut.
            cuts.append((first, leaves, -widest, earlier + total * (leaves // 2) / leaves))
            earlier += total
        tree = rows.sparkSession.createDataFrame(cuts, "_first int, _leaves int, _widest int, _cut double") if cuts else None
        if tree is None:
            break
        along = F.coalesce(*[F.when(F.col("_widest") == i, F.col(n)) for i, n in enumerate(names)])
        keyed = points.join(F.broadcast(tree), ["_first", "_leaves"]).withColumn("_along", along)
        summed = running_totals(keyed, ["_first", "_along", "text_crc32", "doc_id"], {"_before": "size"}, "kd-level")
        left, half = F.col("_before") + F.col("size") / 2 < F.col("_cut"), F.floor(F.col("_leaves") / 2).cast("int")
        points = summed.select(
            *rows.columns, *names,
            F.when(left | (F.col("_leaves") == 1), F.col("_first")).otherwise(F.col("_first") + half).alias("_first"),
            F.when(F.col("_leaves") == 1, 1).when(left, half).otherwise(F.col("_leaves") - half).alias("_leaves"))
        nodes = {child for first, n in nodes for child in ([(first, 1)] if n == 1 else [(first, n // 2), (first + n // 2, n - n // 2)])}
    return points.select(*rows.columns, F.col("_first").alias("shard"))


def shards_for(rows: DataFrame, target_bytes: int) -> int:
    """How many shards bring each to at most about ``target_bytes``."""
    return max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's size, shard and gapless slot in its shard, in doc_id order.

    A document counts its UTF-8 bytes and eight more; a null text has no bytes.  Null
    metadata is a value like any other.  Rows without a doc_id get a shard and slot
    too; rows equal in doc_id, text and metadata are interchangeable.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.col("source").alias("source"), F.col("lang").alias("lang"))
    placed = kd_shards(rows, metadata_dimensions(), shards).withColumn("_one", F.lit(1))
    numbered = running_totals(placed, ["shard", "doc_id", "text_crc32"], {"_row": "_one"}, "shard-slots")
    starts = numbered.groupBy("shard").agg(F.min("_row").alias("_start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_start")).cast("bigint").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_documents(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
