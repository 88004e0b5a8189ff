"""Keyed lookups: a left outer join and its matched and unmatched parts, and a join for hot keys.

"Matched" means a right row exists, whatever its value; it is never inferred
from the right payload being non-null, so a stored null still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_PARTS = 1000


def left_outer_lookup(left: DataFrame, right: DataFrame, key: str, matched: str = "matched") -> DataFrame:
    """Every left row once per matching right row, or once with nulls; ``matched`` flags a match."""
    flagged = right.withColumn("_present", F.lit(True))
    joined = left.join(flagged, key, "left")
    return joined.withColumn(matched, F.coalesce(F.col("_present"), F.lit(False))).drop("_present")


def matched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows with their right rows; repeats on duplicate keys (not a semi join)."""
    return left.join(right, key, "inner")


def unmatched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows with no right row at all."""
    return left.join(right.select(key), key, "left_anti")


def keyed_rows_without_match(right: DataFrame, left: DataFrame, key: str) -> DataFrame:
    """Rows of ``right`` whose key never appears in ``left``."""
    return right.join(left.select(key), key, "left_anti")


def join_hot_keys(many: DataFrame, one: DataFrame, key: str, parts: int = HOT_PARTS) -> DataFrame:
    """Inner join of ``many`` rows with the row of their key in ``one``, where a few keys may hold most rows.

    A key with at least one in ``parts`` of all rows is hot, so there are ``parts`` hot keys at
    most.  Its rows are dealt to sub-keys of about that share, and its row of ``one``
    is copied to each, so no task gets all rows of a key.  ``many`` is read three
    times: pass a written table.
    """
    every = many.count()
    counts = many.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") * parts >= every).select(key, F.ceil(F.col("_n") * parts / max(1, every)).alias("_copies")))
    copies = F.coalesce("_copies", F.lit(1))
    dealt = many.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), copies)).drop("_copies")
    copied = one.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), copies - 1))).drop("_copies")
    return dealt.join(copied, [key, "_part"]).drop("_part")
