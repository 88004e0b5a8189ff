"""Intermediate tables, key ranges and running totals for the jobs of this package."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.storage import run_folder, write_table


_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Long texts: batches by size, not by rows, bound the memory on both sides of a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from files that outlive any executor, and Spark knows
    the table's size when it chooses a join.  The shuffle files of the write are of
    no more use and are dropped at once, and Python workers get small batches; the
    session's own settings are put back.
    """
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in _WHILE_WRITING}
    for key, value in _WHILE_WRITING.items():
        conf.set(key, value)
    try:
        return write_table(df, run_folder(df.sparkSession, name))
    finally:
        for key, value in before.items():
            conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[int]:
    """At most ``ranges - 1`` ascending key values that cut the rows into ranges of about equal count."""
    if ranges < 2:
        return []
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = df.agg(F.percentile_approx(key, steps, max(10_000, 20 * ranges)).alias("b")).first()["b"]
    return sorted(set(found or []))


def range_of(key: Column, bounds: list[int]) -> Column:
    """The number of the range that a key falls into: how many bounds are at or below it, none for a null."""
    cuts = np.asarray(bounds, np.int64)

    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(), side="right").astype(np.int32))

    return number(key)


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str], name: str = "ordered") -> DataFrame:
    """Add, for each new column of ``totals``, the sum of its source column over all earlier rows.

    ``order`` must tell all rows apart.  The rows are dealt out by range; each range
    sums its own rows and adds what the ranges before it hold, so that no task sees
    more than one range and only one row per range is broadcast.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_{k}") for k, v in totals.items()]).select(
        "_range", *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in totals])
    sums = ranged.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(k) for k, v in totals.items()])
    return sums.join(F.broadcast(bases), "_range").select(
        *df.columns, *[(F.col(k) + F.col(f"_{k}")).alias(k) for k in totals])
