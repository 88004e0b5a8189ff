"""Fixity audit of WARC archives: find damaged records without comparing all of them.

Every record is hashed where it lies.  The hashes of a file's records, in offset
order, are the leaves of a Merkle tree whose nodes cover fixed ranges of record
numbers.  Two replicas are compared from the roots down: only nodes whose parents
differ are looked at, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

FAN_OUT = 16
RECORDS_PER_FILE = 4096


def warc_records(pages: DataFrame, per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Pages as WARC response records: ``file``, ``record_id`` and the record's bytes.

    Page ids give the file and the order in it.  A null url or page body is an empty
    one; rows without a page_id belong to no file and are left out.
    """
    body = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "utf-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return pages.where("page_id is not null").select(
        F.format_string("part-%08d.warc", F.floor(F.col("page_id") / per_file)).alias("file"), F.col("page_id").cast("bigint").alias("record_id"),
        F.concat(F.encode(head, "utf-8"), body, F.encode(F.lit("\r\n\r\n"), "utf-8")).alias("record"))


def leaves(records: DataFrame) -> DataFrame:
    """Hash, length, number and offset of every record in its file.

    Only these narrow rows are shuffled, never the records.  Records of one id are
    ordered by hash.  A null record is an empty one.
    """
    record = F.coalesce("record", F.lit(b""))
    hashed = records.select("file", "record_id", F.octet_length(record).cast("bigint").alias("bytes"), F.sha2(record, 256).alias("hash"))
    order = Window.partitionBy("file").orderBy("record_id", "hash")
    return hashed.select(
        "*", (F.row_number().over(order) - 1).cast("bigint").alias("number"),
        F.coalesce(F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))


def _node_hash() -> Column:
    children = F.array_sort(F.collect_list(F.struct("number", "hash")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["number"].cast("string"), c["hash"])), "|"), 256)


def tree_levels(leaf_rows: DataFrame, levels: int) -> list[DataFrame]:
    """The tree from the leaves up; a node of level i covers ``FAN_OUT`` ** i record numbers."""
    out = [leaf_rows.select("file", "number", "hash")]
    for _ in range(levels):
        parent = out[-1].groupBy("file", F.floor(F.col("number") / FAN_OUT).alias("parent")).agg(_node_hash().alias("hash"))
        out.append(parent.withColumnRenamed("parent", "number"))
    return out


def _levels_for(highest: int) -> int:
    levels = 0
    while highest:
        highest, levels = highest // FAN_OUT, levels + 1
    return levels


def fixity_audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of an archive (columns file, record_id, record).

    ``problem`` is 'changed', 'missing' (from the replica) or 'added' (to it); the
    offsets and lengths tell where to look in either file.  Equal archives give no row, and so do empty ones.
    A lost or added record shifts the numbers after it; the ids then tell which
    records really differ.
    """
    sides = [stored(leaves(records), f"{name}-leaves") for name, records in (("original", original), ("replica", replica))]
    highest = max(side.agg(F.max("number")).first()[0] or 0 for side in sides)
    trees = [tree_levels(side, _levels_for(highest)) for side in sides]

    suspects = None
    for level in range(_levels_for(highest), -1, -1):
        a, b = (tree[level].withColumnRenamed("hash", side) for tree, side in zip(trees, "ab", strict=True))
        if suspects is not None:
            a, b = (side.withColumn("parent", F.floor(F.col("number") / FAN_OUT)).join(suspects, ["file", "parent"], "left_semi").drop("parent") for side in (a, b))
        unequal = a.join(b, ["file", "number"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "number")
        suspects = stored(unequal.withColumnRenamed("number", "parent"), "suspect-nodes")
    places = suspects.withColumnRenamed("parent", "number")
    found = [side.join(places, ["file", "number"], "left_semi").select(
        "file", "record_id", F.struct("hash", "offset", "bytes").alias(name)) for side, name in zip(sides, ("original", "replica"), strict=True)]
    both = found[0].join(found[1], ["file", "record_id"], "full").where(~F.col("original.hash").eqNullSafe(F.col("replica.hash")))
    problem = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "added").otherwise("changed")
    return both.select(
        "file", "record_id", problem.alias("problem"), F.col("original.offset").alias("offset"), F.col("original.bytes").alias("bytes"),
        F.col("replica.offset").alias("replica_offset"), F.col("replica.bytes").alias("replica_bytes"))
