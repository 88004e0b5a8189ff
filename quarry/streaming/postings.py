"""Upserting posting lines into a current-postings table, in batches and as a stream.

Both paths parse the new lines, keep the latest good line per posting id (by landed_at,
then line_id) and commit those rows as a version of their own, not the whole table.  The
versions are merged by the same rule on reading, and into one again by every ``FOLD_EVERY``th
batch.  Each task keeps one row per id before the shuffle, so a repeated id never gathers in
one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.postings import POSTING_COLUMNS, bad_posting_lines, good_postings, latest_per_key, parse_postings
from quarry.streaming.snapshots import FOLD_EVERY, ROWS_PER_TASK, commit_version, dealt_by, last_commit, read_all_versions, version_folders

TABLE_SCHEMA = (
    "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score bigint, tag string, "
    "last_line_id bigint, landed_at timestamp"
)
QUARANTINE_COLUMNS = ("line_id", "file_name", "landed_at", "value")


def _table_rows(good: DataFrame) -> DataFrame:
    """Parsed good lines, with their line_id and landed_at, as rows of the table."""
    return good.select(*POSTING_COLUMNS, F.col("line_id").alias("last_line_id"), "landed_at")


def _latest(rows: DataFrame) -> DataFrame:
    """One row per posting: that of its latest landed line."""
    return latest_per_key(rows, "id", ["landed_at", "last_line_id"], rows.columns).select(*rows.columns)


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed current postings (without the bookkeeping column)."""
    rows = read_all_versions(spark, table_dir, TABLE_SCHEMA)
    if len(version_folders(spark, table_dir)) > 1:
        rows = _latest(dealt_by(rows, "id", rows.count()))
    return rows.select(*POSTING_COLUMNS, "last_line_id")


def _spread(lines: DataFrame) -> DataFrame:
    """New lines by ``line_id`` if there are many, so that no task sorts more than ``ROWS_PER_TASK`` of them.

    The files of a batch decide its first tasks otherwise, and short lines pack well: one can get millions.
    """
    parts = -(-lines.count() // ROWS_PER_TASK)
    return lines.repartition(max(parts, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "line_id") if parts > 1 else lines


def _commit_batch(good: DataFrame, table_dir: str, version: int, marker: str, quarantine: str) -> None:
    """Commit the latest of some parsed lines per posting, together with all earlier ones if it is their turn."""
    spark, whole = good.sparkSession, version % FOLD_EVERY == 0
    rows = _table_rows(good)
    if whole:
        # Folded first, the new lines of a posting that changes often never gather in one task.
        earlier = read_all_versions(spark, table_dir, TABLE_SCHEMA)
        rows = dealt_by(earlier.unionByName(_latest(rows)), "id", earlier.count())
    commit_version(spark, table_dir, _latest(rows), version, marker, quarantine, whole)


def quarantine_folder(table_dir: str, version: int) -> str:
    """A new folder for one attempt; the commit record names the folder of the attempt that counts."""
    return f"{table_dir}/quarantine/{version:08d}-{uuid.uuid4().hex[:12]}"


def upsert_landed_files(spark: SparkSession, lines: DataFrame, table_dir: str,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Apply landing files newer than the last committed one, oldest first.

    Landing files are named so that their names sort by landing time.  Each batch
    covers up to ``max_files_per_batch`` files (all remaining ones by default),
    quarantines its bad lines, writes a new version and commits the last file name
    it applied, so a stopped run resumes after that file.
    """
    while True:
        commit = last_commit(spark, table_dir)
        marker = commit["marker"] if commit else None
        batch = lines if marker is None else lines.where(F.col("file_name") > F.lit(marker))
        if max_files_per_batch is not None:
            names = batch.select("file_name").distinct().orderBy("file_name").limit(max_files_per_batch)
            upper = names.agg(F.max("file_name").alias("m")).collect()[0]["m"]
            if upper is None:
                return current_table(spark, table_dir)
            batch = batch.where(F.col("file_name") <= F.lit(upper))
        # Parse the batch once; the marker, the quarantine and the merge all read it.
        parsed = parse_postings(_spread(batch), keep=QUARANTINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            upper = parsed.agg(F.max("file_name").alias("m")).collect()[0]["m"]
            if upper is None:
                return current_table(spark, table_dir)
            version = (commit["version"] if commit else 0) + 1
            quarantine = quarantine_folder(table_dir, version)
            parsed.where(~F.col("ok")).select(*QUARANTINE_COLUMNS, F.lit("unparseable posting line").alias("reason")) \
                .write.mode("errorifexists").parquet(quarantine)
            good = parsed.where(F.col("ok")).select("line_id", "landed_at", *POSTING_COLUMNS)
            _commit_batch(good, table_dir, version, upper, quarantine)
        finally:
            parsed.unpersist()
        if max_files_per_batch is None:
            return current_table(spark, table_dir)


def stream_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  schema: str, bytes_per_trigger: int = 1 << 30,
                  after: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Stream landing Parquet files from ``source_dir`` into the postings table.

    Each micro-batch is merged into a new committed version whose marker is the
    batch id; a batch replayed after a failure finds its commit and is skipped, so
    no line is applied twice.  ``after`` gets the current table and the batch id after each
    batch, and again for a batch that is replayed.  Runs until the source is
    drained, then returns the current table.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        commit = last_commit(spark, table_dir)
        done = int(commit["marker"]) if commit else -1
        if batch_id > done:
            version = (commit["version"] if commit else 0) + 1
            quarantine = quarantine_folder(table_dir, version)
            bad_posting_lines(batch, keep=QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(quarantine)
            _commit_batch(good_postings(_spread(batch)), table_dir, version, str(batch_id), quarantine)
        if after is not None:
            after(current_table(spark, table_dir), batch_id)

    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, table_dir)
