"""Where jobs write their output tables, and how they write them.

Output goes under the shared folder the session names in ``quarry.output.dir`` or
``spark.checkpoint.dir`` (else its warehouse folder), which every executor can reach.  Each write
goes to a fresh run folder, so a job never deletes or overwrites anything it did
not create in the same run; a lost executor only re-runs its tasks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints, taken from the session."""
    for key in ("quarry.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    # The warehouse folder is where the session keeps its managed tables, so it is
    # shared by the whole cluster as well.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared output folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{output_root(spark)}/checkpoints")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/quarry/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table.

    Reading the table back cuts the lineage: later steps start from the files,
    not from a recomputation of the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as a text file, one row per line."""
    lines.write.mode("errorifexists").text(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
