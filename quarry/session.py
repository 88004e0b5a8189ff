"""Session settings the jobs are tuned for.

Jobs never create a session themselves; ``configure`` lists the settings that
matter for them and ``local_session`` builds a single-machine session for trying
the library out.  On a cluster, pass the same settings to ``spark-submit``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (one question can hold a tenth of all answers) and switch to a
    # broadcast join when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Never materialise a wide survey row through Python.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seven days of join state, running n-gram counts) can be far
    # larger than executor memory: keep it in RocksDB, which spills to local disk
    # and checkpoints incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


def local_session(cores: int = 8, checkpoint_dir: str | None = None, app: str = "quarry") -> SparkSession:
    """A local session with the job settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = configure(builder, shuffle_partitions=cores).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
