"""The language cluster report, kept current while postings land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.operators import posts
from quarry.plans.clusters import Settings, language_indexes, seed_centres
from quarry.sources.storage import reliable_checkpoint
from quarry.streaming.common import POSTING_LINE_SCHEMA
from quarry.streaming.postings import stream_upsert
from quarry.streaming.snapshots import commit_version, last_commit, read_version

REPORT_SCHEMA = ("cluster_id int, old_x bigint, old_y bigint, x bigint, y bigint, iterations int, "
                 "label string, percent double, size bigint, median_score bigint")


def cluster_report(current: DataFrame, vocab: DataFrame, last: list[K.Centre], settings: Settings) -> DataFrame:
    """Cluster the answered questions, starting from the ``last`` centres if there are as many as wanted.

    One row per centre: its position before and after the last iteration, how many iterations were
    needed, and the profile of its cluster, which is empty where no question is nearest to it.
    """
    vectors = posts.encode_vectors(posts.question_high_scores(current), vocab, settings.spread)
    points = reliable_checkpoint(posts.distinct_points(vectors))
    if len(last) < settings.k:
        last = K.collect_centres(seed_centres(points, settings, len(language_indexes(vocab))))
    run = K.kmeans(points, last, settings.threshold, settings.iterations)
    moves = [(old.cluster_id, old.x, old.y, new.x, new.y, run.iterations) for old, new in zip(run.before, run.centres)]
    centres = current.sparkSession.createDataFrame(moves, "cluster_id int, old_x bigint, old_y bigint, x bigint, y bigint, iterations int")
    profile = K.cluster_summary(K.assign_nearest(points, run.centres, xs=run.xs), vocab, settings.spread)
    return centres.join(profile, "cluster_id", "left").fillna(0, ["size"]).select(*centres.columns, "label", "percent", "size", "median_score")


def stream_cluster_report(spark: SparkSession, source_dir: str, vocab: DataFrame, out: str, settings: Settings = Settings(),
                          bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Merge landing posting lines into the current postings and cluster them anew after each batch.

    The committed report holds the centres, so each run starts where the last one ended,
    also after a stop.  A batch that is replayed after its report was written is left alone.
    """
    report = f"{out}/report"

    def update(current: DataFrame, batch_id: int) -> None:
        commit = last_commit(spark, report)
        if commit is not None and batch_id <= int(commit["marker"]):
            return
        last = K.collect_centres(read_version(spark, commit, REPORT_SCHEMA))
        rows = cluster_report(current, vocab, last, settings)
        commit_version(spark, report, rows.coalesce(1), (commit["version"] if commit else 0) + 1, str(batch_id))

    stream_upsert(spark, source_dir, f"{out}/table", f"{out}/checkpoint", POSTING_LINE_SCHEMA, bytes_per_trigger, after=update)
    return read_version(spark, last_commit(spark, report), REPORT_SCHEMA).orderBy(F.col("cluster_id"))
