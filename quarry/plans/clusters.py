"""The Q&A clustering job: vectors, seeds, k-means and the cluster report.

Flow: posting lines → current postings → best answer score per question →
(language × spread, score) vectors → weighted distinct points → seeds → k-means → profile.
Vectors and points are checkpointed to the shared folder: the feed is parsed once, and
every iteration rescans the points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.operators import posts
from quarry.operators.vocabulary import distinct_vocabulary
from quarry.sources.postings import bad_posting_lines, current_postings
from quarry.sources.report import cluster_report_lines
from quarry.sources.storage import reliable_checkpoint, run_folder, write_table, write_text
from quarry.sources.tables import table

SPREAD = 50000
SMALL_SPREAD = 100
# Below this spread, languages lie so close that seeds are drawn without regard to them.
STRATIFIED_FROM = 500
SEED = 42


@dataclass(frozen=True)
class Settings:
    """How to cluster: ``languages`` keeps the first so many by index (all if None)."""

    languages: int | None = None
    spread: int = SPREAD
    k: int = 45
    threshold: int = 20
    iterations: int = 120


COMPARED_SETTINGS = (
    Settings(15), Settings(15, k=15), Settings(15, k=90), Settings(15, SMALL_SPREAD), Settings(5, threshold=1, iterations=60),
)


def _vocab(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "languages")


def _vectors(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    current = current_postings(table(spark, folder, "posting_lines"))
    vectors = posts.encode_vectors(posts.question_high_scores(current), _vocab(spark, folder), settings.spread)
    if settings.languages is None:
        return vectors
    return vectors.where(F.col("x").isin([i * settings.spread for i in language_indexes(_vocab(spark, folder))[:settings.languages]]))


def language_indexes(vocab: DataFrame) -> list[int]:
    """The indexes of the languages, ascending: one x each."""
    return sorted(int(i) for i, in distinct_vocabulary(vocab).select("term_index").collect() if i is not None)


def seed_centres(points: DataFrame, settings: Settings, languages: int) -> DataFrame:
    """Seeds for points of so many languages: the same number for each, or from all points if the spread is small."""
    if settings.spread < STRATIFIED_FROM:
        return K.seed_uniform(points, settings.k, SEED)
    if languages == 0 or settings.k % languages:
        raise ValueError(f"k = {settings.k} must be a multiple of the number of languages ({languages})")
    return K.seed_stratified(points, settings.k // languages, SEED)


def _seeds(spark: SparkSession, folder: str, points: DataFrame, settings: Settings) -> DataFrame:
    return seed_centres(points, settings, settings.languages or len(language_indexes(_vocab(spark, folder))))


def seed_centres_stratified(spark: SparkSession, folder: str) -> DataFrame:
    return _seeds(spark, folder, posts.distinct_points(_vectors(spark, folder, Settings())), Settings())


def seed_centres_uniform(spark: SparkSession, folder: str, spread: int = SMALL_SPREAD) -> DataFrame:
    settings = Settings(spread=spread)
    return K.seed_uniform(posts.distinct_points(_vectors(spark, folder, settings)), settings.k, SEED)


def _run(spark: SparkSession, folder: str, settings: Settings) -> tuple[DataFrame, DataFrame, K.KMeansRun]:
    """The vectors, their distinct points and the finished clustering."""
    vectors = reliable_checkpoint(_vectors(spark, folder, settings))
    points = reliable_checkpoint(posts.distinct_points(vectors))
    centres = K.collect_centres(_seeds(spark, folder, points, settings))
    return vectors, points, K.kmeans(points, centres, settings.threshold, settings.iterations)


def assign_nearest_centre(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    vectors = reliable_checkpoint(_vectors(spark, folder, settings))
    centres = K.collect_centres(_seeds(spark, folder, posts.distinct_points(vectors), settings))
    return K.assign_nearest(vectors, centres, keep=("question_id",))


def centroid_step(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    points = reliable_checkpoint(posts.distinct_points(_vectors(spark, folder, settings)))
    return K.centroid_step(spark, points, K.collect_centres(_seeds(spark, folder, points, settings)))


def kmeans_centres(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    return K.centres_frame(spark, _run(spark, folder, settings)[2])


def kmeans_iteration_trace(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    return K.trace_frame(spark, _run(spark, folder, settings)[2])


def _assigned_points(spark: SparkSession, folder: str, settings: Settings = Settings()) -> DataFrame:
    _, points, run = _run(spark, folder, settings)
    return K.assign_nearest(points, run.centres, xs=run.xs)


def cluster_dominant_language(spark: SparkSession, folder: str) -> DataFrame:
    labels = K.cluster_sizes_and_labels(_assigned_points(spark, folder), SPREAD)
    names = _vocab(spark, folder).select(F.col("lang_index").cast("bigint").alias("lang_index"), F.col("name").alias("label"))
    return labels.join(names, "lang_index", "left").select(
        "cluster_id", "label", "n_label", F.expr("(n_label * 100) div size").cast("double").alias("percent")
    )


def cluster_median_score(spark: SparkSession, folder: str) -> DataFrame:
    return K.cluster_medians(_assigned_points(spark, folder))


def post_cluster_report_small_spread(spark: SparkSession, folder: str) -> DataFrame:
    settings = Settings(spread=SMALL_SPREAD)
    return K.cluster_summary(_assigned_points(spark, folder, settings), _vocab(spark, folder), SMALL_SPREAD)


def cluster_settings_comparison(spark: SparkSession, folder: str, settings: tuple[Settings, ...] = COMPARED_SETTINGS) -> DataFrame:
    """Fit, language purity and iterations of each clustering, to choose the number of clusters and the spread.

    All clusterings work on the same points, (language index, score), each with its own
    stretch of the index, so one scan per iteration serves all that are still running.  The
    comparison is also written as a table.
    """
    points = reliable_checkpoint(posts.distinct_points(_vectors(spark, folder, Settings(spread=1))))
    indexes = language_indexes(_vocab(spark, folder))
    runs = []
    for s in settings:
        xs = indexes[:s.languages]
        mine = points.where(F.col("x").isin(xs)).withColumn("x", F.col("x") * s.spread)
        centres = K.collect_centres(seed_centres(mine, s, s.languages or len(indexes)))
        runs.append(K.KMeansRun(centres, xs=xs, scale=s.spread, eta=s.threshold, max_iterations=s.iterations, done=not centres))
    K.kmeans_runs(points, runs)
    rows = [(i, s.languages or len(indexes), s.spread, s.k, run.iterations) for i, (s, run) in enumerate(zip(settings, runs))]
    given = spark.createDataFrame(rows, "run int, languages int, spread bigint, k int, iterations int")
    found = given.join(K.compare_runs(points, runs), "run", "left").fillna(0, ["n_clusters", "n_vectors", "n_dominant"])
    compared = found.select((F.col("run") + 1).alias("setting"), "languages", "spread", "k", "iterations", "n_clusters", "n_vectors", "n_dominant", "total_dist", "median_dist")
    return write_table(compared.coalesce(1), f"{run_folder(spark, 'cluster_settings_comparison')}/comparison").orderBy("setting")


def post_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posting lines to the cluster report, with quarantine, stage counts and a written report.

    Writes, under one run folder: the quarantined lines, the grouped/scored/vector
    counts, the report table and the report as text.
    """
    out = run_folder(spark, "post_cluster_report")
    lines = table(spark, folder, "posting_lines")
    write_table(bad_posting_lines(lines), f"{out}/quarantine")
    # One pass over the feed: the per-question best scores are small and checkpointed,
    # and every later stage (counts, vectors, points) starts from them.
    scored = reliable_checkpoint(posts.question_high_scores(current_postings(lines)))
    settings = Settings()
    vectors = posts.encode_vectors(scored, _vocab(spark, folder), settings.spread)
    points = reliable_checkpoint(posts.distinct_points(vectors))
    n_scored = scored.agg(F.count(F.lit(1)).alias("n"))
    counts = (
        n_scored.select(F.lit("grouped").alias("stage"), "n")
        .unionByName(n_scored.select(F.lit("scored").alias("stage"), "n"))
        .unionByName(points.agg(F.sum("w").cast("bigint").alias("n")).select(F.lit("vectors").alias("stage"), "n"))
    )
    write_table(counts, f"{out}/stage_counts")
    centres = K.collect_centres(_seeds(spark, folder, points, settings))
    run = K.kmeans(points, centres, settings.threshold, settings.iterations)
    summary = K.cluster_summary(K.assign_nearest(points, run.centres, xs=run.xs), _vocab(spark, folder), settings.spread)
    report = write_table(summary.coalesce(1), f"{out}/report")
    write_text(cluster_report_lines(report).orderBy("line_no").select("line").coalesce(1), f"{out}/report_text")
    return report.orderBy(F.desc("median_score"), "cluster_id")


def cluster_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The report as fixed-width lines under a three-line header, also written as a text file."""
    assigned = _assigned_points(spark, folder)
    lines = cluster_report_lines(K.cluster_summary(assigned, _vocab(spark, folder), SPREAD))
    out = run_folder(spark, "cluster_report_text")
    written = write_table(lines.coalesce(1), f"{out}/lines")
    write_text(written.orderBy("line_no").select("line").coalesce(1), f"{out}/text")
    return written.orderBy("line_no")


def cluster_assignments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every question vector with its final cluster, written as a table."""
    vectors, _, run = _run(spark, folder, Settings())
    assigned = K.assign_nearest(vectors, run.centres, keep=("question_id", "x", "y"), xs=run.xs)
    return write_table(assigned, f"{run_folder(spark, 'cluster_assignments_table')}/assignments")


def approx_cluster_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median score per final cluster (rank error at most size / 10000)."""
    vectors, _, run = _run(spark, folder, Settings())
    assigned = K.assign_nearest(vectors, run.centres, keep=("y",), xs=run.xs)
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.percentile_approx("y", 0.5, 10000).alias("approx_median")
    )


def cluster_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per final cluster and language: vectors and their share of the cluster, as a whole percent.

    The full breakdown behind the dominant language: it shows whether a cluster is
    one language or a mix of several at similar scores.
    """
    assigned = _assigned_points(spark, folder)
    per_x = assigned.groupBy("cluster_id", "x").agg(F.sum("w").cast("bigint").alias("n"))
    sizes = per_x.groupBy("cluster_id").agg(F.sum("n").alias("size"))
    names = _vocab(spark, folder).select((F.col("lang_index").cast("bigint") * F.lit(SPREAD)).alias("x"),
                                         F.col("name").alias("label"))
    return per_x.join(sizes, "cluster_id").join(names, "x", "left").select(
        "cluster_id", "label", "n", F.expr("(n * 100) div size").cast("double").alias("percent")
    )
