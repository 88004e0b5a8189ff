"""End-to-end jobs from raw files: text dumps and CSV exports instead of tables.

Each takes the path of the raw input and the vocabulary table where one is needed,
and runs the same operators as the table-based jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import clustering as K
from quarry.operators import posts, survey, terms
from quarry.plans.clusters import Settings, language_indexes, seed_centres
from quarry.sources.articles import good_articles
from quarry.sources.lines import scan_csv_inferred, scan_text_lines
from quarry.sources.postings import current_postings
from quarry.sources.storage import reliable_checkpoint


def term_ranking_from_text(spark: SparkSession, path: str, vocab: DataFrame) -> DataFrame:
    """Article dump text files → every vocabulary term ranked by mentioning articles, zeros included.

    Each line is one article; lines are numbered by their position in the read
    (``line_id``) only to key the mentions.
    """
    lines = scan_text_lines(spark, path).withColumn("line_id", F.monotonically_increasing_id())
    mentions = terms.term_mentions(good_articles(lines), vocab)
    return terms.rank_terms_all(mentions, vocab)


def _in_file_order(raw: DataFrame) -> DataFrame:
    """Text lines as a landing feed: by file path, then by place in the file.

    Row numbers of a scan follow the order in which Spark reads the blocks of the files,
    so each block gets a landing time by its path and first byte.
    """
    block = ["_metadata.file_path", "_metadata.file_block_start"]
    lines = raw.select(*block, F.monotonically_increasing_id().alias("line_id"), "value")
    order = Window.orderBy("file_path", "file_block_start")
    blocks = raw.select(*block).distinct().withColumn("landed_at", F.timestamp_seconds(F.row_number().over(order)))
    return lines.join(blocks, ["file_path", "file_block_start"]).select(
        "line_id", F.col("file_path").alias("file_name"), "landed_at", "value")


def post_clusters_from_text(spark: SparkSession, path: str, vocab: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Posting text files (one posting per line, in landing order) → the cluster report.

    Plain text carries no landing time, so a repeated id keeps its last line in
    file order.
    """
    lines = _in_file_order(scan_text_lines(spark, path))
    scored = reliable_checkpoint(posts.question_high_scores(current_postings(lines)))
    indexes = language_indexes(vocab)[:settings.languages]
    vectors = posts.encode_vectors(scored, vocab, settings.spread).where(F.col("x").isin([i * settings.spread for i in indexes]))
    points = reliable_checkpoint(posts.distinct_points(vectors))
    run = K.kmeans(points, K.collect_centres(seed_centres(points, settings, len(indexes))), settings.threshold, settings.iterations)
    return K.cluster_summary(K.assign_nearest(points, run.centres, xs=run.xs), vocab, settings.spread)


def time_use_from_csv(spark: SparkSession, path: str, other: str = "documented") -> DataFrame:
    """Survey CSV export with a header → cohort averages of daily hours."""
    names, df = scan_csv_inferred(spark, path)
    return survey.cohort_averages(survey.summarize_respondents(df, survey.classify_columns(names, other)))
