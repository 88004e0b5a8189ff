"""Questions and answers: keyed splits, the question-answer join and its aggregates.

Inputs are current postings (one row per posting id).  One question can hold a
large share of all answers, so every per-question aggregate is computed on the
answers alone first (a partial aggregation that collapses the hot question inside
each task) and only then joined to the one-row-per-id questions.  The full pairs
join deals the answers of such a question over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_hot_keys
from quarry.operators.vocabulary import distinct_vocabulary
from quarry.sources.postings import ANSWER, QUESTION


def questions(current: DataFrame) -> DataFrame:
    return current.where(F.col("posting_type") == QUESTION)


def answers(current: DataFrame) -> DataFrame:
    return current.where(F.col("posting_type") == ANSWER)


def split_postings(current: DataFrame) -> DataFrame:
    """Questions keyed by their own id and answers by their parent id; other types dropped."""
    q = questions(current).select(F.lit("question").alias("role"), F.col("id").alias("join_key"), "id", "score", "tag")
    a = answers(current).select(F.lit("answer").alias("role"), F.col("parent_id").alias("join_key"), "id", "score", "tag")
    return q.unionByName(a)


def question_answer_pairs(current: DataFrame) -> DataFrame:
    """Inner join of questions to their answers; orphans and unanswered questions drop out.

    ``current`` is a written table.  The answers of a hot question are dealt over several tasks.
    """
    q = questions(current).select(F.col("id").alias("question_id"), F.col("score").alias("question_score"), "tag")
    a = answers(current).where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"), F.col("score").alias("answer_score")
    )
    return join_hot_keys(a, q, "question_id").select("question_id", "question_score", "tag", "answer_id", "answer_score")


def by_question(current: DataFrame) -> DataFrame:
    """One pass over current postings grouped by question key (a question's id, an answer's parent).

    Per key: whether a question has that id, its tag and score, and the number and
    best score of the answers pointing to it.  This replaces a self-join of
    questions to answers with one aggregation, so the feed is read and shuffled
    once, and the partial aggregation folds a hot question's answers inside each
    task before the shuffle.
    """
    return _keyed(current).groupBy("question_id").agg(*_question_aggregates()).select(
        "question_id", "n_questions", F.get(F.col("_tags"), 0).alias("tag"), "question_score", "n_answers", "high_score"
    )


def _keyed(current: DataFrame) -> DataFrame:
    is_q = F.col("posting_type") == QUESTION
    keyed = current.where(F.col("posting_type").isin(QUESTION, ANSWER)).select(
        F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
        is_q.alias("_q"),
        F.when(is_q, F.col("tag")).alias("_tag"),
        "id",
        "score",
    )
    return keyed.where(F.col("question_id").isNotNull())


def _question_aggregates() -> list:
    # The question's tag is gathered with collect_list (it skips the answers' nulls,
    # so the list holds at most one tag); a typed aggregate keeps the whole
    # aggregation hash-based instead of sort-based.
    return [
        F.count_if("_q").alias("n_questions"),
        F.collect_list("_tag").alias("_tags"),
        F.max(F.when(F.col("_q"), F.col("score"))).alias("question_score"),
        F.count_if(~F.col("_q")).alias("n_answers"),
        F.max(F.when(~F.col("_q"), F.col("score"))).alias("high_score"),
    ]


def question_high_scores(current: DataFrame) -> DataFrame:
    """Each answered question with the true maximum of its answer scores (no floor at 0)."""
    keyed = by_question(current).where((F.col("n_questions") > 0) & (F.col("n_answers") > 0))
    return keyed.select("question_id", "tag", "question_score", "high_score")


def question_answer_groups(current: DataFrame) -> DataFrame:
    """Each answered question with its answers as parallel arrays sorted by answer id.

    One aggregation by question key gathers the answers (partially, per task) and
    the question's tag together; no join is needed.
    """
    answer = F.when(~F.col("_q"), F.struct(F.col("id").alias("i"), F.col("score").alias("s")))
    grouped = _keyed(current).groupBy("question_id").agg(
        *_question_aggregates(), F.array_sort(F.collect_list(answer)).alias("_a")
    )
    return grouped.where((F.col("n_questions") > 0) & (F.col("n_answers") > 0)).select(
        "question_id",
        F.get(F.col("_tags"), 0).alias("tag"),
        "n_answers",
        F.col("_a.i").alias("answer_ids"),
        F.col("_a.s").alias("answer_scores"),
    )


def encode_vectors(high_scores: DataFrame, vocab: DataFrame, spread: int = 50000,
                   name: str = "name", index: str = "lang_index") -> DataFrame:
    """(question_id, x = language index × spread, y = high score) for exactly-known tags.

    Null and unknown tags are dropped.
    """
    if spread <= 0:
        raise ValueError("spread must be positive")
    terms = distinct_vocabulary(vocab, name, index)
    joined = high_scores.join(terms, high_scores["tag"] == terms["name"])
    lang = F.col("term_index").cast("bigint")
    return joined.select("question_id", (lang * F.lit(spread)).alias("x"), F.col("high_score").alias("y"))


def distinct_points(vectors: DataFrame) -> DataFrame:
    """Distinct (x, y) with ``w``, how many vectors share each point."""
    return vectors.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def unanswered_by_tag(current: DataFrame) -> DataFrame:
    """Per tag (null included): unanswered questions and all questions."""
    keyed = by_question(current).where(F.col("n_questions") > 0)
    counts = keyed.groupBy("tag").agg(
        F.count_if(F.col("n_answers") == 0).alias("n_questions"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return counts.where(F.col("n_questions") > 0)


def orphan_links(current: DataFrame) -> DataFrame:
    """Answers without a parent or with a missing parent, and dangling accepted answers."""
    a = answers(current)
    q_ids = questions(current).select(F.col("id").alias("parent_id"))
    no_parent = a.where(F.col("parent_id").isNull()).select(
        F.lit("no_parent").alias("problem"), "id", F.lit(None).cast("bigint").alias("ref")
    )
    missing = (
        a.where(F.col("parent_id").isNotNull())
        .join(q_ids, "parent_id", "left_anti")
        .select(F.lit("missing_parent").alias("problem"), "id", F.col("parent_id").alias("ref"))
    )
    links = a.where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("accepted_answer"), F.col("parent_id").alias("id")
    )
    bad_accepted = (
        questions(current)
        .where(F.col("accepted_answer").isNotNull())
        .join(links, ["id", "accepted_answer"], "left_anti")
        .select(F.lit("bad_accepted").alias("problem"), "id", F.col("accepted_answer").alias("ref"))
    )
    return no_parent.unionByName(missing).unionByName(bad_accepted)


def tag_answer_stats(current: DataFrame, vocab: DataFrame, name: str = "name", index: str = "lang_index") -> DataFrame:
    """Per vocabulary term: questions tagged with it, answered ones, their answers and high scores."""
    tagged = by_question(current).where(F.col("n_questions") > 0)
    per_tag = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if(F.col("n_answers") > 0).alias("n_answered"),
        F.sum("n_answers").alias("n_answers"),
        F.avg("high_score").alias("mean_high"),
        F.max("high_score").alias("best_high"),
    )
    terms = distinct_vocabulary(vocab, name, index)
    joined = terms.join(per_tag, terms["name"] == per_tag["tag"], "left")
    return joined.select(
        "name",
        F.coalesce("n_questions", F.lit(0)).alias("n_questions"),
        F.coalesce("n_answered", F.lit(0)).alias("n_answered"),
        F.coalesce("n_answers", F.lit(0)).cast("bigint").alias("n_answers"),
        "mean_high",
        "best_high",
    )


def hash_sample(df: DataFrame, key: str, fraction_of_2_32: int, seed: int = 42) -> DataFrame:
    """Rows whose ``md5('<seed>:<key>')`` starts with 8 hex digits below the threshold.

    The choice depends only on the key, so reruns and repartitioning pick the same
    rows.  Comparing fixed-width lower-case hex strings equals comparing the numbers.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return df.where(F.substring(digest, 1, 8) < F.lit(f"{fraction_of_2_32:08x}"))
