"""Language identification by averaged embeddings of hashed byte n-grams.

A text is the mean of the embeddings of its n-grams (two to four bytes of the
lower-cased UTF-8 text, hashed into buckets), followed by a linear softmax over the
languages.  Embeddings and weights are trained together by stochastic gradient
descent on a bounded sample.  Since both layers are linear, they fold into one
score per bucket and language, and a text of any length is scored in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, text_buffer, text_slices
from quarry.sources.tables import table

UNKNOWN = "und"
BUCKET_BITS = 16
SIZES = (2, 3, 4)
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 1000
KEPT_OF_LABELLED = 0.999


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes that start at each byte."""
    low = LOWER[data].astype(np.uint32)
    gram = np.full(max(0, len(data) - size + 1), size, np.uint32)
    for i in range(size):
        gram = gram * np.uint32(0x01000193) ^ low[i:i + len(gram)]
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _inside(ends: np.ndarray, size: int) -> np.ndarray:
    """Which n-grams lie within one text."""
    ok = np.ones(max(0, int(ends[-1]) - size + 1), bool)
    for back in range(1, size):
        at = ends[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def _features(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each whole text with their share of its n-grams: at most 2^16 of them."""
    buckets, shares = [], []
    for text in texts:
        data, _ = text_buffer(pa.array([text.as_py()], pa.string()))
        counts = sum(np.bincount(_buckets(data, n), minlength=1 << BUCKET_BITS) for n in SIZES)
        there = np.flatnonzero(counts)
        buckets.append(there.astype(np.int32))
        shares.append((counts[there] / max(1, counts.sum())).astype(np.float32))
    return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["buckets", "shares"])


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # score of each bucket and language
    bias: np.ndarray
    threshold: float  # calibrated confidence below which a prediction is rejected


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that some texts use, and the texts' shares as a matrix over those buckets."""
    buckets = np.concatenate([b for b, _ in rows])
    used = np.flatnonzero(np.bincount(buckets, minlength=1))
    place = np.zeros(used[-1] + 1 if len(used) else 0, np.int64)
    place[used] = np.arange(len(used))
    x = np.zeros((len(rows), len(used)), np.float32)
    x[np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows]), place[buckets]] = np.concatenate([s for _, s in rows])
    return used, x


def fit(truth_names: list[str], texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 1000, batch: int = 32, rate: float = 40.0, seed: int = 7) -> LanguageModel:
    """Train on the languages of some texts and their (buckets, shares); a fifth is kept back for calibration.

    Calibration scales the scores by the temperature with the least log loss on the
    rows kept back.  Predictions less certain than all but one in a thousand of
    those are rejected later.
    """
    languages = sorted(set(truth_names))
    truth = np.array([languages.index(name) for name in truth_names], np.int64)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(texts))
    held, train = order[:len(texts) // 5], order[len(texts) // 5:]
    embeddings = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for done in range(steps if len(train) else 0):
        some, step = draw.choice(train, min(batch, len(train)), replace=False), rate * (1 - done / steps)
        used, x = _dense([texts[i] for i in some])
        hidden = x @ embeddings[used]
        error = _softmax(hidden @ weights + bias)
        error[np.arange(len(some)), truth[some]] -= 1
        error /= len(some)
        change = x.T @ (error @ weights.T)
        weights -= step * 0.1 * hidden.T @ error
        bias -= step * 0.01 * error.sum(0)
        embeddings[used] -= step * change
    table_ = (embeddings @ weights).astype(np.float32)
    if not len(held):
        return LanguageModel(languages, table_, bias, 0.0)
    parts = [_dense([texts[j] for j in held[i:i + batch]]) for i in range(0, len(held), batch)]
    scores = np.concatenate([x @ table_[used] for used, x in parts]) + bias
    right = np.arange(len(held)), truth[held]
    scales = np.geomspace(0.1, 10, 41)
    scale = float(scales[np.argmin([-np.log(_softmax(scores * s)[right] + 1e-9).mean() for s in scales])])
    sure = _softmax(scores * scale).max(1)
    return LanguageModel(languages, table_ * np.float32(scale), bias * np.float32(scale), float(np.quantile(sure, 1 - KEPT_OF_LABELLED)))


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` documents of each language, drawn by a hash of doc_id.

    Rows with a null or empty text or a null language teach nothing.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and length(text) > 0")
    chosen = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(drawn)).where(F.col("rank") <= per_language)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    features = F.arrow_udf(_features, "struct<buckets: array<int>, shares: array<float>>")
    # Arrow keeps the sample as flat arrays; as Python numbers it would take ten times the memory.
    rows = sample.select("doc_id", "lang", features("text").alias("f")).select("doc_id", "lang", "f.*").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    lists = ((batch["buckets"], batch["shares"]) for batch in rows.to_batches())
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for buckets, shares in lists for b, s in zip(buckets, shares, strict=True)]
    return fit(rows["lang"].to_pylist(), texts)


def predicted_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang_pred``, ``score`` (calibrated probability) and ``accepted`` for a text column.

    A null text or one without a letter is ``und`` with score 0 and not accepted.  A model
    that learned no language can reject nothing: it accepts all texts with a letter, as ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<best: int, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for rows in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            data, ends = text_buffer(rows["text"])
            sums, counts = np.zeros((len(ends) - 1, len(model.languages))), np.zeros(len(ends) - 1)
            for size in SIZES:
                inside = _inside(ends, size)
                buckets, text_of = _buckets(data, size)[inside], np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(inside)][inside]
                counts += np.bincount(text_of, minlength=len(counts))
                for k in range(len(model.languages)):
                    sums[:, k] += np.bincount(text_of, model.table[:, k][buckets], len(counts))
            found.append(_softmax(sums / np.maximum(counts, 1)[:, None] + model.bias))
        scores = np.concatenate([*found, np.zeros((0, max(1, len(model.languages))))])
        return pa.StructArray.from_arrays([pa.array(scores.argmax(1).astype(np.int32)), pa.array(scores.max(1).clip(0, 1).astype(float))], ["best", "score"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    known = readable if model.languages else F.lit(False)
    found = best(F.coalesce(text, F.lit("")))
    names = F.array(*[F.lit(x) for x in model.languages or [UNKNOWN]])
    return F.struct(
        F.when(known, F.get(names, found["best"])).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
        (readable & (~known | (found["score"] >= model.threshold))).alias("accepted"))


def held_out() -> Column:
    """A quarter of the documents, chosen by doc_id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language a model fitted on their own labels can tell; all columns kept.

    Without any labelled text, every document with a letter stays.
    """
    model = train_language_model(docs)
    return docs.where(predicted_language(F.col("text"), model, docs.sparkSession)["accepted"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = predicted_language(F.col("text"), model, spark)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("_found")).select("doc_id", "held_out", "_found.*")
