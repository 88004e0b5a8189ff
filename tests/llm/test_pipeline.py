"""The whole corpus pipeline on odd documents, without labels, and on an empty table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("labels", [True, False])
def test_pipeline_packs_what_it_keeps(spark, docs, texts, tokenizer, tmp_path, monkeypatch, labels):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rsplit("/", 1)[0])
    given = docs.select("doc_id", "text", "lang", "source", "n_chars")
    # The benchmark item is made up for the test: the start of one of the documents.
    item = " ".join(texts[14].split()[:40])
    (given if labels else given.withColumn("lang", F.lit(None).cast("string"))).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in rows}
    assert {11, 12, 13, 311} <= kept and not kept & {14, 300, 301, 302, 307, 308, 310}
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in rows)


def test_pipeline_of_an_empty_table(spark, no_docs, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rsplit("/", 1)[0])
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
