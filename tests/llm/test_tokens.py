"""Encoding, token store, packing and length totals against the tokenizer library itself."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import encoding, lengths, packing, tokenstore
from quarry.llm.encoding import text_encoder
from quarry.llm.hashindex import HashIndex
from quarry.sources.storage import run_folder


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts(tokenizer):
    odd = ["", None, "a  b", " a   b \n c", "it's  he'll \t\t q", " ", "a b \u0085 c", "\n \nb <|endoftext|> c", "B. c,d!!\n?x\n\ny 1.5\n", "日本 語 　x", "a\n"]
    encoder = text_encoder(tokenizer)
    found, ends = encoder.encode(pa.array(odd))
    for i, text in enumerate(odd):
        assert found[ends[i]:ends[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_forgotten_pieces_are_learned_again(tokenizer, texts, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_PIECES", 40)
    encoder = encoding.TextEncoder(tokenizer)
    for _ in range(3):
        for text in texts.values():
            ids, _ = encoder.encode(pa.array([text]))
            assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_hash_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**9, 20_000, replace=False) - 5 * 10**8
    index = HashIndex.build(keys)
    assert sorted(index.lookup(keys)) == list(range(len(keys)))
    assert (index.lookup(np.arange(2 * 10**9, 2 * 10**9 + 1000)) == -1).all()
    assert HashIndex.build(keys[:0]).lookup(keys).max() == -1


def test_store_round_trip(spark, docs, no_docs, ids, tokenizer):
    folder = run_folder(spark, "store-test")
    repeated = docs.union(docs.where("doc_id = 10")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    tokenstore.write_store(repeated, folder, tokenizer, shards=3)
    keys = docs.select("doc_id").union(spark.range(5000, 5003).toDF("doc_id"))
    rows = {r["doc_id"]: r for r in tokenstore.read_documents(keys, folder).collect()}
    assert rows.keys() == ids.keys()
    before = 0
    for i in sorted(ids):
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (before, len(ids[i]))
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids[i]
        before += len(ids[i])
    empty = run_folder(spark, "store-test")
    tokenstore.write_store(no_docs, empty, tokenizer)
    assert tokenstore.read_documents(keys, empty).count() == 0


def test_packing_keeps_every_token_once(docs, no_docs, ids, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, 256).withColumn("ids_crc32", F.crc32("ids")).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert pieces.keys() == ids.keys()
    for i, found in pieces.items():
        found.sort(key=lambda r: r["piece"])
        assert [r["length"] for r in found[1:]] == [256] * (len(found) - 1)
        assert [r["start"] for r in found] == np.cumsum([0] + [r["length"] for r in found])[:-1].tolist()
        assert [n for r in found for n in np.frombuffer(r["ids"], "<u4")] == ids[i]
        assert all(r["ids_crc32"] == crc(ids[i][r["start"]:r["start"] + r["length"]]) for r in found)
        assert sum(r["length"] for r in found) == len(ids[i])
    for found in sequences.values():
        found.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in found] == np.cumsum([0] + [r["length"] for r in found])[:-1].tolist()
        assert sum(r["length"] for r in found) <= 256
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plan_uses_the_histogram_up_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths_ = np.minimum(2048, rng.lognormal(6, 1, 30_000).astype(int) + 1)
    counts = np.bincount(lengths_, minlength=2049)
    used, sequences = np.zeros(2049, np.int64), 0
    for n, members in packing.plan_sequences(counts):
        assert n > 0 and sum(members) <= 2048
        np.add.at(used, list(members), n)
        sequences += n
    assert (used == counts).all()
    assert sequences <= math.ceil(lengths_.sum() / 2048) * 1.01 + 1


def test_length_totals(docs, no_docs, ids, tokenizer):
    sizes = [len(x) - 1 for x in ids.values()]
    histogram = lengths.length_histogram(lengths.add_token_counts(docs, tokenizer))
    for r in histogram.collect():
        limit = r["length"]
        assert r["documents"] == sizes.count(limit)
        assert r["documents_within"] == sum(n <= limit for n in sizes)
        assert r["tokens_within"] == sum(n for n in sizes if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in sizes)
    assert lengths.totals_at(histogram, 77).first()["tokens_truncated"] == sum(min(n, 77) for n in sizes)
    assert lengths.length_histogram(lengths.add_token_counts(no_docs, tokenizer)).count() == 0
