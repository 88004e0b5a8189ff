"""Token-id files with constant-time access by document key.

A store is a folder with, for each shard, ``NNNNN.ids`` (the raw little-endian ids
of its documents, one after another) and ``NNNNN.idx`` (a minimal perfect hash
index from doc_id to the place and length of its ids), and ``store.json`` with the
key bounds, first id and id width of the shards.  Documents lie in ascending
doc_id order over all shards.  A document's shard follows from the bounds, its
place from one hash lookup, so a reader touches only the ids it returns.

Files are written through ``pyarrow.fs``, under an attempt's own name first, and
renamed when complete: a task that is lost or run twice leaves the same files.
"""

from __future__ import annotations

import io
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import text_encoder
from quarry.llm.hashindex import HashIndex
from quarry.llm.tables import range_bounds, range_of, shuffle_partitions
from quarry.llm.words import text_slices
from quarry.sources.storage import run_folder
from quarry.sources.tables import table

END_ID = 0


def _write_shard(folder: str, shard: int, batches: Iterator[pa.RecordBatch], tokenizer: str, width: int) -> tuple[int, int, int]:
    """Write one shard from its documents in key order; returns (shard, documents, ids)."""
    files, path = fs.FileSystem.from_uri(folder)
    name, attempt = f"{path}/{shard:05d}", uuid.uuid4().hex
    keys, counts, last = [], [], None
    with files.open_output_stream(f"{name}.ids.{attempt}") as out:
        for rows in batches:
            doc_ids = rows["doc_id"].to_numpy()
            new = np.diff(doc_ids, prepend=doc_ids[0] - 1 if last is None else last) != 0
            rows, doc_ids = rows.filter(pa.array(new)), doc_ids[new]
            if len(doc_ids):
                last = doc_ids[-1]
                ids, ends = text_encoder(tokenizer).encode(rows["text"])
                out.write(np.insert(ids, ends[1:], END_ID).astype(f"<u{width}").tobytes())
                keys.append(doc_ids)
                counts.append(np.diff(ends) + 1)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    index = HashIndex.build(keys)
    slots = index.lookup(keys)
    starts, lengths = np.zeros_like(counts), np.zeros_like(counts)
    starts[slots], lengths[slots] = np.cumsum(counts) - counts, counts
    packed = io.BytesIO()
    np.savez(packed, sizes=index.sizes, bits=index.bits, ranks=index.ranks, prints=index.prints, starts=starts, lengths=lengths)
    with files.open_output_stream(f"{name}.idx.{attempt}") as out:
        out.write(packed.getvalue())
    for kind in ("ids", "idx"):
        files.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
    return shard, len(keys), int(counts.sum())


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Split a stream of rows sorted by shard into one stream per shard, each read to its end before the next."""
    waiting: list[pa.RecordBatch] = []

    def pull() -> bool:
        while not waiting:
            batch = next(batches, None)
            if batch is None:
                return False
            cuts = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            edges = [0, *cuts.tolist(), batch.num_rows]
            waiting.extend(batch.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)
        return True

    def one(shard: int) -> Iterator[pa.RecordBatch]:
        while pull() and waiting[0]["shard"][0].as_py() == shard:
            yield waiting.pop(0)

    while pull():
        shard = waiting[0]["shard"][0].as_py()
        yield shard, one(shard)


def write_store(docs: DataFrame, folder: str, tokenizer: str, shards: int | None = None) -> None:
    """Encode every document, end it with id 0 and write the store to a new ``folder``.

    A null text counts as empty.  Rows without a doc_id cannot be addressed and are
    left out; of rows that share a doc_id the first by text is kept.
    """
    spark = docs.sparkSession
    shards = shards or shuffle_partitions(spark)
    width = 2 if text_encoder(tokenizer).tokenizer.get_vocab_size() <= 2**16 else 4
    keyed = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = range_bounds(keyed, "doc_id", shards)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches):
            pieces = (piece for batch in rows for piece in text_slices(batch, size=8 << 20))
            done = _write_shard(folder, shard, pieces, tokenizer, width)
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "documents", "ids"), done, strict=True))])

    ranged = keyed.withColumn("shard", range_of(F.col("doc_id"), bounds)).repartitionById(shards, "shard")
    written = ranged.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(write, "shard bigint, documents bigint, ids bigint")
    ids = {row["shard"]: row["ids"] for row in written.collect()}
    first, total = [], 0
    for shard in range(len(bounds) + 1):
        first.append(total)
        total += ids.get(shard, 0)
    with files.open_output_stream(f"{path}/store.json") as out:
        out.write(json.dumps({"bounds": bounds, "first": first, "written": sorted(ids), "width": width, "ids": total}).encode())


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents that ``keys`` names in its column doc_id, each found through the index.

    ``start`` is the number of ids before the document in the whole store and
    ``ids`` holds its ids as little-endian unsigned 32-bit integers, the end id
    included.  Keys that the store lacks, null among them, give no row.
    """
    files, path = fs.FileSystem.from_uri(folder)
    with files.open_input_stream(f"{path}/store.json") as source:
        store = json.loads(source.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for shard, rows in _by_shard(batches):
            if shard not in store["written"]:
                for _ in rows:
                    pass
                continue
            with files.open_input_file(f"{path}/{shard:05d}.idx") as source:
                saved = np.load(io.BytesIO(source.read()))
            index = HashIndex(saved["sizes"], saved["bits"], saved["ranks"], saved["prints"])
            starts, lengths, width = saved["starts"], saved["lengths"], store["width"]
            with files.open_input_file(f"{path}/{shard:05d}.ids") as payload:
                for batch in rows:
                    doc_ids = batch["doc_id"].to_numpy()
                    slots = index.lookup(doc_ids)
                    doc_ids, slots = doc_ids[slots >= 0], slots[slots >= 0]
                    for at in range(0, len(slots), 1000):
                        some = slots[at:at + 1000]
                        ids = [np.frombuffer(payload.read_at(n * width, s * width), f"<u{width}").astype("<u4").tobytes() for s, n in zip(starts[some].tolist(), lengths[some].tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids[at:at + 1000]), pa.array(starts[some] + store["first"][shard]), pa.array(lengths[some]), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])

    shards = len(store["bounds"]) + 1
    ranged = keys.where("doc_id is not null").select("doc_id", range_of(F.col("doc_id"), store["bounds"]).alias("shard"))
    return ranged.repartitionById(shards, "shard").sortWithinPartitions("shard", "doc_id").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token store and report each one as read back from it.

    One row per document: ids before it, its number of ids with the end id, and the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, store = table(spark, folder, "documents"), run_folder(spark, "token-store")
    write_store(docs, store, path)
    return read_documents(docs.select("doc_id"), store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
