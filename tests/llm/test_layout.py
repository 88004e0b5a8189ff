"""Shards of near-equal size and the archive audit."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm import fixity, sharding


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs, texts):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('ab ', 20 + cast(id % 40 as int))").alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 50)).alias("source"), F.lit(None).cast("string").alias("lang"))
    rows = sharding.shard_documents(many, 7).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(7)) and len(rows) == 3000
    assert max(sizes.values()) - min(sizes.values()) <= 4 * 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard_documents(docs, 3).collect()
    assert {r["doc_id"]: r["size"] for r in odd} == {i: len((t or "").encode()) + 8 for i, t in texts.items()}
    assert sharding.shard_documents(no_docs, 3).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.md5(F.col("id").cast("string")).alias("html"))
    records = fixity.warc_records(pages, per_file=100)
    replica = records.where("record_id <> 250").withColumn(
        "record", F.when(F.col("record_id").isin(5, 77), F.expr("substring(record, 2)")).otherwise(F.col("record")))
    found = {(r["record_id"], r["problem"]) for r in fixity.fixity_audit(records, replica).collect()}
    assert found == {(5, "changed"), (77, "changed"), (250, "missing")}
    assert fixity.fixity_audit(records, records).count() == 0
    assert fixity.fixity_audit(records.limit(0), records.limit(0)).count() == 0
    assert {r["problem"] for r in fixity.fixity_audit(records.limit(0), records).collect()} == {"added"}
