"""Incremental and streaming jobs.

Streaming jobs read their source with Structured Streaming, keep progress in a
checkpoint folder and write results with ``foreachBatch`` keyed by batch id, so a
stop and restart neither loses nor repeats a micro-batch.
"""
