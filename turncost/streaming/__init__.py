"""Structured Streaming jobs: passages, running hourly costs, keyed upserts, lateness monitor.

Every job reads files as they arrive in a source folder, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` in a way that makes replaying a
micro-batch after a restart harmless: per-batch output folders are overwritten, and
keyed sinks are upserted with the full current value of each key.
"""
