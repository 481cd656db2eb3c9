"""Structured Streaming versions of the load and summary jobs.

Each stream reads a folder where new Parquet files of a table arrive, keeps
its progress in a checkpoint under the shared checkpoint folder, and writes
with exactly-once sinks: the file sink's commit log, or foreachBatch writes
that are idempotent per batch id. A stopped query restarted on the same
checkpoint neither loses nor repeats rows.
"""
