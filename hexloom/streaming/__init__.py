"""Structured Streaming jobs that incrementally update tables from streams of raw files.

Sources can contain duplicates, log retractions and rows that arrive weeks late, and results must not depend
on micro-batch boundaries. Watermarks therefore never drop rows. Permanent state is stored in tables, and
most lookups are pruned to the batch's block heights. Batch writes are idempotent, which gives every job
exactly-once semantics across restarts.
"""
