"""Incremental jobs on Structured Streaming.

Every job reads new files (or new version rows) as they arrive, keeps its
progress in a checkpoint folder, and writes each micro-batch idempotently: a
batch's output goes to a folder named by its batch id and is overwritten if
the batch is retried, so a stop and restart neither loses nor repeats input.
"""
