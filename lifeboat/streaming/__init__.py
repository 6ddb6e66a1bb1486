"""Structured Streaming jobs: features, scoring, the current table and live metrics.

Every job reads its source as a stream, keeps progress in a checkpoint, and
writes each micro-batch idempotently (a batch's output replaces its own
folder, or the built-in file sink's log makes writes exactly-once), so a stop
and a restart on the same checkpoint loses and repeats nothing.
"""
