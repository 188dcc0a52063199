"""Incremental ingests with Structured Streaming.

Each stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating input, and writes
through ``foreachBatch`` sinks whose latest-wins merges are idempotent, so a
replayed batch changes nothing.
"""
