"""Structured Streaming versions of the ingest jobs.

Each stream keeps its progress (and state) in a checkpoint folder below the shared
``spark.checkpoint.dir``, so a stopped query restarts where it left off without losing
or repeating input. Sinks are either append-only file sinks (exactly-once through the
sink's commit log) or ``foreachBatch`` writers that overwrite what they own, so a
replayed batch rewrites the same output.
"""
