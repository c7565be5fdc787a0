"""Streaming jobs that update reports incrementally as files arrive.

Each job runs on a schedule, processes the new files and exits. Late data must never be dropped,
which rules out watermarks. Long-lived state is therefore kept in stored tables rather than in
Spark's state store, and each micro-batch writes only the affected keys. Batches are idempotent, so
a job can be restarted safely at any point.
"""
