"""Structured Streaming jobs: continuous ingestion, current-rating upserts, running
statistics and request serving.  Every job keeps its progress in a checkpoint folder and
writes micro-batch outputs idempotently, keyed by batch id."""
