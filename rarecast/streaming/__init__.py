"""Structured Streaming jobs: restartable, idempotent ingest and label upserts."""
