"""Structured Streaming jobs: incremental loads, upserts and late-data-safe aggregates."""
