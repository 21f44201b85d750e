"""Structured Streaming jobs: incremental ingestion, keyed merges, windowed
counts and scoring, each restartable from its checkpoint."""
