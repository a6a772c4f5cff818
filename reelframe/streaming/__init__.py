"""Structured Streaming jobs: rating shard ingestion and the refresh feed."""
