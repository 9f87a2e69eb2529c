"""Structured Streaming jobs: ride ingestion and current-plan upserts."""
