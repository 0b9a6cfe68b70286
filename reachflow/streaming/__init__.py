"""Structured Streaming jobs: activity ingest, delivery metrics, alerts."""
