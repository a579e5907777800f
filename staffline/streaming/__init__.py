"""Structured Streaming jobs: continuous extract ingestion and roster upsert."""
