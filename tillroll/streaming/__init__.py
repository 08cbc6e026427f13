"""Streaming and ingestion: running daily order counts, incremental merge-by-key loads, quarantine of failing rows."""
