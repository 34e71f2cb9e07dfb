"""Composed jobs: ingestion, the nightly run and incremental reruns."""
