"""Structured Streaming forms of ingestion, promotion lift and loyalty accrual."""
